"""How often sources are read."""

from __future__ import annotations

from fleetgraph.llm import mixing


def test_sources_without_words_are_read_in_every_full_pass():
    assert mixing.passes([100, 0, 100], 1.0) == [1.0, 1.0, 1.0]
    assert mixing.passes([0], 0.5, least_passes=2.0) == [2.0]
