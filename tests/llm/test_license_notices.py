"""Licence notices, on texts made up for the test."""

from __future__ import annotations

import random
import re

from fleetgraph.llm.license_notices import Notice, find_notices


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_unchanged_notices_are_all_found_with_their_places(spark):
    rng = random.Random(4)
    parts = ["CC BY", "cc-by", "cc, by", "cc", "by", "Mit  License.", "mit licensed", "mit\nlicense", "é", "x", "ß by", ";;", "\x00"]
    texts = [None, "", " ", "cc by", "cc by cc by", "CC BY-NC", "cc", "by", *(
        "".join(rng.choice(parts) + rng.choice([" ", "\n", "-", ""]) for _ in range(rng.randrange(1, 25))) for _ in range(300))]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, notices string").repartition(3)
    notices = (Notice("cc", "cc by", 0), Notice("mit", "mit license", 0))
    found = {r.doc_id: r for r in find_notices(df, notices).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        spans = [m.span() for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)]
        words = [folded[a:b] for a, b in spans]
        want = {(n.label, at, len(text[:spans[at][0]].encode()), len(text[:spans[at + 1][1]].encode()))
                for n in notices for at in range(len(words)) if words[at:at + 2] == n.words.split()}
        assert found[i].n_words == len(words)
        assert {(n.label, n.word, n.start, n.end) for n in found[i].notices} == want


def test_altered_notices_are_found_within_their_edits(spark):
    rng, notice = random.Random(7), Notice("gpl", "gnu general public license", 3)
    texts = []
    for _ in range(300):
        words = list(notice.words)
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice([[], ["q"], [words[at], "q"]])
        texts.append("".join(words))
    df = spark.createDataFrame([(i, f"under the, {t} - zzzz") for i, t in enumerate(texts)], "doc_id long, text string")
    for row in find_notices(df, (notice,)).collect():
        apart = edits(" ".join(texts[row.doc_id].split()), notice.words)
        if apart <= 3:
            assert [n.word for n in row.notices] in ([2], [1]) and row.notices[0].edits <= apart
        elif row.notices:
            assert row.notices[0].edits <= 3


def test_no_rows(spark):
    assert find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
