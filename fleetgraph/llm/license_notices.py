"""Fuzzy search for short licence notices.

Texts are reduced to lower-case words with one space between them.  A notice that may differ in k
characters is cut into k + 1 seeds, of which at least one must occur unchanged; seeds are found by
plain substring search.  Around each seed the regex library's bounded-error matching then decides
whether the whole notice is there, with how many edits and where.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgraph.llm.words import text_slices

SPACE, END = 0x20, 0x0A
#: Each byte as the search sees it: digits, letters in lower case, bytes of other alphabets, else a space.
FOLDED = np.array([b if chr(b).isdigit() or chr(b).islower() or b > 127 else b + 32 if 65 <= b <= 90 else SPACE
                   for b in range(256)], np.uint8)

HIT = "struct<label: string, notice: string, word: int, start: int, end: int, edits: int>"


@dataclass(frozen=True)
class Notice:
    """Words of a licence notice and how many of their characters may differ."""

    label: str
    words: str
    edits: int


#: Names of licences and the sentences by which texts put themselves under one.
NOTICES = (
    Notice("gpl", "gnu general public license", 2),
    Notice("gpl", "redistribute it and or modify it under the terms of the gnu", 4),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("apache", "apache license", 1),
    Notice("apache", "you may not use this file except in compliance with the license", 4),
    Notice("mit", "mit license", 0),
    Notice("mit", "mit licence", 0),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 5),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 5),
    Notice("mpl", "mozilla public license", 2),
    Notice("cc-by", "cc by", 0),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("all-rights-reserved", "all rights reserved", 1),
)


@functools.cache
def _seeds(notice: Notice) -> list[tuple[int, bytes]]:
    """Place and bytes of each seed."""
    text = notice.words.encode()
    cuts = [len(text) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


@functools.cache
def _pattern(notice: Notice) -> regex.Pattern:
    words = regex.escape(notice.words.encode(), special_only=True)
    return regex.compile(rb"(?be)(?<=[ \n])(?:%s){e<=%d}(?=[ \n])" % (words, notice.edits))


def _places(text: bytes, seed: bytes) -> Iterator[int]:
    at = text.find(seed)
    while at >= 0:
        yield at
        at = text.find(seed, at + 1)


def find_notice(text: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """Start, end and edits of every place of a notice in folded text, in order.

    The text begins with an end mark and each document in it ends with a space and one.  Of places
    that overlap, those with more edits are left out; unchanged ones are all kept.
    """
    words, k = notice.words.encode(), notice.edits
    found = set()
    for start in {at - offset for offset, seed in _seeds(notice) for at in _places(text, seed)}:
        end = start + len(words)
        if start > 0 and text[start:end] == words and text[start - 1] in b" \n" and text[end] in b" \n":
            found.add((0, start, end))
        elif k:
            low = max(text.rfind(b"\n", 0, max(start, 0) + 1), start - k - 1, 0)
            high = text.find(b"\n", max(start, low + 1), end + k + 1)
            hit = _pattern(notice).search(text[low:high + 1 if high >= 0 else end + k + 1])
            if hit:
                found.add((sum(hit.fuzzy_counts), low + hit.start(), low + hit.end()))
    kept: list[tuple[int, int, int]] = []
    for edits, start, end in sorted(found):
        if not edits or all(end <= a or start >= b for a, b, _ in kept):
            kept.append((start, end, edits))
    return sorted(kept)


def _scan(offsets: np.ndarray, data: np.ndarray, notices: tuple[Notice, ...]) -> tuple[np.ndarray, list[list[dict]]]:
    """Words and notices of each text of a batch."""
    # An end mark before the first text, a space and an end mark after each.
    n = len(offsets) - 1
    folded = np.insert(FOLDED[data], np.append(0, np.repeat(offsets[1:], 2)), [END, *[SPACE, END] * n])
    solid = folded > SPACE
    kept = np.flatnonzero(solid | np.append(False, solid[:-1]) | (folded == END))
    text = folded[kept]
    ends = np.flatnonzero(text == END)
    words = np.flatnonzero((text > SPACE) & np.append(True, text[:-1] <= SPACE))
    first_words = np.searchsorted(words, ends)
    found: list[list[dict]] = [[] for _ in offsets[1:]]

    def place(at: int, doc: int) -> int:
        """Byte of the document at a place of the reduced text."""
        return int(kept[at]) - 1 - 2 * doc - int(offsets[doc])

    joined = text.tobytes()
    for notice in notices:
        for start, end, edits in find_notice(joined, notice):
            doc = int(np.searchsorted(ends, start)) - 1
            word = int(np.searchsorted(words, start, "right")) - 1 - int(first_words[doc])
            found[doc].append({"label": notice.label, "notice": notice.words, "word": word, "start": place(start, doc),
                               "end": place(end - 1, doc) + 1, "edits": edits})
    return np.diff(first_words), found


def find_notices(df: DataFrame, notices: tuple[Notice, ...] = NOTICES, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``notices``, the licence notices found in a text column.

    Each notice comes with its label, its words, the number of its first word in the text (from 0),
    its first byte and the byte after its last one, and the number of edits.  Words are runs of
    digits, letters and characters beyond ASCII; what stands between them doesn't matter.  A NULL or
    empty text has no words and no notices.  Rows and other columns stay; existing columns of the
    new names are replaced.
    """
    df = df.drop("n_words", "notices").withColumn(text, F.col(text).cast("string"))
    column = df.columns.index(text)
    hits = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("word", pa.int32()), ("start", pa.int32()),
                               ("end", pa.int32()), ("edits", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(column)):
                words, found = _scan(offsets, data, notices)
                part = batch.slice(first, len(found))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(words, pa.int64()), pa.array(found, hits)],
                                                 names=[*part.schema.names, "n_words", "notices"])

    return df.mapInArrow(run, df.withColumn("n_words", F.lit(0).cast("long"))
                         .withColumn("notices", F.lit(None).cast(f"array<{HIT}>")).schema)
