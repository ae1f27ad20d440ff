"""Statistics of whole texts that tell prose from boilerplate, lists and noise."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgraph.llm.words import find_words, hash_lines, mix, text_slices, windows

#: Whole counts, exact for every text.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares and means, the inputs of the quality models.
RATIOS = ("log_words", "word_length", "symbol_share", "repeat_share", "dup_line_share", "upper_share", "digit_share",
          "mark_share", "bar_share", "distinct_share", "line_words", "loud_share", "wide_share", "stop_share")

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _is(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars, np.uint8))


_CLASSES = {
    "chars": (np.arange(256) & 0xC0) != 0x80,
    "symbols": _SYMBOLS,
    "upper": _is(bytes(range(65, 91))),
    "digits": _is(bytes(range(48, 58))),
    "marks": _is(b".,;:"),
    "bars": _is(b"|"),
    "loud": _is(b"!?"),
    "wide": np.arange(256) >= 0xC0,
    "stops": _is(b"."),
}


def _repeated(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal in their text, and which equal an earlier one."""
    keys = mix(hashes + mix(text.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    any_[order[1:][same]] = any_[order[:-1][same]] = later[order[1:][same]] = True
    return any_, later


def text_statistics(offsets: np.ndarray, data: np.ndarray) -> pd.DataFrame:
    """COUNTS and RATIOS of each text of a slice."""
    n = len(offsets) - 1
    words = find_words(offsets, data)
    n_words = np.diff(words.bounds)
    of_word = words.text_index

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[offsets])

    in_words = {name: total(kind[data]) for name, kind in _CLASSES.items()}
    white = total(_is(b" \t\n\v\f\r")[data])
    word_chars = in_words["chars"] - white

    lines, line_hashes = hash_lines(offsets, data)
    filled = np.diff(np.searchsorted(words.starts, np.append(lines, len(data)))) > 0
    lines, line_hashes = lines[filled], line_hashes[filled]
    of_line = np.searchsorted(offsets, lines, "right") - 1
    n_lines = np.bincount(of_line, minlength=n)
    dup_lines = np.bincount(of_line[_repeated(of_line, line_hashes)[1]], minlength=n)

    hashes, first = windows(words, 3)
    again = first[_repeated(of_word[first], hashes)[0]]
    covered = np.zeros(len(of_word), bool)
    for k in range(3):
        covered[again + k] = True
    repeat_words = np.bincount(of_word[covered], minlength=n)
    later = np.bincount(of_word[_repeated(of_word, words.hashes)[1]], minlength=n)

    some, chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    columns = [n_words, word_chars, in_words["symbols"], dup_lines, repeat_words,
               np.log1p(n_words), word_chars / some, in_words["symbols"] / chars, repeat_words / some,
               dup_lines / np.maximum(n_lines, 1), in_words["upper"] / chars, in_words["digits"] / chars,
               in_words["marks"] / some, in_words["bars"] / some, 1 - later / some,
               np.minimum(n_words / np.maximum(n_lines, 1), 200), in_words["loud"] / some, in_words["wide"] / chars,
               in_words["stops"] / some]
    return pd.DataFrame(dict(zip(COUNTS + RATIOS, columns)))


def with_statistics(df: DataFrame, text: str = "text", keep_text: bool = True,
                    derived: dict[str, Callable[[pd.DataFrame], np.ndarray]] | None = None) -> DataFrame:
    """Add COUNTS (long) and RATIOS (double) of a text column; NULL reads as the empty text.

    ``derived`` names further columns (double) that are computed from a batch's statistics in the
    same pass.  Existing columns of these names are replaced.
    """
    derived = derived or {}
    names = (*COUNTS, *RATIOS, *derived)
    df = df.drop(*names).withColumn(text, F.col(text).cast("string"))
    place, kept = df.columns.index(text), [i for i, c in enumerate(df.columns) if keep_text or c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(place)):
                found = text_statistics(offsets, data)
                found = found.assign(**{name: compute(found) for name, compute in derived.items()})
                own = batch.slice(first, len(found))
                cells = [pa.array(found[c].to_numpy(np.int64 if c in COUNTS else np.float64)) for c in names]
                yield pa.RecordBatch.from_arrays([own.column(i) for i in kept] + cells,
                                                 names=[own.schema.names[i] for i in kept] + list(names))

    shape = df.select(*(df.columns[i] for i in kept)).withColumns(
        {c: F.lit(0).cast("long" if c in COUNTS else "double") for c in names}).schema
    return df.mapInArrow(run, shape)
