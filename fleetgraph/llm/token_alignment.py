"""Alignment of two tokenizers' tokens on the same text.

A byte-level BPE and a sentencepiece model cut a text in different places.  Where tokens of both
end at the same byte, the text falls into groups that correspond to each other.  The libraries'
own spans place the tokens: character offsets of the one, piece spans of the other.  They are
coarse, since several tokens can share one character or none; there the decoded bytes of each
token tell where it ends.

Texts are aligned word by word, as both models never join a word to the space after it, and a
worker remembers the words that it has aligned.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgraph.llm.byte_bpe import Numbers, binary_cells, byte_letters, gather
from fleetgraph.llm.words import text_slices
from fleetgraph.session import fresh_path

SPACE_MARK = "▁"
SLICE_BYTES = 2 << 20
#: A single space between two words: both models cut the text before it.
CUT = re.compile(r"(?<=\S) (?=\S)")
LOOSE = re.compile(r"\s\s|^\s|\s$")
#: Words that are handed to the libraries as one text.
JOINED = 200
#: Memory that a worker's aligned words may take, by estimate, before it starts afresh.
REMEMBERED_BYTES = 128 << 20
#: Memory of a word besides its text and its groups.
WORD_BYTES = 200
#: Linked pairs of ids up to which their counts are sent to every executor; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000

ALIGNED = "n_a long, n_b long, groups string, ends binary, links array<struct<a: int, b: int, n: int>>"


def _flat(values: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all values in one array, with the start and length of each."""
    lengths = np.array([*map(len, values)], np.int64)
    return np.frombuffer(b"".join(values), np.uint8), np.cumsum(lengths) - lengths, lengths


class Store:
    """Rows of numpy values of any length, one after the other."""

    def __init__(self, dtype: type):
        self.values, self.bounds = np.zeros(0, dtype), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(lengths))
        self.values = np.append(self.values, values.astype(self.values.dtype))

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of some rows, and how many each has."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        return gather(self.values, self.bounds[rows], lengths), lengths


class Aligner:
    """Aligns texts by a byte-level BPE (a) and a sentencepiece model (b)."""

    def __init__(self, a_spec: str, b_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(a_spec)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=b_model)
        codes = {c: b for b, c in enumerate(byte_letters())}
        a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            a_bytes[i] = bytes(codes[c] for c in token if c in codes)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.fallback = np.array([self.b.is_byte(i) for i in range(len(pieces))])
        b_bytes = [bytes([int(p[3:5], 16)]) if byte else p.replace(SPACE_MARK, " ").encode()
                   for p, byte in zip(pieces, self.fallback)]
        self.a_bytes, self.b_bytes = _flat(a_bytes), _flat(b_bytes)
        #: Each id as text, with room for the sign after it.
        self.digits = _flat([b"%d," % i for i in range(max(len(a_bytes), len(b_bytes)))])
        #: Whether no piece reaches over the space after a word.
        self.by_word = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)
        self.forget()

    def forget(self) -> None:
        self.words, self.held = Numbers(), 0
        #: Row of each word in the tables below.
        self.row = np.zeros(0, np.int64)
        #: Tokens of both models, and 1 for a word that one of them alters.
        self.sizes = np.zeros((0, 3), np.int64)
        self.groups, self.ends, self.links = Store(np.uint8), Store(np.uint32), Store(np.int64)

    def _a_ends(self, text: np.ndarray, offsets: list[tuple[int, int]], exact: np.ndarray) -> np.ndarray:
        """Where tokens end by their character offsets; tokens that share a character by their bytes."""
        start, end = np.array(offsets, np.int64).reshape(-1, 2).T
        chars = np.append(np.flatnonzero((text & 0xC0) != 0x80), len(text))
        return np.where(np.append(start[1:] < end[:-1], False), exact, chars[end])

    def _learn(self) -> None:
        """Align the words that are new."""
        new, self.words.new = self.words.new, []
        # Words with white space at an end would flow into their neighbours.
        alone = [i for i, w in enumerate(new) if w.strip() != w or not w]
        others = np.delete(np.arange(len(new)), alone).tolist()
        parts = [others[i:i + JOINED] for i in range(0, len(others), JOINED)] + [[i] for i in alone]
        rows, first = np.zeros(len(new), np.int64), len(self.sizes)
        while parts:
            parts = self._learn_parts(new, parts, rows)
        self.row = np.append(self.row, rows)
        self.held += sum(map(len, new)) + WORD_BYTES * len(new)
        self.held += int(self.groups.bounds[-1] - self.groups.bounds[first]) * 2

    def _learn_parts(self, new: list[str], parts: list[list[int]], rows: np.ndarray) -> list[list[int]]:
        """Align words joined to texts.  Returns what must be tried again word by word."""
        texts = [" ".join(map(new.__getitem__, part)) for part in parts]
        again: list[list[int]] = []
        good, wholes, found = [], [], []
        for part, text, e, proto in zip(parts, texts, self.a.encode_batch([" " + t for t in texts], add_special_tokens=False),
                                        self.b.encode(texts, return_type="proto", num_threads=1)):
            whole = np.frombuffer(b" " + text.encode(), np.uint8)
            a_ids = np.array(e.ids, np.int64)
            b_ids, b_ends = np.array([(p.id, p.end) for p in proto.pieces], np.int64).reshape(-1, 2).T
            exact = []
            for ids, (data, starts, lengths) in ((a_ids, self.a_bytes), (b_ids, self.b_bytes)):
                if np.array_equal(gather(data, starts[ids], lengths[ids]), whole):
                    exact.append(np.cumsum(lengths[ids]))
            if len(exact) == 2:
                good += part
                wholes.append(len(whole))
                found.append((a_ids, self._a_ends(whole, e.offsets, exact[0]),
                              b_ids, np.where(self.fallback[b_ids], exact[1], b_ends + 1)))
            elif len(part) > 1:
                again += [[i] for i in part]
            else:
                rows[part[0]] = len(self.sizes)
                self.sizes = np.append(self.sizes, [[0, 0, 1]], axis=0)
                for store in (self.groups, self.ends, self.links):
                    store.add(np.zeros(0, np.int64), np.zeros(1, np.int64))
        if good:
            rows[good] = len(self.sizes) + np.arange(len(good))
            before = np.cumsum(wholes) - wholes
            a_ids, a_ends, b_ids, b_ends = (
                np.concatenate([f[i] + (start if i % 2 else 0) for f, start in zip(found, before)]) for i in range(4))
            self._add(np.cumsum([len(new[i].encode()) + 1 for i in good]), a_ids, a_ends, b_ids, b_ends)
        return again

    def _add(self, word_ends: np.ndarray, a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray) -> None:
        """Store the groups of words that follow each other."""
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        word = np.searchsorted(word_ends, ends)
        n_groups = np.bincount(word, minlength=len(word_ends))
        self.ends.add(ends - np.append(0, word_ends)[word], n_groups)
        last_a, last_b = a_ids[np.searchsorted(a_ends, ends)], b_ids[np.searchsorted(b_ends, ends)]
        self.links.add(last_a * len(self.fallback) + last_b, n_groups)

        # Ids in the order in which they are written: group by group, a before b.
        side = np.append(np.searchsorted(ends, a_ends) * 2, np.searchsorted(ends, b_ends) * 2 + 1)
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.append(a_ids, b_ids)[order]
        data, starts, lengths = self.digits
        text, closes = gather(data, starts[ids], lengths[ids]), np.cumsum(lengths[ids])
        last = np.append(side[1:] != side[:-1], True)
        text[closes[last] - 1] = np.where(side[last] % 2, ord(";"), ord("|"))
        self.groups.add(text, np.diff(np.append(0, closes[np.searchsorted(side, np.cumsum(n_groups) * 2) - 1])))
        sizes = [np.bincount(np.searchsorted(word_ends, x), minlength=len(word_ends)) for x in (a_ends, b_ends)]
        self.sizes = np.append(self.sizes, np.stack([*sizes, np.zeros_like(word_ends)], 1), axis=0)

    def _cut(self, text: str) -> list[str]:
        if not text:
            return []
        if not self.by_word:
            return [text]
        return CUT.split(text) if LOOSE.search(text) else text.split(" ")

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ``ALIGNED`` for a list of texts."""
        n = len(texts)
        cut = list(map(self._cut, texts))
        number = self.words.__getitem__
        used = np.array([number(w) for words in cut for w in words], np.int64)
        if self.words.new:
            self._learn()
        used, text = self.row[used], np.repeat(np.arange(n), [*map(len, cut)])
        widths = np.array([len(w) if w.isascii() else len(w.encode()) for words in cut for w in words], np.int64) + 1
        altered = np.bincount(text, self.sizes[used, 2], n) > 0
        stays = ~altered[text]
        used, text, widths = used[stays], text[stays], widths[stays]
        n_a, n_b = (np.bincount(text, self.sizes[used, i], n).astype(np.int64) for i in range(2))

        def cells(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            """Bounds of each text's values."""
            return np.append(0, np.cumsum(np.bincount(text, lengths, n))).astype(np.int64)

        groups, lengths = self.groups.take(used)
        bounds = cells(groups, lengths)
        # The sign after a text's last group is left out.
        full = np.flatnonzero(np.diff(bounds))
        groups = np.delete(groups, bounds[full + 1] - 1)
        bounds -= np.searchsorted(full, np.arange(n + 1))

        # A word starts where the one before it ended, counted from the start of its text.
        begins = np.cumsum(widths) - widths
        begins -= np.append(begins, 0)[np.searchsorted(text, text)]
        ends, counts = self.ends.take(used)
        ends = (ends + np.repeat(begins, counts)).astype("<u4")

        links, _ = self.links.take(used)
        kinds = len(self.fallback) * len(self.a_bytes[1])
        distinct, times = np.unique(np.repeat(text, counts) * kinds + links, return_counts=True)
        owner, pair = np.divmod(distinct, kinds)
        a, b = np.divmod(pair, len(self.fallback))
        link = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (a, b, times)], ["a", "b", "n"])
        if self.held > REMEMBERED_BYTES:
            self.forget()
        return [pa.array(n_a), pa.array(n_b), binary_cells(groups, bounds).cast(pa.string()),
                binary_cells(ends, cells(ends, counts)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), link)]


@functools.lru_cache(1)
def _aligner(a_spec: str, b_model: bytes) -> Aligner:
    return Aligner(a_spec, b_model)


def align_tokens(df: DataFrame, a_vocabulary: str, b_model: str, text: str = "text") -> DataFrame:
    """Add the alignment of two tokenizers' tokens on a text column.

    ``a_vocabulary`` is the JSON file of a byte-level BPE and reads the text with a space before it;
    ``b_model`` is a sentencepiece model, which adds that space itself.  Both paths are read on the
    driver.  Special strings inside a text are plain text.  Added are

    - ``n_a`` and ``n_b``, the numbers of tokens;
    - ``groups``, the ids of each group, like ``a1,a2|b1;a3|b2,b3``;
    - ``ends``, the byte at which each group ends, counted with the space before the text, as
      little-endian unsigned 32-bit integers;
    - ``links``, the pairs of ids that end a group together, and how often.

    A NULL or empty text, and one that a tokenizer alters, so that its tokens' bytes don't add up to
    the text, has no tokens.  Rows and other columns stay; existing columns of these names are replaced.
    """
    spec, model = Path(a_vocabulary).read_text(), Path(b_model).read_bytes()
    new = ["n_a", "n_b", "groups", "ends", "links"]
    df = df.drop(*new).withColumn(text, F.col(text).cast("string"))
    place = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(spec, model)
        for batch in batches:
            for first, offsets, _ in text_slices(batch.column(place), SLICE_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                cells = aligner.align([t or "" for t in part.column(place).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, *cells], names=[*part.schema.names, *new])

    schema = df.sparkSession.createDataFrame([], ALIGNED).schema
    return df.mapInArrow(run, type(df.schema)([*df.schema.fields, *schema.fields]))


def link_support(aligned: DataFrame) -> DataFrame:
    """Add how well each row's ``links`` are borne out by all rows: ``n_links``, ``n_best`` and ``count_sum``.

    A pair of ids counts as often as it is linked in all rows.  ``n_best`` are the row's links whose
    count is the highest of their ``b`` id, ties included; ``count_sum`` adds the counts of the row's
    links.  The rows are stored once, as they are read for the counts and for the sums.
    """
    spark = aligned.sparkSession
    rows, counted = fresh_path(spark, "aligned-tokens"), fresh_path(spark, "linked-pairs")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(rows)
    stored = spark.read.parquet(rows)
    links = stored.select("row", F.inline("links"))
    links.groupBy("a", "b").agg(F.sum("n").alias("count")).write.parquet(counted)
    counts = spark.read.parquet(counted)
    best = counts.groupBy("b").agg(F.max("count").alias("most"))
    counts = counts.join(best, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    if spark.read.parquet(counted).count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = (links.join(counts, ["a", "b"]).groupBy("row")
            .agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("n") * F.col("count")).alias("count_sum")))
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    names = [c for c in aligned.columns if c not in ("n_links", "n_best", "count_sum")]
    return stored.select("row", *names).join(sums, "row", "left").select(*names, *zero)
