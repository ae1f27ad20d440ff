"""Byte-level BPE: encoding and decoding by batched numpy merge rounds.

The symbols of many words lie in one flat array.  Each round looks up the neighbour pairs that
changed by binary search over the sorted merge keys, finds every word's lowest rank, and merges
all pairs of that rank at once.  A word met before in the same Python worker is not encoded again.

The vocabulary file is the JSON of a byte-level BPE tokenizer with its usual split of texts into
contractions, letters, digits, other marks and white space.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgraph.llm.words import text_slices

WHITE = r"\t-\r \x85\xa0  -     　"
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: A cut here never changes the split: white space before a word keeps all but its last space.
CUT = regex.compile(rf" (?=[^{WHITE}])")
LOOSE_SPACE = regex.compile(rf" (?:[{WHITE}]|$)")

NO_MERGE = np.int64(1 << 40)
#: Memory that a worker's encoded pieces may take, by estimate, before it starts afresh.
REMEMBERED_BYTES = 48 << 20
#: Memory of a piece besides its text.
PIECE_BYTES = 200


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class Numbers(dict):
    """Numbers keys in order of first use and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, key):
        number = self[key] = len(self)
        self.new.append(key)
        return number


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the runs values[start:start + length]."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class ByteBpe:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_letters()
        codes = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.token_bytes = {i: bytes(codes[c] for c in t) for t, i in vocab.items()}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = np.array([vocab[c] for c in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.forget()

    def forget(self) -> None:
        self.pieces, self.ids, self.ends, self.held = Numbers(), np.zeros(0, np.uint32), np.zeros(1, np.int64), 0

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NO_MERGE)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word by itself.  Returns all ids and the number of ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = np.full(len(symbols), NO_MERGE)
        changed = np.arange(len(symbols))
        while len(symbols):
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
            opens = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(opens, len(word)))
            lowest = np.minimum.reduceat(ranks, opens)
            going = np.repeat(lowest < NO_MERGE, sizes)
            if not going.all():
                done.append((word[~going], symbols[~going]))
            hit = (ranks == np.repeat(lowest, sizes))[going]
            symbols, word, ranks = symbols[going], word[going], ranks[going]
            at = np.flatnonzero(hit)
            run = np.flatnonzero(np.append(True, np.diff(at) != 1)) if len(at) else at
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            ranks[at] = NO_MERGE
            before = at[at > 0] - 1
            ranks[before] = NO_MERGE
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            place = np.cumsum(stays) - 1
            touched = np.zeros(len(symbols), bool)
            touched[place[at]] = touched[place[before]] = True
            changed = np.flatnonzero(touched)
            symbols, word, ranks = symbols[stays], word[stays], ranks[stays]
        if not done:
            return np.zeros(0, np.uint32), lengths
        word = np.concatenate([w for w, _ in done])
        ids = np.concatenate([s for _, s in done])[np.argsort(word, kind="stable")]
        return ids.astype(np.uint32), np.bincount(word, minlength=len(words))

    def _cut(self, text: str) -> list:
        """Pieces that are encoded by themselves; a tuple marks one without a space before it."""
        if self.special_split and self.special_split.search(text):
            parts = self.special_split.split(text)
            return [x for part in parts if part for x in ([(part, True)] if part in self.special else self._cut(part))]
        pieces = CUT.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
        pieces[0] = (pieces[0],)
        return pieces

    def _learn(self) -> None:
        """Encode the pieces that are new."""
        new, self.pieces.new = self.pieces.new, []
        found = [[] if len(p) == 2 and isinstance(p, tuple) else SPLIT.findall(p[0] if isinstance(p, tuple) else " " + p)
                 for p in new]
        ids, sizes = self.encode_words([w.encode() for words in found for w in words])
        ends = np.append(0, np.cumsum(sizes))[np.cumsum([0, *map(len, found)])]
        lengths = np.diff(ends)
        for i, piece in enumerate(new):
            if isinstance(piece, tuple) and len(piece) == 2:
                ids = np.insert(ids, ends[i], self.special[piece[0]])
                ends[i + 1:] += 1
                lengths[i] = 1
        self.held += PIECE_BYTES * len(new) + 4 * len(ids) + sum(len(p[0] if isinstance(p, tuple) else p) for p in new)
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the bounds of each text's ids."""
        cut = list(map(self._cut, texts))
        number = self.pieces.__getitem__
        used = np.array([number(p) for pieces in cut for p in pieces], np.int64)
        if self.pieces.new:
            self._learn()
        lengths = self.ends[used + 1] - self.ends[used]
        bounds = np.append(0, np.cumsum(lengths))[np.cumsum([0, *map(len, cut)])]
        ids = gather(self.ids, self.ends[used], lengths)
        if self.held > REMEMBERED_BYTES:
            self.forget()
        return ids, bounds

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(2)
def _bpe(text: str) -> ByteBpe:
    return ByteBpe(text)


def binary_cells(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary cells over one buffer; bounds count values."""
    ends = (bounds * values.itemsize).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))]
    ).cast(pa.binary())


def _with_column(batch: pa.RecordBatch, name: str, cells: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, cells], names=[*batch.schema.names, name])


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of a text column as a binary column of little-endian 32-bit integers.

    ``vocabulary`` is the path of the tokenizer's JSON file on the driver.  Special strings
    inside a text become their special id, as the tokenizer's own library does by default.  A
    NULL or empty text has no ids: an empty binary value.  Rows, their order within a partition
    and all other columns stay; an existing column named like ``ids`` is replaced.
    """
    spec = Path(vocabulary).read_text()
    df = df.drop(ids) if ids != text else df
    df = df.withColumn(text, F.col(text).cast("string"))
    place = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(spec)
        for batch in batches:
            for first, offsets, _ in text_slices(batch.column(place)):
                part = batch.slice(first, len(offsets) - 1)
                found, bounds = bpe.encode([t or "" for t in part.column(place).to_pylist()])
                yield _with_column(part, ids, binary_cells(found, bounds))
        # The worker lives on and may serve other jobs.
        bpe.forget()

    return df.mapInArrow(run, df.withColumn(ids, F.lit(None).cast("binary")).schema)


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of a binary column of token ids, the inverse of :func:`encode_texts`.

    Bytes that are no valid UTF-8 become replacement characters.  NULL ids give an empty text.
    """
    spec = Path(vocabulary).read_text()
    df = df.drop(text)
    place = df.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(spec)
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(place)):
                values, bounds = np.frombuffer(data, "<u4"), offsets // 4
                texts = [bpe.decode(values[a:b]) for a, b in zip(bounds, bounds[1:])]
                yield _with_column(batch.slice(first, len(texts)), text, pa.array(texts, pa.string()))

    return df.mapInArrow(run, df.withColumn(text, F.lit(None).cast("string")).schema)


def id_count(ids: Column) -> Column:
    """Number of ids in a binary column of 32-bit integers."""
    return (F.octet_length(ids) / 4).cast("long")
