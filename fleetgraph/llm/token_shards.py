"""Token ids on disk, with constant-time access by document key.

A table of shards in key order.  Each shard is one row: the raw ids of a run of documents without
a break, two or four bytes each after the size of the vocabulary, and an index over their keys.
The index is a minimal perfect hash: every level is a bit array in which a key that hashes to a
bit of its own finds its slot by counting the set bits before it; keys that collide go on to the
next level.  A slot holds the key's fingerprint and the bounds of its ids.  The fingerprint is a
bijection of the key, so an absent key is never taken for a present one, and the keys themselves
can be read back.

Spark writes and reads the shards, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgraph.llm.byte_bpe import Numbers, gather
from fleetgraph.llm.words import fold_ascii, mix, text_slices

SHARD_IDS = 1 << 21
#: Bits of a level for each key that reaches it.
ROOM = 2
#: Memory that a worker's encoded words may take, by estimate, before it starts afresh.
REMEMBERED_BYTES = 96 << 20
#: Memory of a word besides its text.
WORD_BYTES = 150
MARK = "\x00"
LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
#: Punctuation that neither opens a contraction or special string nor composes with a mark after it.
STOPS = np.isin(np.arange(256), list(b".,;:!?)]}*#$%&/-"))

SHARD = ("part int, first_id long, n_ids long, first_key long, last_key long, id_bytes int, ids binary, "
         "levels array<int>, bits binary, prints binary, starts binary, sizes binary")


def part_stops(offsets: np.ndarray, data: bytes) -> tuple[np.ndarray, bytes]:
    """Put a space between a letter and the stop after it, so that a word is one run with and without it.

    Letters are those of ASCII and Latin-1; after others the stop stays where it is.
    """
    raw = np.frombuffer(data, np.uint8)
    stops = np.flatnonzero(STOPS[raw[1:]]) + 1
    last = raw[stops - 1]
    accented = (raw[np.maximum(stops - 2, 0)] == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)
    stops = stops[LETTERS[last] | accented]
    return offsets + np.searchsorted(stops, offsets), np.insert(raw, stops, 0x20).tobytes()


class LibraryEncoder:
    """Ids of whole texts by the tokenizers library, for a vocabulary that drops white space.

    Such a vocabulary encodes each run of text between ASCII white space by itself, and a word
    apart from the stop that follows it.  New runs are handed to the library together, set apart
    by a mark whose id is known.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mark = self._encode([MARK])[0]
        self.forget()

    def forget(self) -> None:
        self.runs, self.ids, self.ends, self.held = Numbers(), np.zeros(0, np.uint32), np.zeros(1, np.int64), 0

    def _encode(self, texts: list[str]) -> list[int]:
        return [i for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) for i in e.ids]

    def _learn(self) -> None:
        new, self.runs.new = self.runs.new, []
        runs = [run.decode("utf-8", "replace") for run in new]
        plain = [" " if MARK in run else run for run in runs]
        joined = [f" {MARK} ".join([*plain[i:i + 1000], ""]) for i in range(0, len(plain), 1000)]
        ids = np.array(self._encode(joined), np.uint32)
        marks = np.flatnonzero(ids == self.mark)
        lengths = np.diff(np.append(-1, marks)) - 1
        ids = np.delete(ids, marks)
        for i in (i for i, run in enumerate(runs) if MARK in run):
            own = self._encode([runs[i]])
            ids = np.insert(ids, lengths[:i].sum(), own)
            lengths[i] = len(own)
        self.held += WORD_BYTES * len(new) + 4 * len(ids) + sum(map(len, new))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def encode(self, offsets: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the number of ids of each."""
        offsets, data = part_stops(offsets, data)
        cut = [data[a:b].split() for a, b in zip(offsets, offsets[1:])]
        number = self.runs.__getitem__
        used = np.array([number(run) for runs in cut for run in runs], np.int64)
        if self.runs.new:
            self._learn()
        lengths = self.ends[used + 1] - self.ends[used]
        bounds = np.append(0, np.cumsum(lengths))[np.cumsum([0, *map(len, cut)])]
        ids = gather(self.ids, self.ends[used], lengths)
        if self.held > REMEMBERED_BYTES:
            self.forget()
        return ids, np.diff(bounds)


@functools.lru_cache(2)
def _encoder(spec: str) -> LibraryEncoder:
    return LibraryEncoder(spec)


def _place(prints: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(prints + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


class KeyIndex:
    """Minimal perfect hash over distinct fingerprints."""

    def __init__(self, levels: list[int], bits: np.ndarray):
        self.levels, self.bits = levels, bits
        self.before = np.append(0, np.cumsum(bits))

    @classmethod
    def build(cls, prints: np.ndarray) -> KeyIndex:
        levels, bits = [], []
        while len(prints):
            size = ROOM * len(prints)
            place = _place(prints, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(size)
            bits.append(alone)
            prints = prints[~alone[place]]
        return cls(levels, np.concatenate([np.zeros(0, bool), *bits]))

    def slots(self, prints: np.ndarray) -> np.ndarray:
        """Slot of each fingerprint; -1 if no level has a place for it."""
        slots, open_, base = np.full(len(prints), -1), np.arange(len(prints)), 0
        for level, size in enumerate(self.levels):
            place = base + _place(prints[open_], level, size)
            hit = self.bits[place]
            slots[open_[hit]] = self.before[place[hit]]
            open_ = open_[~hit]
            base += size
        return slots


def key_print(keys: np.ndarray) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64) + np.uint64(1))


def _shard(part: int, first_id: int, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> dict:
    starts = np.cumsum(sizes) - sizes
    distinct, first = np.unique(keys, return_index=True)
    prints = key_print(distinct)
    index = KeyIndex.build(prints)
    order = np.argsort(index.slots(prints))
    runs = np.add.reduceat(np.ones(len(keys), np.int64), first)
    return {
        "part": part, "first_id": first_id, "n_ids": len(ids), "first_key": int(keys[0]), "last_key": int(keys[-1]),
        "id_bytes": ids.itemsize, "ids": ids.tobytes(), "levels": index.levels, "bits": np.packbits(index.bits).tobytes(),
        "prints": prints[order].tobytes(), "sizes": sizes.astype("<i4").tobytes(),
        "starts": np.stack([first, runs, starts[first]], 1)[order].astype("<i8").tobytes(),
    }


def write_shards(docs: DataFrame, vocabulary: str, path: str, end_id: int | None = None) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write the ids to ``path`` in ascending key order.

    ``vocabulary`` is the JSON file, on the driver, of a BPE tokenizer that drops white space and
    parts words from punctuation;
    ``end_id`` is appended to each document.  A NULL or empty text has no ids but that one.  Rows
    that repeat a key are all kept, side by side.  Rows without a key cannot be looked up and
    raise an error.
    """
    spec = Path(vocabulary).read_text()
    tail = [] if end_id is None else [end_id]
    kind = "<u2" if max([*json.loads(spec)["model"]["vocab"].values(), *tail]) < 1 << 15 << 1 else "<u4"
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.raise_error(F.lit("a row has no doc_id"))).alias("doc_id"),
                       F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = _encoder(spec), TaskContext.get().partitionId(), 0
        kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def close(ready: list) -> pa.RecordBatch:
            nonlocal written
            keys, sizes, ids = map(np.concatenate, zip(*ready))
            row = _shard(part, written, keys, sizes, ids)
            written += len(ids)
            return pa.RecordBatch.from_pylist([row], schema=SHARD_ARROW)

        for batch in batches:
            for first, offsets, data in text_slices(batch["text"]):
                ids, sizes = encoder.encode(offsets, fold_ascii(data.tobytes()))
                ids = np.insert(ids, np.repeat(np.cumsum(sizes), len(tail)), tail * len(sizes)).astype(kind)
                sizes = sizes + len(tail)
                keys = batch["doc_id"].slice(first, len(sizes)).to_numpy(zero_copy_only=False)
                if sum(len(x[2]) for x in kept) >= SHARD_IDS and kept[-1][0][-1] != keys[0]:
                    yield close(kept)
                    kept = []
                kept.append((keys, sizes, ids))
        if kept:
            yield close(kept)

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, SHARD)
     .write.option("compression", "none").parquet(path))


SHARD_ARROW = pa.schema([
    ("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("first_key", pa.int64()),
    ("last_key", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary()), ("levels", pa.list_(pa.int32())),
    ("bits", pa.binary()), ("prints", pa.binary()), ("starts", pa.binary()), ("sizes", pa.binary()),
])


def _records(shard: dict, keys: np.ndarray | None, part_start: int) -> pd.DataFrame:
    """Rows of the wanted keys, or of all keys, found through the shard's index."""
    prints = np.frombuffer(shard["prints"], np.uint64)
    index = KeyIndex(list(shard["levels"]), np.unpackbits(np.frombuffer(shard["bits"], np.uint8),
                                                          count=int(sum(shard["levels"]))).astype(bool))
    wanted = prints if keys is None else key_print(keys)
    slots = index.slots(wanted)
    slots = slots[(slots >= 0) & (prints[slots] == wanted)]
    first, runs, starts = np.frombuffer(shard["starts"], "<i8").reshape(-1, 3)[slots].T
    sizes = np.frombuffer(shard["sizes"], "<i4").astype(np.int64)
    ends = np.append(0, np.cumsum(sizes))
    record = gather(np.arange(len(sizes)), first, runs)
    ids = np.frombuffer(shard["ids"], f"<u{shard['id_bytes']}")
    return pd.DataFrame({
        "doc_id": np.repeat(_keys_of(prints[slots]), runs), "start": part_start + shard["first_id"] + ends[record],
        "ids": [ids[ends[r]:ends[r + 1]].astype("<u4").tobytes() for r in record],
    })


def _keys_of(prints: np.ndarray) -> np.ndarray:
    """The keys behind fingerprints: the steps of ``mix`` undone in reverse."""
    h = prints ^ (prints >> np.uint64(31)) ^ (prints >> np.uint64(62))
    h = h * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    h = h ^ (h >> np.uint64(27)) ^ (h >> np.uint64(54))
    h = h * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    h = h ^ (h >> np.uint64(30)) ^ (h >> np.uint64(60))
    return (h - np.uint64(1)).view(np.int64)


def _part_starts(shards: DataFrame) -> dict[int, int]:
    """Ids before each part.  One row a part reaches the driver, and a part is one write task."""
    sizes = sorted(map(tuple, shards.groupBy("part").agg(F.sum("n_ids")).collect()))
    return dict(zip((p for p, _ in sizes), np.cumsum([0, *(n for _, n in sizes)]).tolist()))


def read_documents(spark: SparkSession, path: str, keys: DataFrame | None = None) -> DataFrame:
    """Read documents back from shards: ``doc_id``, ``start`` (ids of all documents before it)
    and ``ids`` (little-endian unsigned 32-bit integers).

    With ``keys``, a DataFrame with a ``doc_id`` column, only these documents are read; keys that
    no shard holds give no row.
    """
    shards = spark.read.parquet(path)
    starts = _part_starts(shards)
    if keys is not None:
        heads = shards.select("part", "first_id", "first_key", "last_key")
        wanted = (keys.select(F.col("doc_id").cast("long").alias("key")).distinct()
                  .join(heads, F.expr("key between first_key and last_key"))
                  .groupBy("part", "first_id").agg(F.collect_list("key").alias("wanted")))
        shards = shards.join(wanted, ["part", "first_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shard = batch.slice(i, 1).to_pylist()[0]
                wanted = np.array(shard["wanted"], np.int64) if "wanted" in shard else None
                found = _records(shard, wanted, starts[shard["part"]])
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    return shards.mapInArrow(run, "doc_id long, start long, ids binary")
