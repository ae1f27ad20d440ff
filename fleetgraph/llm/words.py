"""Words of a batch of texts as flat numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  All words of a batch are found and hashed together, straight from Arrow's text buffer,
so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text that a worker handles at once: its numpy arrays take some fifty times as much.
SLICE_BYTES = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values: a bijection, so distinct values stay distinct."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: ASCII bytes that are no letter: they part terms.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


@functools.cache
def _byte_codes(fold_case: bool, breaks: bytes) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[np.frombuffer(breaks, bool)] = 0
    return codes


_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first n powers of an odd 64-bit base, kept between calls."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1 << 16), _BASE)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n]


@functools.cache
def _heap_trim():
    """The C library's call that returns freed memory to the system; some libraries have none."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def give_back_memory() -> None:
    """Return freed memory to the system: a worker lives on and shares its executor with others."""
    pa.default_memory_pool().release_unused()
    _heap_trim()(0)


def text_slices(column: pa.Array | pa.ChunkedArray,
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, bytes) for runs of rows holding about max_bytes of text.

    A text is never cut: one longer than max_bytes makes a slice of its own.  NULL reads as
    the empty text.  What handling a slice took is given back before the next.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    _, offsets, data = column.buffers()
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        give_back_memory()
        first = last


def fold_ascii(data: bytes) -> bytes:
    """Lower-case A-Z where a tokenizer that composes and lower-cases gives the same tokens.

    That is so unless a combining mark (bytes CC and CD lead them) may follow a letter or a special
    string may arise.
    """
    return data if b"<|" in data or b"\xcc" in data or b"\xcd" in data else data.lower()


@dataclass
class Words:
    """Words of several texts: text i has the words bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(offsets: np.ndarray, data: np.ndarray, fold_case: bool = False,
               breaks: np.ndarray = WHITE) -> Words:
    """Locate and hash every word; ``fold_case`` hashes A-Z as a-z, ``breaks`` marks the bytes between words."""
    solid = ~breaks[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(starts, ends, bounds, np.zeros(0, np.uint64))
    hashes = mix(hash_runs(starts, data, _byte_codes(fold_case, breaks.tobytes())) + (ends - starts).astype(np.uint64))
    return Words(starts, ends, bounds, hashes)


def hash_runs(starts: np.ndarray, data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash the bytes from each start to the next; bytes with code 0 add nothing."""
    gaps = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
    weighted = codes[data[starts[0]:]] * powers(int(gaps.max()))[place]
    return np.add.reduceat(weighted, starts - starts[0])


def hash_lines(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every line; a line feed ends a line and is no part of it."""
    starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    return starts, mix(hash_runs(starts, data, _byte_codes(False, (np.arange(256) == 10).tobytes())))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``size`` words that lies in one text.

    Returns the window hashes and the index of each window's first word.
    """
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        hashes += words.hashes[k:n - size + 1 + k] * powers(size + 1)[k + 1]
    last_start = np.repeat(words.bounds[1:] - size, np.diff(words.bounds))[:n - size + 1]
    first = np.flatnonzero(np.arange(n - size + 1) <= last_start)
    return mix(hashes[first]), first
