"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

The transducer reads a word symbol by symbol and each transition carries the number of tokens by
which the count changes, so a text is counted without building any token.  A state holds, for
every place from which a longer vocabulary entry could still match, the entry's prefix read so
far, the token before that place and the tokens since.  Two tokens may stand side by side only if
no merge across their border comes before the merges that made them; exactly one token that ends
at a symbol satisfies this.  States and transitions are compiled when a text first needs them.

The end of a word leads back to the start state, so the state map of a chunk that ends with a
word is constant and composing the maps of chunks is adding their counts: one prefix sum over
the words of a batch gives the counts of all its texts.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgraph.llm.byte_bpe import byte_letters
from fleetgraph.llm.words import fold_ascii, text_slices

WORD_END = "</w>"
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|"
                      r"[^\t-\r \x85\xa0  -     　\p{L}\p{N}]+")
NEVER = 1 << 40
#: Words, and transitions, that a worker remembers before it starts afresh.
REMEMBERED = 600_000
#: Longer words are counted each time instead of being remembered.
LONG_WORD = 1000


class WordTransducer:
    """Counts the tokens of one symbol sequence at a time."""

    def __init__(self, vocab: dict[str, int], merges: list):
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(pairs)}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b], r) for r, (a, b) in enumerate(pairs)}
        codes = {c: b for b, c in enumerate(byte_letters())}
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int | None] = [None]
        singles = set(byte_letters()) | {c + WORD_END for c in byte_letters()}
        for text, token in vocab.items():
            if token in self.parts or text in singles:
                closed = text.endswith(WORD_END) and text != WORD_END
                symbols = [codes[c] for c in (text[:-len(WORD_END)] if closed else text)]
                if closed:
                    symbols[-1] += 256
                self._add(symbols, token)
        self.fits = functools.lru_cache(1 << 18)(self._fits)
        self.edge = functools.cache(self._edge)
        self.forget()

    def _add(self, symbols: list[int], token: int) -> None:
        node = 0
        for s in symbols:
            if s not in self.children[node]:
                self.children[node][s] = len(self.children)
                self.children.append({})
                self.token_at.append(None)
            node = self.children[node][s]
        self.token_at[node] = token

    def forget(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.numbers, self.moves = [start], {start: 0}, {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that stand at one side of a token while it is merged, with their end."""
        found, until = [], NEVER
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            until = self.parts[token][2]
            token = self.parts[token][side]

    def _fits(self, left: int, right: int) -> bool:
        """Whether both tokens survive side by side."""
        if left < 0:
            return True
        for a, a_until in self.edge(left, 1):
            for b, b_until in self.edge(right, 0):
                rank = self.rank.get((a, b), NEVER)
                if rank < a_until and rank <= b_until and rank < NEVER:
                    return False
        return True

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        last = more = None
        reached = []
        for node, before, since in self.states[state]:
            child = self.children[node].get(symbol)
            if child is not None:
                token = self.token_at[child]
                if last is None and token is not None and self.fits(before, token):
                    last, more = token, 1 - since
                if self.children[child]:
                    reached.append((child, before, since))
        if last is None:
            raise ValueError("the vocabulary does not cover every byte")
        after = (*((node, before, since + more) for node, before, since in reached), (0, last, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        self.moves[state << 9 | symbol] = number, more
        return number, more

    def count(self, word: bytes) -> int:
        """Tokens of one non-empty word."""
        if len(self.moves) > REMEMBERED:
            self.forget()
        state, total, moves = 0, 0, self.moves
        for byte in word[:-1]:
            move = moves.get(state << 9 | byte) or self._compile(state, byte)
            state = move[0]
            total += move[1]
        last = word[-1] + 256
        return total + (moves.get(state << 9 | last) or self._compile(state, last))[1]


class ChunkCounts(dict):
    """Token count of each run of bytes without white space, filled on demand."""

    def __init__(self, text: str):
        super().__init__()
        spec = json.loads(text)
        self.transducer = WordTransducer(spec["model"]["vocab"], spec["model"]["merges"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")

    def __missing__(self, chunk: bytes) -> int:
        text = chunk.decode("utf-8", "replace")
        total = 0
        if "<|" in text:
            total = len(self.special.findall(text))
            text = self.special.sub(" ", text)
        lowered = text.lower() if text.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", text)))
        total += sum(self.transducer.count(w.encode()) for w in SPLIT.findall(lowered))
        if len(chunk) < LONG_WORD:
            self[chunk] = total
        return total


@functools.lru_cache(2)
def _counts(text: str) -> ChunkCounts:
    return ChunkCounts(text)


def count_tokens(df: DataFrame, vocabulary: str, text: str = "text", tokens: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of a text column.

    ``vocabulary`` is the path, on the driver, of the JSON file of a lower-casing BPE tokenizer
    with word ends.  Special strings inside a text count as one token each, as in the
    tokenizer's own library.  A NULL or empty text has 0 tokens.  Rows and other columns stay;
    an existing column named like ``tokens`` is replaced.
    """
    spec = Path(vocabulary).read_text()
    df = df.drop(tokens).withColumn(text, F.col(text).cast("string"))
    place = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(spec)
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(place)):
                if len(counts) > REMEMBERED:
                    counts.clear()
                raw = fold_ascii(data.tobytes())
                chunks = [raw[a:b].split() for a, b in zip(offsets, offsets[1:])]
                scan = np.cumsum([0, *(counts[c] for words in chunks for c in words)])
                bounds = scan[np.cumsum([0, *map(len, chunks)])]
                part = batch.slice(first, len(chunks))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.diff(bounds), pa.int64())],
                                                 names=[*part.schema.names, tokens])

    return df.mapInArrow(run, df.withColumn(tokens, F.lit(0).cast("long")).schema)
