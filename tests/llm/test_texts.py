"""Tokenizing operators against the tokenizers library, on odd texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetgraph.llm import byte_bpe, token_counts, token_shards
from fleetgraph.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY, vocabulary
from fleetgraph.llm.text_statistics import text_statistics
from fleetgraph.llm.words import find_words, text_slices

ODD = [None, "", " ", "a  b", "a \n b\n\n  c ", "\t x  ", "aaaaaaa aaaa", "<|endoftext|>", "x <|endoftext|> y<|endoftext|>",
       "<|startoftext|>Ab <|EndOfText|> z", "naïve ΑΣ Σας İstanbul J\u030c", "T\u0344 t\u0344", "U\u0344 O\u0374\u0340", "don't I'LL we've", "\xa0a b", "x\x1cy \x00 z",
       "日本語 テスト 🎉🎉", "1234 5", "a" * 5000, "The cat THE CAT", "The cat THE CAT"]


def random_texts(n: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choice(" \n\tabcAB'é<|>12.! 日ß") for _ in range(rng.randint(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + random_texts(200)
    rows = [(i * 7 - 20, t, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int").repartition(3), rows


def library(name: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(vocabulary(name))


def test_byte_bpe_equals_library_and_round_trips(docs):
    df, rows = docs
    path, tokenizer = vocabulary(BYTE_VOCABULARY), library(BYTE_VOCABULARY)
    found = {r.doc_id: r for r in byte_bpe.decode_ids(byte_bpe.encode_texts(df, path), path).collect()}
    assert len(found) == len(rows)
    for key, text, *_ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[key].ids, "<u4").tolist() == want
        assert found[key].decoded == (text or "")


def test_encoders_forget_texts_without_spaces():
    """Long pieces of text must not pile up in a worker's memory."""
    from pathlib import Path

    texts = [chr(0x4E00 + i) * 200_000 for i in range(60)]
    bpe = byte_bpe.ByteBpe(Path(vocabulary(BYTE_VOCABULARY)).read_text())
    shards = token_shards.LibraryEncoder(Path(vocabulary(WORD_VOCABULARY)).read_text())
    for text in texts:
        bpe.encode([text])
        raw = text.encode()
        shards.encode(np.array([0, len(raw)]), raw)
        assert bpe.held <= byte_bpe.REMEMBERED_BYTES and shards.held <= token_shards.REMEMBERED_BYTES
    assert len(bpe.pieces) < len(texts) and len(shards.runs) < len(texts)


def test_token_counts_equal_library(docs):
    df, rows = docs
    tokenizer = library(WORD_VOCABULARY)
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(df, vocabulary(WORD_VOCABULARY)).collect()}
    assert found == {k: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for k, t, *_ in rows}


def test_shards_give_every_document_back_by_key(spark, docs, tmp_path):
    df, rows = docs
    path, tokenizer = str(tmp_path / "shards"), library(WORD_VOCABULARY)
    repeated = df.union(df.where("doc_id = -20"))
    token_shards.write_shards(repeated, vocabulary(WORD_VOCABULARY), path, end_id=1)
    found = sorted(map(tuple, token_shards.read_documents(spark, path).collect()))
    start, want = 0, []
    for key, text, *_ in [rows[0], *rows]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((key, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [(k, s, bytes(i)) for k, s, i in found] == want
    keys = spark.createDataFrame([(1,), (8,), (10**12,), (None,)], "doc_id long")
    assert sorted(r.doc_id for r in token_shards.read_documents(spark, path, keys).collect()) == [1, 8]


def test_key_index_is_minimal_and_perfect():
    keys = np.random.default_rng(0).choice(10**9, 5000, replace=False)
    prints = token_shards.key_print(keys)
    index = token_shards.KeyIndex.build(prints)
    assert sorted(index.slots(prints)) == list(range(5000))
    assert (token_shards._keys_of(prints) == keys).all()


def test_words_and_statistics_by_brute_force():
    texts = [t or "" for t in ODD] + random_texts(300) + ["x y z q x y z\nx y z\n x\nx y z\n", "\n\n", "a b c a b"]
    for _, offsets, data in text_slices(pa.array(texts), 1 << 30):
        words, found = find_words(offsets, data), text_statistics(offsets, data)
    for i, text in enumerate(texts):
        own = text.encode().split()
        assert words.bounds[i + 1] - words.bounds[i] == len(own)
        grams = [tuple(own[j:j + 3]) for j in range(len(own) - 2)]
        covered = {j + k for j, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
        lines = text.split("\n")
        again = sum(line in lines[:j] for j, line in enumerate(lines) if line.encode().split())
        row = found.iloc[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(own), sum(len(w.decode()) for w in own), sum(text.count(c) for c in "#*$%&|<>"), again, len(covered))


def test_digest_of_no_ids(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_texts(df, vocabulary(BYTE_VOCABULARY)).count() == 0
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")
