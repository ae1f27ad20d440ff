"""Token alignment against the two libraries on whole texts, on odd texts made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetgraph.llm.byte_bpe import byte_letters
from fleetgraph.llm.jobs import BYTE_VOCABULARY, PIECE_MODEL, vocabulary
from fleetgraph.llm.token_alignment import align_tokens, link_support

ODD = [None, "", " ", "  ", "a  b ", " a", "a \n b\n\n  c", "<|endoftext|> <s> <0x41> </s>", "x\x00y ▁z", "▁", "ﬁ ﬃ ½", "naïve Å Å",
       "日本語 𠮷野家 🎉🏽 ꙮ", "a b", "tab\tx", "ö" * 300, "x" * 3000, "same words", "same words", "  ̈́ T̈́"]


def whole(texts: list[str | None]) -> list[tuple]:
    """Token counts, groups, ends and links of each text, encoded as a whole."""
    a, b = Tokenizer.from_file(vocabulary(BYTE_VOCABULARY)), SentencePieceProcessor(model_file=vocabulary(PIECE_MODEL))
    a.encode_special_tokens = True
    codes, out = {c: i for i, c in enumerate(byte_letters())}, []
    for text in texts:
        e, ids = a.encode(" " + (text or ""), add_special_tokens=False), b.encode(text or "")
        of_a = [bytes(codes[c] for c in t) for t in e.tokens]
        of_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in ids)]
        if not text or not b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
            out.append((0, 0, "", [], Counter()))
            continue
        at_a, at_b = np.cumsum([*map(len, of_a)]).tolist(), np.cumsum([*map(len, of_b)]).tolist()
        ends, groups, links, i, j = sorted(set(at_a) & set(at_b)), [], Counter(), 0, 0
        for end in ends:
            k, m = at_a.index(end) + 1, at_b.index(end) + 1
            groups.append(f"{','.join(map(str, e.ids[i:k]))}|{','.join(map(str, ids[j:m]))}")
            links[e.ids[k - 1], ids[m - 1]] += 1
            i, j = k, m
        out.append((len(e.ids), len(ids), ";".join(groups), ends, links))
    return out


def test_alignment_and_support_equal_whole_texts(spark):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice(["the ", "a", " ", "\n", "é", "ing", "B", "'s ", "12", ".", "日", "ꙮ", " word"])
                           for _ in range(rng.randrange(1, 40))) for _ in range(400)]
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, ends string, row int")
    aligned = align_tokens(df.drop("row").repartition(3), vocabulary(BYTE_VOCABULARY), vocabulary(PIECE_MODEL))
    found = {r.doc_id: r for r in link_support(aligned).collect()}
    want = whole(texts)
    assert len(found) == len(texts)
    total = sum((links for *_, links in want), Counter())
    most: dict[int, int] = {}
    for (_, b), n in total.items():
        most[b] = max(most.get(b, 0), n)
    for i, (n_a, n_b, groups, ends, links) in enumerate(want):
        r = found[i]
        assert (r.n_a, r.n_b, r.groups, np.frombuffer(r.ends, "<u4").tolist()) == (n_a, n_b, groups, ends), texts[i]
        assert {(x.a, x.b): x.n for x in r.links} == links
        assert (r.n_links, r.n_best, r.count_sum) == (
            links.total(), sum(n for p, n in links.items() if total[p] == most[p[1]]), sum(n * total[p] for p, n in links.items()))


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert link_support(align_tokens(df, vocabulary(BYTE_VOCABULARY), vocabulary(PIECE_MODEL))).count() == 0
