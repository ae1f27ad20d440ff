"""Corpus operators applied to the tables of a folder.

Every function takes the session and the folder that holds the Parquet tables, and returns a
small digest or verdict per row; the operators themselves are in the other modules.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgraph.llm import (byte_bpe, cover_tree, hard_negatives, license_notices, mixing, near_duplicates, quality_rules,
                            rule_ensemble, token_alignment, token_counts, token_shards, toxicity, url_templates)
from fleetgraph.llm.labelled import key_remainder
from fleetgraph.session import fresh_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Id that ends each document in token shards.
END_ID = 1
#: Longest document, in tokens, that fits a training sequence.
TOKEN_LIMIT = 2048
#: Addresses that are settled beforehand: a host with its subdomains, and the start of the path.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give the digests of both."""
    path = vocabulary(BYTE_VOCABULARY)
    encoded = byte_bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
    return byte_bpe.decode_ids(encoded, path).select(
        "doc_id", byte_bpe.id_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token shards and read them back by key."""
    path = fresh_path(spark, "token-shards")
    token_shards.write_shards(_table(spark, folder, "documents"), vocabulary(WORD_VOCABULARY), path, END_ID)
    return token_shards.read_documents(spark, path).select(
        "doc_id", "start", byte_bpe.id_count(F.col("ids")).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, jaccard_percent=90)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a sequence."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary(WORD_VOCABULARY)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", cover_tree.whole_units(F.col("embedding")).alias("vector"))
    return cover_tree.top_k(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned on the labels of three quarters of the keys."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    held_out = key_remainder("doc_id", 4) == 2
    model = toxicity.train(docs, labels.filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training mix reads in each pass, and in which order."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select("doc_id", "source", "pass", "turn")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of every document and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality_rules.train(docs, _table(spark, folder, "labels"))
    return quality_rules.judge_quality(docs, model, keep_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.col("quality").alias("probability"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address may be crawled, by rule or else by its path template."""
    return url_templates.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of good quality of every document, learned on the labels of four fifths of the keys."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    held_out = key_remainder("doc_id", 5) == 0
    model = rule_ensemble.train(docs, labels.filter(~held_out))
    return rule_ensemble.score_quality(docs, model, keep_text=False).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, where it first and last does so, and how closely.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the plain names of four
    licences, unchanged; ``labels`` and ``score`` are about all notices, also slightly altered ones.
    """
    names = ["gnu general public license", "apache license", "cc by", "mit license"]
    found = license_notices.find_notices(_table(spark, folder, "documents").select("doc_id", "text")).withColumn(
        "plain", F.filter("notices", lambda n: (n["edits"] == 0) & n["notice"].isin(names)))

    def labels(notices: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(notices)["label"])), ",")

    likeness = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["notice"]))
    return found.select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"),
        F.array_min(F.col("plain")["word"]).cast("long").alias("first_word"),
        F.array_max(F.col("plain")["word"]).cast("long").alias("last_word"), labels("plain").alias("base_labels"),
        labels("notices").alias("labels"), F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of each document correspond, and how common these links are."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(docs, vocabulary(BYTE_VOCABULARY), vocabulary(PIECE_MODEL)).select(
        "doc_id", "n_a", "n_b", (F.octet_length("ends") / 4).cast("long").alias("n_groups"), "links",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    return token_alignment.link_support(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with a seventh of all labels moved on by one.

    The moved labels stand for labelling errors, so that close vectors of other labels exist.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", label.alias("label"), cover_tree.whole_units(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.hard_negatives(vectors.filter("vec_id % 100 = 0"), vectors)
