"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage takes the session, the documents that the stage before it kept and the folder with the
other tables.  ``run`` writes every stage's documents as Parquet and reads them again, so a lost
executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgraph.llm import byte_bpe, mixing, near_duplicates, quality_rules, toxicity
from fleetgraph.llm.jobs import BYTE_VOCABULARY, vocabulary
from fleetgraph.session import fresh_path

MOST_TOXIC = 0.3


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose chance of being toxic is 0.3 or more."""
    model = toxicity.train(docs, _labels(spark, folder))
    return toxicity.score_toxicity(docs, model, "toxicity").filter(F.col("toxicity") < MOST_TOXIC).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the quality limits or that the quality model rejects."""
    model = quality_rules.train(docs, _labels(spark, folder))
    return quality_rules.judge_quality(docs, model).filter("kept").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Rows are told apart by a key of their own, so those without a doc_id or with a repeated one are
    cut to one per group too.  Texts without words are copies only if their doc_id is equal as well.
    """
    key = "_row"
    while key in docs.columns:
        key += "_"
    if docs.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]:
        rows = docs.withColumn(key, F.col("doc_id").cast("long"))
    else:
        path = fresh_path(spark, "corpus-keyed-documents")
        docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
        rows = spark.read.parquet(path)
    groups = near_duplicates.near_duplicates(rows.select(F.col(key).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(key), "component_id")
    has_words = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    kept = (rows.select(key, "doc_id", F.when(~has_words, F.struct("doc_id", "text")).alias("wordless"))
            .join(groups, key)
            .groupBy("wordless", F.when(F.col("wordless").isNull(), F.col("component_id")).alias("component_id"))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)).alias("first")))
    return rows.join(kept.select(f"first.{key}"), key, "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, in the order in which training reads them."""
    return mixing.mix_sources(docs).orderBy("pass", "turn").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text."""
    return byte_bpe.encode_texts(docs, vocabulary(BYTE_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("source mixing", mix),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
