"""Scoring runs saved as text files, and runs against scenario banks supplied as files.

``files`` is a table of text files with ``file_name``, ``kind`` (``run`` or ``bank``) and ``content``.
Each file is parsed inside its own row, so one that can't be read stops no other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgraph.functions.json_text import canonical_json
from fleetgraph.operators.sequence import with_neighbour
from fleetgraph.plans.evaluation import (QUESTION_SCHEMA, SCENARIO_SCHEMA, agent_totals, audit_findings, is_fatal,
                                         scored_responses)
from fleetgraph.streaming.envelopes import is_json_object

# Judgements in files may be text or true and false; text holds both.
RUN_FILE_SCHEMA = (f"runAtUtc string, stage string, scoringMethod string, scenariosSha256 string, "
                   f"scenariosPayload array<{SCENARIO_SCHEMA}>, "
                   f"perQuestion array<{QUESTION_SCHEMA.replace(': boolean', ': string')}>")


def read_run_files(files: DataFrame) -> DataFrame:
    """Saved runs, one row per file of kind ``run``; ``readable`` is false when it isn't a JSON object."""
    return (files.where("kind = 'run'")
            .select("file_name", is_json_object("content").alias("readable"), F.from_json("content", RUN_FILE_SCHEMA).alias("r"))
            .select("file_name", "readable", *(F.when(F.col("readable"), c).alias(n) for n, c in {
                "run_at": F.col("r.runAtUtc").try_cast("timestamp"), "stage": F.col("r.stage"),
                "scoring_method": F.col("r.scoringMethod"), "scenarios_sha256": F.col("r.scenariosSha256"),
                "scenarios": F.col("r.scenariosPayload"), "per_question": F.coalesce("r.perQuestion", F.array())}.items())))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def score_run_files(files: DataFrame, output: str) -> DataFrame:
    """Score both agents in every saved run file, and store what was scored.

    A new folder below ``output`` holds ``runs`` (per file its audit findings, the hash of its content's
    bank, the hash it was saved with and the scoring time) and ``scores`` (every response's points).
    Status is ``unreadable``, ``rejected`` (a fatal finding) or ``scored``.
    """
    folder = f"{output.rstrip('/')}/run-files-{uuid.uuid4().hex[:16]}"
    runs = read_run_files(files)
    bank = F.to_json("scenarios")
    audited = runs.withColumn("findings", audit_findings())
    checked = _stored(audited.select(
        "file_name", "readable", "run_at", "stage", F.size("per_question").cast("bigint").alias("answers"), "findings",
        is_fatal(F.col("findings")).alias("rejected"), bank.alias("bank"), F.sha2(bank, 256).alias("bank_sha256"),
        "scenarios_sha256", F.current_timestamp().alias("scored_at")), f"{folder}/runs")
    scores = _stored(scored_responses(runs.where("readable"), ["file_name"]), f"{folder}/scores")
    totals = agent_totals(checked, scores, ["file_name"])
    status = F.when(F.col("readable"), F.col("status")).otherwise("unreadable")
    return (totals.join(checked.select("file_name", "readable", "run_at", "stage", "answers"), "file_name")
            .select("file_name", "agent_type", "run_at", "stage", F.when(F.col("readable"), F.col("answers")).alias("answers"),
                    status.alias("status"), "points", "max_points", "percent"))


def read_bank_files(files: DataFrame) -> DataFrame:
    """Scenario banks, one row per file of kind ``bank``, with both hashes that a run may know them by.

    ``scenarios`` is NULL when the content isn't a JSON array of objects.
    """
    text = F.col("canonical")
    objects = F.forall(F.from_json(text, "array<string>"), lambda x: F.coalesce(x.startswith("{"), F.lit(False)))
    readable = text.startswith("[") & F.coalesce(objects, F.lit(False))
    return (files.where("kind = 'bank'").withColumn("canonical", canonical_json("content"))
            .select("file_name", F.coalesce("override_hash", F.lit(False)).alias("override_hash"),
                    F.sha2("content", 256).alias("content_sha256"), F.sha2("canonical", 256).alias("bank_sha256"),
                    F.when(readable, F.from_json("canonical", f"array<{SCENARIO_SCHEMA}>")).alias("scenarios")))


def score_supplied_banks(runs: DataFrame, files: DataFrame, output: str) -> DataFrame:
    """Score every run against every supplied bank instead of its own, guarded by the run's stored hash.

    A run fits a bank when it stored no hash, or the one of the file's bytes or of its canonical text.
    Others are a ``hash_mismatch``, unless the file overrides the check, which is recorded as
    ``overridden``.  A new folder below ``output`` holds ``runs`` (each pair with the bank's hash, the
    stored hash, whether it was overridden and the audit's findings) and ``scores``.
    """
    folder = f"{output.rstrip('/')}/supplied-banks-{uuid.uuid4().hex[:16]}"
    keys = ["file_name", "run_id"]
    hashed = F.lower(F.trim("scenarios_sha256"))
    # Every bank is tried on every run: the number of pairs is that of the results.
    tried = (runs.select("run_id", hashed.alias("stored"), "per_question").crossJoin(read_bank_files(files))
             .withColumn("fits", (F.coalesce("stored", F.lit("")) == "") | F.col("stored").isin(F.col("content_sha256"), F.col("bank_sha256")))
             .withColumn("fits", F.coalesce("fits", F.lit(False)))
             .withColumn("findings", audit_findings()))
    readable = F.col("scenarios").isNotNull()
    refused = (F.when(~readable, "unreadable").when(~F.col("fits") & ~F.col("override_hash"), "hash_mismatch"))
    checked = _stored(tried.select(
        *keys, "bank_sha256", "stored", "findings", refused.alias("refused"), is_fatal(F.col("findings")).alias("fatal"),
        (readable & ~F.col("fits") & F.col("override_hash")).alias("overridden"),
        F.current_timestamp().alias("scored_at")), f"{folder}/runs")
    scores = _stored(scored_responses(tried.where(refused.isNull()), keys), f"{folder}/scores")
    totals = agent_totals(checked.withColumn("rejected", F.col("fatal") | F.col("refused").isNotNull()), scores, keys)
    return (totals.join(checked.select(*keys, "refused", "overridden"), keys)
            .select(*keys, "agent_type", F.coalesce("refused", "status").alias("status"), "overridden",
                    "points", "max_points", "percent"))


def score_regressions(files: DataFrame) -> DataFrame:
    """Scenarios that an agent answers better or worse than in the previous run of the same stage.

    Runs follow each other by time, then file name; those without a score for the scenario are passed
    over.  ``share`` is the earned part of a response's points.
    """
    runs = read_run_files(files).where("readable")
    share = F.col("total_score") / F.col("max_score")
    # Keys and times that are never NULL, so that runs without a stage or time have neighbours too.
    scores = (scored_responses(runs, ["file_name", "run_at", "stage"]).where("max_score > 0")
              .select("file_name", "scenario_id", "agent_type", share.alias("share"),
                      F.coalesce(F.concat(F.lit("="), "stage"), F.lit("")).alias("of"),
                      F.coalesce("run_at", F.timestamp_seconds(F.lit(-10**10))).alias("at")))
    paired = with_neighbour(scores, ["of", "scenario_id", "agent_type"], ["at", "file_name"], ["file_name", "share"])
    change = F.when(F.col("share") > F.col("prev_share"), "improved").when(F.col("share") < F.col("prev_share"), "regressed")
    return (paired.withColumn("change", change).where("change is not null")
            .select("file_name", "scenario_id", "agent_type", F.col("prev_file_name").alias("previous_file_name"),
                    F.col("prev_share").alias("previous_share"), "share", "change"))
