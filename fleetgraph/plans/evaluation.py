"""Scoring question-answering runs against their scenario banks.

A run file carries its scenario bank and one entry per question with each agent's answer and
verdict.  Everything here is a column expression over exploded runs; any number of runs and
agents is scored in one job.  A response's scenario is the first entry of its own run's bank
with the same id, found by an equi-join on ``(run_id, scenario_id)``.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgraph.functions.json_text import (
    json_bool,
    json_double,
    json_int,
    json_object,
    json_string,
    json_string_list,
)

AGENTS = ("naked", "ontology")

# Runs of underscores, hyphens, slashes and any Unicode white space fold to one space.
SEPARATORS = r"(?U)[\s\x1c-\x1f_/-]+"

# A number: optional minus, optional dollar, a digit, digits and commas, optional fraction.
NUMBER = r"-?\$?[0-9][0-9,]*(?:\.[0-9]+)?"

SCENARIO_FIELDS = ("scenario_id", "domain", "user_question", "required_scope_tables", "gold_label",
                   "explanation", "action_policy", "ambiguity_expected", "required_relationships",
                   "expected_join_hops", "naked_agent_trap", "ontology_signals",
                   "gold_numeric_value", "gold_numeric_tolerance_pct", "gold_numeric_description")


SCENARIO_SCHEMA = ("struct<scenario_id: string, domain: string, user_question: string, "
                   "required_scope_tables: array<string>, gold_label: string, explanation: string, "
                   "action_policy: string, ambiguity_expected: boolean, "
                   "required_relationships: array<string>, expected_join_hops: int, "
                   "naked_agent_trap: string, ontology_signals: array<string>, "
                   "gold_numeric_value: double, gold_numeric_tolerance_pct: double, "
                   "gold_numeric_description: string>")

QUESTION_SCHEMA = ("struct<scenario_id: string, domain: string, question: string, expected_answer: string, "
                   "ontology_signals: array<string>, "
                   + ", ".join(f"actual_answer_{a}: string, evaluation_judgement_{a}: boolean, "
                               f"evaluation_result_{a}: string, evaluation_status_{a}: string" for a in AGENTS)
                   + ">")

# One saved comparison run: its bank and one entry per question with each agent's answer.
RUN_SCHEMA = (f"run_id string, run_at timestamp, stage string, scoring_method string, "
              f"scenarios_sha256 string, scenarios array<{SCENARIO_SCHEMA}>, "
              f"per_question array<{QUESTION_SCHEMA}>")


def read_runs(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """Saved runs from Parquet, or from JSON run files (one run per file or per line)."""
    if fmt == "json":
        return spark.read.schema(RUN_SCHEMA).option("multiLine", "true").json(path)
    return spark.read.parquet(path)


def read_scenarios(spark, path: str) -> DataFrame:
    """A scenario bank stored as a JSON array: one row per scenario in stored order.

    Unknown keys are ignored and missing ones take the bank's defaults (as in
    :func:`scenario_bank_rows`).
    """
    text = spark.read.option("wholetext", "true").text(path)
    bank = text.select(F.lit(path).alias("run_id"), F.from_json("value", f"array<{SCENARIO_SCHEMA}>").alias("scenarios"))
    return scenario_bank_rows(bank).drop("run_id")


def read_comparison_files(spark, path: str) -> DataFrame:
    """Saved comparison run files (camelCase JSON, one run per file) as rows of runs.

    ``run_id`` is the file's path; ``scenariosPayload`` is the embedded bank and
    ``perQuestion`` the answer rows.
    """
    schema = (f"runAtUtc timestamp, stage string, scoringMethod string, scenariosSha256 string, "
              f"scenariosPayload array<{SCENARIO_SCHEMA}>, perQuestion array<{QUESTION_SCHEMA}>")
    raw = spark.read.schema(schema).option("multiLine", "true").json(path)
    return raw.select(F.col("_metadata.file_path").alias("run_id"), F.col("runAtUtc").alias("run_at"),
                      "stage", F.col("scoringMethod").alias("scoring_method"),
                      F.col("scenariosSha256").alias("scenarios_sha256"),
                      F.col("scenariosPayload").alias("scenarios"), F.col("perQuestion").alias("per_question"))


CRITIC_MARKER = "__critic_verdict__="


def extract_verdict(text: Column) -> Column:
    """The verdict that is the rest of the first critic marker's line: yes, no, unclear or NULL."""
    after = F.get(F.split(text, CRITIC_MARKER, 2), F.lit(1))
    verdict = F.lower(F.btrim(F.substring_index(after, "\n", 1), F.lit(" \t\r")))
    return F.when(verdict.isin("yes", "no", "unclear"), verdict)


def normalize_text(c: Column) -> Column:
    """Lower-case, fold separator runs to one space, trim."""
    return F.trim(F.regexp_replace(F.lower(c), SEPARATORS, " "))


def _verdict_of(c: Column) -> Column:
    v = F.lower(F.trim(c))
    return (F.when(v.isin("yes", "true", "1"), F.lit("yes"))
            .when(v.isin("no", "false", "0"), F.lit("no"))
            .when(v == "unclear", F.lit("unclear")))


def resolve_verdict(judgement: Column, result: Column, status: Column) -> Column:
    """First recognisable verdict among judgement, result and status; '' when none."""
    return F.coalesce(_verdict_of(judgement.cast("string")), _verdict_of(result), _verdict_of(status), F.lit(""))


def responses(runs: DataFrame, keys: Sequence[str] = ("run_id",), scenario: bool = False) -> DataFrame:
    """One row per run, question position and agent, with the raw answer fields.

    Each agent ``a`` has ``actual_answer_a``, ``evaluation_judgement_a``,
    ``evaluation_result_a`` and ``evaluation_status_a`` in every question entry.  ``keys`` tell runs
    apart and are kept.  With ``scenario``, each response carries the first entry of its run's bank
    that has its id, found inside the run's own row.
    """
    def entry(q: Column) -> Column:
        same = F.filter(F.col("scenarios"), lambda s: s["scenario_id"] == q["scenario_id"])
        return F.struct(q.alias("q"), F.get(same, F.lit(0)).alias("scenario")) if scenario else F.struct(q.alias("q"))

    q = runs.select(*keys, F.posexplode(F.transform("per_question", entry)).alias("position", "e"))
    per_agent = F.array(*[
        F.struct(F.lit(a).alias("agent_type"),
                 F.col(f"e.q.actual_answer_{a}").alias("raw_answer"),
                 F.col(f"e.q.evaluation_judgement_{a}").alias("judgement"),
                 F.col(f"e.q.evaluation_result_{a}").alias("result"),
                 F.col(f"e.q.evaluation_status_{a}").alias("status"))
        for a in AGENTS])
    return q.select(*keys, F.col("position").cast("int").alias("position"), F.col("e.q.scenario_id").alias("scenario_id"),
                    *(["e.scenario"] if scenario else []), F.inline(per_agent))


def _answer_and_verdict() -> list[Column]:
    return [F.coalesce("raw_answer", F.lit("")).alias("answer"),
            resolve_verdict(F.col("judgement"), F.col("result"), F.col("status")).alias("verdict")]


def agent_responses(runs: DataFrame) -> DataFrame:
    """Answers per run, position and agent, NULL answers as '', with the resolved verdict."""
    return responses(runs).select("run_id", "position", "agent_type", "scenario_id", *_answer_and_verdict())


def normalized_answers(runs: DataFrame) -> DataFrame:
    return agent_responses(runs).select(
        "run_id", "position", "agent_type", normalize_text(F.col("answer")).alias("normalized_answer"))


def scenario_bank(runs: DataFrame) -> DataFrame:
    """Every bank entry of every run with its position, as stored."""
    return (runs.where(F.col("scenarios").isNotNull())
            .select("run_id", F.posexplode("scenarios").alias("position", "s"))
            .select("run_id", F.col("position").cast("int").alias("position"), "s.*"))


def scenario_bank_rows(runs: DataFrame) -> DataFrame:
    """Bank entries with the bank's defaults filled in."""
    empty = F.array().cast("array<string>")
    b = scenario_bank(runs)
    return b.select(
        "run_id", "position", "scenario_id", "domain", "user_question",
        F.coalesce("required_scope_tables", empty).alias("required_scope_tables"),
        F.coalesce("gold_label", F.lit("")).alias("gold_label"),
        F.coalesce("explanation", F.lit("")).alias("explanation"),
        F.coalesce("action_policy", F.lit("recommend_only")).alias("action_policy"),
        F.coalesce("ambiguity_expected", F.lit(False)).alias("ambiguity_expected"),
        F.coalesce("required_relationships", empty).alias("required_relationships"),
        F.coalesce("expected_join_hops", F.lit(0)).cast("int").alias("expected_join_hops"),
        F.coalesce("naked_agent_trap", F.lit("")).alias("naked_agent_trap"),
        F.coalesce("ontology_signals", empty).alias("ontology_signals"),
        "gold_numeric_value",
        F.coalesce("gold_numeric_tolerance_pct", F.lit(1.0)).alias("gold_numeric_tolerance_pct"),
        F.coalesce("gold_numeric_description", F.lit("")).alias("gold_numeric_description"))


def first_scenarios(runs: DataFrame) -> DataFrame:
    """The first bank entry of each (run, scenario id)."""
    b = scenario_bank(runs).where(F.col("scenario_id").isNotNull())
    cols = [c for c in b.columns if c not in ("run_id", "scenario_id", "position")]
    first = F.min_by(F.struct(*cols), F.col("position"))
    return b.groupBy("run_id", "scenario_id").agg(first.alias("s")).select("run_id", "scenario_id", "s.*")


def _with_scenario(runs: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Responses with the fields of their scenario; responses without one drop out."""
    fields = [F.col(f"scenario.{f}").alias(f) for f in SCENARIO_FIELDS if f != "scenario_id"]
    return (responses(runs, keys, scenario=True).where(F.col("scenario").isNotNull())
            .select(*keys, "position", "agent_type", "scenario_id", *_answer_and_verdict(), *fields)
            .withColumn("normalized_answer", normalize_text(F.col("answer"))))


def _signal_columns(norm_answer: Column, signals: Column) -> tuple[Column, Column, Column]:
    def hit(s: Column) -> Column:
        return F.contains(norm_answer, normalize_text(s))

    matched = F.filter(signals, hit)
    missing = F.filter(signals, lambda s: ~hit(s))
    passed = F.when(F.coalesce(F.size(signals), F.lit(0)) > 0, F.size(missing) == 0)
    return matched, missing, passed


def signal_matches(runs: DataFrame) -> DataFrame:
    """Required signal terms of each answer split into matched and missing."""
    r = _with_scenario(runs)
    signals = F.coalesce(F.col("ontology_signals"), F.array().cast("array<string>"))
    matched, missing, passed = _signal_columns(F.col("normalized_answer"), signals)
    return r.select("run_id", "position", "agent_type", "scenario_id",
                    matched.alias("matched"), missing.alias("missing"), passed.alias("passed"))


def numbers_in(text: Column) -> Column:
    """Every number written in the text, in order, as doubles."""
    found = F.regexp_extract_all(text, F.lit(NUMBER), 0)
    return F.transform(found, lambda x: F.regexp_replace(x, r"[,$]", "").try_cast("double"))


def answer_numbers(runs: DataFrame) -> DataFrame:
    return agent_responses(runs).select("run_id", "position", "agent_type",
                                        numbers_in(F.col("answer")).alias("numbers"))


def _numeric_pass(numbers: Column, gold: Column, tol: Column) -> Column:
    def ok(n: Column) -> Column:
        return F.when(gold != 0, F.abs(n - gold) <= F.abs(gold) * tol / 100.0).otherwise(F.abs(n) <= F.abs(tol))
    return F.coalesce(F.exists(numbers, ok), F.lit(False))


def numeric_matches(runs: DataFrame) -> DataFrame:
    """Whether each answer states a number within tolerance of its scenario's gold value."""
    r = _with_scenario(runs).where(F.col("gold_numeric_value").isNotNull())
    tol = F.coalesce(F.col("gold_numeric_tolerance_pct"), F.lit(1.0))
    return r.select("run_id", "position", "agent_type", "scenario_id",
                    F.col("gold_numeric_value").alias("gold"), tol.alias("tolerance_pct"),
                    _numeric_pass(numbers_in(F.col("answer")), F.col("gold_numeric_value"), tol).alias("passed"))


def audit_findings() -> Column:
    """Integrity findings of a run, from its own ``scenarios`` and ``per_question`` lists."""
    def ids(entries: str) -> Column:
        return F.transform(F.coalesce(entries, F.array()), lambda x: x["scenario_id"])

    every, bank = ids("per_question"), F.filter(ids("scenarios"), lambda i: i.isNotNull())
    answers = F.filter(every, lambda i: i != "")
    no_id = F.size(F.filter(every, lambda i: i.isNull() | (i == "")))
    has_bank = F.coalesce(F.size("scenarios") > 0, F.lit(False))
    none = F.lit(None).cast("string")

    def finding(name: str, scenario_id: Column, occurrences: Column) -> Column:
        return F.named_struct(F.lit("finding"), F.lit(name), F.lit("scenario_id"), scenario_id, F.lit("occurrences"),
                              occurrences.cast("bigint"), F.lit("fatal"), F.lit(name != "unanswered_scenario"))

    def per_id(name: str, ids: Column, counted: Column, least: int = 1) -> Column:
        found = F.transform(F.array_distinct(ids),
                            lambda i: finding(name, i, F.size(F.filter(counted, lambda x: x == i))))
        return F.filter(found, lambda f: f["occurrences"] >= least)

    return F.concat(
        F.filter(F.array(F.when(~has_bank, finding("empty_bank", none, F.lit(0))),
                         F.when(no_id > 0, finding("missing_answer_id", none, no_id))), lambda f: f.isNotNull()),
        per_id("repeated_answer_id", answers, answers, 2),
        per_id("repeated_bank_id", bank, bank, 2),
        per_id("unknown_answer_id", F.when(has_bank, F.array_except(answers, bank)).otherwise(F.array().cast("array<string>")), answers),
        per_id("unanswered_scenario", F.array_except(bank, answers), bank))


def is_fatal(findings: Column) -> Column:
    return F.exists(findings, lambda f: f["fatal"])


def run_audit(runs: DataFrame) -> DataFrame:
    """Integrity findings per run; every finding except ``unanswered_scenario`` is fatal."""
    return runs.select("run_id", F.inline(audit_findings()))


def scored_responses(runs: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Points per answer for verdict, signals and number, where the scenario asks for them.

    Runs with a fatal finding are left out.  One scan of the runs: a response meets its scenario
    inside its run's row, so nothing is joined or shuffled.
    """
    r = _with_scenario(runs.where(~is_fatal(audit_findings())), keys)
    signals = F.coalesce(F.col("ontology_signals"), F.array().cast("array<string>"))
    _, missing, passed = _signal_columns(F.col("normalized_answer"), signals)
    tol = F.coalesce(F.col("gold_numeric_tolerance_pct"), F.lit(1.0))
    num_pass = _numeric_pass(numbers_in(F.col("answer")), F.col("gold_numeric_value"), tol)
    verdict_scored = F.col("verdict").isin("yes", "no", "unclear")
    signals_scored = F.size(signals) > 0
    number_scored = F.col("gold_numeric_value").isNotNull()
    scored = r.select(
        *keys, "position", "agent_type", "scenario_id", "domain", "verdict",
        verdict_scored.alias("v_scored"), (F.col("verdict") == "yes").alias("v_ok"),
        signals_scored.alias("s_scored"), F.coalesce(passed, F.lit(False)).alias("s_ok"),
        missing.alias("missing"),
        number_scored.alias("n_scored"), F.when(number_scored, num_pass).otherwise(F.lit(False)).alias("n_ok"))

    def pts(s: str, ok: str) -> Column:
        return F.when(F.col(s) & F.col(ok), 1).otherwise(0)

    total = pts("v_scored", "v_ok") + pts("s_scored", "s_ok") + pts("n_scored", "n_ok")
    max_score = (F.col("v_scored").cast("int") + F.col("s_scored").cast("int") + F.col("n_scored").cast("int"))
    notes = F.concat_ws("; ", F.array_compact(F.array(
        F.when(F.col("v_scored"), F.concat(F.lit("verdict "), F.col("verdict"))),
        F.when(F.col("s_scored") & F.col("s_ok"), F.lit("signals matched")),
        F.when(F.col("s_scored") & ~F.col("s_ok"),
               F.concat(F.lit("signals missing: "), F.array_join("missing", ", "))),
        F.when(F.col("n_scored") & F.col("n_ok"), F.lit("number within tolerance")),
        F.when(F.col("n_scored") & ~F.col("n_ok"), F.lit("number not within tolerance")))))
    return scored.select(
        *keys, "position", "agent_type", "scenario_id", "domain",
        (F.col("s_scored") & F.col("s_ok")).alias("signals_correct"),
        (F.col("n_scored") & F.col("n_ok")).alias("numeric_correct"),
        total.cast("int").alias("total_score"), max_score.cast("int").alias("max_score"),
        F.when(max_score == 0, F.lit("no dimensions scored")).otherwise(notes).alias("notes"))


def response_scores(runs: DataFrame) -> DataFrame:
    """Points per answer of the runs without a fatal finding."""
    return scored_responses(runs).drop("domain")


def agent_comparison(runs: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Both agents' scores per run and scenario with the winner (conditional aggregation).

    ``scores`` may hold what :func:`scored_responses` gave for the runs.
    """
    s = scores if scores is not None else scored_responses(runs)

    def pick(agent: str, col: str) -> Column:
        return F.max(F.when(F.col("agent_type") == agent, F.col(col)))

    per = (s.groupBy("run_id", "scenario_id", "domain")
           .agg(pick("naked", "total_score").alias("naked_total"), pick("naked", "max_score").alias("naked_max"),
                pick("ontology", "total_score").alias("ontology_total"),
                pick("ontology", "max_score").alias("ontology_max")))
    winner = (F.when(F.col("naked_total").isNull() | F.col("ontology_total").isNull(), F.lit(None))
              .when(F.col("naked_total") > F.col("ontology_total"), F.lit("naked"))
              .when(F.col("naked_total") < F.col("ontology_total"), F.lit("ontology"))
              .otherwise(F.lit("tie")))
    return per.select("run_id", "scenario_id", "domain", "naked_total", "naked_max", "ontology_total",
                      "ontology_max", winner.cast("string").alias("winner"))


def accuracy_summary(runs: DataFrame) -> DataFrame:
    """Correct, scored, not-applicable and total judgements per run and agent."""
    r = responses(runs)
    j = F.col("judgement")
    agg = r.groupBy("run_id", "agent_type").agg(
        F.count_if(j).alias("correct"), F.count(j).alias("scored"),
        F.count_if(j.isNull()).alias("not_applicable"), F.count("*").alias("total"))
    pct = F.when(F.col("scored") == 0, F.lit(0.0)).otherwise(
        F.bround(F.lit(1000.0) * F.col("correct") / F.col("scored"), 0) / 10.0)
    return agg.select("run_id", "agent_type", "correct", "scored", "not_applicable", "total",
                      pct.alias("accuracy_pct"))


def _entry_json(s: Column) -> Column:
    lists = ("required_scope_tables", "required_relationships", "ontology_signals")
    doubles = ("gold_numeric_value", "gold_numeric_tolerance_pct")
    fields = {}
    for f in SCENARIO_FIELDS:
        v = s[f]
        if f in lists:
            fields[f] = json_string_list(v)
        elif f in doubles:
            fields[f] = json_double(v)
        elif f == "ambiguity_expected":
            fields[f] = json_bool(v)
        elif f == "expected_join_hops":
            fields[f] = json_int(v)
        else:
            fields[f] = json_string(v)
    return json_object(fields)


def bank_json(scenarios: Column) -> Column:
    """The bank as compact, key-sorted JSON text in stored entry order."""
    return F.concat(F.lit("["), F.array_join(F.transform(scenarios, _entry_json), ","), F.lit("]"))


def scenario_fingerprints(runs: DataFrame) -> DataFrame:
    """SHA-256 of each run's bank; key order does not matter, entry order does."""
    return (runs.where(F.col("scenarios").isNotNull())
            .select("run_id", F.size("scenarios").cast("int").alias("scenarios"),
                    F.sha2(bank_json(F.col("scenarios")), 256).alias("fingerprint")))


def scenario_lock_check(runs: DataFrame) -> DataFrame:
    """Whether each run's stored bank hash matches the bank it carries."""
    return runs.select("run_id", *_lock_columns())


def raw_file_fingerprint(spark, path: str) -> DataFrame:
    """SHA-256 of a bank file's bytes, as ``(path, raw_sha256)``."""
    return (spark.read.format("binaryFile").load(path)
            .select("path", F.sha2(F.col("content"), 256).alias("raw_sha256")))


def check_against_bank(runs: DataFrame, bank: DataFrame, override: bool = False,
                       raw_sha256: str | None = None) -> DataFrame:
    """Check each run's stored hash against a supplied bank instead of its embedded one.

    ``bank`` holds the supplied scenarios in order (a ``position`` column and the scenario
    fields); ``raw_sha256`` may give the hash of the bank file's bytes.  lock_status:
    verified when the stored hash equals the supplied bank's canonical fingerprint or its raw
    file hash, no_stored_hash when the run has none, overridden when ``override`` is set,
    mismatch otherwise.  The supplied bank is folded to one row before it meets the runs.
    """
    ordered = bank.select(F.array_sort(F.collect_list(F.struct("position", F.struct(*SCENARIO_FIELDS).alias("s"))))
                          .alias("entries"))
    supplied = ordered.select(F.sha2(bank_json(F.transform("entries", lambda e: e["s"])), 256).alias("computed"))
    r = runs.select("run_id", F.lower(F.trim("scenarios_sha256")).alias("stored")).crossJoin(supplied)
    raw = F.lit(raw_sha256.strip().lower() if raw_sha256 else None).cast("string")
    status = (F.when(F.col("stored").isNull() | (F.col("stored") == ""), F.lit("no_stored_hash"))
              .when((F.col("stored") == F.col("computed")) | F.coalesce(F.col("stored") == raw, F.lit(False)),
                    F.lit("verified"))
              .when(F.lit(override), F.lit("overridden"))
              .otherwise(F.lit("mismatch")))
    return r.select("run_id", "stored", "computed", status.alias("lock_status"))


def agent_totals(runs: DataFrame, scores: DataFrame | None = None, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Points, maximum and whole-number percentage per run and agent; fatal runs are rejected.

    ``runs`` may carry the result of the audit in a column ``rejected``.
    """
    s = scores if scores is not None else scored_responses(runs, keys)
    rejected = F.col("rejected") if "rejected" in runs.columns else is_fatal(audit_findings())
    r = runs.select(*keys, rejected.alias("rejected"), F.explode(F.array(*map(F.lit, AGENTS))).alias("agent_type"))
    sums = s.groupBy(*keys, "agent_type").agg(F.sum("total_score").alias("p"), F.sum("max_score").alias("m"))
    points, max_points = (F.when(~F.col("rejected"), F.coalesce(c, F.lit(0))).cast("bigint") for c in ("p", "m"))
    percent = F.when(max_points > 0, F.bround(F.lit(100.0) * points / max_points, 0)).cast("bigint")
    return r.join(sums, [*keys, "agent_type"], "left").select(
        *keys, "agent_type", F.when(F.col("rejected"), F.lit("rejected")).otherwise(F.lit("scored")).alias("status"),
        points.alias("points"), max_points.alias("max_points"), percent.alias("percent"))


def _shared_scenarios(runs: DataFrame) -> DataFrame:
    """Scores of both agents, one column each, for the scenarios of each run that both answered.

    An empty or ``<empty>`` answer is none.
    """
    answer = F.regexp_replace("answer", r"(?U)^\s+|\s+$", "")
    answered = agent_responses(runs).where(~answer.isin("", "<empty>")).select("run_id", "position", "agent_type")
    scores = scored_responses(runs).join(answered, ["run_id", "position", "agent_type"])

    def of(agent: str) -> Column:
        return F.max(F.when(F.col("agent_type") == agent, F.struct("total_score", "max_score"))).alias(agent)

    return scores.groupBy("run_id", "scenario_id", "domain").agg(*map(of, AGENTS)).dropna(subset=AGENTS)


def _scopes(whole: str) -> Column:
    """A row's two groups: that of its domain, and the one named ``whole`` with everything."""
    return F.array(F.struct(F.lit("domain").alias("scope"), "domain"),
                   F.struct(F.lit(whole).alias("scope"), F.lit(None).cast("string").alias("domain")))


def shared_scorecard(runs: DataFrame) -> DataFrame:
    """Points and wins of both agents over the scenarios that both answered.

    One row per run, scope and agent: scope ``domain`` for each question domain (NULL is one of
    its own), scope ``run`` for the whole run.
    """
    sides = F.array(*[F.struct(F.lit(a).alias("agent_type"), F.col(a).alias("own"), F.col(b).alias("other"))
                      for a, b in (AGENTS, AGENTS[::-1])])
    own, other = F.col("own.total_score"), F.col("other.total_score")
    totals = (_shared_scenarios(runs).select("run_id", *AGENTS, F.inline(_scopes("run"))).select("run_id", "scope", "domain", F.inline(sides))
              .groupBy("run_id", "scope", "domain", "agent_type")
              .agg(F.count("*").alias("scenarios"), F.count_if(own > other).alias("wins"),
                   F.count_if(own == other).alias("ties"), F.sum("own.total_score").alias("points"),
                   F.sum("own.max_score").alias("max_points")))
    percent = F.when(F.col("max_points") > 0, F.bround(F.lit(100.0) * F.col("points") / F.col("max_points"), 0))
    return totals.withColumn("percent", percent.cast("bigint"))


def sign_test(wins: Column, losses: Column) -> Column:
    """Chance that fair coin tosses split at least as unevenly as these wins and losses, either way.

    Adds up the binomial terms from no win to the smaller side.  Terms are kept as logarithms, as that
    of the first vanishes beyond a thousand tosses.
    """
    n, fewer = (wins + losses).cast("double"), F.least(wins, losses)
    first = F.struct((-n * math.log(2)).alias("log"), F.exp(-n * math.log(2)).alias("sum"))

    def add(total: Column, k: Column) -> Column:
        log = total["log"] + F.log((n - k + 1) / k)
        return F.struct(log.alias("log"), (total["sum"] + F.exp(log)).alias("sum"))

    steps = F.when(fewer > 0, F.sequence(F.lit(1).cast("bigint"), fewer)).otherwise(F.array().cast("array<bigint>"))
    tail = F.aggregate(steps, first, add, lambda total: total["sum"])
    return F.when(wins == losses, 1.0).otherwise(F.least(F.lit(1.0), 2 * tail))


def agent_significance(runs: DataFrame) -> DataFrame:
    """Whether one agent answers better than the other or was just lucky, by question domain and overall.

    Counts the scenarios that both agents answered.  A scenario counts once: it goes to the agent that
    scored higher in more of its runs.  ``p_value`` is the exact sign test of these wins.
    """
    naked, ontology = (F.col(f"{a}.total_score") for a in AGENTS)
    lead = F.signum((naked - ontology).cast("double"))
    return (_shared_scenarios(runs).select("scenario_id", lead.alias("lead"), F.inline(_scopes("all")))
            .groupBy("scope", "domain", "scenario_id").agg(F.sum("lead").alias("lead"))
            .groupBy("scope", "domain")
            .agg(F.count("*").alias("scenarios"), F.count_if(F.col("lead") > 0).alias("naked_wins"),
                 F.count_if(F.col("lead") < 0).alias("ontology_wins"), F.count_if(F.col("lead") == 0).alias("ties"))
            .withColumn("p_value", sign_test(F.col("naked_wins"), F.col("ontology_wins"))))


def _lock_columns() -> list[Column]:
    """Stored and recomputed hash of a run's own bank, and whether they agree."""
    stored, computed = F.lower(F.trim("scenarios_sha256")), F.sha2(bank_json(F.col("scenarios")), 256)
    status = (F.when(F.col("scenarios").isNull(), F.lit("no_bank"))
              .when(F.coalesce(stored, F.lit("")) == "", F.lit("no_stored_hash"))
              .when(stored == computed, F.lit("verified"))
              .otherwise(F.lit("mismatch")))
    return [stored.alias("stored"), computed.alias("computed"), status.alias("lock_status")]


def score_agent_runs(runs: DataFrame, output: str) -> DataFrame:
    """Audit, fingerprint and score every run, store the results, and return the totals.

    Writes a new folder below ``output`` per scoring pass, holding ``runs`` (each run's audit findings
    and its stored versus recomputed bank hash), ``scores``, partitioned by run, ``comparison`` and
    ``totals`` (stamped with the scoring time).  Runs with a fatal audit finding are rejected and get
    no figures; other runs still score.  The runs are read twice, for ``runs`` and for ``scores``; the
    rest comes from these two.
    """
    spark, folder = runs.sparkSession, f"{output.rstrip('/')}/scored-{uuid.uuid4().hex[:16]}"

    def stored(df: DataFrame, name: str, *partition: str) -> DataFrame:
        df.write.partitionBy(*partition).parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    audited = runs.withColumn("findings", audit_findings())
    checked = stored(audited.select("run_id", "findings", is_fatal(F.col("findings")).alias("rejected"), *_lock_columns()), "runs")
    scores = stored(scored_responses(runs).repartition("run_id"), "scores", "run_id")
    stored(agent_comparison(runs, scores), "comparison")
    totals = agent_totals(checked, scores).withColumn("scored_at", F.current_timestamp())
    return stored(totals, "totals").drop("scored_at")


# Structured response fields scored by ``score_structure``.
STRUCTURED_RESPONSE_SCHEMA = ("response_id string, run_id string, agent_type string, scenario_id string, "
                              "metric_selected string, tables_used array<string>, "
                              "relationships_used array<string>, ambiguity_flagged boolean, action_policy string")


def _folded(arr: Column) -> Column:
    return F.transform(F.coalesce(arr, F.array().cast("array<string>")), lambda x: F.lower(F.trim(x)))


def score_structure(structured: DataFrame, runs: DataFrame) -> DataFrame:
    """Opt-in scoring of five structural dimensions of each response.

    metric: the selected metric equals the scenario's gold label (scored when it has one);
    tables and relationships: every required name was used (scored when any is required);
    ambiguity: the response flagged ambiguity (scored when the scenario expects it);
    guardrail: a recommend-only scenario got a response that did not claim execution.
    Names compare trimmed and lower-cased.  Each scored dimension earns one point.  Responses to a
    scenario that their run's bank lacks are left out.
    """
    bank = first_scenarios(runs).withColumnRenamed("action_policy", "s_policy")
    s = structured.withColumnRenamed("action_policy", "r_policy").join(bank, ["run_id", "scenario_id"])
    gold = F.lower(F.trim(F.col("gold_label")))
    need_tables, used_tables = _folded(F.col("required_scope_tables")), _folded(F.col("tables_used"))
    need_rels, used_rels = _folded(F.col("required_relationships")), _folded(F.col("relationships_used"))
    policy = F.coalesce(F.lower(F.trim(F.col("s_policy"))), F.lit("recommend_only"))
    dims = {
        "metric": (F.coalesce(gold, F.lit("")) != "", F.lower(F.trim("metric_selected")) == gold),
        "tables": (F.size(need_tables) > 0, F.size(F.array_except(need_tables, used_tables)) == 0),
        "relationships": (F.size(need_rels) > 0, F.size(F.array_except(need_rels, used_rels)) == 0),
        "ambiguity": (F.coalesce(F.col("ambiguity_expected"), F.lit(False)), F.coalesce("ambiguity_flagged", F.lit(False))),
        "guardrail": (policy == "recommend_only",
                      F.coalesce(F.lower(F.trim("r_policy")), F.lit("execute")) != "execute"),
    }
    cols, total, maximum = [], F.lit(0), F.lit(0)
    for name, (scored, ok) in dims.items():
        earned = F.coalesce(scored & ok, F.lit(False))
        cols.append(earned.alias(f"{name}_correct"))
        total = total + earned.cast("int")
        maximum = maximum + F.coalesce(scored, F.lit(False)).cast("int")
    return s.select("response_id", "run_id", "agent_type", "scenario_id", *cols,
                    total.cast("int").alias("structure_score"), maximum.cast("int").alias("structure_max"))
