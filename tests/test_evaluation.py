"""Scoring rules on small runs built here (answers and scenarios are made up for the tests)."""

from __future__ import annotations

import hashlib
import json

import pytest

from fleetgraph.plans import evaluation as ev


def scenario(sid, signals=(), gold=None, tol=None, **kw):
    base = dict(scenario_id=sid, domain=kw.get("domain", "sanity"), user_question=kw.get("q", "q?"),
                required_scope_tables=kw.get("tables"), gold_label=kw.get("gold_label"),
                explanation=None, action_policy=kw.get("action_policy"), ambiguity_expected=None,
                required_relationships=None, expected_join_hops=kw.get("hops"), naked_agent_trap=None,
                ontology_signals=list(signals), gold_numeric_value=gold, gold_numeric_tolerance_pct=tol,
                gold_numeric_description=kw.get("desc"))
    return base


def question(sid, naked=None, onto=None, jn=None, jo=None, rn=None, sn=None, ro=None, so=None):
    return dict(scenario_id=sid, domain="sanity", question="q?", expected_answer="", ontology_signals=[],
                actual_answer_naked=naked, evaluation_judgement_naked=jn, evaluation_result_naked=rn,
                evaluation_status_naked=sn, actual_answer_ontology=onto, evaluation_judgement_ontology=jo,
                evaluation_result_ontology=ro, evaluation_status_ontology=so)


def runs_df(spark, runs):
    rows = [dict(run_id=r["run_id"], run_at=None, stage="t", scoring_method="signals",
                 scenarios_sha256=r.get("sha"), scenarios=r.get("scenarios"), per_question=r["per_question"])
            for r in runs]
    return spark.createDataFrame(rows, ev.RUN_SCHEMA)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_normalization_folds_case_and_separators(spark):
    runs = runs_df(spark, [dict(run_id="r", scenarios=[scenario("A")], per_question=[
        question("A", naked="Driver_HOS-Log/Status   OK", onto="a b\tc__d")])])
    out = by_key(ev.normalized_answers(runs), "agent_type")
    assert out[("naked",)]["normalized_answer"] == "driver hos log status ok"
    assert out[("ontology",)]["normalized_answer"] == "a b c d"
    from pyspark.sql import functions as F
    t = spark.createDataFrame([("A--B  c\u00a0D",)], "t string")
    once, twice = ev.normalize_text(F.col("t")), ev.normalize_text(ev.normalize_text(F.col("t")))
    assert t.select(once).first()[0] == t.select(twice).first()[0] == "a b c d"


def test_signals_substring_case_and_missing(spark):
    runs = runs_df(spark, [dict(run_id="r", scenarios=[scenario("A", ["HOS", "driver-log", "Terminal"])],
                                per_question=[question("A", naked="Those DRIVER LOG entries", onto="nothing")])])
    out = by_key(ev.signal_matches(runs), "agent_type")
    naked = out[("naked",)]
    assert naked["matched"] == ["HOS", "driver-log"]
    assert naked["missing"] == ["Terminal"]
    assert naked["passed"] is False
    assert out[("ontology",)]["missing"] == ["HOS", "driver-log", "Terminal"]


def test_no_signals_gives_null_pass(spark):
    runs = runs_df(spark, [dict(run_id="r", scenarios=[scenario("A", [])], per_question=[question("A", naked="x")])])
    assert by_key(ev.signal_matches(runs), "agent_type")[("naked",)]["passed"] is None


def test_numbers_extracted_in_order(spark):
    runs = runs_df(spark, [dict(run_id="r", scenarios=[scenario("A")], per_question=[
        question("A", naked="unit U001-00042 costs $1,234.50 and .5", onto=None)])])
    out = by_key(ev.answer_numbers(runs), "agent_type")
    assert out[("naked",)]["numbers"] == [1.0, -42.0, 1234.5, 5.0]
    assert out[("ontology",)]["numbers"] == []


@pytest.mark.parametrize("answer,gold,tol,passed", [
    ("about 100 trucks", 100.0, None, True),
    ("about 40 trucks", 100.0, None, False),
    ("no number", 100.0, None, False),
    ("exactly 101", 100.0, 1.0, True),
    ("0.4 left", 0.0, 0.5, True),
    ("0.6 left", 0.0, 0.5, False),
])
def test_numeric_tolerance(spark, answer, gold, tol, passed):
    runs = runs_df(spark, [dict(run_id="r", scenarios=[scenario("A", gold=gold, tol=tol)],
                                per_question=[question("A", naked=answer, onto=answer)])])
    out = by_key(ev.numeric_matches(runs), "agent_type")
    assert out[("naked",)]["passed"] is passed


def test_scores_per_dimension(spark):
    bank = [scenario("A", ["hub"]), scenario("B", ["hub", "spoke"]), scenario("C", ["x"], gold=12.5)]
    runs = runs_df(spark, [dict(run_id="r", scenarios=bank, per_question=[
        question("A", naked="the hub", jn=True, onto="the hub", jo=None),
        question("B", naked="hub only", jn=True, onto="hub and spoke", jo=False),
        question("C", naked="x is 12.5", rn="unclear", onto="x is 99", so="YES "),
    ])])
    s = by_key(ev.response_scores(runs), "scenario_id", "agent_type")
    assert (s[("A", "naked")]["total_score"], s[("A", "naked")]["max_score"]) == (2, 2)
    assert (s[("A", "ontology")]["total_score"], s[("A", "ontology")]["max_score"]) == (1, 1)
    assert (s[("B", "naked")]["total_score"], s[("B", "naked")]["max_score"]) == (1, 2)
    assert (s[("B", "ontology")]["total_score"], s[("B", "ontology")]["max_score"]) == (1, 2)
    assert (s[("C", "naked")]["total_score"], s[("C", "naked")]["max_score"]) == (2, 3)
    assert s[("C", "naked")]["numeric_correct"] is True
    assert (s[("C", "ontology")]["total_score"], s[("C", "ontology")]["max_score"]) == (2, 3)
    for r in s.values():
        assert r["total_score"] <= r["max_score"]
    cmp = by_key(ev.agent_comparison(runs), "scenario_id")
    assert cmp[("A",)]["winner"] == "naked"
    assert cmp[("B",)]["winner"] == "tie"
    totals = by_key(ev.agent_totals(runs), "agent_type")
    assert totals[("naked",)]["points"] == 5 and totals[("naked",)]["max_points"] == 7
    assert totals[("naked",)]["percent"] == 71


def test_verdict_fall_through(spark):
    runs = runs_df(spark, [dict(run_id="r", scenarios=[scenario("A")], per_question=[
        question("A", naked="", jn=None, rn="pending", sn="0", onto="", jo=None, ro=" ", so="n/a")])])
    out = by_key(ev.agent_responses(runs), "agent_type")
    assert out[("naked",)]["verdict"] == "no"
    assert out[("ontology",)]["verdict"] == ""


def test_audit_rejects_bad_runs_only(spark):
    runs = runs_df(spark, [
        dict(run_id="ok", scenarios=[scenario("A"), scenario("B")], per_question=[question("A", naked="a")]),
        dict(run_id="dup", scenarios=[scenario("A")], per_question=[question("A"), question("A")]),
        dict(run_id="unknown", scenarios=[scenario("A")], per_question=[question("Z")]),
        dict(run_id="missing", scenarios=[scenario("A")], per_question=[question(None), question("")]),
        dict(run_id="nobank", scenarios=None, per_question=[question("A")]),
        dict(run_id="twice", scenarios=[scenario("A"), scenario("A")], per_question=[question("A")]),
    ])
    f = {(r.run_id, r.finding, r.scenario_id): (r.occurrences, r.fatal) for r in ev.run_audit(runs).collect()}
    assert f[("ok", "unanswered_scenario", "B")] == (1, False)
    assert f[("dup", "repeated_answer_id", "A")] == (2, True)
    assert f[("unknown", "unknown_answer_id", "Z")] == (1, True)
    assert f[("missing", "missing_answer_id", None)] == (2, True)
    assert f[("nobank", "empty_bank", None)][1] is True
    assert f[("twice", "repeated_bank_id", "A")] == (2, True)
    status = {(r.run_id, r.agent_type): r.status for r in ev.agent_totals(runs).collect()}
    assert status[("ok", "naked")] == "scored"
    assert {status[(r, "naked")] for r in ("dup", "unknown", "missing", "nobank", "twice")} == {"rejected"}


def test_accuracy_rounds_half_to_even(spark):
    qs = [question("A", jn=True)] + [question("A", jn=False)] * 7
    runs = runs_df(spark, [dict(run_id="r", scenarios=[scenario("A")], per_question=qs)])
    out = by_key(ev.accuracy_summary(runs), "agent_type")
    assert out[("naked",)]["accuracy_pct"] == 12.5
    assert out[("ontology",)]["accuracy_pct"] == 0.0 and out[("ontology",)]["scored"] == 0


def _python_fingerprint(bank):
    text = json.dumps(bank, sort_keys=True, separators=(",", ":"), ensure_ascii=True)
    return hashlib.sha256(text.encode()).hexdigest()


def test_fingerprint_equals_canonical_json(spark):
    bank = [scenario("A", ["Über", "naïve 😀", 'quote " back \\ slash'], gold=12.5, tol=100.0, hops=2,
                     tables=["trips"], desc="line\nbreak\ttab\x7f"),
            scenario("B", [], gold=1e16, tol=0.0001, action_policy="recommend_only"),
            scenario("C", ["x"], gold=-3.0, tol=1e-05, q="é中")]
    runs = runs_df(spark, [dict(run_id="r", scenarios=bank, per_question=[question("A")])])
    got = ev.scenario_fingerprints(runs).first()["fingerprint"]
    assert got == _python_fingerprint(bank)


def test_fingerprint_ignores_key_order_but_not_entry_order(spark):
    a, b = scenario("A", ["s"]), scenario("B", ["t"])
    reordered = {k: a[k] for k in reversed(list(a))}
    runs = runs_df(spark, [dict(run_id="1", scenarios=[a, b], per_question=[question("A")]),
                           dict(run_id="2", scenarios=[reordered, b], per_question=[question("A")]),
                           dict(run_id="3", scenarios=[b, a], per_question=[question("A")])])
    fp = {r.run_id: r.fingerprint for r in ev.scenario_fingerprints(runs).collect()}
    assert fp["1"] == fp["2"] != fp["3"]


def test_lock_status(spark):
    bank = [scenario("A")]
    good = _python_fingerprint(bank)
    runs = runs_df(spark, [dict(run_id="v", scenarios=bank, sha=" " + good.upper(), per_question=[question("A")]),
                           dict(run_id="m", scenarios=bank, sha="beef", per_question=[question("A")]),
                           dict(run_id="n", scenarios=bank, sha="", per_question=[question("A")]),
                           dict(run_id="x", scenarios=None, sha=good, per_question=[question("A")])])
    st = {r.run_id: r.lock_status for r in ev.scenario_lock_check(runs).collect()}
    assert st == {"v": "verified", "m": "mismatch", "n": "no_stored_hash", "x": "no_bank"}


def test_bank_rows_fill_defaults(spark):
    runs = runs_df(spark, [dict(run_id="r", scenarios=[scenario("A")], per_question=[question("A")])])
    row = ev.scenario_bank_rows(runs).first()
    assert row["action_policy"] == "recommend_only" and row["gold_numeric_tolerance_pct"] == 1.0
    assert row["required_scope_tables"] == [] and row["expected_join_hops"] == 0
    assert row["gold_numeric_value"] is None and row["gold_label"] == ""


def test_only_native_expressions(spark):
    runs = runs_df(spark, [dict(run_id="r", scenarios=[scenario("A", ["x"])], per_question=[question("A")])])
    plan = ev.response_scores(runs)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan




def test_structure_dimensions(spark):
    bank = [scenario("A", gold_label="on_time_delivery_rate", tables=["trips", "loads"]),
            scenario("B", action_policy="recommend_only"),
            scenario("C", action_policy="execute")]
    bank[0]["required_relationships"] = ["trip_load"]
    bank[1]["ambiguity_expected"] = True
    runs = runs_df(spark, [dict(run_id="r", scenarios=bank, per_question=[question("A"), question("B"), question("C")])])
    structured = spark.createDataFrame([
        ("0", "r", "naked", "A", "On_Time_Delivery_Rate ", ["Trips", "loads"], [], False, "execute"),
        ("1", "r", "naked", "B", None, None, None, True, "recommend_only"),
        ("2", "r", "naked", "C", None, None, None, False, "execute"),
    ], ev.STRUCTURED_RESPONSE_SCHEMA)
    out = by_key(ev.score_structure(structured, runs), "scenario_id")
    a, b, c = out[("A",)], out[("B",)], out[("C",)]
    assert (a.metric_correct, a.tables_correct, a.relationships_correct) == (True, True, False)
    assert a.guardrail_correct is False and (a.structure_score, a.structure_max) == (2, 4)
    assert (b.ambiguity_correct, b.guardrail_correct, b.structure_score, b.structure_max) == (True, True, 2, 2)
    assert (c.structure_score, c.structure_max) == (0, 0)


def test_extract_verdict_after_marker(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("reasoning ... __critic_verdict__= YES \nand more",), ("__critic_verdict__=yes, mostly",),
                                ("no marker",), ("__critic_verdict__=\nyes",), ("__critic_verdict__=no\n__critic_verdict__=yes",)], "t string")
    assert [r[0] for r in df.select(ev.extract_verdict(F.col("t"))).collect()] == ["yes", None, None, None, "no"]


def test_supplied_bank_check(spark):
    bank = [scenario("A", ["x"]), scenario("B")]
    good = _python_fingerprint(bank)
    runs = runs_df(spark, [dict(run_id="v", scenarios=None, sha=good, per_question=[question("A")]),
                           dict(run_id="m", scenarios=None, sha="00", per_question=[question("A")]),
                           dict(run_id="n", scenarios=None, sha=None, per_question=[question("A")])])
    supplied = spark.createDataFrame([dict(position=i, **s) for i, s in enumerate(bank)],
                                     "position int, " + ev.SCENARIO_SCHEMA[len("struct<"):-1].replace(": ", " "))
    st = {r.run_id: r.lock_status for r in ev.check_against_bank(runs, supplied).collect()}
    assert st == {"v": "verified", "m": "mismatch", "n": "no_stored_hash"}
    st = {r.run_id: r.lock_status for r in ev.check_against_bank(runs, supplied, override=True).collect()}
    assert st["m"] == "overridden"


def test_read_scenarios_and_run_files(spark, tmp_path):
    import json as _json
    bank = [{"scenario_id": "A", "domain": "sanity", "user_question": "q", "unknown_key": 1},
            {"scenario_id": "B", "domain": "graph", "user_question": "q2", "ontology_signals": ["hub"],
             "gold_numeric_value": 3}]
    (tmp_path / "bank.json").write_text(_json.dumps(bank))
    rows = ev.read_scenarios(spark, str(tmp_path / "bank.json")).orderBy("position").collect()
    assert [r.scenario_id for r in rows] == ["A", "B"]
    assert rows[0].action_policy == "recommend_only" and rows[1].ontology_signals == ["hub"]
    run = {"runAtUtc": "2026-03-01T00:00:00Z", "stage": "t", "scoringMethod": "signals",
           "scenariosSha256": None, "scenariosPayload": bank,
           "perQuestion": [{"scenario_id": "B", "actual_answer_naked": "the hub", "evaluation_judgement_naked": True}]}
    (tmp_path / "runs").mkdir()
    (tmp_path / "runs" / "run1.json").write_text(_json.dumps(run))
    runs = ev.read_comparison_files(spark, str(tmp_path / "runs"))
    assert runs.first().run_id.endswith("run1.json")
    s = ev.response_scores(runs).where("agent_type = 'naked'").first()
    assert (s.total_score, s.max_score) == (3, 3) or (s.total_score, s.max_score) == (2, 3)


def test_raw_file_hash_also_verifies(spark, tmp_path):
    text = '[ {"scenario_id": "A"} ]\n'
    (tmp_path / "bank.json").write_text(text)
    raw = ev.raw_file_fingerprint(spark, str(tmp_path / "bank.json")).first().raw_sha256
    assert raw == hashlib.sha256(text.encode()).hexdigest()
    runs = runs_df(spark, [dict(run_id="r", scenarios=None, sha=raw, per_question=[question("A")])])
    supplied = spark.createDataFrame([dict(position=0, **scenario("A"))],
                                     "position int, " + ev.SCENARIO_SCHEMA[len("struct<"):-1].replace(": ", " "))
    assert ev.check_against_bank(runs, supplied).first().lock_status == "mismatch"
    assert ev.check_against_bank(runs, supplied, raw_sha256=raw).first().lock_status == "verified"


def test_shared_scorecard_counts_what_both_answered(spark, sf_small):
    runs = spark.read.parquet(f"{sf_small}/agent_runs.parquet")
    answers = {(r.run_id, r.position, r.agent_type): r.answer.strip() for r in ev.agent_responses(runs).collect()}
    domains = {(r.run_id, r.scenario_id): r.domain for r in ev.first_scenarios(runs).collect()}
    pairs: dict = {}
    for r in ev.response_scores(runs).collect():
        if answers[r.run_id, r.position, r.agent_type] not in ("", "<empty>"):
            pairs.setdefault((r.run_id, r.scenario_id), {})[r.agent_type] = (r.total_score, r.max_score)
    expected: dict = {}
    for key, both in pairs.items():
        for own, other in (("naked", "ontology"), ("ontology", "naked")):
            for scope, domain in (("domain", domains[key]), ("run", None)):
                if len(both) == 2:
                    t = expected.setdefault((key[0], scope, domain, own), [0] * 5)
                    won, tied = both[own][0] > both[other][0], both[own][0] == both[other][0]
                    t[:] = [x + y for x, y in zip(t, (1, won, tied, *both[own]))]
    got = {tuple(r)[:4]: r for r in ev.shared_scorecard(runs).collect()}
    assert expected and {k: list(r)[4:9] for k, r in got.items()} == expected
    assert all(r.percent == (round(100 * r.points / r.max_points) if r.max_points else None) for r in got.values())


def test_sign_test_is_exact(spark):
    from math import comb

    from pyspark.sql import functions as F
    pairs = [(0, 0), (0, 1), (1, 1), (3, 0), (2, 7), (40, 61), (700, 801), (0, 2000), (5000, 5000), (4900, 5100)]
    got = spark.createDataFrame(pairs, "a long, b long").select("a", "b", ev.sign_test(F.col("a"), F.col("b")), ev.sign_test(F.col("b"), F.col("a")))
    for a, b, p, swapped in got.collect():
        n = a + b
        exact = sum(comb(n, k) for k in range(n + 1) if abs(2 * k - n) >= abs(a - b)) / 2 ** n
        assert p == swapped == pytest.approx(exact, rel=1e-9), (a, b)


def test_a_scenario_counts_once_over_all_runs(spark):
    # Answers are made up: "hit" scores the scenario's signal, "miss" doesn't.
    bank = [scenario(s, ["hit"]) for s in "ABC"]

    def run(name, **answers):
        return dict(run_id=name, scenarios=bank, per_question=[question(s, naked=n, onto=o) for s, (n, o) in answers.items()])

    runs = runs_df(spark, [
        run("1", A=("hit", "miss"), B=("hit", "miss"), C=("miss", "hit")),
        run("2", A=("hit", "miss"), B=("miss", "hit"), C=("miss", "hit")),
        run("3", A=("miss", "hit"), B=("hit", "hit"), C=("", "hit"))])
    got = {r.scope: tuple(r)[2:] for r in ev.agent_significance(runs).collect()}
    assert got == {"all": (3, 1, 1, 1, 1.0), "domain": (3, 1, 1, 1, 1.0)}
