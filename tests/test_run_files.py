"""Scoring of saved run files and supplied banks against a plain Python scorer over the parsed JSON."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter

import pytest

from fleetgraph.plans import run_files

AGENTS = ("naked", "ontology")
NUMBER = re.compile(r"-?\$?[0-9][0-9,]*(?:\.[0-9]+)?")


def fold(text):
    return re.sub(r"[\s\x1c-\x1f_/-]+", " ", text.lower()).strip(" ")


def verdict(entry, agent):
    for field in ("judgement", "result", "status"):
        value = str(entry.get(f"evaluation_{field}_{agent}")).lower().strip(" ")
        for name, spellings in {"yes": ("yes", "true", "1"), "no": ("no", "false", "0"), "unclear": ("unclear",)}.items():
            if value in spellings:
                return name
    return ""


def fatal(bank, answers):
    ids, known = [a.get("scenario_id") for a in answers], Counter(s.get("scenario_id") for s in bank or [] if s.get("scenario_id") is not None)
    return not bank or any(i in (None, "") or i not in known for i in ids) or len(set(ids)) < len(ids) or max(known.values(), default=0) > 1


def points(scenario, entry, agent):
    """Earned and possible points of one response."""
    answer, said = entry.get(f"actual_answer_{agent}") or "", verdict(entry, agent)
    parts = [said == "yes"] if said else []
    if scenario.get("ontology_signals"):
        parts.append(all(fold(s) in fold(answer) for s in scenario["ontology_signals"]))
    gold, tolerance = scenario.get("gold_numeric_value"), scenario.get("gold_numeric_tolerance_pct")
    if gold is not None:
        tolerance = 1.0 if tolerance is None else tolerance
        found = [float(re.sub("[,$]", "", n)) for n in NUMBER.findall(answer)]
        parts.append(any(abs(n - gold) <= abs(gold) * tolerance / 100 if gold else abs(n) <= tolerance for n in found))
    return sum(parts), len(parts)


def scores(bank, answers):
    """Points by scenario and agent; None for a run that is rejected."""
    if fatal(bank, answers):
        return None
    first = {s["scenario_id"]: s for s in reversed(bank)}
    return {(a["scenario_id"], agent): points(first[a["scenario_id"]], a, agent) for a in answers for agent in AGENTS}


def total(found, agent):
    if found is None:
        return "rejected", None, None, None
    earned, possible = (sum(p[i] for (_, a), p in found.items() if a == agent) for i in (0, 1))
    return "scored", earned, possible, round(100 * earned / possible) if possible else None


def parsed(text, kind):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, kind) else None


@pytest.fixture(scope="module")
def files(spark, sf_small):
    """The saved files, and a few odd ones made up for the test."""
    saved = spark.read.parquet(f"{sf_small}/text_files.parquet").where("kind <> 'schema'")
    bank = [{"scenario_id": "A", "ontology_signals": ["hub"], "gold_numeric_value": 3, "own key": {"b": [1.0, "é"], "a": None}}]
    answers = [{"scenario_id": "A", "actual_answer_naked": "the HUB: 3", "evaluation_judgement_naked": " Yes ", "extra": [1]}]
    run = {"perQuestion": answers, "scenariosPayload": bank, "runAtUtc": "2026-03-01T00:00:00+01:00"}
    odd = [("a", "run", json.dumps(run)), ("b", "run", json.dumps(run)[:-1]), ("c", "run", "[]"), ("d", "run", "{}"),
           ("e", "run", json.dumps({**run, "runAtUtc": None, "scenariosPayload": bank * 2})), ("f", "bank", json.dumps(bank, indent=3)),
           ("g", "bank", "[]"), ("h", "bank", "[1]"), ("i", "bank", "{}"), ("j", "run", "")]
    made_up = spark.createDataFrame([(n, k, "odd", 1, None, c) for n, k, c in odd], saved.schema)
    return saved.unionByName(made_up)


def test_run_files_and_their_regressions(spark, files, tmp_path):
    found = {(r.file_name, r.agent_type): r for r in run_files.score_run_files(files, str(tmp_path)).collect()}
    runs = {f.file_name: parsed(f.content, dict) for f in files.where("kind = 'run'").collect()}
    assert len(found) == 2 * len(runs)
    judged = {}
    for name, run in runs.items():
        own = None if run is None else scores(run.get("scenariosPayload"), run.get("perQuestion") or [])
        for agent in AGENTS:
            r = found[name, agent]
            if run is None:
                assert (r.status, r.run_at, r.stage, r.answers, r.points) == ("unreadable", None, None, None, None)
                continue
            assert (r.status, r.points, r.max_points, r.percent) == total(own, agent), name
            assert (r.stage, r.answers) == (run.get("stage"), len(run.get("perQuestion") or []))
            for (scenario, of), (earned, possible) in (own or {}).items():
                if of == agent and possible:
                    judged.setdefault((run.get("stage"), scenario, agent), []).append((run.get("runAtUtc") or "", name, earned / possible))
    want = {}
    for (_, scenario, agent), shares in judged.items():
        shares.sort()
        for (_, before, old), (_, name, new) in zip(shares, shares[1:]):
            if old != new:
                want[name, scenario, agent] = (before, old, new, "improved" if new > old else "regressed")
    assert want == {tuple(r)[:3]: tuple(r)[3:] for r in run_files.score_regressions(files).collect()}
    stored = next(tmp_path.iterdir())
    assert spark.read.parquet(str(stored / "scores")).select("file_name").distinct().count() == len(
        {name for name, r in found if found[name, r].status == "scored"})


def test_supplied_banks(spark, files, sf_small, tmp_path):
    runs = spark.read.parquet(f"{sf_small}/agent_runs.parquet")
    text = files.where("file_name = 'f'").first().content
    canonical = json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"))
    hashes = [None, " ", "00", hashlib.sha256(text.encode()).hexdigest(), f" {hashlib.sha256(canonical.encode()).hexdigest().upper()} "]
    answers = [{"scenario_id": "A", "actual_answer_naked": "hub", "evaluation_judgement_naked": True}]
    made_up = spark.createDataFrame([{"run_id": f"r{i}", "scenarios_sha256": h, "per_question": answers} for i, h in enumerate(hashes)], runs.schema)
    runs = runs.unionByName(made_up)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in run_files.score_supplied_banks(runs, files, str(tmp_path)).collect()}
    want = {}
    for f in files.where("kind = 'bank'").collect():
        bank = parsed(f.content, list)
        bank = bank if bank is not None and all(isinstance(s, dict) for s in bank) else None
        known = ["", hashlib.sha256(f.content.encode()).hexdigest(),
                 hashlib.sha256(json.dumps(bank, sort_keys=True, separators=(",", ":")).encode()).hexdigest()]
        for r in runs.collect():
            fits = (r.scenarios_sha256 or "").strip(" ").lower() in known
            for agent in AGENTS:
                status = "unreadable" if bank is None else "hash_mismatch" if not fits and not f.override_hash else None
                result = (status, None, None, None) if status else total(scores(bank, [q.asDict() for q in r.per_question]), agent)
                want[f.file_name, r.run_id, agent] = (result[0], bank is not None and not fits and bool(f.override_hash), *result[1:])
    assert found == want
    assert {"unreadable", "hash_mismatch", "rejected", "scored"} == {v[0] for v in want.values()} and any(v[1] for v in want.values())
