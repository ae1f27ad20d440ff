"""Physical plans: no Python evaluation, no unbounded pairing, columns pruned at the scan."""

from __future__ import annotations

import re

import pytest

from fleetgraph import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
# Pairs 25 loads with 25 drivers at most: both sides are limited before the product.
BOUNDED_PAIRING = {"hazmat_pairs"}

BATCH_JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                    and getattr(jobs, n).__module__ == "fleetgraph.jobs"
                    and n not in {"load_fleet_tables", "snapshot_graph", "competency_report", "score_agent_runs",
                                  "register_fleet_views"})


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, sf_tiny, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_tiny))
    for node in PYTHON_NODES:
        assert node not in plan, f"{name} evaluates Python: {node}"
    if name not in BOUNDED_PAIRING:
        for node in PAIRING_NODES:
            assert node not in plan, f"{name} pairs rows: {node}"


def test_hazmat_pairing_is_bounded(spark, sf_tiny):
    plan = plan_of(jobs.hazmat_pairs(spark, sf_tiny))
    assert plan.count("TakeOrderedAndProject") >= 3


def test_scan_reads_only_used_columns(spark, sf_tiny):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = jobs.trucks_by_terminal(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<truck_id:string,home_terminal_id:string>" in schemas
    assert "struct<terminal_id:string,name:string>" in schemas


def test_filters_reach_the_scan(spark, sf_tiny):
    plan = plan_of(jobs.drivers_cdl_expiring(spark, sf_tiny))
    assert re.search(r"PushedFilters: \[[^\]]*cdl_expiration_date", plan)
