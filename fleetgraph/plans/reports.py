"""Run reports over the fleet graph."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgraph.plans.competency import COMPETENCY_QUERIES
from fleetgraph.sources.tables import Fleet


def competency_report(g: Fleet, output: str | None = None, parallelism: int = 4) -> DataFrame:
    """Status, row count and output columns of each competency query, in query order.

    A query passes when it completes, zero rows included; a failure is reported and the
    others still run.  With ``output`` the report is appended there with its run time.
    """
    spark = g.spark

    def run(query_id, fn):
        try:
            df = fn(g)
            return (query_id, "passed", df.count(), ", ".join(df.columns))
        except Exception as exc:
            return (query_id, "failed", None, f"{type(exc).__name__}")

    # The eleven counts are independent Spark jobs; a few threads let the scheduler run them
    # side by side.  Results keep query order.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(lambda q: run(q[0], q[2]), COMPETENCY_QUERIES))
    report = spark.createDataFrame(rows, "query_id string, status string, row_count bigint, columns string")
    report = report.withColumn("columns", F.when(F.col("status") == "passed", F.col("columns")))
    if output:
        report.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(output)
    return report
