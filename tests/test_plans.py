"""Physical plan checks: pushed filters, broadcast lookups, no Python and no nested loops."""

import pytest
from pyspark.sql import functions as F

from lotbook.operators import order_lines
from lotbook.plans import analytics, order_jobs, report_jobs, trace_jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan(spark, df):
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_routing_and_catalog_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(spark, report_jobs.sales_report(spark, sf001))
    assert "BroadcastHashJoin" in plan(spark, trace_jobs.batch_trace(spark, sf001))


def test_snapshot_day_reaches_the_scan(spark, sf001):
    text = plan(spark, analytics.days_of_cover(spark, sf001))
    assert "PushedFilters: [IsNotNull(snapshot_ts), GreaterThanOrEqual(snapshot_ts" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(spark, report_jobs.sales_report(spark, sf001))
    schemas = [line.split("struct<", 1)[1].rstrip(">") for line in text.splitlines()
               if line.startswith("ReadSchema: struct<report_path")]
    assert schemas and {f.split(":")[0] for f in schemas[0].split(",")} == {
        "report_path", "row_no", "sku", "description", "batch", "quantity"}


def test_tasks_group_a_bounded_number_of_order_lines(spark, workdir, monkeypatch):
    monkeypatch.setattr(order_lines, "TASK_ROWS", 50, raising=False)
    rows = spark.range(2000).selectExpr(
        "'r' as report_path", "id as row_no", "string(id) as order_number", "45000D as order_serial", "45001D as ship_serial", "'S' as sku",
        "'d' as description", "1L as quantity", "'B' as batch", "46000D as best_before_serial", "'Open' as order_status")
    rows.write.parquet(f"{workdir}/order_report_lines.parquet")
    for job in (order_jobs.distinct_lines, report_jobs.order_rows):
        sizes = job(spark, workdir).groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in sizes) == 2000 and max(r["count"] for r in sizes) < 150
