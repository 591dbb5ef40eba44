"""Streams fed file by file, stopped half-way and restarted, end where the batch jobs end."""

import os
from collections import defaultdict

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from lotbook.plans import order_jobs, trace_jobs
from lotbook.streaming import jobs as streams
from oracle import rows_of_spark
import upsert_brute


def land_in_parts(df, folder, key, parts):
    """Write ``df`` as ``parts`` files ordered by ``key``; return the file paths in order."""
    bucketed = df.withColumn("_b", F.ntile(parts).over(
        Window.orderBy(key)))
    paths = []
    for i in range(1, parts + 1):
        p = f"{folder}/part-{i:03d}"
        bucketed.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def feed_files(landing, paths, upto):
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = f"{landing}/{os.path.basename(p)}-{f}"
                if not os.path.exists(target):
                    os.link(f"{p}/{f}", target)


def test_stock_stream_latest_out_of_order(spark, sf001, workdir):
    src = spark.read.parquet(f"{sf001}/stock_snapshots.parquet")
    # newest rows land first: late, older rows must not win
    paths = land_in_parts(src.withColumn("_k", -F.unix_micros("snapshot_ts")), f"{workdir}/parts", "_k", 4)
    landing, state = f"{workdir}/landing", f"{workdir}/state"
    feed_files(landing, paths, 2)
    streams.stock_stream_latest(spark, sf001, state, source=landing, max_files=1)
    feed_files(landing, paths, 4)
    got = streams.stock_stream_latest(spark, sf001, state, source=landing, max_files=1)
    best = F.max(F.struct("snapshot_ts", "quantity"))
    want = src.groupBy("product", "batch").agg(best.alias("b")).select(
        "product", "batch", F.col("b.quantity").alias("quantity"), F.col("b.snapshot_ts").alias("snapshot_ts"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_order_report_stream_matches_batch_upsert(spark, sf001, workdir):
    src = spark.read.parquet(f"{sf001}/order_report_lines.parquet")
    # whole reports per file, newest first, so earlier-dated reports arrive late
    reports = sorted((r[0] for r in src.select("report_path").distinct().collect()), reverse=True)
    paths = []
    for i, chunk in enumerate([reports[:6], reports[6:8], reports[8:30], reports[30:]]):
        p = f"{workdir}/parts/part-{i:03d}"
        src.where(F.col("report_path").isin(chunk)).coalesce(1).write.parquet(p)
        paths.append(p)
    landing, state = f"{workdir}/landing", f"{workdir}/state"
    feed_files(landing, paths, 2)
    streams.order_report_stream_upsert(spark, sf001, state, source=landing, max_files=1)
    feed_files(landing, paths, 4)
    got = streams.order_report_stream_upsert(spark, sf001, state, source=landing, max_files=1)
    assert rows_of_spark(got) == rows_of_spark(order_jobs.order_lines_upsert(spark, sf001))
    lines = defaultdict(list)
    for r in order_jobs.collapsed_with_dates(spark, sf001).collect():
        lines[r.report_date, r.report_path].append(r.asDict())
    _, rejected = upsert_brute.apply_reports([(*report, rows) for report, rows in lines.items()])
    log = streams.order_lines_stream_rejections(spark, sf001, state, source=landing, max_files=1).collect()
    assert rejected and {r.report_path: r.ambiguous_rows for r in log} == rejected and all(r.reason for r in log)


def test_trace_stream_appends_each_line_once(spark, sf001, workdir):
    od = spark.read.parquet(f"{sf001}/order_documents.parquet")
    bd = spark.read.parquet(f"{sf001}/batch_documents.parquet")
    o_paths = land_in_parts(od, f"{workdir}/op", "response_id", 2)
    b_paths = land_in_parts(bd, f"{workdir}/bp", "response_id", 3)
    ol, bl, state = f"{workdir}/ol", f"{workdir}/bl", f"{workdir}/state"
    feed_files(ol, o_paths, 1)
    feed_files(bl, b_paths, 2)
    streams.trace_stream_append(spark, sf001, state, order_source=ol, batch_source=bl, max_files=1)
    feed_files(ol, o_paths, 2)
    feed_files(bl, b_paths, 3)
    got = streams.trace_stream_append(spark, sf001, state, order_source=ol, batch_source=bl, max_files=1)
    assert rows_of_spark(got) == rows_of_spark(trace_jobs.batch_trace(spark, sf001))


def test_daily_sales_stream_counts_copies_once(spark, sf001, workdir):
    src = spark.read.parquet(f"{sf001}/order_report_lines.parquet")
    paths = land_in_parts(src, f"{workdir}/parts", "report_path", 3)
    landing, state = f"{workdir}/landing", f"{workdir}/state"
    feed_files(landing, paths, 3)
    got = streams.daily_sales_stream(spark, sf001, state, source=landing, max_files=1)
    from lotbook.functions.dates import serial_to_date
    from lotbook.operators.routing import route, routes_for
    from lotbook.operators.keys import sum_or_zero
    rows = src.dropDuplicates(["report_path", "row_no"]).where(
        F.col("order_serial").isNotNull() & ~F.isnan("order_serial")).withColumn("order_date", serial_to_date("order_serial"))
    want = route(rows, routes_for(spark.read.parquet(f"{sf001}/routes.parquet"), "sales")).groupBy(
        "order_date", "product_group").agg(sum_or_zero("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("null_safe", [False, True])
def test_order_report_stream_in_date_order(spark, sf001, workdir, null_safe):
    src = spark.read.parquet(f"{sf001}/order_report_lines.parquet")
    reports = sorted(r[0] for r in src.select("report_path").distinct().collect())
    paths = []
    for i, chunk in enumerate([reports[:20], reports[20:21], reports[21:40], reports[40:]]):
        p = f"{workdir}/parts/part-{i:03d}"
        src.where(F.col("report_path").isin(chunk)).coalesce(1).write.parquet(p)
        paths.append(p)
    landing, state = f"{workdir}/landing", f"{workdir}/state"
    feed_files(landing, paths, 4)
    got = streams.order_report_stream_upsert(spark, sf001, state, source=landing, max_files=1, null_safe=null_safe)
    job = order_jobs.order_lines_upsert_null_safe if null_safe else order_jobs.order_lines_upsert
    assert rows_of_spark(got) == rows_of_spark(job(spark, sf001))


@pytest.mark.parametrize("name", ["stock_stream_latest", "daily_sales_stream"])
def test_stream_results_match_sql_statement(spark, data_root, workdir, name):
    from oracle import diff
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        got = getattr(streams, name)(spark, d, f"{workdir}/{sf}")
        assert diff(got, getattr(streams, name.upper() + "_SQL"), d) == ""
