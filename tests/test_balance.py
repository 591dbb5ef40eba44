"""Expected write-offs, explained balances and traces that forget recipients."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from lotbook.operators.expiry import expected_sales
from lotbook.operators.trace import TRACE_COLUMNS, TRACE_SCHEMA_DDL, without_expired_recipients
from lotbook.plans import balance_jobs, trace_jobs
from lotbook.sinks.tables import VersionedTable
from oracle import diff, rows_of_spark


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_jobs_equal_their_sql(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    assert diff(balance_jobs.expected_write_offs(spark, d), balance_jobs.EXPECTED_WRITE_OFFS_SQL, d) == ""
    assert diff(balance_jobs.mass_balance_explained(spark, d), balance_jobs.MASS_BALANCE_EXPLAINED_SQL, d) == ""
    assert diff(trace_jobs.trace_privacy_expiry(spark, d), trace_jobs.TRACE_PRIVACY_EXPIRY_SQL, d) == ""


def test_batches_sell_in_order_of_expiry(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    for sku in "abcdef":
        demand, sold = rng.choice([0, 3, 40, 300]), 0
        for i, days in enumerate(sorted(rng.choices([0, 0, 5, 30, 90, 200], k=9))):
            stock, sellable = rng.randint(1, 90), demand * days // 28
            rows.append((sku, f"b{i}", dt.date(2024, 1, 1) + dt.timedelta(days), stock, sellable))
            expected[sku, f"b{i}"] = min(stock, sellable - sold)
            sold += expected[sku, f"b{i}"]
    rng.shuffle(rows)
    found = expected_sales(spark.createDataFrame(rows, "sku string, batch string, best_before date, stock long, sellable long")).collect()
    assert {(r.sku, r.batch): r.expected_sold for r in found} == expected
    assert all(r.expected_sold + r.expected_write_off == r.stock for r in found)


def test_only_readable_past_dates_expire(spark):
    """The recipient is made up for the test."""
    dates = ["2025-03-30", "2025-03-31", "2025-03-30T10:00", "2024-02-30", "soon", "", None]
    line = {"order_id": "1", "first_name": "Test", "email": "test@example.com", "country": "NL", "quantity": 2}
    trace = spark.createDataFrame([{**line, "batch_bestbeforedate": d} for d in dates], TRACE_SCHEMA_DDL)
    found = without_expired_recipients(trace, "2025-03-31").collect()
    assert [r.batch_bestbeforedate for r in found if r.email is None and r.first_name is None] == ["2025-03-30", "2025-03-30T10:00"]
    assert all((r.country, r.quantity) == ("NL", 2) for r in found)


def test_no_older_version_names_recipients(spark, sf001, workdir):
    named = trace_jobs.batch_trace(spark, sf001)
    table = VersionedTable(spark, workdir, keep=1)
    trace_jobs.append_trace(spark, sf001, workdir, keep=1)
    trace_jobs.forget_recipients(table, "2025-03-31")
    first = rows_of_spark(table.read(TRACE_SCHEMA_DDL))
    trace_jobs.forget_recipients(table, "2025-03-31")
    assert rows_of_spark(table.read(TRACE_SCHEMA_DDL)) == first
    version, = os.listdir(f"{workdir}/data/_parts")
    stored = spark.read.schema(TRACE_SCHEMA_DDL).parquet(f"{workdir}/data/_parts/{version}").select(*TRACE_COLUMNS)
    assert rows_of_spark(stored) == first
    totals = lambda df: rows_of_spark(df.groupBy("product_name", "batch_title", "country").agg(F.count("*"), F.sum("quantity")))
    assert totals(stored) == totals(named)


def test_versions_of_earlier_runs_are_named_not_removed(spark, workdir):
    """The lines are made up for the test."""
    lines = spark.createDataFrame([{"run_id": run, "email": "test@example.com", "batch_bestbeforedate": "2020-01-01"} for run in ("a", "b/c", None)],
                                  f"run_id string, {TRACE_SCHEMA_DDL}")
    old = VersionedTable(spark, workdir).commit_parts(lines, "run_id")
    with pytest.raises(RuntimeError, match=os.path.basename(old)):
        trace_jobs.forget_recipients(VersionedTable(spark, workdir, keep=1), "2025-03-31")
    assert [r.email for r in VersionedTable(spark, workdir).read().collect()] == [None] * 3
