import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotbook.operators import stock as st
from lotbook.plans import stock_jobs
from oracle import diff

SCHEMA = "product STRING, batch STRING, quantity BIGINT, snapshot_ts TIMESTAMP"


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


@pytest.fixture
def week(spark):
    rows = [  # made-up snapshots for one week
        ("A", "B1", 100, ts("2024-06-24T23:00:00")), ("A", "B1", 70, ts("2024-06-30T23:59:59")),
        ("A", "B1", 999, ts("2024-07-01T00:00:05")),
        ("A", "B2", 40, ts("2024-06-24T23:00:00")),
        ("A", "B3", 25, ts("2024-06-30T22:00:00")),
        ("C", None, 5, ts("2024-06-24T23:00:00")), ("C", None, 8, ts("2024-06-30T23:00:00")),
        ("D", "B1", None, ts("2024-06-24T23:00:00")), ("D", "B1", 4, ts("2024-06-30T23:00:00")),
        ("E", "B1", 10, ts("2024-06-24T08:00:00")), ("E", "B1", 12, ts("2024-06-24T23:00:00")),
        ("E", "B1", 9, ts("2024-06-30T23:00:00")),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_stock_change_rules(week):
    got = sorted((r.product, r.batch, r.quantity_start, r.quantity_end, r.change)
                 for r in st.stock_change(week, "2024-06-24", "2024-06-30").collect())
    assert got == sorted([("A", "B1", 100, 70, -30), ("A", "B2", 40, 0, -40), ("A", "B3", 0, 25, 25),
                          ("C", None, 5, 8, 3), ("D", "B1", None, 4, None),
                          ("E", "B1", 10, 9, -1), ("E", "B1", 12, 9, -3)], key=str)


def test_swapping_days_negates_change(week):
    a = {(r.product, r.batch, r.quantity_start, r.quantity_end): r.change
         for r in st.stock_change(week, "2024-06-24", "2024-06-30").collect()}
    b = {(r.product, r.batch, r.quantity_end, r.quantity_start): r.change
         for r in st.stock_change(week, "2024-06-30", "2024-06-24").collect()}
    assert a.keys() == b.keys()
    for k, v in a.items():
        assert v is None or v == -b[k]


def test_statement_sections_balance(week):
    rows = st.stock_statement(week, "2024-06-24", "2024-06-30").collect()
    by = {}
    for r in rows:
        by.setdefault((r.product, r.batch), {}).setdefault(r.section, []).append(r.quantity)
    o, c, ch = by[("A", "B2")]["opening"], by[("A", "B2")]["closing"], by[("A", "B2")]["change"]
    assert o[0] + ch[0] == c[0] == 0


def test_scan_reads_only_two_days(spark, sf001):
    df = stock_jobs.stock_change(spark, sf001)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(snapshot_ts" in plan and "LessThan(snapshot_ts" in plan


def test_daily_closing_prefers_largest_at_latest_time(spark):
    rows = [("P", "B", 5, ts("2024-01-01T23:00:00")), ("P", "B", 7, ts("2024-01-01T23:00:00")),
            ("P", "B", None, ts("2024-01-01T23:00:00")), ("P", "B", 99, ts("2024-01-01T10:00:00"))]
    r = st.daily_closing_stock(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert (r.quantity, r.snapshots) == (7, 4)


@pytest.mark.parametrize("name", ["stock_change", "weekly_stock_change", "stock_statement",
                                  "stock_change_by_product", "batches_new_and_gone", "daily_closing_stock",
                                  "duplicate_snapshot_keys", "snapshot_gaps", "stock_jumps"])
def test_matches_sql_statement(spark, data_root, name):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        sql = getattr(stock_jobs, name.upper() + "_SQL")
        assert diff(getattr(stock_jobs, name)(spark, d), sql, d) == ""


def test_weekly_equals_single_week(spark, sf001):
    weekly = stock_jobs.weekly_stock_change(spark, sf001).where(F.col("week_start") == dt.date(2024, 6, 3))
    single = stock_jobs.stock_change(spark, sf001, "2024-06-03", "2024-06-09")
    assert sorted(map(tuple, weekly.drop("week_start").collect()), key=str) == \
        sorted(map(tuple, single.collect()), key=str)


def test_statement_commit_replaces_same_day_pair(spark, sf001, workdir):
    root = f"{workdir}/statement"
    stock_jobs.write_stock_statement(spark, sf001, root)
    stock_jobs.write_stock_statement(spark, sf001, root, "2024-06-10", "2024-06-16")
    again = stock_jobs.write_stock_statement(spark, sf001, root)
    expected = (stock_jobs.stock_statement(spark, sf001).count()
                + stock_jobs.stock_statement(spark, sf001, "2024-06-10", "2024-06-16").count())
    assert again.count() == expected
