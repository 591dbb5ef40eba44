import datetime as dt

from pyspark.sql import functions as F

from lotbook.functions.dates import report_date, serial_to_date, week_bounds, week_start


def test_serial_dates(spark):
    vals = [45460.0, 45460.99, 0.0, -0.5, 60.0, 61.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "s DOUBLE")
    got = [r[0] for r in df.select(serial_to_date("s")).collect()]
    d = dt.date
    assert got == [d(2024, 6, 17), d(2024, 6, 17), d(1899, 12, 30), d(1899, 12, 29), d(1900, 2, 28),
                   d(1900, 3, 1), None, None]


def test_week_bounds():
    assert week_bounds("2024-06-30") == (dt.date(2024, 6, 24), dt.date(2024, 6, 30))
    assert week_bounds("2025-01-01") == (dt.date(2024, 12, 30), dt.date(2025, 1, 5))
    assert week_bounds("2024-06-30", end="2024-07-02") == (dt.date(2024, 6, 24), dt.date(2024, 7, 2))


def test_week_start_column(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 30),), (dt.date(2024, 6, 24),)], "d DATE")
    assert [r[0] for r in df.select(week_start("d")).collect()] == [dt.date(2024, 6, 24)] * 2


def test_report_date_takes_first_real_date(spark):
    paths = ["landing/Order report 2024-06-10 00.csv", "a 2024-13-01 then 2024-02-30 then 2024-06-11.csv",
             "no date.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "p STRING")
    assert [r[0] for r in df.select(report_date("p")).collect()] == [dt.date(2024, 6, 10), dt.date(2024, 6, 11), None]


def test_report_date_is_null_safe(spark):
    df = spark.createDataFrame([(None,)], "p STRING")
    assert df.select(report_date(F.col("p"))).collect()[0][0] is None
