"""Jobs compared with plain SQL over the tables, and with the laws they keep."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lotbook.operators import order_lines as ol
from lotbook.operators.allocation import allocate
from lotbook.operators.suggestions import nearest_routes
from lotbook.plans import allocation_jobs, order_jobs, routing_jobs, stock_jobs
from oracle import diff, rows_of_spark


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_jobs_equal_their_sql(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    assert diff(routing_jobs.route_suggestions(spark, d), routing_jobs.ROUTE_SUGGESTIONS_SQL, d) == ""
    assert diff(allocation_jobs.batchless_sales_allocation(spark, d), allocation_jobs.BATCHLESS_SALES_ALLOCATION_SQL, d) == ""
    assert diff(stock_jobs.stock_change_asof(spark, d, "2024-06-12"), stock_jobs.STOCK_CHANGE_ASOF_SQL, d) == ""


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_every_close_route_is_found(spark):
    """Invented names of few letters, very short ones included, so that most have several close routes."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("ab c", k=rng.choice([1, 2, 4, 7, 12, 20])))
    plain = lambda t: " ".join(t.lower().split())
    routes = [("r", f"g{i}", "description", word() + "a") for i in range(60)]
    texts = {t: i for i, t in enumerate({word() for _ in range(150)} | {r[3].upper() + " " for r in routes[:5]}) if plain(t)}
    found = nearest_routes(spark.createDataFrame([("r", t, 1, i) for t, i in texts.items()], "report string, description string, rows long, quantity long"),
                           spark.createDataFrame(routes, "report string, product_group string, match_on string, match_value string"))
    expected = set()
    for text in texts:
        near = [(edits(plain(text), plain(r[3])), r[1]) for r in routes]
        close = min(near)[0]
        expected |= {(text, g, close) for n, g in near if n == close} if close <= 3 else {(text, None, None)}
    assert {(r.description, r.product_group, r.distance) for r in found.collect()} == expected


def test_allocation_serves_in_order(spark):
    rng = random.Random(6)
    demand = [(g, f"o{i:03d}", rng.randint(1, 9)) for g in "abcd" for i in range(rng.randint(1, 40))]
    supply = [(g, None if i == 7 else i, f"b{i}", rng.randint(1, 30)) for g in "abce" for i in range(8)]
    expected = []
    for g in "abcd":
        left = [[day, batch, n] for h, day, batch, n in sorted(supply, key=lambda s: (s[1] is None, s[1])) if h == g]
        for _, order, n in sorted(d for d in demand if d[0] == g):
            while n:
                day, batch, stock = left[0] if left else (None, None, n)
                expected.append((g, order, day, batch, min(n, stock)))
                n -= expected[-1][-1]
                if left:
                    left[0][2] -= expected[-1][-1]
                    left = left if left[0][2] else left[1:]
    found = allocate(spark.createDataFrame(demand, "g string, o string, units long"),
                     spark.createDataFrame(supply, "g string, day int, batch string, units long"), ["g"], ["o"], ["day", "batch"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_history_gives_the_state_known_on_any_day(spark, data_root):
    for sf in ("sf0.01", "odd"):
        lines = order_jobs.distinct_lines(spark, f"{data_root}/{sf}").cache()
        history = ol.line_history(lines).cache()
        for day in ("2024-02-05", "2024-06-12", "2024-12-31"):
            known = ol.latest_state(lines.where(F.col("report_date") <= F.lit(day).cast("date"))).drop("report_date")
            valid = history.where(f"valid_from <= date'{day}' and (valid_to is null or valid_to > date'{day}')")
            assert rows_of_spark(valid.select(*known.columns)) == rows_of_spark(known)


def test_periods_are_unbroken_and_differ(spark):
    day = lambda n: dt.date(2024, 1, n)
    line = lambda report, path, quantity, status, sku="s": (path, report, "o", None, None, sku, "d", quantity, "b", None, status)
    rows = [line(day(1), "a", 1, "Open"), line(day(2), "b", 1, "Open"), line(day(3), "c1", 9, "Open"), line(day(3), "c2", 2, "Open"),
            line(day(4), "d", 2, "Open", "another line"), line(day(5), "e", 1, "Open"), line(day(5), "e", None, "Sent"), line(day(6), "f", 1, "Open")]
    lines = spark.createDataFrame(rows, "report_path string, report_date date, order_id string, order_date date, ship_date date, sku string, "
                                        "description string, quantity long, batch string, best_before date, status string")
    found = {(r.valid_from.day, r.last_seen.day, r.valid_to and r.valid_to.day, r.quantity, r.status) for r in ol.line_history(lines.where("sku = 's'")).collect()}
    assert found == {(1, 2, 3, 1, "Open"), (3, 3, 5, 2, "Open"), (5, 5, 6, 1, "Open"), (5, 5, 6, None, "Sent"), (6, 6, None, 1, "Open")}


def test_the_current_week_and_given_days(spark, sf001):
    assert stock_jobs.stock_change_asof(spark, sf001, today=None).count() == 0  # the snapshots are of 2024
    given = stock_jobs.stock_change_asof(spark, sf001, "2024-06-30", start_day="2024-06-03", end_day="2024-06-09")
    plain = stock_jobs.stock_change(spark, sf001)
    same = given.where("start_snapshot = '2024-06-03' and end_snapshot = '2024-06-09'").select(*plain.columns)
    assert not rows_of_spark(same) - rows_of_spark(plain) and same.count() > 0
