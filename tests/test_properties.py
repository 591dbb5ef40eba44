"""Property tests over small generated tables (made-up rows)."""

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lotbook.operators import order_lines as ol
from lotbook.operators import stock

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
LINE_SCHEMA = ("report_path STRING, row_no BIGINT, order_id STRING, order_date DATE, ship_date DATE, sku STRING, "
               "description STRING, quantity BIGINT, batch STRING, best_before DATE, status STRING")
D1, D2 = dt.date(2024, 6, 3), dt.date(2024, 6, 9)



def maybe(strategy):
    return st.one_of(st.none(), strategy)


line = st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["O1", "O2"]), maybe(st.just(D1)),
                 maybe(st.just(D2)), st.sampled_from(["S1", "S2"]), st.just("d"),
                 maybe(st.integers(0, 5)), maybe(st.sampled_from(["B1", "B2"])), maybe(st.just(D2)),
                 st.sampled_from(["Open", "Shipped"]))


def frame(spark, rows):
    data = [(r[0], i, *r[1:]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, LINE_SCHEMA)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=st.lists(line, max_size=14))
def test_collapse_idempotent_and_conserving(spark, rows):
    df = frame(spark, rows)
    once = ol.collapse_duplicates(df)
    twice = ol.collapse_duplicates(once.withColumn("row_no", once["quantity"] * 0))
    assert bag(once) == bag(twice)
    kept = ol.collapse_duplicates(df, null_keys="keep")
    total = sum(r[6] or 0 for r in rows)
    assert sum(r.quantity or 0 for r in kept.collect()) == total


@SETTINGS
@given(rows=st.lists(line, max_size=14))
def test_collapse_ignores_partitioning(spark, rows):
    df = frame(spark, rows)
    assert bag(ol.collapse_duplicates(df.repartition(1))) == bag(ol.collapse_duplicates(df.repartition(5)))


snap = st.tuples(st.sampled_from(["P", "Q"]), maybe(st.sampled_from(["B1", "B2"])), st.integers(0, 50))


@SETTINGS
@given(opening=st.lists(snap, max_size=6, unique_by=lambda r: r[:2]),
       closing=st.lists(snap, max_size=6, unique_by=lambda r: r[:2]))
def test_stock_change_laws(spark, opening, closing):
    t1 = dt.datetime(2024, 6, 3, 23, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 6, 9, 23, tzinfo=dt.timezone.utc)
    rows = [(p, b, q, t1) for p, b, q in opening] + [(p, b, q, t2) for p, b, q in closing]
    df = spark.createDataFrame(rows, "product STRING, batch STRING, quantity BIGINT, snapshot_ts TIMESTAMP")
    fwd = {(r.product, r.batch): r for r in stock.stock_change(df, D1, D2).collect()}
    back = {(r.product, r.batch): r for r in stock.stock_change(df, D2, D1).collect()}
    assert fwd.keys() == back.keys() == {r[:2] for r in opening} | {r[:2] for r in closing}
    for k, r in fwd.items():
        assert r.quantity_start + r.change == r.quantity_end
        assert back[k].change == -r.change


def test_duplicate_option_raises(spark):
    t = dt.datetime(2024, 6, 3, 23, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("P", "B", 1, t), ("P", "B", 2, t)],
                               "product STRING, batch STRING, quantity BIGINT, snapshot_ts TIMESTAMP")
    with pytest.raises(stock.DuplicateSnapshotError):
        stock.stock_change(df, D1, D2, duplicates="error")
