import datetime as dt
import random

from pyspark.sql import functions as F

from lotbook.operators.linkage import last_open_before, link_returns
from lotbook.plans import return_jobs

LINE = "order_id string, sku string, batch string, units long, day date"


def test_each_closing_row_takes_the_last_open_one(spark):
    rng = random.Random(8)
    opening = [(rng.choice("ab"), rng.randrange(30), i) for i in range(60)]
    closing = [(rng.choice("abc"), rng.choice([*range(30), None]), i) for i in range(70)]
    expected = set()
    for key in "abc":
        rows = [(day, 0, i) for k, day, i in opening if k == key] + [(99 if day is None else day, 1, i) for k, day, i in closing if k == key]
        stack = []
        for _, closes, i in sorted(rows):
            if not closes:
                stack.append(i)
            elif stack:
                expected.add((stack.pop(), i))
    found = last_open_before(spark.createDataFrame(opening + [(None, 1, 99)], "k string, day int, line_no long"),
                             spark.createDataFrame(closing + [(None, 2, 99)], "k string, day int, return_no long"), ["k"])
    assert {tuple(r) for r in found.collect()} == expected


def test_passes_and_units(spark):
    day = lambda n: dt.date(2024, 1, n)
    lines = [("o1", "cola", "L1", 2, day(1)), ("o2", "cola", "L1", 5, day(2)), ("o3", "cola", "L1", 5, day(9)), ("o4", "beer", "L2", 3, day(1)),
             ("o5", "cola", "L1", 4, None), ("o6", "wine", "L3", 2, day(1)), ("o7", "wine", "L4", 1, day(3)), (None, None, None, 1, day(1))]
    returns = [("o4", "beer", "L2", 1, day(5)),  # right: leaves two units of o4
               ("o4", "cola", "L2", 2, day(5)),  # the order is right, the article wrong
               (None, "cola", "L1", 5, day(5)), ("x", "cola", "L1", 1, day(5)), ("x", "cola", "L1", 1, day(5)),
               (None, "wine", None, 1, day(4)), (None, "wine", "L3", 3, day(4)), ("x", None, None, 1, None), (None, "beer", "L2", 0, day(9))]
    found = link_returns(spark.createDataFrame([(*r, i) for i, r in enumerate(returns)], LINE + ", n int"), spark.createDataFrame(lines, LINE))
    got = {r.n: (r.linked_order_id, r.linked_by) for r in found.collect()}
    assert got.pop(3)[0] == "o1" or got[4][0] == "o1"
    got.pop(4)
    assert got == {1: ("o4", "order and batch"), 2: ("o2", "article, batch and units"), 5: ("o7", "article and units"), 6: (None, None), 7: (None, None)}


def test_no_line_takes_back_more_than_it_sold(spark, data_root):
    for sf in ("sf0.01", "odd"):
        found = return_jobs.return_order_matches(spark, f"{data_root}/{sf}").cache()
        linked = found.where("order_id is not null")
        assert linked.count() == linked.select("order_id", "linked_sku", "linked_batch").distinct().count() > 0
        assert linked.where("returned < shipped").isEmpty()
        returned = (return_jobs.return_lines(spark, f"{data_root}/{sf}").where("units > 0").join(found.select("report_path").distinct(), "report_path"))
        sold = return_jobs.shipped_lines(spark, f"{data_root}/{sf}").groupBy("order_id", "sku", "batch").agg(F.sum("units").alias("sold"))
        over = linked.join(sold, (sold.order_id == linked.order_id) & sold.sku.eqNullSafe(linked.linked_sku) & sold.batch.eqNullSafe(linked.linked_batch))
        assert over.where("units > sold").isEmpty() and returned.count() >= found.count()
