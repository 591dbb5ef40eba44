"""Returned lines linked to the order lines they probably came from.

Returns and order lines are compared in passes, the strictest first. In a pass
only rows that agree on its columns can meet. Each return takes the line shipped
last before it that no other return has taken, as brackets in a text close the
nearest open one: a line opens a bracket on the day it ships, a return closes
one. The depth of brackets is a running count, and a closing bracket belongs to
the opening one before it at the same depth. So a pass reads its rows in order,
and no pairs are formed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotbook.operators.keys import sum_or_zero
from lotbook.sinks.scratch import materialize

#: Name of a pass, and the columns on which return and order line agree there.
PASSES = [
    ("order and batch", ["order_id", "batch"]),
    ("article, batch and units", ["sku", "batch", "units"]),
    ("article and batch", ["sku", "batch"]),
    ("article and units", ["sku", "units"]),
]


def last_open_before(opening: DataFrame, closing: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs ``(line_no, return_no)``: each closing row with the nearest opening row before it that is still open.

    Both have the ``keys`` and a ``day``; opening rows have ``line_no``, closing
    ones ``return_no``. Rows with a NULL key meet nobody. On one day opening
    comes first; a closing row without a day comes last.
    """
    rows = opening.select(*keys, "day", "line_no").unionByName(closing.select(*keys, "day", "return_no"), allowMissingColumns=True).dropna(subset=keys)
    in_time = [F.asc_nulls_last("day"), F.asc_nulls_last("line_no"), "return_no"]
    closes = F.col("return_no").isNotNull()
    depth = F.sum(F.when(closes, -1).otherwise(1)).over(Window.partitionBy(*keys).orderBy(*in_time).rowsBetween(Window.unboundedPreceding, 0))
    levels = rows.withColumn("level", depth + F.when(closes, 1).otherwise(0))
    before = F.lag("line_no").over(Window.partitionBy(*keys, "level").orderBy(*in_time))
    return levels.select(before.alias("line_no"), "return_no").where("line_no is not null and return_no is not null")


def link_returns(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Returns whose order id is missing or wrong, each with at most one order line.

    ``returns`` has order_id, sku, batch, units and day, and any other columns,
    which are kept; ``lines`` has order_id, sku, batch, units and day, the day of
    shipment. An id is wrong if no line of that order has the SKU. A line is
    linked once at most, only to a return on or after its day, and only if it
    sold as many units, less those that came back under its own order id.
    Returns without a line have NULLs in ``linked_order_id``, ``linked_sku``,
    ``linked_batch``, ``shipped`` and ``linked_by``, the pass that found it.
    Returns of no units are left out.
    """
    sold = lines.where("day is not null").groupBy("order_id", "sku", "batch").agg(sum_or_zero("units").alias("sold"), F.max("day").alias("day"))
    named = lines.select("order_id", "sku").distinct().withColumn("right", F.lit(True))
    judged = returns.where("units > 0").join(named, ["order_id", "sku"], "left")
    returned = judged.where("right").groupBy("order_id", "sku").agg(F.sum("units").alias("returned"))
    open_lines = materialize(
        sold.join(returned, ["order_id", "sku"], "left").withColumn("units", F.col("sold") - F.coalesce("returned", F.lit(0)))
        .where("units > 0").select(F.monotonically_increasing_id().alias("line_no"), "order_id", "sku", "batch", "units", "day"), "sold-lines")
    wrong = materialize(judged.where("right is null").drop("right").withColumn("return_no", F.monotonically_increasing_id()), "returns-to-link")
    links: list[DataFrame] = []
    for name, keys in PASSES:
        left, right = open_lines, wrong
        if links:
            known = reduce(DataFrame.union, links)
            left, right = left.join(known, "line_no", "left_anti"), right.join(known, "return_no", "left_anti")
        pairs = last_open_before(left, right, keys)
        enough = (pairs.join(open_lines.select("line_no", F.col("units").alias("sold")), "line_no")
                  .join(wrong.select("return_no", "units"), "return_no").where("units <= sold"))
        links.append(materialize(enough.select("line_no", "return_no", F.lit(name).alias("linked_by")), "return-links"))
    found = open_lines.select("line_no", F.col("order_id").alias("linked_order_id"), F.col("sku").alias("linked_sku"),
                              F.col("batch").alias("linked_batch"), F.col("day").alias("shipped"))
    linked = reduce(DataFrame.union, links).join(found, "line_no").drop("line_no")
    return wrong.join(linked, "return_no", "left").drop("return_no")
