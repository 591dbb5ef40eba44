"""Stock that will not sell before its best-before date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def expected_sales(stock: DataFrame) -> DataFrame:
    """Add ``expected_sold`` and ``expected_write_off`` to ``stock`` (``sku``, ``batch``, ``best_before``, ``stock``, ``sellable``).

    ``sellable`` is what a SKU can sell in all until a batch's best-before.
    Batches sell first-expired first, each up to its stock and to what earlier
    ones leave of that. So sales up to a batch are the stock up to it, less the
    largest excess of stock over ``sellable`` at it or any batch before: running
    sums and minimums, read once in order.
    """
    in_order = Window.partitionBy("sku").orderBy("best_before", "batch")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    totals = stock.withColumn("_stock", F.sum("stock").over(upto))
    sold = totals.withColumn("_sold", F.col("_stock") + F.least(F.lit(0), F.min(F.col("sellable") - F.col("_stock")).over(upto)))
    return (sold.withColumn("expected_sold", F.col("_sold") - F.coalesce(F.lag("_sold").over(in_order), F.lit(0)))
            .withColumn("expected_write_off", F.col("stock") - F.col("expected_sold")).drop("_stock", "_sold"))
