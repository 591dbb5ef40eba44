"""Sales without a batch, spread over the batches that were in stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.operators.allocation import allocate
from lotbook.operators.keys import sum_or_zero
from lotbook.plans import order_jobs, stock_jobs
from lotbook.plans.analytics import batch_best_before, product_skus
from lotbook.plans.sql_fragments import LATEST_STATE, serial
from lotbook.sinks.scratch import materialize


def batchless_sales_allocation(spark: SparkSession, data_dir: str, first_day: dt.date | None = None,
                               last_day: dt.date | None = None) -> DataFrame:
    """Shipped order lines without a batch, served from the stock of the evening before, first-expired first.

    What other lines took from a batch on the day is not there for these;
    expired batches are not used. Orders of a day are served by ascending id.
    Days are served apart, so ship dates may be limited to a period.
    """
    lines = order_jobs.latest_order_line_state(spark, data_dir).where("sku is not null and ship_date is not null")
    if first_day is not None:
        lines = lines.where(F.col("ship_date") >= F.lit(first_day))
    if last_day is not None:
        lines = lines.where(F.col("ship_date") <= F.lit(last_day))
    shipped = materialize(lines
                          .groupBy("ship_date", "sku", "batch", F.when(F.col("batch").isNull(), F.col("order_id")).alias("order_id"))
                          .agg(sum_or_zero("quantity").alias("units")), "shipped-units")
    demand = shipped.where("batch is null and units > 0").drop("batch")
    taken = shipped.where("batch is not null").select("ship_date", "sku", "batch", F.col("units").alias("taken"))
    in_stock = (stock_jobs.daily_closing_stock(spark, data_dir).where("batch is not null").join(product_skus(spark, data_dir), "product")
                .groupBy(F.date_add("stock_date", 1).alias("ship_date"), F.col("map_sku").alias("sku"), "batch")
                .agg(sum_or_zero("quantity").alias("stock")))
    supply = (in_stock.join(demand.select("ship_date", "sku").distinct(), ["ship_date", "sku"], "left_semi")
              .join(taken, ["ship_date", "sku", "batch"], "left").join(batch_best_before(spark, data_dir), "batch", "left")
              .withColumn("units", F.col("stock") - F.coalesce("taken", F.lit(0)))
              .where("units > 0 and (best_before is null or best_before >= ship_date)"))
    return allocate(demand, supply, ["ship_date", "sku"], ["order_id"], ["best_before", "batch"]).select(
        "ship_date", "sku", "order_id", "batch", "best_before", "units")


# Plain-SQL statement: every order of a day and SKU against every batch, by overlap of their running totals.
BATCHLESS_SALES_ALLOCATION_SQL = f"""WITH l AS {LATEST_STATE},
q AS (SELECT ship_date, sku, order_id, sum(quantity) AS units FROM l
      WHERE batch IS NULL AND sku IS NOT NULL AND ship_date IS NOT NULL GROUP BY ALL HAVING sum(quantity) > 0),
d AS (SELECT *, sum(units) OVER (PARTITION BY ship_date, sku ORDER BY order_id) AS high FROM q),
bb AS (SELECT batch, min({serial('best_before_serial')}) AS best_before FROM inbound_lines WHERE batch IS NOT NULL GROUP BY batch),
t AS (SELECT ship_date, sku, batch, coalesce(sum(quantity), 0) AS taken FROM l WHERE batch IS NOT NULL GROUP BY ALL),
k AS (SELECT s.stock_date + 1 AS ship_date, c.sku, s.batch, coalesce(sum(s.quantity), 0) AS stock
      FROM ({stock_jobs.DAILY_CLOSING_STOCK_SQL}) s JOIN catalog c ON c.product_name = s.product WHERE s.batch IS NOT NULL GROUP BY ALL),
a AS (SELECT k.ship_date, k.sku, k.batch, bb.best_before, k.stock - coalesce(t.taken, 0) AS units
      FROM k LEFT JOIN t ON t.ship_date = k.ship_date AND t.sku = k.sku AND t.batch = k.batch LEFT JOIN bb ON bb.batch = k.batch
      WHERE k.stock - coalesce(t.taken, 0) > 0 AND (bb.best_before IS NULL OR bb.best_before >= k.ship_date)),
s AS (SELECT *, sum(units) OVER (PARTITION BY ship_date, sku ORDER BY best_before NULLS LAST, batch) AS high FROM a),
m AS (SELECT d.ship_date, d.sku, d.order_id, s.batch, s.best_before,
        least(d.high, s.high) - greatest(d.high - d.units, s.high - s.units) AS units
      FROM d JOIN s ON s.ship_date = d.ship_date AND s.sku = d.sku AND s.high > d.high - d.units AND s.high - s.units < d.high)
SELECT ship_date, sku, order_id, batch, best_before, CAST(units AS BIGINT) AS units FROM m
UNION ALL
SELECT d.ship_date, d.sku, d.order_id, NULL, NULL, CAST(d.units - coalesce(sum(m.units), 0) AS BIGINT)
FROM d LEFT JOIN m ON m.ship_date = d.ship_date AND m.sku = d.sku AND m.order_id = d.order_id
GROUP BY d.ship_date, d.sku, d.order_id, d.units HAVING d.units > coalesce(sum(m.units), 0)"""
