"""Batches that will expire unsold, and what explains the gaps in their mass balance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.functions.text import strip_ws
from lotbook.operators import stock as st
from lotbook.operators.expiry import expected_sales
from lotbook.operators.keys import sum_or_zero
from lotbook.operators.reports import SELLABLE_MARKER
from lotbook.plans import analytics
from lotbook.plans.allocation_jobs import BATCHLESS_SALES_ALLOCATION_SQL, batchless_sales_allocation
from lotbook.plans.order_jobs import latest_order_line_state
from lotbook.plans.sql_fragments import LATEST_STATE, serial, utc_day
from lotbook.sources.tables import bounded_broadcast, read_table

DEMAND_DAYS = 28


def expected_write_offs(spark: SparkSession, data_dir: str, day: str = analytics.DEFAULT_DAY) -> DataFrame:
    """Units per batch in stock on ``day`` that pass their best-before unsold if demand stays that of the last four weeks.

    A snapshot's product counts for the catalog SKUs of that name, whatever its
    case and outer blanks. Batches without a best-before are left out.
    """
    today = dt.date.fromisoformat(str(day))
    name = F.lower(strip_ws("product"))
    skus = bounded_broadcast(read_table(spark, data_dir, "catalog", ["sku", "product_name"])
                             .select(F.lower(strip_ws("product_name")).alias("_name"), "sku"))
    snapshots = (read_table(spark, data_dir, "stock_snapshots", st.SNAPSHOT_COLUMNS).where("batch is not null")
                 .join(skus, name == F.col("_name")).withColumn("product", F.col("sku")).drop("sku", "_name"))
    stock = (st.closing_stock_on(snapshots, today).where("quantity > 0")
             .select(F.col("product").alias("sku"), "batch", F.col("quantity").alias("stock")))
    demand = (latest_order_line_state(spark, data_dir)
              .where(~F.col("status").eqNullSafe("Cancelled") & F.col("order_date").between(today - dt.timedelta(DEMAND_DAYS - 1), today))
              .groupBy("sku").agg(F.greatest(F.lit(0), sum_or_zero("quantity")).alias("demand")))
    days_left = F.greatest(F.lit(0), F.datediff("best_before", F.lit(today)))
    batches = (stock.join(analytics.batch_best_before(spark, data_dir).where("best_before is not null"), "batch").join(demand, "sku", "left")
               .withColumn("demand", F.coalesce("demand", F.lit(0)).cast("bigint"))
               .withColumn("sellable", F.floor(F.col("demand") * days_left / DEMAND_DAYS)))
    return expected_sales(batches).select("sku", "batch", "best_before", "stock", "demand", "expected_sold", "expected_write_off")


def _repeated(lines: DataFrame, batch: str, name: str) -> DataFrame:
    """Units per SKU and batch in all copies but one of lines that are equal in every column."""
    copies = lines.groupBy(*lines.columns).agg((F.count(F.lit(1)) - 1).alias("_more")).where("_more > 0")
    return copies.select("sku", F.col(batch).alias("batch"), (F.col("qty") * F.col("_more")).alias(name))


def mass_balance_explained(spark: SparkSession, data_dir: str, start_day: str = analytics.BALANCE_START,
                           end_day: str = analytics.BALANCE_END) -> DataFrame:
    """How much of each batch's mass balance gap comes from sales without a batch and from lines reported twice.

    Each of these lowers the gap, so adding them back leaves what is unexplained.
    """
    start, end = (dt.date.fromisoformat(str(day)) for day in (start_day, end_day))
    balance = analytics.batch_mass_balance(spark, data_dir, start, end).select("sku", "batch", "gap", F.lit(True).alias("balanced"))
    sales = (batchless_sales_allocation(spark, data_dir, start + dt.timedelta(1), end)
             .select("sku", "batch", F.col("units").alias("batchless_sales")))
    receipts = _repeated(analytics.receipts_between(spark, data_dir, start, end), "batch", "repeated_receipts")
    returns = _repeated(analytics.sellable_returns_between(spark, data_dir, start, end), "lot_nr", "repeated_returns")
    rows = balance
    for part in (sales, receipts, returns):
        rows = rows.unionByName(part.where("batch is not null"), allowMissingColumns=True)
    known = ["batchless_sales", "repeated_receipts", "repeated_returns"]
    sums = rows.groupBy("sku", "batch").agg(*[sum_or_zero(c).alias(c) for c in ["gap", *known]], F.max("balanced").alias("balanced"))
    return (sums.where("balanced or batchless_sales != 0 or repeated_receipts != 0 or repeated_returns != 0")
            .select("sku", "batch", "gap", *known, sum((F.col(c) for c in known), F.col("gap")).alias("unexplained")))


# The jobs restated in plain SQL (DuckDB over the landed tables). The first sells batch by batch, in order.
EXPECTED_WRITE_OFFS_SQL = f"""WITH RECURSIVE s AS (SELECT c.sku, k.batch, k.quantity, k.snapshot_ts FROM stock_snapshots k
  JOIN catalog c ON lower(trim(c.product_name)) = lower(trim(k.product))
  WHERE k.batch IS NOT NULL AND {utc_day('k.snapshot_ts')} = DATE '{analytics.DEFAULT_DAY}'),
k AS (SELECT sku, batch, max(quantity) AS stock FROM s
      WHERE snapshot_ts = (SELECT max(t.snapshot_ts) FROM s t WHERE t.sku = s.sku AND t.batch = s.batch) GROUP BY ALL HAVING max(quantity) > 0),
bb AS (SELECT batch, min({serial('best_before_serial')}) AS best_before FROM inbound_lines GROUP BY batch),
d AS (SELECT sku, greatest(0, coalesce(sum(quantity), 0)) AS demand FROM {LATEST_STATE}
      WHERE status IS DISTINCT FROM 'Cancelled' AND order_date > DATE '{analytics.DEFAULT_DAY}' - 28
        AND order_date <= DATE '{analytics.DEFAULT_DAY}' GROUP BY sku),
n AS (SELECT k.*, bb.best_before, CAST(coalesce(d.demand, 0) AS BIGINT) AS demand,
        CAST(coalesce(d.demand, 0) AS BIGINT) * greatest(0, bb.best_before - DATE '{analytics.DEFAULT_DAY}') // 28 AS sellable,
        row_number() OVER (PARTITION BY k.sku ORDER BY bb.best_before, k.batch) AS i
      FROM k JOIN bb USING (batch) LEFT JOIN d ON d.sku = k.sku WHERE bb.best_before IS NOT NULL),
r AS (SELECT *, least(stock, sellable) AS sold, least(stock, sellable) AS sold_so_far FROM n WHERE i = 1
      UNION ALL SELECT n.*, least(n.stock, n.sellable - r.sold_so_far), r.sold_so_far + least(n.stock, n.sellable - r.sold_so_far)
      FROM r JOIN n ON n.sku = r.sku AND n.i = r.i + 1)
SELECT sku, batch, best_before, stock, demand, CAST(sold AS BIGINT) AS expected_sold, CAST(stock - sold AS BIGINT) AS expected_write_off FROM r"""


def _repeats(table: str, batch: str, day: str, columns: str, condition: str = "true") -> str:
    return f"""(SELECT sku, batch, sum(units) AS units FROM (
    SELECT sku, {batch} AS batch, qty * (count(*) - 1) AS units FROM {table}
    WHERE {batch} IS NOT NULL AND {serial(day)} > DATE '{analytics.BALANCE_START}' AND {serial(day)} <= DATE '{analytics.BALANCE_END}'
      AND {condition} GROUP BY {columns}) GROUP BY sku, batch)"""


_RECEIPTS = _repeats("inbound_lines", "batch", "inbound_serial", "report_path, sku, qty, inbound_serial, inbound_lines.batch, best_before_serial")
_RETURNS = _repeats("return_lines", "lot_nr", "return_serial",
                    "report_path, description, return_serial, sku, qty, lot_nr, webshop_order_id, sellable, return_cause",
                    f"contains(sellable, '{SELLABLE_MARKER}')")
MASS_BALANCE_EXPLAINED_SQL = f"""WITH m AS ({analytics.BATCH_MASS_BALANCE_SQL}),
a AS (SELECT sku, batch, sum(units) AS units FROM ({BATCHLESS_SALES_ALLOCATION_SQL})
      WHERE batch IS NOT NULL AND ship_date > DATE '{analytics.BALANCE_START}' AND ship_date <= DATE '{analytics.BALANCE_END}' GROUP BY ALL),
i AS {_RECEIPTS}, r AS {_RETURNS},
k AS (SELECT sku, batch FROM m UNION SELECT sku, batch FROM a WHERE units <> 0
      UNION SELECT sku, batch FROM i WHERE units <> 0 UNION SELECT sku, batch FROM r WHERE units <> 0),
v AS (SELECT k.sku, k.batch, coalesce(m.gap, 0) AS gap, coalesce(a.units, 0) AS a, coalesce(i.units, 0) AS i, coalesce(r.units, 0) AS r FROM k
      {' '.join(f'LEFT JOIN {t} ON {t}.sku IS NOT DISTINCT FROM k.sku AND {t}.batch = k.batch' for t in 'mair')})
SELECT sku, batch, CAST(gap AS BIGINT) AS gap, CAST(a AS BIGINT) AS batchless_sales, CAST(i AS BIGINT) AS repeated_receipts,
  CAST(r AS BIGINT) AS repeated_returns, CAST(gap + a + i + r AS BIGINT) AS unexplained FROM v"""
