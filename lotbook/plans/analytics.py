"""Batch analytics across the order, inbound, return and snapshot tables.

These jobs join the movement side (receipts, orders, sellable returns) with
the stock side (end-of-day snapshots). Where several sources feed one result
they are brought to a common shape and unioned before a single aggregate, so
each result costs one shuffle on its key instead of a chain of outer joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotbook.functions.dates import month_start, serial_to_date, utc_date, week_start
from lotbook.operators import order_lines as ol
from lotbook.operators import stock as st
from lotbook.operators import trace as tr
from lotbook.operators.keys import sum_or_zero
from lotbook.operators.reports import SELLABLE_MARKER
from lotbook.operators.routing import route, routes_for, with_groups
from lotbook.plans.order_jobs import distinct_lines
from lotbook.plans.sql_fragments import DISTINCT_ORDER_ROWS, LATEST_STATE, serial, utc_day, week_monday
from lotbook.plans.stock_jobs import DAILY_CLOSING_STOCK_SQL
from lotbook.sources.tables import bounded_broadcast, read_table

# Day and period the stock analytics report on unless told otherwise.
DEFAULT_DAY = "2024-09-30"
BALANCE_START = "2024-06-03"
BALANCE_END = "2024-06-30"
AUDIT_FRACTION = 0.01


def _date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def _not_cancelled():
    return ~F.col("status").eqNullSafe(F.lit("Cancelled"))


def _latest(spark, data_dir):
    return ol.latest_state(distinct_lines(spark, data_dir))


def _routes(spark, data_dir, kind):
    return routes_for(read_table(spark, data_dir, "routes"), kind)


def _catalog(spark, data_dir):
    return read_table(spark, data_dir, "catalog", ["sku", "product_name"])


def _order_rows(spark, data_dir, columns=None):
    cols = columns or ol.RAW_COLUMNS
    return ol.distinct_file_lines(ol.clustered(read_table(spark, data_dir, "order_report_lines", cols), "report_path", "row_no"))


def _snapshots(spark, data_dir):
    return read_table(spark, data_dir, "stock_snapshots", st.SNAPSHOT_COLUMNS)


def sales_by_week_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units ordered per product group, each line once at its latest report."""
    rows = _latest(spark, data_dir).where(F.col("order_date").isNotNull())
    routed = route(rows.withColumn("week_start", week_start("order_date")), _routes(spark, data_dir, "sales"))
    return routed.groupBy("week_start", "product_group").agg(
        sum_or_zero("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"))


def _lead_rows(spark, data_dir):
    rows = _latest(spark, data_dir).where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    rows = rows.withColumn("days", F.datediff("ship_date", "order_date"))
    return route(rows, _routes(spark, data_dir, "sales"))


def ship_lead_time_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-to-shipment days per product group and order month."""
    return _lead_rows(spark, data_dir).groupBy("product_group", month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"), F.avg("days").cast("double").alias("avg_days"))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of lead days per group (rank error 1/accuracy)."""
    return _lead_rows(spark, data_dir).groupBy("product_group").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("days", 0.5, accuracy).cast("int").alias("p50_days"),
        F.percentile_approx("days", 0.9, accuracy).cast("int").alias("p90_days"))


def approx_distinct_orders_per_sku_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders (HyperLogLog++) and exact rows per SKU and order day."""
    raw = read_table(spark, data_dir, "order_report_lines", ["sku", "order_serial", "order_number"])
    rows = raw.where(F.col("order_serial").isNotNull() & ~F.isnan("order_serial"))
    g = rows.groupBy("sku", serial_to_date("order_serial").alias("order_date")).agg(
        F.approx_count_distinct("order_number", rsd).alias("_est"), F.count(F.lit(1)).alias("rows"))
    return g.select("sku", "order_date", F.least("_est", "rows").cast("bigint").alias("orders"), "rows")


def audit_sample(spark: SparkSession, data_dir: str, fraction: float = AUDIT_FRACTION,
                 seed: int = 17) -> DataFrame:
    """Stratified sample of order rows per sales group ('unrouted' for the rest).

    Each (stratum, row) is kept independently with probability ``fraction``,
    decided by a hash of the row's identity and the seed: the same rows are
    chosen on a rerun or a recomputed partition, whatever the partitioning.
    Copies of a file line share that hash, so only the sample is de-duplicated.
    """
    rows = read_table(spark, data_dir, "order_report_lines",
                      ["report_path", "row_no", "order_number", "sku", "description", "quantity"])
    groups = F.col("product_groups")
    strata = with_groups(rows, _routes(spark, data_dir, "sales")).withColumn(
        "stratum", F.explode(F.when(F.size(groups) > 0, groups).otherwise(F.array(F.lit("unrouted")))))
    # 53 high bits of a 64-bit hash, as a uniform number in [0, 1).
    u = F.shiftrightunsigned(F.xxhash64("stratum", "report_path", "row_no", F.lit(seed)), 11) / F.lit(float(2 ** 53))
    return strata.where(u < F.lit(fraction)).select("stratum", "report_path", "row_no", "order_number",
                                                    "sku", "quantity").distinct()


def _volume(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sku", "description").agg(F.count(F.lit(1)).alias("rows"),
                                                  sum_or_zero("quantity").alias("quantity"))


def _order_volume(spark, data_dir):
    return _volume(_order_rows(spark, data_dir, ["report_path", "row_no", "sku", "description", "quantity"]))


def unrouted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order, inbound and return rows that land in no product group, with volume.

    Rows are summed per SKU and description first; only those sums are routed.
    """
    cat = bounded_broadcast(_catalog(spark, data_dir).select(F.col("sku").alias("_c"), "product_name"))
    received = read_table(spark, data_dir, "inbound_lines", ["sku", "qty"]).groupBy("sku").agg(
        F.count(F.lit(1)).alias("rows"), sum_or_zero("qty").alias("quantity"))
    inbound = received.join(cat, F.col("sku") == F.col("_c"), "left").select(
        "sku", F.coalesce("product_name", F.lit("")).alias("description"), "rows", "quantity")
    returns = _volume(read_table(spark, data_dir, "return_lines", ["sku", "description", "qty"]).select(
        "sku", F.coalesce("description", F.lit("")).alias("description"), F.col("qty").alias("quantity")))
    parts = [with_groups(volume, _routes(spark, data_dir, kind)).where(F.size("product_groups") == 0)
             .select(F.lit(kind).alias("report"), "sku", "description", "rows", "quantity")
             for kind, volume in (("sales", _order_volume(spark, data_dir)), ("inbound", inbound), ("returns", returns))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def double_routed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows counted in two or more product groups at once."""
    routed = with_groups(_order_volume(spark, data_dir), _routes(spark, data_dir, "sales"))
    return routed.where(F.size("product_groups") >= 2).select(
        "sku", "description", F.array_join("product_groups", ",").alias("groups"), "rows", "quantity")


def unknown_sku_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered, received and returned units of SKUs the catalog does not know."""
    zero = F.lit(None).cast("bigint")
    orders = _order_rows(spark, data_dir, ["report_path", "row_no", "sku", "quantity"]).select(
        "sku", F.col("quantity").alias("o"), zero.alias("i"), zero.alias("r"))
    inbound = read_table(spark, data_dir, "inbound_lines", ["sku", "qty"]).select(
        "sku", zero.alias("o"), F.col("qty").alias("i"), zero.alias("r"))
    returns = read_table(spark, data_dir, "return_lines", ["sku", "qty"]).select(
        "sku", zero.alias("o"), zero.alias("i"), F.col("qty").alias("r"))
    rows = orders.unionByName(inbound).unionByName(returns)
    cat = bounded_broadcast(_catalog(spark, data_dir).select(F.col("sku").alias("_c")))
    unknown = rows.join(cat, F.col("sku") == F.col("_c"), "left_anti")
    return unknown.groupBy("sku").agg(sum_or_zero("o").alias("ordered"), sum_or_zero("i").alias("received"),
                                      sum_or_zero("r").alias("returned"))


def return_rate_by_batch(spark: SparkSession, data_dir: str, marker: str = SELLABLE_MARKER) -> DataFrame:
    """Share of units returned per SKU and batch against units ordered."""
    ordered = (_latest(spark, data_dir).where(F.col("batch").isNotNull() & _not_cancelled())
               .groupBy("sku", "batch").agg(sum_or_zero("quantity").alias("ordered"))
               .where(F.col("ordered") > 0))
    rets = read_table(spark, data_dir, "return_lines", ["sku", "lot_nr", "qty", "sellable"])
    returned = (rets.where(F.col("lot_nr").isNotNull())
                .groupBy("sku", F.col("lot_nr").alias("batch"))
                .agg(sum_or_zero("qty").alias("returned"),
                     sum_or_zero(F.when(F.col("sellable").contains(marker), F.col("qty"))).alias("sellable_returned")))
    j = ordered.join(returned, ["sku", "batch"], "left")
    return j.select("sku", "batch", "ordered", F.coalesce("returned", F.lit(0)).cast("bigint").alias("returned"),
                    F.coalesce("sellable_returned", F.lit(0)).cast("bigint").alias("sellable_returned"),
                    (F.coalesce("returned", F.lit(0)) / F.col("ordered")).cast("double").alias("return_rate"))


def returns_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned lines whose order is unknown, or whose SKU was never in that order."""
    rets = read_table(spark, data_dir, "return_lines",
                      ["report_path", "webshop_order_id", "sku", "lot_nr", "qty", "sellable"]).where(
        F.col("webshop_order_id").isNotNull())
    # One pass over the order rows: the distinct (order, SKU) pairs, grouped per order, answer
    # both checks (is the order known, and did it hold the SKU) with one join on the order id.
    raw = read_table(spark, data_dir, "order_report_lines", ["order_number", "sku"])
    skus_of = (raw.groupBy("order_number", "sku").agg(F.lit(1).alias("_one"))
               .groupBy(F.col("order_number").alias("_o")).agg(F.collect_set("sku").alias("_skus")))
    j = rets.join(skus_of, F.col("webshop_order_id") == F.col("_o"), "left")
    problem = (F.when(F.col("_o").isNull(), F.lit("unknown_order"))
               .when(~F.array_contains(F.col("_skus"), F.col("sku")), F.lit("sku_not_in_order")))
    return (j.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("report_path", "webshop_order_id", "sku", "lot_nr", "qty", "sellable", "problem"))


def batch_movements_weekly(spark: SparkSession, data_dir: str, marker: str = SELLABLE_MARKER) -> DataFrame:
    """Per batch and week: units received, ordered and returned to sellable stock."""
    z = F.lit(None).cast("bigint")
    inbound = read_table(spark, data_dir, "inbound_lines", ["batch", "qty", "inbound_serial"]).select(
        "batch", serial_to_date("inbound_serial").alias("d"), F.col("qty").alias("rc"), z.alias("od"), z.alias("rt"))
    ordered = _latest(spark, data_dir).where(_not_cancelled()).select(
        "batch", F.col("order_date").alias("d"), z.alias("rc"), F.col("quantity").alias("od"), z.alias("rt"))
    rets = read_table(spark, data_dir, "return_lines", ["lot_nr", "qty", "return_serial", "sellable"]).where(
        F.col("sellable").contains(marker)).select(
        F.col("lot_nr").alias("batch"), serial_to_date("return_serial").alias("d"), z.alias("rc"), z.alias("od"),
        F.col("qty").alias("rt"))
    rows = (inbound.unionByName(ordered).unionByName(rets)
            .where(F.col("batch").isNotNull() & F.col("d").isNotNull()
                   & F.coalesce("rc", "od", "rt").isNotNull()))
    return rows.groupBy("batch", week_start("d").alias("week_start")).agg(
        sum_or_zero("rc").alias("received"), sum_or_zero("od").alias("ordered"),
        sum_or_zero("rt").alias("sellable_returned"))


def group_movements_weekly(spark: SparkSession, data_dir: str, marker: str = SELLABLE_MARKER) -> DataFrame:
    """Per product group and week: units received, ordered and returned to sellable stock.

    Each movement is routed with the routes of its own report kind, as the
    three per-group reports do: receipts by their catalog name or SKU
    (inbound routes), order lines at their latest report and not cancelled
    (sales routes), sellable returns by description or SKU (returns routes).
    Weeks start on Monday; rows without a date are dropped.
    """
    z = F.lit(None).cast("bigint")
    routes = read_table(spark, data_dir, "routes")
    cat = bounded_broadcast(_catalog(spark, data_dir).select(F.col("sku").alias("_c"), "product_name"))
    inbound = (read_table(spark, data_dir, "inbound_lines", ["sku", "qty", "inbound_serial"])
               .join(cat, F.col("sku") == F.col("_c"), "left")
               .select("sku", F.coalesce("product_name", F.lit("")).alias("description"),
                       serial_to_date("inbound_serial").alias("d"), F.col("qty").alias("rc"), z.alias("od"),
                       z.alias("rt")))
    ordered = _latest(spark, data_dir).where(_not_cancelled()).select(
        "sku", "description", F.col("order_date").alias("d"), z.alias("rc"), F.col("quantity").alias("od"),
        z.alias("rt"))
    rets = read_table(spark, data_dir, "return_lines", ["sku", "description", "qty", "return_serial", "sellable"]).where(
        F.col("sellable").contains(marker)).select(
        "sku", F.coalesce("description", F.lit("")).alias("description"), serial_to_date("return_serial").alias("d"),
        z.alias("rc"), z.alias("od"), F.col("qty").alias("rt"))
    rows = (route(inbound, routes_for(routes, "inbound"))
            .unionByName(route(ordered, routes_for(routes, "sales")))
            .unionByName(route(rets, routes_for(routes, "returns")))
            .where(F.col("d").isNotNull()))
    return rows.groupBy("product_group", week_start("d").alias("week_start")).agg(
        sum_or_zero("rc").alias("received"), sum_or_zero("od").alias("ordered"),
        sum_or_zero("rt").alias("sellable_returned"))


def product_skus(spark, data_dir):
    """Catalog name -> sku, for mapping snapshot products (a small broadcast side)."""
    return bounded_broadcast(_catalog(spark, data_dir).select(F.col("product_name").alias("product"),
                                                              F.col("sku").alias("map_sku")))


def _between(serial_column: str, start: dt.date, end: dt.date):
    day = serial_to_date(serial_column)
    return (day > F.lit(start)) & (day <= F.lit(end))


def receipts_between(spark, data_dir, start: dt.date, end: dt.date) -> DataFrame:
    """Inbound lines after ``start`` up to ``end``, with every column."""
    return read_table(spark, data_dir, "inbound_lines").where(_between("inbound_serial", start, end))


def sellable_returns_between(spark, data_dir, start: dt.date, end: dt.date, marker: str = SELLABLE_MARKER) -> DataFrame:
    """Return lines put back into stock after ``start`` up to ``end``, with every column."""
    return read_table(spark, data_dir, "return_lines").where(_between("return_serial", start, end) & F.col("sellable").contains(marker))


def batch_mass_balance(spark: SparkSession, data_dir: str, start_day=BALANCE_START, end_day=BALANCE_END,
                       marker: str = SELLABLE_MARKER) -> DataFrame:
    """Per SKU and batch: closing stock against opening + received + returned - sold."""
    start, end = _date(start_day), _date(end_day)
    z = F.lit(None).cast("bigint")
    snaps = _snapshots(spark, data_dir)
    closing = st.daily_closing_stock(snaps.where(st.utc_day_range("snapshot_ts", start)
                                                 | st.utc_day_range("snapshot_ts", end)))
    stock = (closing.where(F.col("batch").isNotNull()).join(product_skus(spark, data_dir), "product")
             .select(F.col("map_sku").alias("sku"), "batch",
                     F.when(F.col("stock_date") == F.lit(start), F.col("quantity")).alias("op"),
                     z.alias("rc"), z.alias("rt"), z.alias("sd"),
                     F.when(F.col("stock_date") == F.lit(end), F.col("quantity")).alias("cl")))

    inbound = receipts_between(spark, data_dir, start, end).select(
        "sku", "batch", z.alias("op"), F.col("qty").alias("rc"), z.alias("rt"), z.alias("sd"), z.alias("cl"))
    rets = sellable_returns_between(spark, data_dir, start, end, marker).select(
        "sku", F.col("lot_nr").alias("batch"), z.alias("op"), z.alias("rc"), F.col("qty").alias("rt"),
        z.alias("sd"), z.alias("cl"))
    sold = _latest(spark, data_dir).where((F.col("ship_date") > F.lit(start)) & (F.col("ship_date") <= F.lit(end))).select(
        "sku", "batch", z.alias("op"), z.alias("rc"), z.alias("rt"), F.col("quantity").alias("sd"), z.alias("cl"))
    rows = stock.unionByName(inbound).unionByName(rets).unionByName(sold).where(F.col("batch").isNotNull())
    g = rows.groupBy("sku", "batch").agg(*[sum_or_zero(c).alias(c) for c in ("op", "rc", "rt", "sd", "cl")])
    out = g.select("sku", "batch", F.col("op").alias("opening"), F.col("rc").alias("received"),
                   F.col("rt").alias("returned"), F.col("sd").alias("sold"), F.col("cl").alias("closing"),
                   (F.col("cl") - (F.col("op") + F.col("rc") + F.col("rt") - F.col("sd"))).alias("gap"))
    return out.where((F.col("opening") != 0) | (F.col("received") != 0) | (F.col("returned") != 0)
                     | (F.col("sold") != 0) | (F.col("closing") != 0))


def days_of_cover(spark: SparkSession, data_dir: str, day=DEFAULT_DAY, window_days: int = 28) -> DataFrame:
    """Per product: stock on hand on ``day`` over average daily units ordered in the 28 days before."""
    d = _date(day)
    stock = (st.closing_stock_on(_snapshots(spark, data_dir), d)
             .groupBy("product").agg(sum_or_zero("quantity").alias("stock")))
    demand_rows = _latest(spark, data_dir).where(
        _not_cancelled() & (F.col("order_date") > F.lit(d - dt.timedelta(days=window_days)))
        & (F.col("order_date") <= F.lit(d)))
    per_sku = demand_rows.groupBy("sku").agg(sum_or_zero("quantity").alias("units"))
    demand = (_catalog(spark, data_dir).join(per_sku, "sku")
              .groupBy(F.col("product_name").alias("product")).agg(F.sum("units").alias("units")))
    # demand has at most one row per catalog product (the catalog is size-checked).
    j = stock.join(F.broadcast(demand), "product", "left")
    daily = (F.coalesce(F.col("units"), F.lit(0)) / F.lit(window_days)).cast("double")
    return j.select("product", "stock", daily.alias("daily_demand"),
                    F.when(daily != 0, F.col("stock") / daily).cast("double").alias("days_of_cover"))


def batch_best_before(spark, data_dir):
    return (read_table(spark, data_dir, "inbound_lines", ["batch", "best_before_serial"])
            .where(F.col("batch").isNotNull())
            .groupBy("batch").agg(F.min(serial_to_date("best_before_serial")).alias("best_before")))


def expiry_exposure(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Stock on hand on ``day`` per product and best-before month."""
    stock = st.closing_stock_on(_snapshots(spark, data_dir), _date(day)).where(
        F.col("batch").isNotNull() & F.col("quantity").isNotNull())
    j = stock.join(batch_best_before(spark, data_dir), "batch", "left")
    return j.groupBy("product", month_start("best_before").alias("best_before_month")).agg(
        F.countDistinct("batch").alias("batches"), F.sum("quantity").cast("bigint").alias("units"))


def shipped_before_older_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments from a batch while an older one of the same SKU was still in stock.

    Older means a known best-before earlier than that of the shipped batch, but
    not before the day of shipment; stock is that at the end of the day before.
    Shipments and stock of a SKU and day are lined up by best-before, so each
    shipment reads what lies before it from a running count, without pairing
    shipments with batches.
    """
    best_before = batch_best_before(spark, data_dir).where(F.col("best_before").isNotNull())
    shipped = (_latest(spark, data_dir).drop("best_before")
               .where(F.col("sku").isNotNull() & F.col("batch").isNotNull() & F.col("ship_date").isNotNull())
               .groupBy("sku", "batch", "ship_date").agg(sum_or_zero("quantity").alias("units"))
               .join(best_before, "batch").withColumn("stocked", F.lit(0)))
    stock = (st.daily_closing_stock(_snapshots(spark, data_dir))
             .where(F.col("batch").isNotNull() & (F.col("quantity") > 0))
             .join(product_skus(spark, data_dir), "product")
             .select(F.col("map_sku").alias("sku"), "batch", F.date_add("stock_date", 1).alias("ship_date")).distinct()
             .join(best_before, "batch").where(F.col("best_before") >= F.col("ship_date"))
             .withColumn("units", F.lit(None).cast("bigint")).withColumn("stocked", F.lit(1)))
    rows = shipped.unionByName(stock).withColumn("_day", F.unix_date("best_before"))
    older = Window.partitionBy("sku", "ship_date").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("older_batches", F.sum("stocked").over(older))
            .withColumn("oldest_best_before", F.min(F.when(F.col("stocked") == 1, F.col("best_before"))).over(older))
            .where((F.col("stocked") == 0) & (F.col("older_batches") > 0))
            .select("sku", "batch", "ship_date", "best_before", "units", "older_batches", "oldest_best_before"))


def slow_moving_batches(spark: SparkSession, data_dir: str, day=DEFAULT_DAY, window_days: int = 30) -> DataFrame:
    """Batches in stock on ``day`` that no order line used in the previous 30 days."""
    d = _date(day)
    stock = st.closing_stock_on(_snapshots(spark, data_dir), d).where(
        F.col("batch").isNotNull() & (F.col("quantity") > 0))
    orders = read_table(spark, data_dir, "order_report_lines", ["batch", "order_serial"]).select(
        "batch", serial_to_date("order_serial").alias("od")).where(
        F.col("batch").isNotNull() & (F.col("od") <= F.lit(d)))
    per_batch = orders.groupBy("batch").agg(F.max("od").alias("last_order_date"))
    recent_from = d - dt.timedelta(days=window_days - 1)
    j = stock.join(per_batch, "batch", "left")
    slow = F.col("last_order_date").isNull() | (F.col("last_order_date") < F.lit(recent_from))
    return j.where(slow).select("product", "batch", "quantity", "last_order_date")


def top_batches_per_product(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k batches with most units ordered per SKU (ties: smaller batch first)."""
    units = (_latest(spark, data_dir).where(F.col("batch").isNotNull() & _not_cancelled())
             .groupBy("sku", "batch").agg(F.sum("quantity").cast("bigint").alias("units")))
    w = Window.partitionBy("sku").orderBy(F.desc_nulls_last("units"), F.asc("batch"))
    return (units.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("sku", F.col("rank").cast("int"), "batch", "units"))


def sold_past_best_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines shipped after the best-before date of their batch."""
    rows = _latest(spark, data_dir).where(F.col("ship_date").isNotNull() & F.col("best_before").isNotNull()
                                          & (F.col("ship_date") > F.col("best_before")))
    return rows.select("order_id", "sku", "batch", "best_before", "ship_date", "quantity",
                       F.datediff("ship_date", "best_before").cast("int").alias("days_over"))


def batch_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: first and last dates received, ordered, snapshotted and traced; best-before."""
    nd = F.lit(None).cast("date")
    zero = F.lit(0).cast("bigint")
    inbound = read_table(spark, data_dir, "inbound_lines", ["batch", "inbound_serial", "best_before_serial"]).select(
        "batch", serial_to_date("inbound_serial").alias("rcv"), nd.alias("ord"), nd.alias("snap"),
        serial_to_date("best_before_serial").alias("bb"), zero.alias("traced"))
    orders = read_table(spark, data_dir, "order_report_lines", ["batch", "order_serial", "best_before_serial"]).select(
        "batch", nd.alias("rcv"), serial_to_date("order_serial").alias("ord"), nd.alias("snap"),
        serial_to_date("best_before_serial").alias("bb"), zero.alias("traced"))
    snaps = read_table(spark, data_dir, "stock_snapshots", ["batch", "snapshot_ts"]).select(
        "batch", nd.alias("rcv"), nd.alias("ord"), utc_date("snapshot_ts").alias("snap"), nd.alias("bb"),
        zero.alias("traced"))
    traced = tr.explode_batch_lines(read_table(spark, data_dir, "batch_documents")).select(
        F.col("batch_title").alias("batch"), nd.alias("rcv"), nd.alias("ord"), nd.alias("snap"), nd.alias("bb"),
        F.lit(1).cast("bigint").alias("traced"))
    rows = inbound.unionByName(orders).unionByName(snaps).unionByName(traced).where(F.col("batch").isNotNull())
    return rows.groupBy("batch").agg(
        F.min("rcv").alias("first_received"), F.max("rcv").alias("last_received"),
        F.min("ord").alias("first_ordered"), F.max("ord").alias("last_ordered"),
        F.min("snap").alias("first_snapshot"), F.max("snap").alias("last_snapshot"),
        F.min("bb").alias("best_before"), F.sum("traced").cast("bigint").alias("traced_lines"))


def batch_rollforward(spark: SparkSession, data_dir: str, marker: str = SELLABLE_MARKER) -> DataFrame:
    """Daily expected stock per SKU and batch against the end-of-day snapshot.

    Snapshot products map to catalog SKUs by exact name. The expected stock is
    rolled forward from the key's first snapshot: that quantity plus receipts
    and sellable returns minus shipments (latest order-line state, by ship
    date) of every later day. difference = snapshot - expected where both exist.
    """
    z = F.lit(None).cast("bigint")
    snaps = (st.daily_closing_stock(_snapshots(spark, data_dir)).where(F.col("batch").isNotNull())
             .join(product_skus(spark, data_dir), "product")
             .select(F.col("map_sku").alias("sku"), "batch", F.col("stock_date").alias("day"),
                     F.col("quantity").alias("snap"), z.alias("mv"), F.lit(1).alias("has_snap")))
    inbound = read_table(spark, data_dir, "inbound_lines", ["sku", "batch", "qty", "inbound_serial"]).select(
        "sku", "batch", serial_to_date("inbound_serial").alias("day"), z.alias("snap"), F.col("qty").alias("mv"),
        F.lit(0).alias("has_snap"))
    rets = read_table(spark, data_dir, "return_lines", ["sku", "lot_nr", "qty", "return_serial", "sellable"]).where(
        F.col("sellable").contains(marker)).select(
        "sku", F.col("lot_nr").alias("batch"), serial_to_date("return_serial").alias("day"), z.alias("snap"),
        F.col("qty").alias("mv"), F.lit(0).alias("has_snap"))
    shipped = _latest(spark, data_dir).select(
        "sku", "batch", F.col("ship_date").alias("day"), z.alias("snap"), (-F.col("quantity")).alias("mv"),
        F.lit(0).alias("has_snap"))
    rows = (snaps.unionByName(inbound).unionByName(rets).unionByName(shipped)
            .where(F.col("batch").isNotNull() & F.col("day").isNotNull()))
    daily = rows.groupBy("sku", "batch", "day").agg(
        F.sum("snap").cast("bigint").alias("snapshot_quantity"), sum_or_zero("mv").alias("movement"),
        F.max("has_snap").alias("has_snap"))
    key = Window.partitionBy("sku", "batch")
    anchor = F.min(F.when(F.col("has_snap") == 1, F.col("day"))).over(key)
    d = daily.withColumn("anchor_day", anchor)
    d = d.withColumn("anchor_qty", F.first(F.when(F.col("day") == F.col("anchor_day"), F.col("snapshot_quantity")),
                                           ignorenulls=True).over(key))
    running = Window.partitionBy("sku", "batch").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    moved = F.sum(F.when(F.col("day") > F.col("anchor_day"), F.col("movement")).otherwise(0)).over(running)
    d = d.withColumn("expected", F.when(F.col("day") >= F.col("anchor_day"), F.col("anchor_qty") + moved))
    return d.select("sku", "batch", "day", "snapshot_quantity", "movement", "expected",
                    (F.col("snapshot_quantity") - F.col("expected")).alias("difference"))


# The jobs restated in plain SQL (DuckDB over the landed tables); the tests compare them.


def _routes_sql(kind: str) -> str:
    return f"(SELECT DISTINCT product_group, match_on, match_value FROM routes WHERE report = '{kind}')"


def _route_on(x: str) -> str:
    return (f"((r.match_on = 'description' AND r.match_value = {x}.description) "
            f"OR (r.match_on = 'sku' AND r.match_value = {x}.sku))")


_NOT_CANCELLED = "status IS DISTINCT FROM 'Cancelled'"
_SUM0 = "CAST(coalesce(sum({}), 0) AS BIGINT)"

SALES_BY_WEEK_GROUP_SQL = f"""SELECT {week_monday('x.order_date')} AS week_start, r.product_group,
  {_SUM0.format('x.quantity')} AS quantity, count(*) AS lines, count(DISTINCT x.order_id) AS orders
FROM {LATEST_STATE} x JOIN {_routes_sql('sales')} r ON {_route_on('x')}
WHERE x.order_date IS NOT NULL GROUP BY ALL"""

SHIP_LEAD_TIME_BY_GROUP_SQL = f"""SELECT r.product_group, CAST(date_trunc('month', x.order_date) AS DATE) AS order_month,
  count(*) AS lines, CAST(min(x.ship_date - x.order_date) AS INTEGER) AS min_days,
  CAST(max(x.ship_date - x.order_date) AS INTEGER) AS max_days, avg(x.ship_date - x.order_date) AS avg_days
FROM {LATEST_STATE} x JOIN {_routes_sql('sales')} r ON {_route_on('x')}
WHERE x.order_date IS NOT NULL AND x.ship_date IS NOT NULL GROUP BY ALL"""

UNROUTED_LINES_SQL = f"""WITH a AS (
  SELECT 'sales' AS report, sku, description, quantity FROM {DISTINCT_ORDER_ROWS}
  UNION ALL SELECT 'inbound', l.sku, coalesce(c.product_name, ''), l.qty FROM inbound_lines l
    LEFT JOIN catalog c ON c.sku = l.sku
  UNION ALL SELECT 'returns', sku, coalesce(description, ''), qty FROM return_lines)
SELECT report, sku, description, count(*) AS rows, {_SUM0.format('quantity')} AS quantity FROM a x
WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.report = x.report AND {_route_on('x')})
GROUP BY ALL"""

DOUBLE_ROUTED_LINES_SQL = f"""WITH m AS (SELECT x.report_path, x.row_no, x.sku, x.description, x.quantity,
    string_agg(r.product_group, ',' ORDER BY r.product_group) AS groups, count(*) AS n
  FROM {DISTINCT_ORDER_ROWS} x JOIN {_routes_sql('sales')} r ON {_route_on('x')}
  GROUP BY x.report_path, x.row_no, x.sku, x.description, x.quantity)
SELECT sku, description, groups, count(*) AS rows, {_SUM0.format('quantity')} AS quantity
FROM m WHERE n >= 2 GROUP BY ALL"""

UNKNOWN_SKU_VOLUME_SQL = f"""WITH a AS (
  SELECT sku, quantity AS o, NULL::BIGINT AS i, NULL::BIGINT AS r FROM {DISTINCT_ORDER_ROWS}
  UNION ALL SELECT sku, NULL, qty, NULL FROM inbound_lines
  UNION ALL SELECT sku, NULL, NULL, qty FROM return_lines)
SELECT sku, {_SUM0.format('o')} AS ordered, {_SUM0.format('i')} AS received, {_SUM0.format('r')} AS returned
FROM a WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.sku = a.sku) GROUP BY sku"""

RETURN_RATE_BY_BATCH_SQL = f"""WITH o AS (SELECT sku, batch, {_SUM0.format('quantity')} AS ordered FROM {LATEST_STATE}
    WHERE batch IS NOT NULL AND {_NOT_CANCELLED} GROUP BY ALL),
r AS (SELECT sku, lot_nr AS batch, {_SUM0.format('qty')} AS returned,
        CAST(coalesce(sum(qty) FILTER (WHERE contains(sellable, '{SELLABLE_MARKER}')), 0) AS BIGINT) AS sellable_returned
      FROM return_lines WHERE lot_nr IS NOT NULL GROUP BY ALL)
SELECT o.sku, o.batch, o.ordered, coalesce(r.returned, 0) AS returned,
  coalesce(r.sellable_returned, 0) AS sellable_returned, coalesce(r.returned, 0) / o.ordered::DOUBLE AS return_rate
FROM o LEFT JOIN r ON r.sku = o.sku AND r.batch = o.batch WHERE o.ordered > 0"""

RETURNS_WITHOUT_ORDER_SQL = """SELECT report_path, webshop_order_id, sku, lot_nr, qty, sellable,
  CASE WHEN NOT EXISTS (SELECT 1 FROM order_report_lines o WHERE o.order_number = x.webshop_order_id)
       THEN 'unknown_order' ELSE 'sku_not_in_order' END AS problem
FROM return_lines x WHERE webshop_order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_report_lines o WHERE o.order_number = x.webshop_order_id AND o.sku = x.sku)"""

BATCH_MOVEMENTS_WEEKLY_SQL = f"""WITH a AS (
  SELECT batch, {serial('inbound_serial')} AS d, qty AS rc, NULL::BIGINT AS od, NULL::BIGINT AS rt FROM inbound_lines
  UNION ALL SELECT batch, order_date, NULL, quantity, NULL FROM {LATEST_STATE} WHERE {_NOT_CANCELLED}
  UNION ALL SELECT lot_nr, {serial('return_serial')}, NULL, NULL, qty FROM return_lines
    WHERE contains(sellable, '{SELLABLE_MARKER}'))
SELECT batch, {week_monday('d')} AS week_start, {_SUM0.format('rc')} AS received, {_SUM0.format('od')} AS ordered,
  {_SUM0.format('rt')} AS sellable_returned
FROM a WHERE batch IS NOT NULL AND d IS NOT NULL AND coalesce(rc, od, rt) IS NOT NULL GROUP BY ALL"""


def _closing_on(day: str) -> str:
    return f"(SELECT * FROM ({DAILY_CLOSING_STOCK_SQL}) WHERE stock_date = DATE '{day}')"


BATCH_MASS_BALANCE_SQL = f"""WITH s AS (
  SELECT c.sku, k.batch, CASE WHEN k.stock_date = DATE '{BALANCE_START}' THEN k.quantity END AS op,
         CASE WHEN k.stock_date = DATE '{BALANCE_END}' THEN k.quantity END AS cl
  FROM ({DAILY_CLOSING_STOCK_SQL}) k JOIN catalog c ON c.product_name = k.product
  WHERE k.batch IS NOT NULL AND k.stock_date IN (DATE '{BALANCE_START}', DATE '{BALANCE_END}')),
a AS (
  SELECT sku, batch, op, NULL::BIGINT AS rc, NULL::BIGINT AS rt, NULL::BIGINT AS sd, cl FROM s
  UNION ALL SELECT sku, batch, NULL, qty, NULL, NULL, NULL FROM inbound_lines
    WHERE {serial('inbound_serial')} > DATE '{BALANCE_START}' AND {serial('inbound_serial')} <= DATE '{BALANCE_END}'
  UNION ALL SELECT sku, lot_nr, NULL, NULL, qty, NULL, NULL FROM return_lines
    WHERE {serial('return_serial')} > DATE '{BALANCE_START}' AND {serial('return_serial')} <= DATE '{BALANCE_END}'
      AND contains(sellable, '{SELLABLE_MARKER}')
  UNION ALL SELECT sku, batch, NULL, NULL, NULL, quantity, NULL FROM {LATEST_STATE}
    WHERE ship_date > DATE '{BALANCE_START}' AND ship_date <= DATE '{BALANCE_END}'),
g AS (SELECT sku, batch, {_SUM0.format('op')} AS opening, {_SUM0.format('rc')} AS received,
        {_SUM0.format('rt')} AS returned, {_SUM0.format('sd')} AS sold, {_SUM0.format('cl')} AS closing
      FROM a WHERE batch IS NOT NULL GROUP BY ALL)
SELECT *, closing - (opening + received + returned - sold) AS gap FROM g
WHERE opening <> 0 OR received <> 0 OR returned <> 0 OR sold <> 0 OR closing <> 0"""

DAYS_OF_COVER_SQL = f"""WITH s AS (SELECT product, {_SUM0.format('quantity')} AS stock FROM {_closing_on(DEFAULT_DAY)} GROUP BY product),
d AS (SELECT c.product_name AS product, sum(x.quantity) AS units FROM {LATEST_STATE} x JOIN catalog c ON c.sku = x.sku
      WHERE {_NOT_CANCELLED} AND x.order_date > DATE '{DEFAULT_DAY}' - 28 AND x.order_date <= DATE '{DEFAULT_DAY}'
      GROUP BY c.product_name)
SELECT s.product, s.stock, coalesce(d.units, 0) / 28.0 AS daily_demand,
  CASE WHEN coalesce(d.units, 0) <> 0 THEN s.stock / (d.units / 28.0) END AS days_of_cover
FROM s LEFT JOIN d USING (product)"""

EXPIRY_EXPOSURE_SQL = f"""WITH bb AS (SELECT batch, min({serial('best_before_serial')}) AS best_before FROM inbound_lines
    WHERE batch IS NOT NULL GROUP BY batch)
SELECT k.product, CAST(date_trunc('month', bb.best_before) AS DATE) AS best_before_month,
  count(DISTINCT k.batch) AS batches, CAST(sum(k.quantity) AS BIGINT) AS units
FROM {_closing_on(DEFAULT_DAY)} k LEFT JOIN bb USING (batch)
WHERE k.batch IS NOT NULL AND k.quantity IS NOT NULL GROUP BY ALL"""

SHIPPED_BEFORE_OLDER_BATCH_SQL = f"""WITH bb AS (SELECT batch, min({serial('best_before_serial')}) AS best_before
    FROM inbound_lines WHERE batch IS NOT NULL GROUP BY batch),
s AS (SELECT sku, l.batch, ship_date, bb.best_before, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
      FROM {LATEST_STATE} l JOIN bb USING (batch) WHERE sku IS NOT NULL AND ship_date IS NOT NULL GROUP BY ALL),
k AS (SELECT c.sku, d.stock_date, d.batch, bb.best_before FROM ({DAILY_CLOSING_STOCK_SQL}) d
      JOIN catalog c ON c.product_name = d.product JOIN bb USING (batch) WHERE d.quantity > 0)
SELECT s.sku, s.batch, s.ship_date, s.best_before, s.units, count(DISTINCT k.batch) AS older_batches,
  min(k.best_before) AS oldest_best_before
FROM s JOIN k ON k.sku = s.sku AND k.stock_date = s.ship_date - 1 AND k.best_before < s.best_before
  AND k.best_before >= s.ship_date
GROUP BY ALL"""

SLOW_MOVING_BATCHES_SQL = f"""WITH o AS (SELECT batch, max({serial('order_serial')}) AS last_order_date FROM order_report_lines
    WHERE batch IS NOT NULL AND {serial('order_serial')} <= DATE '{DEFAULT_DAY}' GROUP BY batch)
SELECT k.product, k.batch, k.quantity, o.last_order_date FROM {_closing_on(DEFAULT_DAY)} k LEFT JOIN o USING (batch)
WHERE k.batch IS NOT NULL AND k.quantity > 0
  AND (o.last_order_date IS NULL OR o.last_order_date <= DATE '{DEFAULT_DAY}' - 30)"""

TOP_BATCHES_PER_PRODUCT_SQL = f"""WITH u AS (SELECT sku, batch, CAST(sum(quantity) AS BIGINT) AS units FROM {LATEST_STATE}
    WHERE batch IS NOT NULL AND {_NOT_CANCELLED} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY units DESC NULLS LAST, batch) AS rank FROM u)
SELECT sku, CAST(rank AS INTEGER) AS rank, batch, units FROM r WHERE rank <= 5"""

SOLD_PAST_BEST_BEFORE_SQL = f"""SELECT order_id, sku, batch, best_before, ship_date, quantity,
  CAST(ship_date - best_before AS INTEGER) AS days_over
FROM {LATEST_STATE} WHERE ship_date IS NOT NULL AND best_before IS NOT NULL AND ship_date > best_before"""

BATCH_LIFECYCLE_SQL = f"""WITH t AS (SELECT json_extract_string(body, '$.BatchLines[' || i || '].BatchContent.Title') AS batch
    FROM (SELECT body, unnest(range(CAST(coalesce(json_array_length(body, '$.BatchLines'), 0) AS BIGINT))) AS i
          FROM batch_documents WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT')),
a AS (
  SELECT batch, {serial('inbound_serial')} AS rcv, NULL::DATE AS ord, NULL::DATE AS snap,
         {serial('best_before_serial')} AS bb, 0 AS traced FROM inbound_lines
  UNION ALL SELECT batch, NULL, {serial('order_serial')}, NULL, {serial('best_before_serial')}, 0 FROM order_report_lines
  UNION ALL SELECT batch, NULL, NULL, {utc_day('snapshot_ts')}, NULL, 0 FROM stock_snapshots
  UNION ALL SELECT batch, NULL, NULL, NULL, NULL, 1 FROM t)
SELECT batch, min(rcv) AS first_received, max(rcv) AS last_received, min(ord) AS first_ordered,
  max(ord) AS last_ordered, min(snap) AS first_snapshot, max(snap) AS last_snapshot, min(bb) AS best_before,
  CAST(sum(traced) AS BIGINT) AS traced_lines
FROM a WHERE batch IS NOT NULL GROUP BY batch"""

GROUP_MOVEMENTS_WEEKLY_SQL = f"""WITH a AS (
  SELECT 'inbound' AS kind, l.sku, coalesce(c.product_name, '') AS description, {serial('l.inbound_serial')} AS d,
         l.qty AS rc, NULL::BIGINT AS od, NULL::BIGINT AS rt
  FROM inbound_lines l LEFT JOIN catalog c ON c.sku = l.sku
  UNION ALL SELECT 'sales', sku, description, order_date, NULL, quantity, NULL FROM {LATEST_STATE}
    WHERE {_NOT_CANCELLED}
  UNION ALL SELECT 'returns', sku, coalesce(description, ''), {serial('return_serial')}, NULL, NULL, qty
    FROM return_lines WHERE contains(sellable, '{SELLABLE_MARKER}'))
SELECT r.product_group, {week_monday('a.d')} AS week_start, {_SUM0.format('a.rc')} AS received,
  {_SUM0.format('a.od')} AS ordered, {_SUM0.format('a.rt')} AS sellable_returned
FROM a JOIN (SELECT DISTINCT report, product_group, match_on, match_value FROM routes) r
  ON r.report = a.kind AND {_route_on('a')}
WHERE a.d IS NOT NULL GROUP BY ALL"""
