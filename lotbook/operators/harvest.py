"""Order-id harvest from landed listing pages.

Per run, pages are read from page 0 upwards. A run ends at the first page that
failed, is empty or is short (fewer than ``page_size`` ids), or before a
missing page number. Ids of a short page are taken, of a failed or empty page
not. At most ``max_orders`` ids are kept per run, in (page, position) order.

The stop decision is made on page-level rows (one per page). The cap is applied
through each page's offset, a running sum of id counts over pages, so no task
ever holds all ids of a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotbook.sources.responses import ORDER_PAGE_SCHEMA, is_json_array, parse_array

PAGE_SIZE = 30
MAX_ORDERS = 10_000


def parsed_pages(pages: DataFrame) -> DataFrame:
    """One row per landed page: run, page, whether it failed, its elements."""
    ok = (F.col("status_code") == 200) & is_json_array("body")
    return pages.select(
        "run_id", "page", (~F.coalesce(ok, F.lit(False))).alias("failed"),
        F.when(ok, parse_array("body", ORDER_PAGE_SCHEMA, ["WebshopOrderId"])).alias("items"))


def page_outcomes(parsed: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per page: whether its ids are taken, and whether and why the run ends there."""
    w = Window.partitionBy("run_id").orderBy("page")
    seq = F.row_number().over(w) - 1
    n = F.coalesce(F.size("items"), F.lit(0))
    ids = F.coalesce(F.size(F.filter("items", lambda e: e["WebshopOrderId"].isNotNull())), F.lit(0))
    p = parsed.select("run_id", "page", "failed", seq.alias("seq"), n.alias("n"), ids.alias("ids"),
                      F.lag("page").over(w).alias("prev_page"))
    stop_reason = (F.when(F.col("failed"), "failed").when(F.col("n") == 0, "empty")
                   .when(F.col("n") < page_size, "short"))
    p = p.withColumn("gap", F.col("page") != F.col("seq")).withColumn("stop", stop_reason)
    run = Window.partitionBy("run_id")
    first_gap = F.min(F.when(F.col("gap"), F.col("seq"))).over(run)
    first_stop = F.min(F.when(F.col("stop").isNotNull() & ~F.col("gap"), F.col("seq"))).over(run)
    p = p.withColumn("first_gap", first_gap).withColumn("first_stop", first_stop)
    before_gap = F.col("first_gap").isNull() | (F.col("seq") < F.col("first_gap"))
    upto_stop = F.col("first_stop").isNull() | (F.col("seq") <= F.col("first_stop"))
    taken = before_gap & upto_stop & ~F.col("failed") & (F.col("n") > 0)
    return p.withColumn("taken", taken)


def order_id_harvest(pages: DataFrame, page_size: int = PAGE_SIZE,
                     max_orders: int = MAX_ORDERS) -> DataFrame:
    """Ordered, capped order ids per run: (run_id, page, pos, order_id)."""
    parsed = parsed_pages(pages)
    outcome = page_outcomes(parsed, page_size).where("taken")
    offsets = outcome.select(
        "run_id", "page",
        (F.sum("ids").over(Window.partitionBy("run_id").orderBy("page")
                           .rowsBetween(Window.unboundedPreceding, -1))).alias("offset"))
    offsets = offsets.select("run_id", "page", F.coalesce("offset", F.lit(0)).alias("offset"))
    items = parsed.where(~F.col("failed")).select(
        "run_id", "page", F.posexplode("items").alias("pos", "item"))
    ids = items.where(F.col("item.WebshopOrderId").isNotNull()).select(
        "run_id", "page", "pos", F.col("item.WebshopOrderId").alias("order_id"))
    rank_in_page = F.row_number().over(Window.partitionBy("run_id", "page").orderBy("pos"))
    ranked = ids.join(offsets, ["run_id", "page"]).withColumn("_rank", F.col("offset") + rank_in_page)
    return (ranked.where(F.col("_rank") <= max_orders)
            .select("run_id", F.col("page").cast("int").alias("page"), F.col("pos").cast("int").alias("pos"),
                    "order_id"))


def harvest_stop_reasons(pages: DataFrame, page_size: int = PAGE_SIZE,
                         max_orders: int = MAX_ORDERS) -> DataFrame:
    """Per run: the page that ended it, why, and whether the cap cut ids off."""
    o = page_outcomes(parsed_pages(pages), page_size)
    ending = F.min_by(
        F.struct(F.when(F.col("gap"), F.col("prev_page")).otherwise(F.col("page")).alias("last_page"),
                 F.when(F.col("gap"), F.lit("gap")).otherwise(F.col("stop")).alias("reason")),
        F.col("seq"))
    ended = o.where((F.col("gap") & (F.col("seq") == F.col("first_gap")))
                    | (F.col("stop").isNotNull() & ~F.col("gap") & (F.col("seq") == F.col("first_stop"))
                       & (F.col("first_gap").isNull() | (F.col("seq") < F.col("first_gap")))))
    ends = ended.groupBy("run_id").agg(ending.alias("e"))
    totals = o.groupBy("run_id").agg(
        F.sum(F.when(F.col("taken"), F.col("ids")).otherwise(0)).cast("bigint").alias("ids_found"),
        F.max("page").alias("max_page"))
    return (totals.join(ends, "run_id", "left")
            .select("run_id",
                    F.when(F.col("e").isNull(), F.col("max_page")).otherwise(F.col("e.last_page"))
                    .cast("int").alias("last_page"),
                    F.coalesce(F.col("e.reason"), F.lit("exhausted")).alias("reason"),
                    "ids_found",
                    F.least(F.col("ids_found"), F.lit(max_orders)).cast("bigint").alias("ids_kept"),
                    (F.col("ids_found") > max_orders).alias("capped")))
