"""Movement reports: sales, inbound and sellable returns per product group.

Each report sums quantities per report file and batch first and routes the
(much smaller) totals afterwards, so the only large shuffle is one partial
plus final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.operators.keys import sum_or_zero
from lotbook.operators.routing import route
from lotbook.sources.tables import bounded_broadcast

# Disposition text that marks a return as put back into sellable stock.
SELLABLE_MARKER = "Restocked: sellable"

SALES_COLUMNS = ["report_path", "product_group", "sku", "description", "batch", "quantity"]
INBOUND_COLUMNS = ["report_path", "product_group", "sku", "batch", "quantity", "description"]
RETURNS_COLUMNS = ["report_path", "product_group", "sku", "description", "batch", "disposition",
                   "quantity"]
SALES_SORT = ["sku", "description", "batch"]
INBOUND_SORT = ["sku", "batch"]
RETURNS_SORT = ["sku", "description", "batch", "disposition"]


def sales_totals(order_rows: DataFrame, null_keys: str = "drop") -> DataFrame:
    """Units per report, SKU, description and batch.

    Rows missing any of those are dropped, as the sales report does; with
    ``null_keys='keep'`` they form groups of their own instead.
    """
    rows = order_rows
    if null_keys == "drop":
        rows = rows.where(F.col("sku").isNotNull() & F.col("description").isNotNull()
                          & F.col("batch").isNotNull())
    elif null_keys != "keep":
        raise ValueError("null_keys must be 'drop' or 'keep'")
    return rows.groupBy("report_path", "sku", "description", "batch").agg(
        sum_or_zero("quantity").alias("quantity"))


def sales_report(order_rows: DataFrame, routes_sales: DataFrame, null_keys: str = "drop") -> DataFrame:
    """Sales totals landed in every matching product group."""
    return route(sales_totals(order_rows, null_keys), routes_sales).select(*SALES_COLUMNS)


def catalog_names(df: DataFrame, catalog: DataFrame, sku: str = "sku",
                  name: str = "description") -> DataFrame:
    """Add the catalog product name of ``sku`` ('' when unknown)."""
    cat = bounded_broadcast(catalog.select(F.col("sku").alias("_c_sku"),
                                           F.col("product_name").alias("_c_name")))
    return (df.join(cat, F.col(sku) == F.col("_c_sku"), "left")
            .withColumn(name, F.coalesce(F.col("_c_name"), F.lit("")))
            .drop("_c_sku", "_c_name"))


def inbound_totals(inbound_rows: DataFrame) -> DataFrame:
    """Received units per report, SKU and batch; NULL SKU or batch becomes ''."""
    rows = inbound_rows.select("report_path", F.coalesce("sku", F.lit("")).alias("sku"),
                               F.coalesce("batch", F.lit("")).alias("batch"), "qty")
    return rows.groupBy("report_path", "sku", "batch").agg(sum_or_zero("qty").alias("quantity"))


def inbound_report(inbound_rows: DataFrame, catalog: DataFrame, routes_inbound: DataFrame) -> DataFrame:
    """Inbound totals with the catalog name, landed in every matching group."""
    named = catalog_names(inbound_totals(inbound_rows), catalog)
    return route(named, routes_inbound).select(*INBOUND_COLUMNS)


def return_totals(return_rows: DataFrame, marker: str = SELLABLE_MARKER) -> DataFrame:
    """Returned units per report, SKU, description, batch and disposition.

    NULL description or lot number becomes ''; rows without SKU or disposition
    are dropped; only dispositions containing ``marker`` (case-sensitive) stay.
    The marker filter is on a group key, so it runs before the aggregate.
    """
    rows = (return_rows.where(F.col("sku").isNotNull() & F.col("sellable").isNotNull())
            .select("report_path", "sku", F.coalesce("description", F.lit("")).alias("description"),
                    F.coalesce("lot_nr", F.lit("")).alias("batch"),
                    F.col("sellable").alias("disposition"), "qty"))
    totals = rows.groupBy("report_path", "sku", "description", "batch", "disposition").agg(
        sum_or_zero("qty").alias("quantity"))
    return totals.where(F.col("disposition").contains(marker))


def returns_report(return_rows: DataFrame, routes_returns: DataFrame,
                   marker: str = SELLABLE_MARKER) -> DataFrame:
    """Sellable return totals landed in every matching group."""
    return route(return_totals(return_rows, marker), routes_returns).select(*RETURNS_COLUMNS)
