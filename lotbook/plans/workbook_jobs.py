"""Reports and the order table straight from landed workbooks.

Columns are found by their headers, so neither the order of columns nor that
of rows matters. Each workbook stands on its own: one that can't be read or
lacks a column is recorded with its reason, and all others still count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.functions.dates import report_date
from lotbook.operators import order_lines as ol
from lotbook.operators import reports as rp
from lotbook.operators.routing import group_names
from lotbook.plans.order_jobs import DEFAULT_RELOAD_DAY
from lotbook.plans.report_jobs import catalog, routes
from lotbook.sinks.exports import export_groups, group_manifest
from lotbook.sinks.scratch import job_folder, materialize
from lotbook.sinks.tables import VersionedTable
from lotbook.sources.tables import read_table
from lotbook.sources.xlsx import named_columns

ORDER_HEADERS = {"order_number": "OrderNumber", "order_serial": "OrderDate", "ship_serial": "ShipDate", "sku": "SKU",
                 "description": "Description", "quantity": "Quantity", "batch": "Batch",
                 "best_before_serial": "BestBefore", "order_status": "OrderStatus"}
SALES_HEADERS = {"sku": "SKU", "description": "Description", "quantity": "Quantity", "batch": "Batch"}
INBOUND_HEADERS = {"sku": "SKU", "qty": "Qty", "batch": "Batch"}
RETURN_HEADERS = {"sku": "SKU", "description": "Description", "qty": "Qty", "lot_nr": "LOT nr", "sellable": "Sellable"}
REPORT_COLUMNS = ["report_path", "product_group", "sku", "description", "batch", "disposition", "quantity"]


def workbooks(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Landed workbooks of one kind: 'orders', 'inbound' or 'returns'."""
    return read_table(spark, data_dir, "report_workbooks", ["path", "kind", "content"]).where(F.col("kind") == kind)


def _units(column: str) -> Column:
    return F.trim(column).try_cast("decimal(38,6)").try_cast("bigint")


def workbook_group_reports(spark: SparkSession, data_dir: str, export_root: str | None = None) -> DataFrame:
    """Sales, inbound and sellable-returns totals per workbook and product group.

    Below ``export_root`` (a new folder in the shared one by default) each kind
    of report gets one output per workbook and product group, empty ones
    included, with the rejected workbooks beside them. An export replaces the
    one before.
    """
    export_root = export_root or job_folder(spark, "workbook_group_reports")
    kinds = [("sales", "orders", SALES_HEADERS, "quantity", rp.SALES_SORT),
             ("inbound", "inbound", INBOUND_HEADERS, "qty", rp.INBOUND_SORT),
             ("returns", "returns", RETURN_HEADERS, "qty", rp.RETURNS_SORT)]
    results = []
    for report, kind, headers, units, sort in kinds:
        books = workbooks(spark, data_dir, kind)
        rows, rejected = named_columns(books, headers)
        rows = rows.withColumn(units, _units(units))
        groups = routes(spark, data_dir, report)
        if report == "sales":
            totals = rp.sales_report(rows, groups)
        elif report == "inbound":
            totals = rp.inbound_report(rows, catalog(spark, data_dir), groups)
        else:
            totals = rp.returns_report(rows, groups)
        if report != "returns":
            totals = totals.withColumn("disposition", F.lit(None).cast("string"))
        totals = materialize(totals.select(*REPORT_COLUMNS), report)
        readable = books.join(rejected, "path", "left_anti").select(F.col("path").alias("report_path"))
        manifest = materialize(group_manifest(totals, readable, group_names(groups)), f"{report}-manifest")
        export_groups(totals, manifest, f"{export_root}/{report}", sort, extra={"_rejected": rejected})
        results.append(totals.select(F.col("report_path").alias("path"), F.lit(report).alias("report"), *REPORT_COLUMNS[1:]))
    return results[0].unionByName(results[1]).unionByName(results[2])


def workbook_order_reload(spark: SparkSession, data_dir: str, report_day=DEFAULT_RELOAD_DAY,
                          table_root: str | None = None) -> DataFrame:
    """The order-line table rebuilt from the order workbooks of one day, in one commit.

    The day is that in a workbook's path. Rejected workbooks and rows with a
    date outside the calendar are kept in the same version of the table.
    """
    table = VersionedTable(spark, table_root or job_folder(spark, "workbook_order_reload"))
    day = dt.date.fromisoformat(str(report_day))
    rows, rejected = named_columns(
        workbooks(spark, data_dir, "orders").where(report_date("path") == F.lit(day)), ORDER_HEADERS)
    serials = {c: F.col(c).try_cast("double") for c in ORDER_HEADERS if c.endswith("_serial")}
    raw = rows.withColumns(serials | {"quantity": _units("quantity")})
    lines = ol.collapse_duplicates(ol.normalize(raw)).select(*ol.LINE_COLUMNS)
    table.commit(lines, extra={"_rejected": rejected, "_quarantine": ol.quarantine(raw)})
    return table.read(ol.LINE_SCHEMA_DDL)
