"""Movement report jobs: sales, inbound and sellable returns per product group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import reports as rp
from lotbook.operators.order_lines import clustered, distinct_file_lines
from lotbook.operators.routing import group_names, routes_for
from lotbook.plans.sql_fragments import DISTINCT_ORDER_ROWS
from lotbook.sinks.exports import export_groups, group_manifest
from lotbook.sinks.scratch import job_folder, materialize
from lotbook.sources.tables import read_table

ORDER_REPORT_COLUMNS = ["report_path", "row_no", "sku", "description", "batch", "quantity"]
INBOUND_COLUMNS = ["report_path", "sku", "qty", "batch"]
RETURN_COLUMNS = ["report_path", "sku", "description", "lot_nr", "sellable", "qty"]


def routes(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return routes_for(read_table(spark, data_dir, "routes", ["report", "product_group", "match_on",
                                                              "match_value"]), kind)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog", ["sku", "product_name"])


def order_rows(spark: SparkSession, data_dir: str, columns=ORDER_REPORT_COLUMNS) -> DataFrame:
    """Order report rows with each file line once."""
    return distinct_file_lines(clustered(read_table(spark, data_dir, "order_report_lines", columns), "report_path", "row_no"))


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per report, product group, SKU, description and batch."""
    return rp.sales_report(order_rows(spark, data_dir), routes(spark, data_dir, "sales"))


def inbound_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units received per report, product group, SKU and batch, with the catalog name."""
    rows = read_table(spark, data_dir, "inbound_lines", INBOUND_COLUMNS)
    return rp.inbound_report(rows, catalog(spark, data_dir), routes(spark, data_dir, "inbound"))


def returns_report(spark: SparkSession, data_dir: str, marker: str = rp.SELLABLE_MARKER) -> DataFrame:
    """Units put back into sellable stock per report, group, SKU, description, batch and disposition."""
    rows = read_table(spark, data_dir, "return_lines", RETURN_COLUMNS)
    return rp.returns_report(rows, routes(spark, data_dir, "returns"), marker)


def group_export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (order report, sales group) with the rows and units the sales export holds."""
    report = sales_report(spark, data_dir)
    reports = read_table(spark, data_dir, "order_report_lines", ["report_path"])
    return group_manifest(report, reports, group_names(routes(spark, data_dir, "sales")))


_EXPORTS = {"sales": (sales_report, "order_report_lines", rp.SALES_SORT),
            "inbound": (inbound_report, "inbound_lines", rp.INBOUND_SORT),
            "returns": (returns_report, "return_lines", rp.RETURNS_SORT)}


def _export(spark: SparkSession, data_dir: str, kind: str, root: str | None) -> tuple[DataFrame, DataFrame]:
    """Rows and manifest of the report of ``kind``, exported below ``root``."""
    if kind not in _EXPORTS:
        raise ValueError(f"unknown report kind {kind!r}")
    report, table, sort = _EXPORTS[kind]
    rows = materialize(report(spark, data_dir), f"{kind}-report")
    reports = read_table(spark, data_dir, table, ["report_path"])
    manifest = materialize(group_manifest(rows, reports, group_names(routes(spark, data_dir, kind))), f"{kind}-manifest")
    export_groups(rows, manifest, root or job_folder(spark, f"{kind}_report"), sort)
    return rows, manifest


def export_report(spark: SparkSession, data_dir: str, kind: str, root: str) -> DataFrame:
    """Write the report of ``kind`` as one output per (report, group) plus a manifest.

    Returns the manifest. Every group of the kind gets an output, empty or not,
    and the export replaces older ones in a single commit.
    """
    return _export(spark, data_dir, kind, root)[1]


def exported_sales(spark: SparkSession, data_dir: str, export_root: str | None = None) -> DataFrame:
    """The sales report, exported per order report and product group.

    This and the two jobs below export to a new folder in the shared one
    unless given ``export_root``, and return the exported rows.
    """
    return _export(spark, data_dir, "sales", export_root)[0]


def exported_inbound(spark: SparkSession, data_dir: str, export_root: str | None = None) -> DataFrame:
    """The inbound report, exported per inbound report file and product group."""
    return _export(spark, data_dir, "inbound", export_root)[0]


def exported_returns(spark: SparkSession, data_dir: str, export_root: str | None = None) -> DataFrame:
    """The sellable-returns report, exported per returns report file and product group."""
    return _export(spark, data_dir, "returns", export_root)[0]


# The reports restated in plain SQL (DuckDB over the landed tables); the tests compare them.


def _routes(kind: str) -> str:
    return f"(SELECT DISTINCT product_group, match_on, match_value FROM routes WHERE report = '{kind}')"


SALES_REPORT_SQL = f"""WITH t AS (SELECT report_path, sku, description, batch,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
  FROM {DISTINCT_ORDER_ROWS} WHERE sku IS NOT NULL AND description IS NOT NULL AND batch IS NOT NULL
  GROUP BY ALL)
SELECT t.report_path, r.product_group, t.sku, t.description, t.batch, t.quantity
FROM t JOIN {_routes('sales')} r
  ON (r.match_on = 'description' AND r.match_value = t.description) OR (r.match_on = 'sku' AND r.match_value = t.sku)"""

INBOUND_REPORT_SQL = f"""WITH t AS (SELECT report_path, coalesce(sku, '') AS sku, coalesce(batch, '') AS batch,
    CAST(coalesce(sum(qty), 0) AS BIGINT) AS quantity FROM inbound_lines GROUP BY ALL),
n AS (SELECT t.*, coalesce(c.product_name, '') AS description FROM t LEFT JOIN catalog c ON c.sku = t.sku)
SELECT n.report_path, r.product_group, n.sku, n.batch, n.quantity, n.description
FROM n JOIN {_routes('inbound')} r
  ON (r.match_on = 'description' AND r.match_value = n.description) OR (r.match_on = 'sku' AND r.match_value = n.sku)"""

RETURNS_REPORT_SQL = f"""WITH t AS (SELECT report_path, sku, coalesce(description, '') AS description,
    coalesce(lot_nr, '') AS batch, sellable AS disposition, CAST(coalesce(sum(qty), 0) AS BIGINT) AS quantity
  FROM return_lines WHERE sku IS NOT NULL AND sellable IS NOT NULL GROUP BY ALL)
SELECT t.report_path, r.product_group, t.sku, t.description, t.batch, t.disposition, t.quantity
FROM t JOIN {_routes('returns')} r
  ON (r.match_on = 'description' AND r.match_value = t.description) OR (r.match_on = 'sku' AND r.match_value = t.sku)
WHERE contains(t.disposition, '{rp.SELLABLE_MARKER}')"""

GROUP_EXPORT_MANIFEST_SQL = f"""WITH s AS ({SALES_REPORT_SQL}),
g AS (SELECT DISTINCT p.report_path, r.product_group FROM order_report_lines p,
      (SELECT DISTINCT product_group FROM routes WHERE report = 'sales') r)
SELECT g.report_path, g.product_group, count(s.sku) AS rows, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS quantity
FROM g LEFT JOIN s ON s.report_path = g.report_path AND s.product_group = g.product_group
GROUP BY ALL"""
