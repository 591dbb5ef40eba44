import os
from urllib.parse import unquote

import pytest

from lotbook.operators import reports as rp
from lotbook.plans import report_jobs
from lotbook.sinks.exports import export_groups, group_manifest
from lotbook.sinks.tables import VersionedTable
from oracle import diff

ROUTES = [("sales", "Kombucha", "description", "Kombucha Original 4x 1L"),
          ("sales", "Bulk Kombucha", "sku", "Bulk Kombucha"),
          ("sales", "Waterkefir", "description", "Waterkefir Original 4X 1L"),
          ("inbound", "Bulk Bloem", "sku", "Bulk Bloem"),
          ("returns", "Kombucha", "description", "Kombucha Original 4x 1L")]


@pytest.fixture
def routes(spark):
    return spark.createDataFrame(ROUTES, "report STRING, product_group STRING, match_on STRING, match_value STRING")


def _kind(routes, kind):
    return routes.where(routes.report == kind).drop("report")


def test_sales_routing_rules(spark, routes):
    rows = spark.createDataFrame([
        ("r", 1, "Bulk Kombucha", "Kombucha Original 4x 1L", "B1", 3),
        ("r", 2, "K1", "Kombucha Original 4x 1L", None, 5),
        ("r", 3, "W1", "Waterkefir Original 4x 1L", "B2", 7)],
        "report_path STRING, row_no BIGINT, sku STRING, description STRING, batch STRING, quantity BIGINT")
    got = sorted((r.product_group, r.sku) for r in rp.sales_report(rows, _kind(routes, "sales")).collect())
    assert got == [("Bulk Kombucha", "Bulk Kombucha"), ("Kombucha", "Bulk Kombucha")]


def test_inbound_blank_keys(spark, routes):
    rows = spark.createDataFrame([("r", "Bulk Bloem", 4, None)], "report_path STRING, sku STRING, qty BIGINT, batch STRING")
    cat = spark.createDataFrame([("X", "Other")], "sku STRING, product_name STRING")
    r = rp.inbound_report(rows, cat, _kind(routes, "inbound")).collect()
    assert [(x.product_group, x.batch, x.description, x.quantity) for x in r] == [("Bulk Bloem", "", "", 4)]


def test_returns_marker_and_null_disposition(spark, routes):
    rows = spark.createDataFrame([
        ("r", "K", "Kombucha Original 4x 1L", "B", "Restocked: sellable", 1),
        ("r", "K", "Kombucha Original 4x 1L", "B", "Restocked: sellable (repacked)", 2),
        ("r", "K", "Kombucha Original 4x 1L", "B", None, 5)],
        "report_path STRING, sku STRING, description STRING, lot_nr STRING, sellable STRING, qty BIGINT")
    got = sorted((r.disposition, r.quantity) for r in rp.returns_report(rows, _kind(routes, "returns")).collect())
    assert got == [("Restocked: sellable", 1), ("Restocked: sellable (repacked)", 2)]


@pytest.mark.parametrize("name", ["sales_report", "inbound_report", "returns_report", "group_export_manifest"])
def test_matches_sql_statement(spark, data_root, name):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        assert diff(getattr(report_jobs, name)(spark, d), getattr(report_jobs, name.upper() + "_SQL"), d) == ""


def test_export_writes_every_group(spark, sf001, workdir):
    manifest = report_jobs.export_report(spark, sf001, "sales", f"{workdir}/sales")
    rows = manifest.collect()
    groups = {r.product_group for r in rows}
    assert len(groups) == 14
    empty = [r for r in rows if r.rows == 0]
    version = [p for p in os.listdir(f"{workdir}/sales/data/_all")][0]
    folders = os.listdir(f"{workdir}/sales/data/_all/{version}")
    assert len([f for f in folders if f.startswith("report_path=")]) == manifest.select("report_path").distinct().count()
    assert sum(r.rows for r in rows) == report_jobs.sales_report(spark, sf001).count()
    marked = {f"report_path={r.report_path}/product_group={r.product_group}" for r in empty}
    found = {os.path.relpath(folder, f"{workdir}/sales/data/_all/{version}")
             for folder, _, files in os.walk(f"{workdir}/sales/data/_all/{version}") if "_EMPTY" in files}
    assert {unquote(f) for f in found} == marked


def test_small_outputs_are_shared_between_tasks(spark, workdir):
    rows = spark.range(60).selectExpr("'r' || id as report_path", "'g' as product_group", "'S' as sku", "1L as quantity")
    path = export_groups(rows, group_manifest(rows, rows, ["g", "empty"]), f"{workdir}/many", ["sku"])
    outputs = [f for folder, _, files in os.walk(path) if "product_group=g" in folder for f in files if f.startswith("part-")]
    assert len(outputs) == 60 and len({f.split("-")[1] for f in outputs}) > 1


@pytest.mark.parametrize("kind", ["sales", "inbound", "returns"])
def test_exported_report_returns_its_rows(spark, data_root, workdir, kind):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        rows = getattr(report_jobs, f"exported_{kind}")(spark, d, f"{workdir}/{sf}")
        assert diff(rows, getattr(report_jobs, f"{kind.upper()}_REPORT_SQL"), d) == ""
        assert VersionedTable(spark, f"{workdir}/{sf}").read().count() == rows.count()


@pytest.mark.parametrize("kind", ["sales", "inbound", "returns"])
def test_reexport_replaces_every_group(spark, sf001, workdir, kind):
    root = f"{workdir}/{kind}"
    report_jobs.export_report(spark, sf001, kind, root)
    manifest = report_jobs.export_report(spark, sf001, kind, root).collect()
    current = VersionedTable(spark, root).current_paths()
    assert len(current) == 1
    folders = {(r, g) for r in os.listdir(current[0]) if r.startswith("report_path=")
               for g in os.listdir(f"{current[0]}/{r}") if g.startswith("product_group=")}
    reports = {r.report_path for r in manifest}
    assert len(folders) == len(manifest) == len(reports) * 14
    rows = VersionedTable(spark, root).read()
    assert rows.count() == sum(r.rows for r in manifest)
