"""Workbooks made for the tests give the same reports and table as the same rows read from elsewhere."""

import io
import os
import zipfile
from xml.sax.saxutils import escape
from lotbook.operators import reports as rp
from lotbook.plans import report_jobs, workbook_jobs
from lotbook.sinks.tables import VersionedTable
from oracle import rows_of_spark
import upsert_brute

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(header, rows):
    """A one-sheet workbook; None leaves a cell out."""
    def cell(i, row, value):
        ref = f"{chr(65 + i)}{row}"
        if isinstance(value, str):
            return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'
    lines = "".join(f'<row r="{n}">' + "".join(cell(i, n, v) for i, v in enumerate(row) if v is not None) + "</row>"
                    for n, row in enumerate([header, *rows], 1))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="a" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{lines}</sheetData></worksheet>')
    return bytearray(out.getvalue())


def land(spark, source, folder, books):
    """A data folder with made-up workbooks beside the given routes and catalog."""
    os.makedirs(folder)
    for name in ("routes", "catalog"):
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    spark.createDataFrame(books, "path string, kind string, content binary").write.parquet(f"{folder}/report_workbooks.parquet")
    return folder


def test_group_reports_equal_those_of_the_same_rows(spark, sf001, workdir):
    orders = report_jobs.order_rows(spark, sf001).limit(300).collect()
    inbound = spark.read.parquet(f"{sf001}/inbound_lines.parquet").limit(200).collect()
    returns = spark.read.parquet(f"{sf001}/return_lines.parquet").limit(200).collect()
    books = [("o 2024-06-10", "orders", workbook(["Batch", "Quantity", "Other", "SKU", "Description"],
                                                 [(r.batch, r.quantity, "x", r.sku, r.description) for r in orders])),
             ("i", "inbound", workbook(["Qty", "SKU", "Batch"], [(r.qty, r.sku, r.batch) for r in inbound])),
             ("r", "returns", workbook(["SKU", "Description", "Qty", "LOT nr", "Sellable"],
                                       [(r.sku, r.description, r.qty, r.lot_nr, r.sellable) for r in returns])),
             ("no batch", "orders", workbook(["Quantity", "SKU", "Description"], [(1, "a", "b")])),
             ("broken", "returns", bytearray(b"PK")), ("empty", "inbound", None)]
    d = land(spark, sf001, f"{workdir}/data", books)
    got = workbook_jobs.workbook_group_reports(spark, d, f"{workdir}/out").cache()

    def frame(rows, path, schema, columns):
        return spark.createDataFrame([(path, *[r[c] for c in columns]) for r in rows], f"report_path string, {schema}")
    sales = rp.sales_report(frame(orders, "o 2024-06-10", "sku string, description string, batch string, quantity long",
                                  ["sku", "description", "batch", "quantity"]), report_jobs.routes(spark, d, "sales"))
    received = rp.inbound_report(frame(inbound, "i", "sku string, batch string, qty long", ["sku", "batch", "qty"]),
                                 report_jobs.catalog(spark, d), report_jobs.routes(spark, d, "inbound"))
    restocked = rp.returns_report(frame(returns, "r", "sku string, description string, lot_nr string, sellable string, qty long",
                                        ["sku", "description", "lot_nr", "sellable", "qty"]), report_jobs.routes(spark, d, "returns"))
    for report, want in (("sales", sales), ("inbound", received), ("returns", restocked)):
        rows = got.where(got.report == report).withColumnRenamed("path", "report_path").select(*want.columns)
        assert rows.count() > 0 and rows_of_spark(rows) == rows_of_spark(want)
        table = VersionedTable(spark, f"{workdir}/out/{report}")
        assert table.read().count() == rows.count()
        assert table.read_side("_manifest", "report_path string, product_group string, rows long").count() == 14
        assert table.read_side("_rejected", "path string, reason string").count() == 1


def test_reload_takes_the_workbooks_of_the_day(spark, sf001, workdir):
    header = ["OrderStatus", "OrderNumber", "OrderDate", "ShipDate", "SKU", "Description", "Quantity", "Batch", "BestBefore"]
    line = ("Shipped", "1", 45460.9, 45461, "S", " d ", 2, "B", 45800)
    books = [("a 2024-06-10.xlsx", "orders", workbook(header, [line, line, ("Open", "2", 45460, "NA", "S", "d", None, "NA", None)])),
             ("b 2024-06-10.xlsx", "orders", workbook(header, [line])), ("c 2024-06-17.xlsx", "orders", workbook(header, [line])),
             ("d 2024-06-10.xlsx", "orders", workbook(header[1:], [line[1:]]))]
    d = land(spark, sf001, f"{workdir}/data", books)
    got = workbook_jobs.workbook_order_reload(spark, d, table_root=f"{workdir}/t").collect()
    assert sorted((r.order_id, str(r.order_date), str(r.ship_date), r.description, r.quantity, r.batch, r.status) for r in got) == [
        ("1", "2024-06-17", "2024-06-18", " d ", 2, "B", "Shipped"), ("1", "2024-06-17", "2024-06-18", " d ", 4, "B", "Shipped"),
        ("2", "2024-06-17", "None", "d", None, None, "Open")]
    rejected = VersionedTable(spark, f"{workdir}/t").read_side("_rejected", "path string, reason string").collect()
    assert [(r.path, r.reason) for r in rejected] == [("d 2024-06-10.xlsx", "ValueError: missing column(s): OrderStatus")]
