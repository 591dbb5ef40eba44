"""No landed file stops a job for the others. All contents are made up or damaged on purpose."""

import io
import random
import zipfile

from pyspark.sql import functions as F

from lotbook.functions.dates import report_date
from lotbook.operators.trace import flatten_orders
from lotbook.plans import stock_jobs
from lotbook.sinks.tables import VersionedTable
from lotbook.sources import xlsx

HEADER = "OrderNumber,OrderDate,ShipDate,SKU,Description,Quantity,Batch,BestBefore,OrderStatus"
GOOD = '1,45450,,8710000000001,"Cola, ""red""",3,L1,45500,Open'


def test_damaged_workbooks_are_named(spark, sf001):
    content = bytes(spark.read.parquet(f"{sf001}/report_workbooks.parquet").where("content is not null and kind = 'returns'")
                    .orderBy(F.length("content").desc()).first().content)
    rng = random.Random(9)
    books = [("good", content), ("none", None), ("text", b"no workbook")]
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        at = book.getinfo("xl/workbook.xml").header_offset
    central = content.index(b"PK\x01\x02")
    for name, place, value in (("encrypted", 8, 1), ("unknown compression", 10, 99)):
        damaged = bytearray(content)
        for i in range(central, len(content) - 12):
            if content[i:i + 4] == b"PK\x01\x02":
                damaged[i + place] = value
        damaged[at + place - 2] = value
        books.append((name, bytes(damaged)))
    for i in range(300):
        damaged = bytearray(content)
        for _ in range(rng.choice([1, 3, 30])):
            damaged[rng.randrange(len(damaged))] = rng.randrange(256)
        books.append((f"random {i}", bytes(damaged)))
    found = xlsx.workbook_rows(spark.createDataFrame(books, "path string, content binary")).cache()
    assert {r.path for r in found.select("path").distinct().collect()} == {path for path, _ in books}
    bad = {r.path for r in found.where("unreadable is not null").collect()}
    assert {"none", "text", "encrypted", "unknown compression"} <= bad and "good" not in bad


def test_text_of_a_cell_leaves_out_phonetic_guides():
    item = xlsx.ElementTree.fromstring(f'<si xmlns="{xlsx._MAIN[1:-1]}"><r><t>東</t></r><r><t>京</t></r><rPh sb="0" eb="1"><t>トウ</t></rPh></si>')
    assert xlsx._text(item) == "東京"


def test_objects_that_repeat_a_key_count(spark):
    body = '{"WebshopOrderId": "1", "Received": "a", "Received": "b"}'
    rows = [(1, "r", "1", 200, body), (2, "r", "2", 200, body + "x"), (3, "r", "3", 200, body[:-1]), (4, "r", "4", 200, "[1]")]
    docs = spark.createDataFrame(rows, "response_id long, run_id string, order_id string, status_code int, body string")
    assert [(r.response_id, r.received) for r in flatten_orders(docs).collect()] == [(1, "b")]


def test_dates_in_a_path_may_overlap(spark):
    paths = {"0001-13-2024-06-10.csv": "2024-06-10", "2024-02-30 2024-02-29 2024-03-01": "2024-02-29", "12024-06-10": "2024-06-10", "none": None}
    found = spark.createDataFrame([(p,) for p in paths], "p string").select("p", report_date("p").cast("string").alias("d")).collect()
    assert {r.p: r.d for r in found} == paths


def test_the_statement_is_written_with_the_change(spark, sf001, workdir):
    change = stock_jobs.reported_stock_change(spark, sf001, f"{workdir}/statement")
    statement = VersionedTable(spark, f"{workdir}/statement").read()
    assert statement.where("section = 'change'").count() == change.count() > 0
    assert {r.section for r in statement.select("section").distinct().collect()} == {"opening", "change", "closing"}
