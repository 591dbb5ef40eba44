import pytest
from lotbook.operators import harvest as hv
from lotbook.operators import trace as tr
from lotbook.operators.households import households
from lotbook.plans import trace_jobs
from oracle import diff

PAGE = "run_id STRING, page INT, status_code INT, body STRING"


def ids(*xs):
    return "[" + ", ".join('{"WebshopOrderId": "%s"}' % x for x in xs) + "]"


def test_paging_rules(spark):
    rows = [("a", 0, 200, ids(1, 2)), ("a", 1, 200, ids(3)), ("a", 2, 200, ids(4, 5)),
            ("b", 0, 200, ids(1, 2)), ("b", 1, 500, None), ("b", 2, 200, ids(4, 5)),
            ("c", 0, 200, ids(1, 2)), ("c", 1, 200, ids(2, 3)), ("c", 2, 200, ids(4, 5)),
            ("d", 0, 200, ids(1, 2)), ("d", 2, 200, ids(4, 5)), ("g", 1, 200, ids(1, 2)),
            ("e", 0, 200, "[{\"WebshopOrderId\": \"1\"}, 7, {\"Other\": 1}]")]
    pages = spark.createDataFrame(rows, PAGE)
    got = {}
    for r in hv.order_id_harvest(pages, 2, 5).orderBy("run_id", "page", "pos").collect():
        got.setdefault(r.run_id, []).append(r.order_id)
    assert got == {"a": ["1", "2", "3"], "b": ["1", "2"], "c": ["1", "2", "2", "3", "4"], "d": ["1", "2"],
                   "e": ["1"]}
    reasons = {r.run_id: (r.last_page, r.reason, r.ids_found, r.ids_kept, r.capped)
               for r in hv.harvest_stop_reasons(pages, 2, 5).collect()}
    assert reasons["a"] == (1, "short", 3, 3, False)
    assert reasons["b"] == (1, "failed", 2, 2, False)
    assert reasons["c"] == (2, "exhausted", 6, 5, True)
    assert reasons["d"] == (0, "gap", 2, 2, False)
    assert reasons["g"] == (None, "gap", 0, 0, False)


DOC = "response_id BIGINT, run_id STRING, order_id STRING, status_code INT, body STRING"


def order_body(oid, shipped=True):
    ship = ', "Shipped": "2024-01-02T10:00:00"' if shipped else ""
    # made-up person and address for the test
    return ('{"WebshopOrderId": "%s", "Received": "2024-01-01T09:00:00"%s, "ConsumerDetails": '
            '{"DeliveryAddress": {"FirstName": "Ann", "LastName": "Test", "EmailAddress": " Ann@Example.org ", '
            '"Street": "Main", "HouseNumber": "1", "HouseNumberAddition": null, "PostalCode": "1234 AB", '
            '"City": "Town", "CountryCode": "NL"}}}' % (oid, ship))


def test_trace_rules(spark):
    catalog = spark.createDataFrame([("K1", "Known")], "sku STRING, product_name STRING")
    orders = spark.createDataFrame([
        (1, "r", "1", 200, order_body("1")), (2, "r", "2", 200, order_body("2", shipped=False)),
        (3, "r", "3", 200, order_body("3")), (4, "r", "4", 500, None),
        (5, "r", "5", 200, order_body("5")), (6, "r", "5", 200, order_body("5"))], DOC)
    batches = spark.createDataFrame([
        (1, "r", "1", 200, '{"BatchLines": [{"Sku": "K1", "Quantity": -2, "BatchContent": {"Title": "T", "BestBefore": "X"}}, {"Sku": "U", "Quantity": -1}]}'),
        (2, "r", "2", 200, '{"BatchLines": [{"Sku": "K1", "Quantity": -1, "BatchContent": {}}]}'),
        (3, "r", "3", 200, '{"BatchLines": []}'),
        (4, "r", "4", 200, '{"BatchLines": [{"Sku": "K1", "Quantity": -1}]}'),
        (5, "r", "5", 200, '{"BatchLines": [{"Sku": "K1", "Quantity": 3, "BatchContent": null}]}'),
        (6, "r", "5", 200, '{"BatchLines": [{"Sku": "K1", "Quantity": 3}]}')], DOC)
    rows = tr.batch_trace(orders, batches, catalog).collect()
    got = sorted((r.order_id, r.quantity, r.batch_title, r.shipped is None) for r in rows)
    assert got == [("1", 2, "T", False), ("2", 1, None, True), ("5", 3, None, False), ("5", 3, None, False)]


def test_orders_to_request_again(spark):
    harvested = spark.createDataFrame([("r", o) for o in ("1", "1", "2", "3", "4", "5")], "run_id STRING, order_id STRING")
    orders = spark.createDataFrame([
        (1, "r", "1", 500, None), (2, "r", "1", 200, order_body("1")), (3, "r", "2", 404, None),
        (4, "r", "3", 200, "{}"), (5, "r", "4", 200, order_body("4")), (6, "other", "5", 200, order_body("5"))], DOC)
    batches = spark.createDataFrame([
        (1, "r", "1", 200, '{"BatchLines": []}'), (2, "r", "2", 200, '{"BatchLines": []}'), (3, "r", "4", 200, "[]"),
        (4, "r", "4", 500, None), (5, "r", "9", 500, None)], DOC)
    got = sorted(tuple(r) for r in tr.refetch_list(harvested, orders, batches).collect())
    assert got == [("r", "2", "order", 404, 200), ("r", "3", "both", 200, None), ("r", "4", "batch", 200, 500),
                   ("r", "5", "both", None, None)]


def test_households_follow_chains(spark):
    pairs = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z")],
                                  "recipient STRING, address STRING")
    got = {r.recipient: (r.household, r.size, r.addresses) for r in households(pairs).collect()}
    assert got == {"a": ("a", 3, 2), "b": ("a", 3, 2), "c": ("a", 3, 2), "d": ("d", 1, 1)}


@pytest.mark.parametrize("job", ["flatten_order_documents", "explode_batch_lines", "batch_trace",
                                 "recall_exposure_by_batch", "customer_batch_history", "order_id_harvest"])
def test_trace_jobs_run_on_odd_rows(spark, data_root, job):
    assert getattr(trace_jobs, job)(spark, f"{data_root}/odd").count() >= 0


def test_trace_append_replaces_rerun(spark, sf001, workdir):
    root = f"{workdir}/trace"
    trace_jobs.append_trace(spark, sf001, root)
    trace_jobs.append_trace(spark, sf001, root)
    from lotbook.sinks.tables import VersionedTable
    assert VersionedTable(spark, root).read().count() == trace_jobs.batch_trace(spark, sf001).count()


def test_stored_trace_holds_lines_and_skipped_responses(spark, data_root, workdir):
    from lotbook.sinks.tables import VersionedTable
    for sf in ("sf0.01", "odd"):
        d, root = f"{data_root}/{sf}", f"{workdir}/{sf}"
        assert diff(trace_jobs.stored_trace(spark, d, root), trace_jobs.BATCH_TRACE_SQL, d) == ""
        skipped = VersionedTable(spark, f"{root}/skipped").read()
        assert diff(skipped, trace_jobs.TRACE_SKIPPED_RESPONSES_SQL, d) == ""


def _python_csv_ingest(files):
    """The CSV ingest rules restated with the standard csv module."""
    import csv
    import datetime as dt
    import math
    import re
    names = {"ordernumber": "order_id", "orderdate": "order_date", "shipdate": "ship_date", "sku": "sku",
             "description": "description", "quantity": "quantity", "batch": "batch", "bestbefore": "best_before",
             "orderstatus": "status"}
    number = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
    out = []
    for f in files:
        if f.status_code != 200 or f.content is None:
            continue
        lines = bytes(f.content).decode("utf-8").lstrip("﻿").split("\n")
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
        header = [re.sub(r"\s", "", h).lower() for h in next(csv.reader([lines[0]]))]
        if any(n not in header for n in names):
            continue
        pos = {names[n]: header.index(n) for n in names}
        for no, line in enumerate(lines[1:], start=2):
            if not line.strip():
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(header):
                continue
            v = {k: (None if fields[i] in ("", "NA") else fields[i]) for k, i in pos.items()}
            ok = True
            row = dict(v)
            for k in ("order_date", "ship_date", "best_before"):
                if v[k] is not None:
                    if not number.match(v[k]):
                        ok = False
                        break
                    row[k] = dt.date(1899, 12, 30) + dt.timedelta(days=math.floor(float(v[k])))
            if ok and v["quantity"] is not None:
                q = float(v["quantity"]) if number.match(v["quantity"]) else None
                ok = q is not None and q == int(q)
                row["quantity"] = int(q) if ok else None
            if ok:
                out.append((f.report_id, no, row["order_id"], row["order_date"], row["ship_date"], row["sku"],
                            row["description"], row["quantity"], row["batch"], row["best_before"], row["status"]))
    return out
