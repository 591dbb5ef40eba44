import datetime as dt
import json

from lotbook.operators.drift import fields_of, schema_drift

DAY = "DATE '1899-12-30' + CAST(floor(order_serial) AS INTEGER)"


def test_fields_of_a_body():
    body = '{"a": 1, "a": "x", "b": null, "c": [{"d": true}, {"d": 2.5}, [[{"e": {}}]], null], "f.g": []}'
    assert fields_of(body) == {("a", "string"), ("c", "array"), ("c[].d", "boolean"), ("c[].d", "number"), ("c[][][].e", "object"), ("f.g", "array")}
    assert fields_of('[{"Id": 1}]') == {("[].Id", "number")}
    assert all(fields_of(b) == set() for b in ("", "1", '"x"', "{", '{"a": NaN}', '{"a": 1} x', "[" * 100_000))


def test_drift_from_run_to_run(spark):
    runs = [("r2", 5, 200, {"a": 1, "b": "x"}), ("r2", 6, 200, {"a": 1}), ("r1", 9, 200, {"a": "1", "c": [{"d": 1}]}), ("r1", 10, 200, {"a": 1}),
            ("none", 12, 200, {}), ("failed", 13, 500, {"z": 1}), ("r0", 20, 200, {"a": "1", "b": 1})]
    pages = spark.createDataFrame([(i, run, status, json.dumps(body)) for run, i, status, body in runs] + [(30, "r0", 200, None)],
                                  "response_id long, run_id string, status_code int, body string")
    found = {tuple(r) for r in schema_drift({"one": pages, "two": pages.where("run_id = 'r1'")}).collect()}
    later = {("a", "number,string", 2), ("c", "array", 1), ("c[].d", "number", 1)}
    assert found == {("one", "r2", "a", "number", 2, None), ("one", "r2", "b", "string", 1, None),
                     ("one", "r1", "a", "number,string", 2, "retyped"), ("one", "r1", "b", None, 0, "removed"),
                     ("one", "r1", "c", "array", 1, "added"), ("one", "r1", "c[].d", "number", 1, "added"),
                     ("one", "r0", "a", "string", 1, "retyped"), ("one", "r0", "b", "number", 1, "added"),
                     ("one", "r0", "c", None, 0, "removed"), ("one", "r0", "c[].d", None, 0, "removed")} | {("two", "r1", *f, None) for f in later}
