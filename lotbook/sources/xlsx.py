"""Workbook (XLSX) reports.

Spark has no Excel source, so workbooks are read as ``binaryFile`` rows and
decoded on the executors in ``mapInPandas``: one workbook per row, parallel
across files (a workbook cannot be split). Only the first sheet is read, row 1
is the header, and cells are bound to columns by header name. Styles are never
opened, so dates stay spreadsheet serial numbers, as the report jobs expect.
Shared strings, inline strings and skipped cells are handled.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.sinks.scratch import materialize

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("first sheet not found in workbook relationships")


def _text(item) -> str:
    """Text of a string item without its phonetic guides."""
    guides = {t for guide in item.iter(f"{_MAIN}rPh") for t in guide.iter(f"{_MAIN}t")}
    return "".join(t.text or "" for t in item.iter(f"{_MAIN}t") if t not in guides)


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for _, el in ElementTree.iterparse(io.BytesIO(z.read("xl/sharedStrings.xml"))):
        if el.tag == f"{_MAIN}si":
            out.append(_text(el))
            el.clear()
    return out


def sheet_rows(content: bytes):
    """Yield (row_number, {column_index: text}) for the first sheet of a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        with z.open(_first_sheet_path(z)) as sheet:
            for _, el in ElementTree.iterparse(sheet):
                if el.tag != f"{_MAIN}row":
                    continue
                cells = {}
                for pos, c in enumerate(el.iter(f"{_MAIN}c")):
                    ref = _CELL_REF.match(c.get("r") or "")
                    idx = _column_index(ref.group(1)) if ref else pos
                    kind = c.get("t")
                    if kind == "inlineStr":
                        value = _text(c)
                    else:
                        v = c.find(f"{_MAIN}v")
                        value = None if v is None else v.text
                        if kind == "s" and value is not None:
                            value = strings[int(value)]
                    cells[idx] = value
                yield int(el.get("r") or 0), cells
                el.clear()


ROWS_AT_ONCE = 5000
CELLS = "array<struct<header:string,value:string>>"


def workbook_rows(workbooks: DataFrame, required=()) -> DataFrame:
    """Rows of each workbook's first sheet, every filled cell named by its column header.

    ``workbooks`` has ``path`` and ``content``; ``row_no`` is the sheet's own
    row number (header 1). Blank rows and cells without a header are left out.
    A workbook without readable content, or without a column for each header in
    ``required``, gives one row with ``row_no`` NULL and the reason in
    ``unreadable``.
    """
    def decode(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, header, reason = [], {}, None
                try:
                    if content is None:
                        raise ValueError("no content")
                    for position, (number, cells) in enumerate(sheet_rows(bytes(content)), 1):
                        number = number or position
                        if number == 1:
                            header = {i: name for i, name in cells.items() if name}
                            continue
                        named = [{"header": header[i], "value": cells[i]} for i in sorted(cells) if header.get(i) and cells[i]]
                        if named:
                            rows.append((path, number, named, None))
                    missing = [name for name in required if name not in header.values()]
                    if missing:
                        raise ValueError(f"missing column(s): {', '.join(missing)}")
                except Exception as error:  # damaged bytes can fail anywhere; whatever it is, other workbooks go on
                    rows = [(path, None, None, f"{type(error).__name__}: {error}")]
                for start in range(0, len(rows), ROWS_AT_ONCE):
                    yield pd.DataFrame(rows[start:start + ROWS_AT_ONCE], columns=["path", "row_no", "cells", "unreadable"]).astype({"row_no": "Int64"})

    return workbooks.select("path", "content").mapInPandas(decode, f"path string, row_no long, cells {CELLS}, unreadable string")


def named_columns(workbooks: DataFrame, headers: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Text columns of the workbooks, found by header, and the workbooks that were rejected.

    ``headers`` maps each output column to its header. Returns ``(rows,
    rejected)``: ``rows`` has ``report_path``, ``row_no`` and those columns, with
    missing cells and 'NA' as NULL; ``rejected`` has ``path`` and ``reason``.
    Each workbook is decoded once.
    """
    found = materialize(workbook_rows(workbooks, list(headers.values())), "workbook-rows")

    def cell(header):
        value = F.get(F.filter("cells", lambda c: c["header"] == header), F.lit(0))["value"]
        return F.when(value != "NA", value)

    rows = found.where("unreadable is null").select(
        F.col("path").alias("report_path"), "row_no", *[cell(header).alias(name) for name, header in headers.items()])
    return rows, found.where("unreadable is not null").select("path", F.col("unreadable").alias("reason"))


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """``workbook_rows`` of every file below ``path`` (a folder or glob)."""
    return workbook_rows(spark.read.format("binaryFile").load(path))
