"""Order-line jobs over the landed order report rows.

The order-line table is kept by full reload or by upsert; the other jobs
validate report files before a load and follow lines across weekly reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.functions.dates import report_date
from lotbook.operators import order_lines as ol
from lotbook.operators import upsert as up
from lotbook.plans.sql_fragments import (COLLAPSED, DISTINCT_ORDER_ROWS, LATEST_STATE, NORMALIZED, path_date,
                                         serial)
from lotbook.sinks.scratch import job_folder, materialize
from lotbook.sinks.tables import VersionedTable
from lotbook.sources.tables import read_table

# Day whose reports the reload job loads unless told otherwise.
DEFAULT_RELOAD_DAY = "2024-06-10"


def raw_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_report_lines", ol.RAW_COLUMNS)


def normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines, one per valid input row."""
    return ol.normalize(raw_order_rows(spark, data_dir))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines with each file line once.

    Copies are removed from the raw rows, before any derived column is
    computed, so unused derivations are pruned and the rest run once per line.
    The rows are clustered once by (order number, SKU, batch): every later step
    of the order-line jobs (copy removal, the collapse and line-history
    aggregates, the per-line windows) groups on a superset of those columns, so
    the whole chain runs on this one shuffle. An order line holds only a
    handful of rows, so the clustering key cannot concentrate the data.
    """
    raw = ol.clustered(raw_order_rows(spark, data_dir), "order_number", "sku", "batch")
    return ol.normalize(ol.distinct_file_lines(raw))


def normalize_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical order lines: serial dates to dates, report date from the file name."""
    return normalized_lines(spark, data_dir)


def order_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held back by normalisation, with file, line and reason."""
    return ol.quarantine(raw_order_rows(spark, data_dir))


def collapse_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report, lines repeated on the eight non-quantity columns summed into one."""
    return ol.collapse_duplicates(distinct_lines(spark, data_dir))


def split_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file line: size of its duplicate group and whether it repeats."""
    return ol.split_duplicates(distinct_lines(spark, data_dir))


def order_lines_exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """File lines landed more than once."""
    return ol.exact_repeats(read_table(spark, data_dir, "order_report_lines"))


def latest_order_line_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line as listed by the latest report holding it."""
    return ol.latest_state(distinct_lines(spark, data_dir))


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which state every order line had from which report to which."""
    return ol.line_history(distinct_lines(spark, data_dir))


def ambiguous_upsert_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge keys that make a report's upsert ambiguous."""
    return ol.ambiguous_merge_keys(ol.collapse_duplicates(distinct_lines(spark, data_dir)))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status or ship-date changes between consecutive reports of a line."""
    return ol.status_transitions(distinct_lines(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and back-ordered work per weekly report."""
    raw = ol.distinct_file_lines(ol.clustered(raw_order_rows(spark, data_dir), "report_path", "row_no"))
    return ol.open_backlog(raw)


def collapsed_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed lines of every report, with the report date of the file."""
    return ol.collapse_duplicates(distinct_lines(spark, data_dir)).withColumn(
        "report_date", report_date("report_path"))


def reload_lines(spark: SparkSession, data_dir: str, report_day=DEFAULT_RELOAD_DAY) -> DataFrame:
    """The order-line table rebuilt from the reports of one day."""
    day = report_day if isinstance(report_day, dt.date) else dt.date.fromisoformat(str(report_day))
    rows = collapsed_with_dates(spark, data_dir).where(F.col("report_date") == F.lit(day))
    return rows.select(*ol.LINE_COLUMNS)


def order_lines_reload(spark: SparkSession, data_dir: str, report_day=DEFAULT_RELOAD_DAY,
                       table_root: str | None = None) -> DataFrame:
    """Rebuild the order-line table from one day's reports, replacing it in one commit.

    Required columns and values are checked first: a malformed row in the
    reports of the day stops the job before anything is written. Returns the
    committed table; it lies in a new folder in the shared one unless
    ``table_root`` is given.
    """
    day = report_day if isinstance(report_day, dt.date) else dt.date.fromisoformat(str(report_day))
    bad = ol.quarantine(raw_order_rows(spark, data_dir)).where(report_date("report_path") == F.lit(day))
    if not bad.isEmpty():
        raise ValueError(f"malformed rows in the reports of {day}; nothing was written")
    table = VersionedTable(spark, table_root or job_folder(spark, "order_lines_reload"))
    table.commit(reload_lines(spark, data_dir, day))
    return table.read(ol.LINE_SCHEMA_DDL)


def _upsert(spark: SparkSession, data_dir: str, null_safe: bool, table_root: str | None) -> DataFrame:
    collapsed = collapsed_with_dates(spark, data_dir)
    return apply_collapsed_reports(spark, collapsed, table_root or job_folder(spark, "order_lines_upsert"), null_safe,
                                   history=lambda: collapsed, one_commit=True)


def order_lines_upsert(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The order-line table after merging every dated report in date order.

    Last report wins for ship date, status and quantity; a NULL batch never
    matches; an ambiguous report is rejected whole. One commit brings in all
    reports that the table below ``table_root`` (a new folder in the shared one
    by default) has no decision on, together with the decisions;
    ``rejected_reports`` lists the rejected ones.
    """
    return _upsert(spark, data_dir, False, table_root)


def order_lines_upsert_null_safe(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The upsert with NULL key values matching NULL, so that a reload changes nothing."""
    return _upsert(spark, data_dir, True, table_root)


# What became of each report; kept in the table version that the decisions led to.
DECISION_LOG = "report_path STRING, report_date DATE, applied BOOLEAN, reason STRING, ambiguous_rows BIGINT"
_LOG_COLUMNS = ["report_path", "report_date", "applied", "reason", "ambiguous_rows"]


def apply_new_reports(spark: SparkSession, data_dir: str, table_root: str, null_safe: bool = False) -> DataFrame:
    """Bring the committed order-line table up to date with the landed reports.

    Every decision is logged inside the table version it led to, so table and
    log can't disagree, and reports already decided are skipped. A first load
    takes all reports in one pass and commit. Later, pending dated reports that
    sort after every decided one are merged one at a time, each in one commit: a failed merge leaves the table intact and a restart continues
    with the first report not decided. An ambiguous report is rejected whole. A
    report dated before one already decided (it landed late) makes the job
    decide all reports anew, in date order and one commit. Only report-level
    metadata (paths, dates, decisions) is brought to the driver.
    """
    collapsed = collapsed_with_dates(spark, data_dir).where(F.col("report_date").isNotNull())
    return apply_collapsed_reports(spark, collapsed, table_root, null_safe, history=lambda: collapsed)


def apply_collapsed_reports(spark: SparkSession, candidates: DataFrame, table_root: str,
                            null_safe: bool = False, history=None, one_commit: bool = False, keep: int | None = None) -> DataFrame:
    """Apply the not-yet-decided reports among ``candidates`` to the committed table.

    ``candidates`` holds collapsed rows with report_path and report_date;
    ``history`` returns the collapsed rows of every report landed so far and is
    only called when a late report forces a rebuild. With ``one_commit`` all
    pending reports are applied in one set-based pass and one commit: the
    current table enters the history as a first report, which is always
    applied, holds its keys against later repeats and keeps its rows. ``keep`` is
    that of the table.
    """
    table = VersionedTable(spark, table_root, keep)
    candidates = candidates.where(F.col("report_date").isNotNull()).persist()
    log = [tuple(r) for r in table.read_side("_log", DECISION_LOG).collect()]
    decided = {(day, path) for path, day, *_ in log}
    reports = {(r["report_date"], r["report_path"]) for r in
               candidates.select("report_date", "report_path").distinct().collect()}
    pending = sorted(reports - decided)
    if pending and not decided:
        _commit_history(table, candidates, null_safe)
    elif pending and pending[0] < max(decided):
        _commit_history(table, (history or (lambda: candidates))().where(F.col("report_date").isNotNull()), null_safe)
    elif pending and one_commit:
        base = table.read(ol.LINE_SCHEMA_DDL).select(
            F.lit(_BASE_REPORT).alias("report_path"), *ol.LINE_COLUMNS, F.lit(_BASE_DATE).cast("date").alias("report_date"))
        todo = candidates.join(spark.createDataFrame([(p,) for _, p in pending], "report_path STRING"),
                               "report_path", "left_semi")
        _commit_history(table, base.unionByName(todo.select(*base.columns)), null_safe, log)
    else:
        _merge_stepwise(table, candidates, pending, null_safe, log)
    candidates.unpersist()
    return table.read(ol.LINE_SCHEMA_DDL)


def _commit_history(table: VersionedTable, history: DataFrame, null_safe: bool, log=()) -> None:
    """Commit the table after all reports of ``history``, with their decisions added to ``log``."""
    result, decisions = up.upsert_history(history, null_safe)
    decisions = decisions.where(F.col("report_path") != _BASE_REPORT).select(*_LOG_COLUMNS)
    table.commit(result, extra={"_log": table.spark.createDataFrame(list(log), DECISION_LOG).unionByName(decisions)})
    up.release(history)


def _merge_stepwise(table: VersionedTable, candidates: DataFrame, pending, null_safe: bool, log: list) -> None:
    """Merge the pending reports in date order, one commit each; a rejection is
    logged with the next merge, or on its own if none follows."""
    for day, path in pending:
        target = table.read(ol.LINE_SCHEMA_DDL)
        source = candidates.where(F.col("report_path") == path).select(*ol.LINE_COLUMNS)
        try:
            merged = up.merge_report(target, source, null_safe)
            log.append((path, day, True, None, 0))
        except up.AmbiguousMergeError as error:
            log.append((path, day, False, str(error), error.rows))
            if (day, path) != pending[-1]:
                continue
            merged = target
        table.commit(merged, extra={"_log": table.spark.createDataFrame(log, DECISION_LOG)})


def rejected_reports(spark: SparkSession, table_root: str) -> DataFrame:
    """Reports that the table kept below ``table_root`` does not hold, each with the reason."""
    log = VersionedTable(spark, table_root).read_side("_log", DECISION_LOG)
    return log.where("not applied").select("report_path", "report_date", "ambiguous_rows", "reason")


# The committed table, entered into a set-based history ahead of every real report.
_BASE_REPORT = "\u0000committed table"
_BASE_DATE = "0001-01-01"


def upsert_decisions(spark: SparkSession, data_dir: str, null_safe: bool = False) -> DataFrame:
    """Per dated report: applied or rejected, and why."""
    collapsed = collapsed_with_dates(spark, data_dir)
    decisions = materialize(up.upsert_history(collapsed, null_safe)[1], "upsert-decisions")
    up.release(collapsed)
    return decisions


# The jobs above restated in plain SQL (DuckDB over the landed tables); the tests compare them.

NORMALIZE_ORDER_LINES_SQL = f"""SELECT report_path, row_no, {path_date('report_path')} AS report_date,
  order_number AS order_id, {serial('order_serial')} AS order_date, {serial('ship_serial')} AS ship_date,
  sku, description, quantity, batch, {serial('best_before_serial')} AS best_before, order_status AS status
FROM order_report_lines"""

COLLAPSE_DUPLICATES_SQL = f"SELECT * FROM {COLLAPSED}"

SPLIT_DUPLICATES_SQL = f"""SELECT report_path, row_no, count(*) OVER g AS group_rows, count(*) OVER g > 1 AS repeated
FROM {NORMALIZED}
WINDOW g AS (PARTITION BY report_path, order_id, order_date, ship_date, sku, description, batch, best_before, status)"""

ORDER_LINES_EXACT_REPEATS_SQL = """SELECT report_path, row_no, count(*) AS copies,
  count(DISTINCT (order_number, order_serial, ship_serial, sku, description, quantity, batch,
                  best_before_serial, order_status)) = 1 AS identical
FROM order_report_lines GROUP BY report_path, row_no HAVING count(*) > 1"""

LATEST_ORDER_LINE_STATE_SQL = f"SELECT * FROM {LATEST_STATE}"

AMBIGUOUS_UPSERT_CHECK_SQL = f"""SELECT report_path, order_id, sku, batch, best_before, count(*) AS rows,
  count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS statuses
FROM {COLLAPSED} WHERE order_id IS NOT NULL AND sku IS NOT NULL AND batch IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""

ORDER_STATUS_TRANSITIONS_SQL = f"""WITH n AS (SELECT * FROM {NORMALIZED} WHERE report_date IS NOT NULL),
per AS (SELECT order_id, sku, batch, best_before, report_date, report_path, count(*) AS c,
          any_value(status) AS status, any_value(ship_date) AS ship_date FROM n GROUP BY ALL),
ok AS (SELECT * FROM per p WHERE NOT EXISTS (SELECT 1 FROM per q WHERE q.c > 1
        AND q.order_id IS NOT DISTINCT FROM p.order_id AND q.sku IS NOT DISTINCT FROM p.sku
        AND q.batch IS NOT DISTINCT FROM p.batch AND q.best_before IS NOT DISTINCT FROM p.best_before)),
s AS (SELECT *, lag(report_date) OVER w AS report_date_from, lag(status) OVER w AS status_from,
        lag(ship_date) OVER w AS ship_date_from, row_number() OVER w AS rn FROM ok
      WINDOW w AS (PARTITION BY order_id, sku, batch, best_before ORDER BY report_date, report_path))
SELECT order_id, sku, batch, best_before, report_date_from, report_date AS report_date_to, status_from,
  status AS status_to, ship_date_from, ship_date AS ship_date_to FROM s
WHERE rn > 1 AND (status IS DISTINCT FROM status_from OR ship_date IS DISTINCT FROM ship_date_from)"""

OPEN_ORDER_BACKLOG_SQL = f"""SELECT report_path, {path_date('report_path')} AS report_date, count(*) AS lines,
  count(DISTINCT order_number) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
  min({serial('order_serial')}) AS oldest_order_date
FROM {DISTINCT_ORDER_ROWS} WHERE order_status IN ('Open', 'Backorder') GROUP BY report_path"""

ORDER_LINES_RELOAD_SQL = f"""SELECT order_id, order_date, ship_date, sku, description, quantity, batch, best_before, status
FROM {COLLAPSED} WHERE {path_date('report_path')} = DATE '{DEFAULT_RELOAD_DAY}'"""

ORDER_LINE_QUARANTINE_SQL = """SELECT report_path, row_no, coalesce(
    CASE WHEN NOT isnan(order_serial) AND (order_serial < -693593 OR order_serial >= 2958466) THEN 'malformed order_serial' END,
    CASE WHEN NOT isnan(ship_serial) AND (ship_serial < -693593 OR ship_serial >= 2958466) THEN 'malformed ship_serial' END,
    CASE WHEN NOT isnan(best_before_serial) AND (best_before_serial < -693593 OR best_before_serial >= 2958466)
         THEN 'malformed best_before_serial' END) AS reason
FROM order_report_lines
WHERE (NOT isnan(order_serial) AND (order_serial < -693593 OR order_serial >= 2958466))
   OR (NOT isnan(ship_serial) AND (ship_serial < -693593 OR ship_serial >= 2958466))
   OR (NOT isnan(best_before_serial) AND (best_before_serial < -693593 OR best_before_serial >= 2958466))"""
