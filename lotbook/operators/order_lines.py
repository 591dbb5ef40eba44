"""Order-line operators: normalisation, duplicate handling and line history.

Raw order report rows carry serial dates and vendor names. ``normalize``
gives canonical, typed lines; the other operators work on those. A line key
``(order_id, sku, batch, best_before)`` identifies an order line across
weekly reports; the eight-column collapse key identifies repeated lines within
one report. In both, NULL equals NULL (``groupBy`` semantics, ``<=>`` joins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.dates import report_date, serial_is_malformed, serial_to_date
from lotbook.operators.keys import distinct_with_null, sum_or_zero
from lotbook.sources.tables import require_columns

RAW_COLUMNS = ["report_path", "row_no", "order_number", "order_serial", "ship_serial", "sku",
               "description", "quantity", "batch", "best_before_serial", "order_status"]
LINE_COLUMNS = ["order_id", "order_date", "ship_date", "sku", "description", "quantity", "batch",
                "best_before", "status"]
COLLAPSE_KEY = ["order_id", "order_date", "ship_date", "sku", "description", "batch", "best_before",
                "status"]
LINE_KEY = ["order_id", "sku", "batch", "best_before"]
LINE_SCHEMA_DDL = ("order_id STRING, order_date DATE, ship_date DATE, sku STRING, description STRING, "
                   "quantity BIGINT, batch STRING, best_before DATE, status STRING")
#: File lines that one task groups; larger tables are dealt into more parts.
TASK_ROWS = 1 << 18
_SERIALS = {"order_date": "order_serial", "ship_date": "ship_serial",
            "best_before": "best_before_serial"}


def _malformed(raw: DataFrame):
    return F.coalesce(*[F.when(serial_is_malformed(c), F.lit(f"malformed {c}")) for c in _SERIALS.values()])


def normalize(raw: DataFrame) -> DataFrame:
    """Typed, canonically named lines; one row per valid input row, repeats kept.

    Text columns and quantities are copied unchanged; a negative quantity is a
    correction and counts. Rows with an out-of-calendar serial go to
    ``quarantine`` instead.
    """
    require_columns(raw, RAW_COLUMNS, "order report rows")
    return (raw.where(_malformed(raw).isNull())
            .select("report_path", "row_no", report_date("report_path").alias("report_date"),
                    F.col("order_number").alias("order_id"),
                    serial_to_date("order_serial").alias("order_date"),
                    serial_to_date("ship_serial").alias("ship_date"),
                    "sku", "description", "quantity", "batch",
                    serial_to_date("best_before_serial").alias("best_before"),
                    F.col("order_status").alias("status")))


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows ``normalize`` leaves out, with file, line number and reason."""
    require_columns(raw, RAW_COLUMNS, "order report rows")
    return (raw.withColumn("reason", _malformed(raw)).where(F.col("reason").isNotNull())
            .select("report_path", "row_no", "reason"))


def clustered(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with equal ``keys`` together, in parts that stay as small when the table grows.

    Their number is fixed by the number of rows, so that adaptive execution
    doesn't merge them: it goes by compressed bytes, and file lines compress so
    well that millions of them would be grouped by one task.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))
    return rows.repartition(parts, *keys)


def distinct_file_lines(lines: DataFrame) -> DataFrame:
    """One row per (report_path, row_no): a file line landed twice counts once.

    Copies of a file line are identical in every column, so a plain
    ``distinct`` over columns that include (report_path, row_no) is exact. It
    plans as a hash aggregate on keys only, combining copies before the
    shuffle; ``dropDuplicates`` on the two columns would carry the text columns
    through ``first()`` and fall back to a sort-based aggregate.
    """
    if "report_path" not in lines.columns or "row_no" not in lines.columns:
        raise ValueError("file lines need report_path and row_no")
    return lines.distinct()


def collapse_duplicates(lines: DataFrame, null_keys: str = "drop") -> DataFrame:
    """Sum lines repeated on all eight non-quantity columns within each report.

    A single line passes unchanged (a NULL quantity stays NULL). A repeated line
    gives one row with the summed quantity (0 if all NULL), but only when none
    of its key columns other than best_before is NULL; otherwise it is dropped,
    as the order table loader does. Applying it twice changes nothing.
    With ``null_keys='keep'`` such groups are summed too, so quantity is
    conserved.
    """
    if null_keys not in ("drop", "keep"):
        raise ValueError("null_keys must be 'drop' or 'keep'")
    strict = [c for c in COLLAPSE_KEY if c != "best_before"]
    complete = F.lit(True)
    for c in strict:
        complete = complete & F.col(c).isNotNull()
    g = lines.groupBy("report_path", *COLLAPSE_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_q"))
    keep = (F.col("_n") == 1) | complete if null_keys == "drop" else F.lit(True)
    qty = F.when(F.col("_n") == 1, F.col("_q")).otherwise(F.coalesce(F.col("_q"), F.lit(0)))
    return g.where(keep).select("report_path", "order_id", "order_date", "ship_date", "sku",
                                "description", qty.cast("bigint").alias("quantity"), "batch",
                                "best_before", "status")


def split_duplicates(lines: DataFrame) -> DataFrame:
    """Per (report_path, row_no): how many rows share its collapse key in its report.

    Rows already clustered by some of the key columns are counted where they
    are, without another shuffle.
    """
    group = Window.partitionBy("report_path", *COLLAPSE_KEY)
    return (lines.withColumn("group_rows", F.count(F.lit(1)).over(group))
            .select("report_path", "row_no", "group_rows", (F.col("group_rows") > 1).alias("repeated")))


def exact_repeats(raw: DataFrame) -> DataFrame:
    """File lines landed more than once, and whether all copies are identical.

    Copies are counted on the two key columns alone (a hash aggregate over all
    rows); only the few repeated lines are then compared in full.
    """
    others = [c for c in raw.columns if c not in ("report_path", "row_no")]
    copies = (raw.groupBy("report_path", "row_no").agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    repeated = raw.join(copies.select("report_path", "row_no"), ["report_path", "row_no"], "left_semi")
    variants = repeated.groupBy("report_path", "row_no").agg(
        F.countDistinct(F.struct(*others)).alias("_variants"))
    return (copies.join(variants, ["report_path", "row_no"])
            .select("report_path", "row_no", "copies", (F.col("_variants") == 1).alias("identical")))


def latest_state(lines: DataFrame) -> DataFrame:
    """Each line key's rows from the latest report listing it.

    Latest is the greatest (report_date, report_path). Within that report the
    key's rows are grouped on every column but quantity (summed; NULL if all
    NULL). Aggregating first keeps the per-key window small.
    """
    dated = lines.where(F.col("report_date").isNotNull())
    grouped = dated.groupBy(*LINE_KEY, "report_date", "report_path", "order_date", "ship_date",
                            "description", "status").agg(F.sum("quantity").alias("quantity"))
    w = Window.partitionBy(*LINE_KEY)
    version = F.struct("report_date", "report_path")
    return (grouped.withColumn("_latest", F.max(version).over(w))
            .where(version == F.col("_latest"))
            .select(*LINE_COLUMNS, "report_date"))


def line_history(lines: DataFrame) -> DataFrame:
    """Periods in which an order line kept its state, from report to report.

    A line's state in a report is its rows there, grouped and summed as in
    ``latest_state``; of several reports of one day the one with the greatest
    path counts. Reports that don't list the line are passed over. Each period
    gives its rows with ``valid_from`` and ``last_seen``, the days of its first and
    last report, and ``valid_to``, the day the next period begins (NULL: still
    valid). The rows valid on a day are the latest state as known on that day.
    """
    dated = lines.where(F.col("report_date").isNotNull())
    own = [c for c in LINE_COLUMNS if c not in LINE_KEY]
    summed = dated.groupBy(*LINE_KEY, "report_date", "report_path", *[c for c in own if c != "quantity"]).agg(
        F.sum("quantity").alias("quantity"))
    # A line has a handful of rows in a report, so its state fits in one value.
    states = (summed.groupBy(*LINE_KEY, "report_date", "report_path").agg(F.array_sort(F.collect_list(F.struct(*own))).alias("state"))
              .groupBy(*LINE_KEY, "report_date").agg(F.max_by("state", "report_path").alias("state")))
    by_day = Window.partitionBy(*LINE_KEY).orderBy("report_date")
    changed = F.when(F.col("state").eqNullSafe(F.lag("state").over(by_day)), 0).otherwise(1)
    periods = (states.withColumn("changed", changed).withColumn("period", F.sum("changed").over(by_day))
               .groupBy(*LINE_KEY, "period").agg(F.min("report_date").alias("valid_from"), F.max("report_date").alias("last_seen"),
                                                 F.first("state").alias("state")))
    ended = periods.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*LINE_KEY).orderBy("period")))
    return (ended.select(*LINE_KEY, "valid_from", "valid_to", "last_seen", F.inline("state"))
            .select(*LINE_COLUMNS, "valid_from", "valid_to", "last_seen"))


def ambiguous_merge_keys(collapsed: DataFrame) -> DataFrame:
    """Merge keys shared by two or more collapsed rows of one report.

    Rows with a NULL order_id, sku or batch never match and are skipped.
    """
    rows = collapsed.where(F.col("order_id").isNotNull() & F.col("sku").isNotNull()
                           & F.col("batch").isNotNull())
    return (rows.groupBy("report_path", *LINE_KEY)
            .agg(F.count(F.lit(1)).alias("rows"), distinct_with_null("status").alias("statuses"))
            .where(F.col("rows") >= 2))


def status_transitions(lines: DataFrame) -> DataFrame:
    """Status or ship-date changes of a line key between consecutive reports.

    Keys with more than one row in some report are left out.
    """
    dated = lines.where(F.col("report_date").isNotNull())
    per_report = dated.groupBy(*LINE_KEY, "report_date", "report_path").agg(
        F.count(F.lit(1)).alias("_n"), F.first("status").alias("status"),
        F.first("ship_date").alias("ship_date"))
    key_w = Window.partitionBy(*LINE_KEY)
    seq_w = key_w.orderBy("report_date", "report_path")
    steps = (per_report.withColumn("_multi", F.max("_n").over(key_w))
             .where(F.col("_multi") == 1)
             .withColumn("report_date_from", F.lag("report_date").over(seq_w))
             .withColumn("status_from", F.lag("status").over(seq_w))
             .withColumn("ship_date_from", F.lag("ship_date").over(seq_w))
             .withColumn("_has_prev", F.lag(F.lit(True)).over(seq_w)))
    changed = (~F.col("status").eqNullSafe(F.col("status_from"))
               | ~F.col("ship_date").eqNullSafe(F.col("ship_date_from")))
    return (steps.where(F.col("_has_prev").isNotNull() & changed)
            .select(*LINE_KEY, "report_date_from", F.col("report_date").alias("report_date_to"),
                    "status_from", F.col("status").alias("status_to"), "ship_date_from",
                    F.col("ship_date").alias("ship_date_to")))


def open_backlog(raw_distinct: DataFrame) -> DataFrame:
    """Open and back-ordered lines, orders and units per report file."""
    rows = raw_distinct.where(F.col("order_status").isin("Open", "Backorder"))
    return (rows.groupBy("report_path")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("order_number").alias("orders"),
                 sum_or_zero("quantity").alias("units"),
                 F.min(serial_to_date("order_serial")).alias("oldest_order_date"))
            .select("report_path", report_date("report_path").alias("report_date"), "lines",
                    "orders", "units", "oldest_order_date"))
