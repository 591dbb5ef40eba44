"""Streaming versions of the ingest jobs.

Each job reads a landed table as a stream and keeps a result table under a
state folder (``state_root``): the result tables, staged inputs and the
stream checkpoint all live there, so a restarted job continues where it
stopped. Each function runs until the stream has caught up and returns the
current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotbook.functions.dates import report_date, serial_to_date
from lotbook.operators import feeds as fd
from lotbook.operators import order_lines as ol
from lotbook.operators import trace as tr
from lotbook.operators.keys import sum_or_zero
from lotbook.operators.routing import route, routes_for
from lotbook.plans.order_jobs import apply_collapsed_reports, rejected_reports
from lotbook.session import shared_dir
from lotbook.sinks.tables import VersionedTable, new_version_id
from lotbook.sources import csv_reports
from lotbook.sources.tables import read_table, table_path
from lotbook.streaming.common import run_until_caught_up, schema_of, table_stream

#: Versions that a stream keeps of a table which it replaces with each micro-batch: the current one, and some that may still be read.
VERSIONS_KEPT = 3

FEED_STATE = T.StructType([
    T.StructField("inbound_id", T.LongType()), T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.LongType()), T.StructField("batch", T.StringType()),
    T.StructField("created", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("response_id", T.LongType()), T.StructField("pos", T.IntegerType())])


def _epoch(epoch_id: int) -> str:
    return f"epoch-{epoch_id:012d}"


def _state(spark: SparkSession, state_root: str | None, name: str) -> str:
    """The given state folder, or a fresh one below the session's shared folder."""
    return state_root or f"{shared_dir(spark)}/streams/{name}/{new_version_id()}"


# ---------------------------------------------------------------- inbound feed

def inbound_feed_stream(spark: SparkSession, data_dir: str, state_root: str | None = None,
                        source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Inbound records upserted by inbound_id as feed responses land.

    Each micro-batch's records past their cursor are merged into the record
    table: the version from the greatest response_id (first within it) wins.
    """
    state_root = _state(spark, state_root, "inbound_feed_stream")
    source = source or table_path(data_dir, "inbound_feed")
    records = VersionedTable(spark, f"{state_root}/records", VERSIONS_KEPT)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = fd.feed_versions(batch).withColumn("pos", F.col("pos").cast("int"))
        merged = records.read(FEED_STATE).unionByName(new.select(*FEED_STATE.names))
        latest = F.max_by(F.struct(*FEED_STATE.names), F.struct(F.col("response_id"), -F.col("pos")))
        records.commit(merged.groupBy("inbound_id").agg(latest.alias("v")).select("v.*"))

    run_until_caught_up(table_stream(spark, source, schema_of(spark, source), max_files), handle,
                        f"{state_root}/checkpoint")
    return records.read(FEED_STATE).drop("pos")


# ---------------------------------------------------------------- latest stock

LATEST_STOCK = T.StructType([
    T.StructField("product", T.StringType()), T.StructField("batch", T.StringType()),
    T.StructField("quantity", T.LongType()), T.StructField("snapshot_ts", T.TimestampType())])


def _latest_merge(df: DataFrame) -> DataFrame:
    best = F.max(F.struct(F.col("snapshot_ts").alias("ts"), F.col("quantity").alias("q")))
    return df.groupBy("product", "batch").agg(best.alias("_b")).select(
        "product", "batch", F.col("_b.q").alias("quantity"), F.col("_b.ts").alias("snapshot_ts"))


def stock_stream_latest(spark: SparkSession, data_dir: str, state_root: str | None = None,
                        source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Latest known stock per product and batch, tolerant of late and repeated rows.

    A streaming aggregate keeps, per key, the greatest (snapshot_ts, quantity)
    in the checkpointed state store; each micro-batch's updated keys are merged
    into the latest-stock table with the same rule, so an older row arriving
    late never replaces a newer one.
    """
    state_root = _state(spark, state_root, "stock_stream_latest")
    source = source or table_path(data_dir, "stock_snapshots")
    table = VersionedTable(spark, f"{state_root}/latest", VERSIONS_KEPT)
    rows = table_stream(spark, source, schema_of(spark, source), max_files).select(
        "product", "batch", "quantity", "snapshot_ts")

    def handle(updates: DataFrame, epoch_id: int) -> None:
        table.commit(_latest_merge(table.read(LATEST_STOCK).unionByName(updates)))

    run_until_caught_up(_latest_merge(rows), handle, f"{state_root}/checkpoint", "update")
    return table.read(LATEST_STOCK)


# ---------------------------------------------------------------- daily sales

DAILY_SALES = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("product_group", T.StringType()),
    T.StructField("units", T.LongType()), T.StructField("lines", T.LongType())])


def daily_sales_stream(spark: SparkSession, data_dir: str, state_root: str | None = None,
                       source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Units ordered per day and sales group, updated as order report rows land.

    A file line landed twice counts once (streaming de-duplication on
    report_path and row_no, kept in the state store). Routing is a
    stream-static broadcast join; the running totals per (day, group) are
    merged into the per-day table, replacing the keys each micro-batch updates.
    """
    state_root = _state(spark, state_root, "daily_sales_stream")
    source = source or table_path(data_dir, "order_report_lines")
    routes = routes_for(read_table(spark, data_dir, "routes"), "sales")
    table = VersionedTable(spark, f"{state_root}/daily", VERSIONS_KEPT)
    rows = (table_stream(spark, source, schema_of(spark, source), max_files)
            .select("report_path", "row_no", "order_serial", "sku", "description", "quantity")
            .dropDuplicates(["report_path", "row_no"])
            .where(F.col("order_serial").isNotNull() & ~F.isnan("order_serial"))
            .withColumn("order_date", serial_to_date("order_serial")))
    routed = route(rows, routes)
    totals = routed.groupBy("order_date", "product_group").agg(
        sum_or_zero("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))

    def handle(updates: DataFrame, epoch_id: int) -> None:
        updates = updates.persist()  # read twice; the stateful stage runs once
        current = table.read(DAILY_SALES)
        kept = current.join(updates.select("order_date", "product_group"), ["order_date", "product_group"],
                            "left_anti")
        table.commit(kept.unionByName(updates.select(*DAILY_SALES.names)))
        updates.unpersist()

    run_until_caught_up(totals, handle, f"{state_root}/checkpoint", "update")
    return table.read(DAILY_SALES)


# ---------------------------------------------------------------- order report upsert

def order_report_stream_upsert(spark: SparkSession, data_dir: str, state_root: str | None = None,
                               source: str | None = None, max_files: int | None = None,
                               null_safe: bool = False) -> DataFrame:
    """The order-line table kept current as weekly report files land.

    Each micro-batch holds whole report files. Its rows are staged under the
    epoch, collapsed per file, and its reports are applied in date order to the
    committed table in one set-based pass and one commit that also records
    them as applied (rejected reports are logged with their reason).
    A report dated before one already decided is applied in its date position
    by rebuilding the table from all staged reports in one commit. A replayed
    micro-batch finds its reports already decided and changes nothing.
    """
    state_root = _state(spark, state_root, "order_report_stream_upsert")
    source = source or table_path(data_dir, "order_report_lines")
    staged = VersionedTable(spark, f"{state_root}/staged")
    table_root = f"{state_root}/order_lines"
    schema = schema_of(spark, source)

    def collapsed(raw: DataFrame) -> DataFrame:
        lines = ol.normalize(ol.distinct_file_lines(raw.select(*ol.RAW_COLUMNS)))
        return ol.collapse_duplicates(lines).withColumn("report_date", report_date("report_path"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        staged.commit(batch.select(*ol.RAW_COLUMNS), part=_epoch(epoch_id))
        apply_collapsed_reports(spark, collapsed(batch), table_root, null_safe,
                                history=lambda: collapsed(staged.read()), one_commit=True, keep=VERSIONS_KEPT)

    run_until_caught_up(table_stream(spark, source, schema, max_files), handle, f"{state_root}/checkpoint")
    return VersionedTable(spark, table_root).read(ol.LINE_SCHEMA_DDL)


def order_lines_stream_rejections(spark: SparkSession, data_dir: str, state_root: str | None = None,
                                  source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Order reports that the streamed upsert could not apply, for whoever mends them.

    The log is part of the committed table, so it outlives the stream; a report
    that is applied after all, because an earlier one arrived late, leaves it.
    """
    state_root = _state(spark, state_root, "order_report_stream_upsert")
    order_report_stream_upsert(spark, data_dir, state_root, source, max_files)
    return rejected_reports(spark, f"{state_root}/order_lines")


# ---------------------------------------------------------------- trace lines

RESPONSE = T.StructType([
    T.StructField("endpoint", T.StringType()), T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.StringType()), T.StructField("order_id", T.StringType()),
    T.StructField("status_code", T.IntegerType()), T.StructField("body", T.StringType())])


def trace_stream_append(spark: SparkSession, data_dir: str, state_root: str | None = None,
                        order_source: str | None = None, batch_source: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Traceability lines appended exactly once as order and batch responses land.

    Responses are staged per run and epoch; an epoch reads back only
    the staged responses of the runs it touches. A pair (n-th order response,
    n-th batch response of a run and order id) is complete in the epoch that
    lands its second side; only pairs with a side in the current epoch are
    traced, and the epoch's lines are committed as that epoch's part of the
    trace table, so a replayed epoch replaces rather than repeats its lines.
    Unpaired responses wait in the stage until their partner lands.
    """
    state_root = _state(spark, state_root, "trace_stream_append")
    order_source = order_source or table_path(data_dir, "order_documents")
    batch_source = batch_source or table_path(data_dir, "batch_documents")
    catalog = read_table(spark, data_dir, "catalog", ["sku", "product_name"])
    stage = VersionedTable(spark, f"{state_root}/responses")
    trace = VersionedTable(spark, f"{state_root}/trace")
    cols = ["response_id", "run_id", "order_id", "status_code", "body"]
    orders = table_stream(spark, order_source, schema_of(spark, order_source), max_files).select(
        F.lit("order").alias("endpoint"), *cols)
    batches = table_stream(spark, batch_source, schema_of(spark, batch_source), max_files).select(
        F.lit("batch").alias("endpoint"), *cols)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        landed = batch.persist()
        # Staged per run and epoch, so an epoch reads back only the runs it touches.
        runs = {r["run_id"] for r in landed.select("run_id").distinct().collect()}
        stage.commit_parts(landed.withColumn("_stage", F.concat("run_id", F.lit(f"|{_epoch(epoch_id)}"))), "_stage")
        keys = landed.select("run_id", "order_id").distinct()
        staged = (stage.read(RESPONSE, parts=lambda name: name.rsplit("|", 1)[0] in runs)
                  .join(keys, ["run_id", "order_id"], "left_semi"))
        current = landed.select(F.col("response_id").alias("_cur"), F.col("endpoint").alias("_ep"))
        w = Window.partitionBy("endpoint", "run_id", "order_id").orderBy("response_id")
        ranked = staged.withColumn("_rank", F.row_number().over(w))
        fresh = ranked.join(current, (F.col("response_id") == F.col("_cur")) & (F.col("endpoint") == F.col("_ep")),
                            "left").withColumn("_new", F.col("_cur").isNotNull()).drop("_cur", "_ep")
        o = fresh.where(F.col("endpoint") == "order")
        b = fresh.where(F.col("endpoint") == "batch")
        pairs = (o.select("run_id", "order_id", "_rank", F.col("response_id").alias("o_id"),
                          F.col("_new").alias("o_new"))
                 .join(b.select("run_id", "order_id", "_rank", F.col("response_id").alias("b_id"),
                                F.col("_new").alias("b_new")), ["run_id", "order_id", "_rank"])
                 .where(F.col("o_new") | F.col("b_new")))
        o_docs = fresh.join(pairs.select(F.col("o_id").alias("response_id")), "response_id", "left_semi")
        b_docs = fresh.join(pairs.select(F.col("b_id").alias("response_id")), "response_id", "left_semi")
        lines = tr.batch_trace(o_docs.where(F.col("endpoint") == "order").drop("endpoint", "_rank", "_new"),
                               b_docs.where(F.col("endpoint") == "batch").drop("endpoint", "_rank", "_new"),
                               catalog)
        trace.commit(lines, part=_epoch(epoch_id))
        landed.unpersist()

    run_until_caught_up(orders.unionByName(batches), handle, f"{state_root}/checkpoint")
    return trace.read(tr.TRACE_SCHEMA_DDL)


# ---------------------------------------------------------------- report files

# The date of a report file that names no order date.
FIRST_DAY = "1899-12-30"

def report_file_stream_ingest(spark: SparkSession, data_dir: str, state_root: str | None = None,
                              source: str | None = None, max_files: int | None = None,
                              null_safe: bool = False) -> DataFrame:
    """Parse report files as they are downloaded and merge them into the order table.

    Each micro-batch's files are parsed (header names bound, malformed lines
    quarantined per epoch) and collapsed per file. A file's place in the merge
    order is its latest order date, then its id, so it needs no listing; a file
    without any order date comes before all others.
    The micro-batch's files are applied to the order-line table in that order
    in one set-based pass and one commit; a file that belongs before one already
    decided is applied in its place by rebuilding from all staged files. The
    end state does not depend on arrival order, stops or restarts.
    """
    state_root = _state(spark, state_root, "report_file_stream_ingest")
    source = source or table_path(data_dir, "report_files")
    staged = VersionedTable(spark, f"{state_root}/staged")
    quarantine = VersionedTable(spark, f"{state_root}/quarantine")
    table_root = f"{state_root}/order_lines"

    def collapsed(rows: DataFrame) -> DataFrame:
        lines = rows.withColumnRenamed("report_id", "report_path").withColumnRenamed("line_no", "row_no")
        c = ol.collapse_duplicates(lines)
        dated = c.groupBy("report_path").agg(F.coalesce(F.max("order_date"), F.lit(FIRST_DAY).cast("date")).alias("report_date"))
        return c.join(dated, "report_path").select("report_path", *ol.LINE_COLUMNS, "report_date")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()   # parsed once for the quarantine, the stage and the merge
        rows, bad, _ = csv_reports.parse_lines(batch)
        quarantine.commit(bad, part=_epoch(epoch_id))
        staged.commit(rows, part=_epoch(epoch_id))
        new_rows = staged.read(parts=lambda name: name == _epoch(epoch_id))
        apply_collapsed_reports(spark, collapsed(new_rows), table_root, null_safe,
                                history=lambda: collapsed(staged.read()), one_commit=True, keep=VERSIONS_KEPT)
        batch.unpersist()

    run_until_caught_up(table_stream(spark, source, schema_of(spark, source), max_files), handle,
                        f"{state_root}/checkpoint")
    return VersionedTable(spark, table_root).read(ol.LINE_SCHEMA_DDL)


__all__ = ["inbound_feed_stream", "stock_stream_latest", "daily_sales_stream", "order_report_stream_upsert",
           "order_lines_stream_rejections", "trace_stream_append", "report_file_stream_ingest"]


# Final tables of the streams restated in plain SQL (DuckDB over the landed tables); the tests compare them.
STOCK_STREAM_LATEST_SQL = """WITH m AS (SELECT product, batch, max(snapshot_ts) AS ts FROM stock_snapshots GROUP BY ALL)
SELECT m.product, m.batch,
  (SELECT max(s.quantity) FROM stock_snapshots s WHERE s.product = m.product
     AND s.batch IS NOT DISTINCT FROM m.batch AND s.snapshot_ts = m.ts) AS quantity, m.ts AS snapshot_ts
FROM m"""

DAILY_SALES_STREAM_SQL = """WITH x AS (SELECT DISTINCT ON (report_path, row_no) * FROM order_report_lines
    WHERE order_serial IS NOT NULL AND NOT isnan(order_serial)),
r AS (SELECT DISTINCT product_group, match_on, match_value FROM routes WHERE report = 'sales')
SELECT DATE '1899-12-30' + CAST(floor(x.order_serial) AS INTEGER) AS order_date, r.product_group,
  CAST(coalesce(sum(x.quantity), 0) AS BIGINT) AS units, count(*) AS lines
FROM x JOIN r ON (r.match_on = 'description' AND r.match_value = x.description)
  OR (r.match_on = 'sku' AND r.match_value = x.sku)
GROUP BY ALL"""
