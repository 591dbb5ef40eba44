"""Traceability and harvest jobs over landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.functions.text import address_key, recipient_key
from lotbook.operators import harvest as hv
from lotbook.operators import trace as tr
from lotbook.operators.households import households
from lotbook.plans.order_jobs import latest_order_line_state
from lotbook.plans.sql_fragments import LATEST_STATE
from lotbook.sinks.scratch import job_folder, materialize
from lotbook.sinks.tables import VersionedTable
from lotbook.sources.tables import read_table

RESPONSE_COLUMNS = ["response_id", "run_id", "order_id", "status_code", "body"]


def order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_pages", ["run_id", "page", "status_code", "body"])


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_documents", RESPONSE_COLUMNS)


def batch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_documents", RESPONSE_COLUMNS)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog", ["sku", "product_name"])


def order_id_harvest(spark: SparkSession, data_dir: str, page_size: int = hv.PAGE_SIZE,
                     max_orders: int = hv.MAX_ORDERS) -> DataFrame:
    """Ordered, capped order ids per harvest run."""
    return hv.order_id_harvest(order_pages(spark, data_dir), page_size, max_orders)


def harvest_stop_reasons(spark: SparkSession, data_dir: str, page_size: int = hv.PAGE_SIZE,
                         max_orders: int = hv.MAX_ORDERS) -> DataFrame:
    """Per harvest run: the page that ended it and why."""
    return hv.harvest_stop_reasons(order_pages(spark, data_dir), page_size, max_orders)


def flatten_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat order rows: id, delivery address, order and ship times."""
    return tr.flatten_orders(order_documents(spark, data_dir))


def explode_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per batch line of every successful batch document."""
    return tr.explode_batch_lines(batch_documents(spark, data_dir))


def batch_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traceability lines: batch, product and recipient address per order line."""
    return tr.batch_trace(order_documents(spark, data_dir), batch_documents(spark, data_dir),
                          catalog(spark, data_dir))


def append_trace(spark: SparkSession, data_dir: str, table_root: str, keep: int | None = None) -> DataFrame:
    """Append the trace lines of every landed run to the trace table.

    The trace table is its own table, apart from the order lines. Each harvest
    run is a part of it: rerunning a run replaces that run's lines instead of
    adding them again. Returns the skipped responses per run and endpoint.
    """
    od, bd = order_documents(spark, data_dir), batch_documents(spark, data_dir)
    lines = tr.batch_trace(od, bd, catalog(spark, data_dir), keep_run=True)
    runs = od.select("run_id").unionByName(bd.select("run_id")).distinct()
    VersionedTable(spark, table_root, keep).commit_parts(lines, "run_id", runs)
    return tr.skipped_responses(od, bd)


def stored_trace(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Traceability lines of every run, read back from the trace table they were appended to.

    Below ``root`` (a new folder in the shared one by default) lie the table
    and, beside it, how many responses of each run were skipped. A rerun of a
    run replaces its part of both.
    """
    root = root or job_folder(spark, "batch_trace")
    skipped = materialize(append_trace(spark, data_dir, f"{root}/lines"), "skipped-responses")
    VersionedTable(spark, f"{root}/skipped").commit_parts(skipped, "run_id")
    return VersionedTable(spark, f"{root}/lines").read(tr.TRACE_SCHEMA_DDL)


def forget_recipients(table: VersionedTable, day: str) -> None:
    """Take recipients of batches past their best-before on ``day`` out of a trace table, in one commit.

    The version that still names them must not stay. What this run wrote is
    removed if the table keeps one version; versions that earlier runs left are
    not this job's to remove, so it fails and names them.
    """
    parts = table.spark.createDataFrame([(name,) for name in table.part_names()], "run_id string")
    table.commit_parts(tr.without_expired_recipients(table.read(f"run_id STRING, {tr.TRACE_SCHEMA_DDL}"), day), "run_id", parts)
    left = table.superseded_paths()
    if left:
        raise RuntimeError(f"older versions that still name recipients have to be removed: {', '.join(left)}")


def trace_privacy_expiry(spark: SparkSession, data_dir: str, day: str = "2025-03-31", root: str | None = None) -> DataFrame:
    """The trace table without names and addresses of those whose batch is past its best-before.

    The table lies below ``root``, a new folder in the shared one by default.
    Lines, units, batches and countries stay, so batch totals don't change.
    """
    table = VersionedTable(spark, root or job_folder(spark, "trace_privacy_expiry"), keep=1)
    append_trace(spark, data_dir, table.root, keep=1)
    forget_recipients(table, day)
    return table.read(tr.TRACE_SCHEMA_DDL)


def trace_skipped_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per harvest run and endpoint: order and batch responses that did not count."""
    return tr.skipped_responses(order_documents(spark, data_dir), batch_documents(spark, data_dir))


def harvest_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvested order ids whose order or batch document has to be requested again."""
    return tr.refetch_list(order_id_harvest(spark, data_dir), order_documents(spark, data_dir),
                           batch_documents(spark, data_dir))


def trace_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, SKU and batch: units shipped, units traced and the difference."""
    return tr.reconcile(latest_order_line_state(spark, data_dir), batch_documents(spark, data_dir))


def recall_exposure_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and SKU: units, orders, recipients and countries reached."""
    return tr.recall_exposure(batch_trace(spark, data_dir))


def recall_recipients(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Every recipient of one batch; by default the batch with the most trace lines."""
    trace = batch_trace(spark, data_dir).cache()
    if batch is None:
        batch = tr.most_traced_batch(trace)
    return tr.recall_recipients(trace, batch)


def customer_batch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipient: every batch received and how many units."""
    return tr.customer_batch_history(batch_trace(spark, data_dir))


def approx_recipients_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct recipients per traced batch."""
    return tr.approx_recipients(batch_trace(spark, data_dir))


def recipient_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients grouped into households through shared delivery addresses."""
    flat = tr.flatten_orders(order_documents(spark, data_dir)).where(
        F.col("email").isNotNull() & F.col("postal_code").isNotNull() & F.col("house_number").isNotNull())
    pairs = flat.select(recipient_key("email").alias("recipient"),
                        address_key("postal_code", "house_number", "house_number_addition").alias("address"))
    return households(pairs)


# The jobs restated in plain SQL (DuckDB over the landed tables); the tests compare them.
def _text(path: str) -> str:
    return f"json_extract_string(body, '$.{path}')"


_ADDR = "ConsumerDetails.DeliveryAddress"
_OK_OBJECT = "status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'"

FLATTEN_ORDER_DOCUMENTS_SQL = f"""SELECT response_id, run_id, order_id AS requested_id,
  {_text('WebshopOrderId')} AS order_id,
  {', '.join(f"{_text(_ADDR + '.' + src)} AS {name}" for name, src in tr.ADDRESS)},
  {_text('Received')} AS received, {_text('Shipped')} AS shipped
FROM order_documents WHERE {_OK_OBJECT}"""

EXPLODE_BATCH_LINES_SQL = f"""WITH d AS (SELECT * FROM batch_documents WHERE {_OK_OBJECT}),
l AS (SELECT response_id, run_id, order_id, body,
        unnest(range(CAST(coalesce(json_array_length(body, '$.BatchLines'), 0) AS BIGINT))) AS i FROM d)
SELECT response_id, run_id, order_id, CAST(i AS INTEGER) AS line_no,
  json_extract_string(body, '$.BatchLines[' || i || '].Sku') AS sku,
  abs(CAST(json_extract_string(body, '$.BatchLines[' || i || '].Quantity') AS BIGINT)) AS quantity,
  CAST(json_extract_string(body, '$.BatchLines[' || i || '].Quantity') AS BIGINT) AS signed_quantity,
  json_extract_string(body, '$.BatchLines[' || i || '].BatchContent.Title') AS batch_title,
  json_extract_string(body, '$.BatchLines[' || i || '].BatchContent.BestBefore') AS best_before
FROM l"""

TRACE_RECONCILIATION_SQL = f"""WITH d AS (SELECT order_id, max(response_id) AS response_id FROM batch_documents
    WHERE {_OK_OBJECT} GROUP BY order_id),
t AS (SELECT DISTINCT e.* FROM ({EXPLODE_BATCH_LINES_SQL}) e JOIN d USING (response_id)),
u AS (SELECT order_id, sku, batch_title AS batch, NULL AS shipped, quantity AS traced FROM t
      UNION ALL SELECT order_id, sku, batch, quantity, NULL FROM {LATEST_STATE} l WHERE ship_date IS NOT NULL
        AND EXISTS (SELECT 1 FROM d WHERE d.order_id IS NOT DISTINCT FROM l.order_id))
SELECT order_id, sku, batch, CAST(coalesce(sum(shipped), 0) AS BIGINT) AS shipped,
  CAST(coalesce(sum(traced), 0) AS BIGINT) AS traced,
  CAST(coalesce(sum(shipped), 0) - coalesce(sum(traced), 0) AS BIGINT) AS untraced
FROM u GROUP BY ALL"""

BATCH_TRACE_SQL = f"""WITH o AS (SELECT f.*, r.rk FROM ({FLATTEN_ORDER_DOCUMENTS_SQL}) f
  JOIN (SELECT response_id, body, row_number() OVER (PARTITION BY run_id, order_id ORDER BY response_id) AS rk
        FROM order_documents) r ON r.response_id = f.response_id AND NOT regexp_full_match(r.body, '\\s*\\{{\\s*\\}}\\s*')),
b AS (SELECT response_id, row_number() OVER (PARTITION BY run_id, order_id ORDER BY response_id) AS rk
      FROM batch_documents),
l AS (SELECT e.*, b.rk FROM ({EXPLODE_BATCH_LINES_SQL}) e JOIN b USING (response_id))
SELECT o.order_id, {', '.join('o.' + name for name, _ in tr.ADDRESS)}, o.received AS ordered, o.shipped,
  l.sku, l.quantity, l.batch_title, l.best_before AS batch_bestbeforedate, c.product_name
FROM l JOIN o ON o.run_id = l.run_id AND o.requested_id = l.order_id AND o.rk = l.rk
JOIN catalog c ON c.sku = l.sku"""

_NAMED = "first_name, last_name, email, street, house_number, house_number_addition, postal_code, city"
TRACE_PRIVACY_EXPIRY_SQL = f"""SELECT * REPLACE ({', '.join(
    f"CASE WHEN coalesce(try_strptime(left(batch_bestbeforedate, 10), '%Y-%m-%d') < DATE '2025-03-31', false) THEN NULL ELSE {c} END AS {c}"
    for c in _NAMED.split(', '))}) FROM ({BATCH_TRACE_SQL})"""

RECALL_EXPOSURE_BY_BATCH_SQL = f"""SELECT batch_title, sku, any_value(product_name) AS product_name,
  CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines, count(DISTINCT order_id) AS orders,
  count(DISTINCT lower(trim(email, ' \t\n\r'))) AS recipients, count(DISTINCT country) AS countries,
  min(ordered) AS first_ordered, max(ordered) AS last_ordered
FROM ({BATCH_TRACE_SQL}) WHERE batch_title IS NOT NULL GROUP BY batch_title, sku"""

CUSTOMER_BATCH_HISTORY_SQL = f"""SELECT lower(trim(email, ' \t\n\r')) AS recipient, sku, batch_title,
  CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders, max(ordered) AS last_ordered
FROM ({BATCH_TRACE_SQL}) WHERE email IS NOT NULL GROUP BY ALL"""

RECALL_RECIPIENTS_SQL = f"""WITH t AS ({BATCH_TRACE_SQL}),
top AS (SELECT batch_title FROM t WHERE batch_title IS NOT NULL GROUP BY batch_title
        ORDER BY count(*) DESC, batch_title LIMIT 1),
r AS (SELECT t.* FROM t JOIN top USING (batch_title)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id, email, street, house_number,
             house_number_addition, postal_code, city, country
             ORDER BY shipped DESC NULLS LAST, first_name NULLS FIRST, last_name NULLS FIRST) AS rn FROM r)
SELECT order_id, email, street, house_number, house_number_addition, postal_code, city, country,
  max(CASE WHEN rn = 1 THEN first_name END) AS first_name, max(CASE WHEN rn = 1 THEN last_name END) AS last_name,
  CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines, min(shipped) AS first_shipped
FROM ranked GROUP BY order_id, email, street, house_number, house_number_addition, postal_code, city, country"""

TRACE_SKIPPED_RESPONSES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS endpoint, run_id,
  count(*) FILTER (WHERE NOT (status_code = 200 AND coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false)))
    AS skipped
FROM {name} GROUP BY run_id""" for name in ("order_documents", "batch_documents"))


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


RECIPIENT_HOUSEHOLDS_SQL = f"""WITH RECURSIVE p AS (
    SELECT DISTINCT lower({_strip('email')}) AS recipient,
      upper(regexp_replace(postal_code, '\\s', '', 'g')) || '|' || {_strip('house_number')} || '|'
        || coalesce(lower({_strip('house_number_addition')}), '') AS address
    FROM ({FLATTEN_ORDER_DOCUMENTS_SQL})
    WHERE email IS NOT NULL AND postal_code IS NOT NULL AND house_number IS NOT NULL),
e AS (SELECT a.recipient AS src, b.recipient AS dst FROM p a JOIN p b USING (address)),
r(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM r JOIN e ON e.src = r.dst),
h AS (SELECT src AS recipient, min(dst) AS household FROM r GROUP BY src)
SELECT h.recipient, h.household,
  (SELECT count(*) FROM h h2 WHERE h2.household = h.household) AS size,
  (SELECT count(DISTINCT p.address) FROM p JOIN h h3 ON h3.recipient = p.recipient
   WHERE h3.household = h.household) AS addresses
FROM h"""
