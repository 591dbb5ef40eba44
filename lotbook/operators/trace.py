"""Traceability: which batch of which product went to which recipient.

Order and batch documents are landed per requested order id. Within a
(run_id, order_id), the n-th order response pairs with the n-th batch response
(by response_id); a pair with a failed or missing side gives nothing.
Each batch line of a catalog SKU becomes one trace line. Both pairing and the
catalog filter are equi-joins (the catalog broadcast after a size check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.text import recipient_key
from lotbook.operators.keys import sum_or_zero
from lotbook.sources.responses import BATCH_DOCUMENT_SCHEMA, ORDER_DOCUMENT_SCHEMA, has_fields, ok_objects
from lotbook.sources.tables import bounded_broadcast

ADDRESS = [("first_name", "FirstName"), ("last_name", "LastName"), ("email", "EmailAddress"),
           ("street", "Street"), ("house_number", "HouseNumber"),
           ("house_number_addition", "HouseNumberAddition"), ("postal_code", "PostalCode"),
           ("city", "City"), ("country", "CountryCode")]
TRACE_COLUMNS = ["order_id"] + [a for a, _ in ADDRESS] + [
    "ordered", "shipped", "sku", "quantity", "batch_title", "batch_bestbeforedate", "product_name"]
TRACE_SCHEMA_DDL = ", ".join(f"{c} {'BIGINT' if c == 'quantity' else 'STRING'}" for c in TRACE_COLUMNS)


def flatten_orders(order_documents: DataFrame) -> DataFrame:
    """One flat row per successful order document; values stay text as given."""
    doc = F.from_json("body", ORDER_DOCUMENT_SCHEMA)
    carried = [c for c in order_documents.columns if c == "pair_rank"]
    d = ok_objects(order_documents).select("response_id", "run_id", *carried,
                                           F.col("order_id").alias("requested_id"), doc.alias("d"))
    addr = "d.ConsumerDetails.DeliveryAddress"
    return d.select("response_id", "run_id", "requested_id", *carried,
                    F.col("d.WebshopOrderId").alias("order_id"),
                    *[F.col(f"{addr}.{src}").alias(name) for name, src in ADDRESS],
                    F.col("d.Received").alias("received"), F.col("d.Shipped").alias("shipped"))


def _lines_of(docs: DataFrame) -> DataFrame:
    """Explode parsed batch documents; every column but ``body`` is carried along."""
    carried = [c for c in docs.columns if c != "body"]
    lines = docs.select(*carried, F.posexplode(F.from_json("body", BATCH_DOCUMENT_SCHEMA)["BatchLines"])
                        .alias("line_no", "l"))
    return lines.select(*carried, F.col("line_no").cast("int"),
                        F.col("l.Sku").alias("sku"), F.abs("l.Quantity").alias("quantity"),
                        F.col("l.Quantity").alias("signed_quantity"),
                        F.col("l.BatchContent.Title").alias("batch_title"),
                        F.col("l.BatchContent.BestBefore").alias("best_before"))


def explode_batch_lines(batch_documents: DataFrame) -> DataFrame:
    """One row per batch line of every successful batch document (no SKU filter)."""
    return _lines_of(ok_objects(batch_documents).select("response_id", "run_id", "order_id", "body"))


def _ranked(df: DataFrame) -> DataFrame:
    """Number the responses to each request, failed ones included."""
    w = Window.partitionBy("run_id", "order_id").orderBy("response_id")
    return df.withColumn("pair_rank", F.row_number().over(w))


def batch_trace(order_documents: DataFrame, batch_documents: DataFrame, catalog: DataFrame,
                keep_run: bool = False) -> DataFrame:
    """Trace lines (17 columns) for catalog SKUs, from paired order and batch documents.

    The n-th order response and the n-th batch response to a request belong
    together, so a failed one takes its partner with it. Bodies without a field
    give nothing. With ``keep_run`` the harvest run id is kept as a leading column.
    """
    orders = flatten_orders(_ranked(order_documents).where(has_fields("body")))
    # Rank the documents, then explode them: the lines keep their pair rank
    # without a join back, and both sides stay partitioned by run and order id.
    lines = _lines_of(ok_objects(_ranked(batch_documents)).select(
        "response_id", "run_id", F.col("order_id").alias("requested_id"), "pair_rank", "body"))
    cat = bounded_broadcast(catalog.select(F.col("sku").alias("_c_sku"), "product_name"))
    known = lines.join(cat, F.col("sku") == F.col("_c_sku"), "inner")
    paired = known.drop("response_id").join(orders.drop("response_id"),
                                            ["run_id", "requested_id", "pair_rank"], "inner")
    lead = ["run_id"] if keep_run else []
    return paired.select(*lead, "order_id", *[a for a, _ in ADDRESS],
                         F.col("received").alias("ordered"), "shipped", "sku", "quantity",
                         "batch_title", F.col("best_before").alias("batch_bestbeforedate"),
                         "product_name")


def skipped_responses(order_documents: DataFrame, batch_documents: DataFrame) -> DataFrame:
    """Per run and endpoint: responses that did not count (failed status or body)."""
    def count(df, endpoint):
        ok = (F.col("status_code") == 200) & F.coalesce(
            F.col("body").rlike(r"^\s*\{") & F.try_parse_json("body").isNotNull(), F.lit(False))
        return df.groupBy("run_id").agg(F.sum(F.when(ok, 0).otherwise(1)).cast("bigint").alias("skipped")) \
            .select(F.lit(endpoint).alias("endpoint"), "run_id", "skipped")
    return count(order_documents, "order_documents").unionByName(count(batch_documents, "batch_documents"))


def refetch_list(harvested: DataFrame, order_documents: DataFrame, batch_documents: DataFrame) -> DataFrame:
    """Harvested order ids whose run holds no usable order or no usable batch response.

    Each side shows the status of the id's last response, NULL if none landed,
    so that an order that doesn't exist can be told from a call to repeat.
    """
    ids = harvested.select("run_id", "order_id").distinct()
    usable = F.coalesce((F.col("status_code") == 200) & has_fields("body"), F.lit(False))
    for side, documents in (("order", order_documents), ("batch", batch_documents)):
        calls = documents.groupBy(F.col("run_id").alias("_run"), F.col("order_id").alias("_id")).agg(
            F.max(usable).alias(f"{side}_ok"), F.max_by("status_code", "response_id").alias(f"{side}_status"))
        ids = ids.join(calls, F.col("run_id").eqNullSafe(F.col("_run")) & (F.col("order_id") == F.col("_id")),
                       "left").drop("_run", "_id")
    order_ok, batch_ok = (F.coalesce(f"{side}_ok", F.lit(False)) for side in ("order", "batch"))
    missing = F.when(~order_ok & ~batch_ok, "both").when(~order_ok, "order").when(~batch_ok, "batch")
    return (ids.withColumn("missing", missing).where(F.col("missing").isNotNull())
            .select("run_id", "order_id", "missing", "order_status", "batch_status"))


def reconcile(order_lines: DataFrame, batch_documents: DataFrame) -> DataFrame:
    """Shipped units of traced orders against the units in their latest batch document.

    ``order_lines`` holds the current state of the order lines. Both sides are
    stacked and summed once, so neither is lost for want of a partner.
    """
    documents = ok_objects(batch_documents).groupBy("order_id").agg(F.max_by("body", "response_id").alias("body"))
    traced = _lines_of(documents).select("order_id", "sku", F.col("batch_title").alias("batch"),
                                         F.lit(None).cast("bigint").alias("shipped"), F.col("quantity").alias("traced"))
    orders = ok_objects(batch_documents).select(F.col("order_id").alias("_id")).distinct()
    shipped = (order_lines.where(F.col("ship_date").isNotNull())
               .join(orders, F.col("order_id").eqNullSafe(F.col("_id")), "left_semi")
               .select("order_id", "sku", "batch", F.col("quantity").alias("shipped"), F.lit(None).cast("bigint").alias("traced")))
    both = traced.unionByName(shipped).groupBy("order_id", "sku", "batch").agg(
        sum_or_zero("shipped").alias("shipped"), sum_or_zero("traced").alias("traced"))
    return both.withColumn("untraced", F.col("shipped") - F.col("traced"))


def without_expired_recipients(trace: DataFrame, day) -> DataFrame:
    """Names and addresses go from lines whose batch has a best-before earlier than ``day``.

    The country stays. Without a readable best-before a line keeps all it has.
    """
    shaped = F.regexp_extract("batch_bestbeforedate", r"^\d{4}-\d{2}-\d{2}", 0)
    expired = F.coalesce(F.try_to_date(shaped, "yyyy-MM-dd") < F.lit(str(day)).cast("date"), F.lit(False))
    personal = [name for name, _ in ADDRESS if name != "country"]
    return trace.withColumns({name: F.when(~expired, F.col(name)) for name in personal})


def recall_exposure(trace: DataFrame) -> DataFrame:
    """Per (batch_title, sku): units, lines, orders, recipients, countries and order span."""
    rows = trace.where(F.col("batch_title").isNotNull())
    return rows.groupBy("batch_title", "sku").agg(
        F.first("product_name").alias("product_name"),
        F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct(recipient_key("email")).alias("recipients"),
        F.countDistinct("country").alias("countries"),
        F.min("ordered").alias("first_ordered"), F.max("ordered").alias("last_ordered"))


def most_traced_batch(trace: DataFrame):
    """Batch title with the most trace lines (ties: smallest title), or None."""
    top = (trace.where(F.col("batch_title").isNotNull()).groupBy("batch_title").count()
           .orderBy(F.desc("count"), "batch_title").limit(1).collect())
    return top[0]["batch_title"] if top else None


ADDRESS_KEY = ["order_id", "email", "street", "house_number", "house_number_addition", "postal_code",
               "city", "country"]


def recall_recipients(trace: DataFrame, batch: str) -> DataFrame:
    """Every address and order that received ``batch``, with units and first shipment.

    The names are those of the row with the greatest shipped text (NULL last),
    ties broken by the smallest names: first the smallest names per shipped
    value, then the latest shipped value per address.
    """
    rows = trace.where(F.col("batch_title") == F.lit(batch))
    per_ship = rows.groupBy(*ADDRESS_KEY, "shipped").agg(
        F.min(F.struct("first_name", "last_name")).alias("_names"),
        F.sum("quantity").alias("_units"), F.count(F.lit(1)).alias("_lines"))
    g = per_ship.groupBy(*ADDRESS_KEY).agg(
        F.max_by("_names", F.struct(F.col("shipped").isNotNull(), F.col("shipped"))).alias("_latest"),
        F.sum("_units").cast("bigint").alias("units"), F.sum("_lines").cast("bigint").alias("lines"),
        F.min("shipped").alias("first_shipped"))
    return g.select(*ADDRESS_KEY, F.col("_latest.first_name").alias("first_name"),
                    F.col("_latest.last_name").alias("last_name"), "units", "lines", "first_shipped")


def customer_batch_history(trace: DataFrame) -> DataFrame:
    """Per recipient, SKU and batch: units, orders and the latest order time."""
    rows = trace.where(F.col("email").isNotNull()).withColumn("recipient", recipient_key("email"))
    return rows.groupBy("recipient", "sku", "batch_title").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.countDistinct("order_id").alias("orders"),
        F.max("ordered").alias("last_ordered"))


def approx_recipients(trace: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct recipients per batch (HyperLogLog++), exact units."""
    rows = trace.where(F.col("batch_title").isNotNull() & F.col("email").isNotNull())
    return rows.groupBy("batch_title").agg(
        F.approx_count_distinct(recipient_key("email"), rsd).alias("recipients"),
        F.sum("quantity").cast("bigint").alias("units"))
