"""Landed API responses.

HTTP calls are not made here: each endpoint's responses are landed as rows of
``(response_id, run_id, request parameters..., status_code, body)`` and parsed
on the executors with declared schemas. A response counts only with status 200
and a body of the expected JSON shape; ``from_json`` alone would read a lone
object as a one-element array and an array as an empty object, so the shape is
checked first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_PAGE_SCHEMA = T.ArrayType(T.StructType([T.StructField("WebshopOrderId", T.StringType())]))

_ADDRESS_FIELDS = ["FirstName", "LastName", "EmailAddress", "Street", "HouseNumber",
                   "HouseNumberAddition", "PostalCode", "City", "CountryCode"]
ORDER_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("WebshopOrderId", T.StringType()),
    T.StructField("Received", T.StringType()),
    T.StructField("Shipped", T.StringType()),
    T.StructField("ConsumerDetails", T.StructType([
        T.StructField("DeliveryAddress", T.StructType(
            [T.StructField(f, T.StringType()) for f in _ADDRESS_FIELDS]))])),
])

BATCH_LINE_SCHEMA = T.StructType([
    T.StructField("Sku", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("BatchContent", T.StructType([
        T.StructField("Title", T.StringType()),
        T.StructField("BestBefore", T.StringType())])),
])
BATCH_DOCUMENT_SCHEMA = T.StructType([T.StructField("BatchLines", T.ArrayType(BATCH_LINE_SCHEMA))])

REPORT_LISTING_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("Id", T.StringType()), T.StructField("CreatedAt", T.StringType()),
    T.StructField("Name", T.StringType()), T.StructField("Type", T.StringType())]))

INBOUND_RECORD_SCHEMA = T.StructType([
    T.StructField("Id", T.LongType()), T.StructField("Sku", T.StringType()),
    T.StructField("Quantity", T.LongType()), T.StructField("Batch", T.StringType()),
    T.StructField("Created", T.StringType()), T.StructField("Status", T.StringType())])
INBOUND_FEED_SCHEMA = T.StructType([T.StructField("Inbounds", T.ArrayType(INBOUND_RECORD_SCHEMA))])


def _is_json(body, opening: str, closing: str, loose: str) -> Column:
    """JSON of one shape. A variant refuses objects that repeat a key, so what it refuses is parsed once more without it."""
    body = F.col(body) if isinstance(body, str) else body
    parsed = F.try_parse_json(body).isNotNull() | (body.rlike(closing) & F.from_json(body, loose).isNotNull())
    return body.rlike(opening) & parsed


def is_json_object(body) -> Column:
    return _is_json(body, r"^\s*\{", r"\}\s*$", "map<string,string>")


def is_json_array(body) -> Column:
    return _is_json(body, r"^\s*\[", r"\]\s*$", "array<string>")


def has_fields(body) -> Column:
    """A JSON object with at least one field."""
    return is_json_object(body) & ~F.col(body).rlike(r"^\s*\{\s*\}\s*$")


def ok_objects(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is a JSON object."""
    return responses.where((F.col("status_code") == 200) & is_json_object("body"))


def ok_arrays(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is a JSON array."""
    return responses.where((F.col("status_code") == 200) & is_json_array("body"))


def parse_array(body, schema: T.ArrayType, fields) -> Column:
    """Parse a JSON array with its declared element schema.

    If an element does not fit the schema (for instance a bare number), the
    declared parse gives NULL for the whole array; the elements are then read
    one by one through a variant so the others survive.
    """
    body = F.col(body) if isinstance(body, str) else body
    declared = F.from_json(body, schema)
    element = schema.elementType
    loose = F.transform(
        F.try_variant_get(F.try_parse_json(body), "$", "array<variant>"),
        lambda e: F.struct(*[F.try_variant_get(e, f"$.{f}", element[f].dataType.simpleString()).alias(f)
                             for f in fields]))
    return F.coalesce(declared, loose.cast(schema))
