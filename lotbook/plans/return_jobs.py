"""Returns without a usable order id, traced back to an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.functions.dates import serial_to_date
from lotbook.operators.linkage import link_returns
from lotbook.plans.order_jobs import latest_order_line_state
from lotbook.sources.tables import read_table


def return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report rows with the columns that order lines have too."""
    rows = read_table(spark, data_dir, "return_lines", ["report_path", "sku", "qty", "lot_nr", "return_serial", "webshop_order_id"])
    return rows.select("report_path", F.col("webshop_order_id").alias("order_id"), "sku", F.col("lot_nr").alias("batch"),
                       F.col("qty").alias("units"), serial_to_date("return_serial").alias("day"))


def shipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_order_line_state(spark, data_dir).select("order_id", "sku", "batch", F.col("quantity").alias("units"), F.col("ship_date").alias("day"))


def return_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned line with a missing or wrong order id, and the order line it probably came from."""
    return link_returns(return_lines(spark, data_dir), shipped_lines(spark, data_dir)).withColumnsRenamed(
        {"order_id": "given_order_id", "day": "returned", "linked_order_id": "order_id"})
