"""Recipient households: emails linked through shared delivery addresses.

Two recipients are linked when they share an address; households are the
connected components under that link, however long the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.operators.components import connected_components


def households(recipient_addresses: DataFrame) -> DataFrame:
    """``(recipient, address)`` pairs -> one row per recipient with its household,
    the number of recipients and of distinct addresses in it."""
    pairs = recipient_addresses.select("recipient", "address").distinct()
    # Linking everyone to the smallest recipient at an address joins them without a row per pair.
    links = pairs.join(pairs.groupBy("address").agg(F.min("recipient").alias("least")), "address").select("recipient", "least")
    linked = connected_components(links)
    nodes = pairs.select(F.col("recipient").alias("node")).distinct()
    labels = nodes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    labelled = pairs.join(labels.withColumnRenamed("node", "recipient"), "recipient")
    sizes = labelled.groupBy("label").agg(F.countDistinct("recipient").alias("size"),
                                          F.countDistinct("address").alias("addresses"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("recipient"), F.col("label").alias("household"), "size",
                    "addresses"))
