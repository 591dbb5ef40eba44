"""Bounded training samples and the split that keeps some documents for measuring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of four equal parts of the documents, the one no model may learn from.
HELD_OUT_PART = 2


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for measuring, by the CRC-32 of its id as text; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == HELD_OUT_PART, F.lit(False))


def bounded_sample(rows: DataFrame, stratum: str, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``stratum``, the same ones each time; all where there are fewer."""
    counts = rows.groupBy(stratum).agg(F.count("*").alias("_rows"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return rows.join(F.broadcast(counts), stratum).where(chance < F.lit(size) / F.col("_rows")).drop("_rows")
