"""Scans of the landed Parquet tables.

Every scan names its columns, so the Parquet reader only decodes those
(``ReadSchema`` in the plan), and fails early when a required column is absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingColumnError(ValueError):
    """A source lacks a column the job needs."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns, source: str = "input") -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{source} lacks required column(s): {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` below ``data_dir``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        require_columns(df, columns, name)
        df = df.select(*columns)
    return df


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a lookup after checking its size; larger ones join by shuffle.

    Lookups such as the catalog and the routes are small by nature, but the
    check keeps a grown lookup from being copied to every executor.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
