"""Product-group routing.

Routes are data: rows of (report, product_group, match_on, match_value) where
``match_on`` is 'description' or 'sku' and the match is exact. The routes are
independent, so a row lands in zero, one or several groups. Each row probes
the routes with its two (match_on, value) pairs in one broadcast hash join; an
OR condition would plan a nested loop instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.sources.tables import bounded_broadcast

ROUTE_COLUMNS = ["report", "product_group", "match_on", "match_value"]


def routes_for(routes: DataFrame, report: str) -> DataFrame:
    """The routes of one report kind ('sales', 'inbound' or 'returns')."""
    return (routes.where(F.col("report") == report)
            .select("product_group", "match_on", "match_value").distinct())


def group_names(routes_kind: DataFrame) -> list[str]:
    """Product group names of one kind."""
    return sorted(r["product_group"] for r in routes_kind.select("product_group").distinct().collect())


def route(df: DataFrame, routes_kind: DataFrame, description: str = "description",
          sku: str = "sku") -> DataFrame:
    """Add ``product_group``: one output row per matching group, none if unmatched."""
    probe = F.explode(F.array(
        F.struct(F.lit("description").alias("_on"), F.col(description).alias("_value")),
        F.struct(F.lit("sku").alias("_on"), F.col(sku).alias("_value"))))
    probed = df.withColumn("_probe", probe)
    r = bounded_broadcast(routes_kind.select(F.col("match_on").alias("_r_on"),
                                             F.col("match_value").alias("_r_value"),
                                             "product_group"))
    joined = probed.join(r, (F.col("_probe._on") == F.col("_r_on"))
                         & (F.col("_probe._value") == F.col("_r_value")), "inner")
    return joined.drop("_probe", "_r_on", "_r_value")


def with_groups(df: DataFrame, routes_kind: DataFrame) -> DataFrame:
    """Add ``product_groups``: the sorted names of every group a row matches, empty if none."""
    names = routes_kind.groupBy("match_on", "match_value").agg(F.collect_set("product_group").alias("_groups"))
    found = []
    for column in ("description", "sku"):
        side = bounded_broadcast(names.where(F.col("match_on") == column)
                                 .select(F.col("match_value").alias(f"_{column}"), F.col("_groups").alias(f"_{column}_groups")))
        df = df.join(side, F.col(column) == F.col(f"_{column}"), "left")
        found.append(F.coalesce(f"_{column}_groups", F.array().cast("array<string>")))
    return (df.withColumn("product_groups", F.array_sort(F.array_union(*found)))
            .drop("_description", "_description_groups", "_sku", "_sku_groups"))
