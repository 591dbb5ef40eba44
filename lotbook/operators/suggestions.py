"""Nearest routes for descriptions that no route matches.

Comparing every description with every route grows with both. Instead, texts
meet over the pairs of letters they hold: an edit touches at most two pairs, so
of two texts within ``max_distance`` edits, each lacks at most twice as many
pairs of the other. With the pairs of both in one fixed order, the first of
them, one more than may be lacking, then share a pair. Only texts that meet so
are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.sources.tables import bounded_broadcast

MAX_DISTANCE = 3


def plain_text(c) -> Column:
    """Lower case, without blanks at the ends and with single blanks inside."""
    return F.regexp_replace(F.trim(F.lower(c)), " +", " ")


def _keys(text: Column, max_distance: int, lengths: range) -> Column:
    """Keys of which two texts within ``max_distance`` edits share one.

    A text with so few pairs that it may share none meets others by length;
    ``lengths`` are the differences in length that this side allows for.
    """
    lacking = 2 * max_distance
    pairs = F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1))), lambda i: F.substring(text, i, 2)))
    # In the order of their hashes, so that common pairs don't come first everywhere.
    ordered = F.transform(F.array_sort(F.transform(pairs, lambda p: F.struct(F.xxhash64(p), p.alias("pair")))), lambda s: s["pair"])
    by_length = F.array(*[F.concat(F.lit("length "), (F.length(text) + d).cast("string")) for d in lengths])
    return F.concat(F.slice(ordered, 1, lacking + 1), F.when(F.size(pairs) <= lacking, by_length).otherwise(F.array().cast("array<string>")))


def nearest_routes(unrouted: DataFrame, routes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each (report, description) with the closest description route of its report, at most ``max_distance`` edits away.

    ``unrouted`` has report, description, rows and quantity, one row per
    description; all of these are kept. Equally close routes give a row each, a
    description without a close route one row without a route. Case, outer and
    repeated blanks don't count as differences.
    """
    texts = unrouted.select("report", "description", plain_text("description").alias("text"))
    known = routes.where("match_on = 'description'").select("report", "product_group", "match_value", plain_text("match_value").alias("known")).distinct()
    left = texts.withColumn("key", F.explode(_keys(F.col("text"), max_distance, range(1))))
    right = known.withColumn("key", F.explode(_keys(F.col("known"), max_distance, range(-max_distance, max_distance + 1))))
    distance = F.levenshtein("text", "known", max_distance)
    near = (left.join(bounded_broadcast(right), ["report", "key"]).where(distance >= 0)
            .select("report", "description", F.struct(distance.alias("distance"), "product_group", "match_value").alias("route")))
    # Equal pairs of texts that met under several keys are one.
    best = near.groupBy("report", "description").agg(F.min("route.distance").alias("distance"), F.collect_set("route").alias("routes"))
    chosen = best.select("report", "description", F.explode(F.filter("routes", lambda r: r["distance"] == F.col("distance"))).alias("route"))
    return (unrouted.join(chosen, ["report", "description"], "left")
            .select("report", "description", "route.product_group", "route.match_value", "route.distance", "rows", "quantity"))
