"""Connected components of a graph held as a DataFrame of links.

Rounds of the large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) re-hang every node below smaller
nodes until each component is a star around its smallest node. The number of
rounds grows with the logarithm of the component size, also for long chains,
so there is no cap on it. A round is two aggregates and two joins on the
links; each round's links are written to the shared folder, which cuts the
lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.sinks.scratch import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node below the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    around = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(around, "node").where("other > node")
            .select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours below the smallest of them."""
    around = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(around, "high").where("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(around.toDF("high", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Links ``(a, b)`` -> ``(node, component)``, component = smallest node reachable.

    Links may repeat, point either way or join a node to itself; links with a
    NULL end are ignored. A component's smallest node has no row, nor has a node
    without a link to another: each is its own component.
    """
    a, b = links.columns
    links = materialize(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        links = materialize(_small_star(_large_star(links)), "links")
