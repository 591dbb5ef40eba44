"""Demand served from supply in a fixed order, by matching running totals.

Demand and supply of a group are laid end to end on two scales of units. Where
a piece of demand and a piece of supply overlap, the one is served by the other.
The ends of all pieces cut the scale into stretches, each of which lies in one
piece of demand and one of supply: reading the ends once, in order, finds both.
So a group yields as many rows as it has pieces, and no pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def allocate(demand: DataFrame, supply: DataFrame, group: list[str], demand_order: list[str], supply_order: list[str]) -> DataFrame:
    """Units of each demand row taken from each supply row of its group.

    Both have the ``group`` columns and ``units`` above 0; rows are served, and
    used up, in ascending order of the order columns, which name them within
    their group; a NULL comes last. Returns group and order columns with
    ``units``; what no supply covers has NULL in the supply's columns. Units add
    up to the demand, and no supply gives more than it has.
    """
    def ends(rows: DataFrame, kind: str, order: list[str]) -> DataFrame:
        served = Window.partitionBy(*group).orderBy(*[F.asc_nulls_last(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
        return rows.select(*group, F.sum("units").over(served).alias("end"), F.struct(*order).alias(kind))

    pieces = ends(demand, "demand", demand_order).unionByName(ends(supply, "supply", supply_order), allowMissingColumns=True)
    # Read from the last end down, the piece that a stretch lies in is the latest one seen.
    down = Window.partitionBy(*group).orderBy(F.desc("end"))
    seen = down.rowsBetween(Window.unboundedPreceding, 0)
    stretches = pieces.select(
        *group, (F.col("end") - F.coalesce(F.lead("end").over(down), F.lit(0))).alias("units"),
        *[F.last(kind, ignorenulls=True).over(seen).alias(kind) for kind in ("demand", "supply")])
    return stretches.where("units > 0 and demand is not null").select(*group, "demand.*", "supply.*", "units")
