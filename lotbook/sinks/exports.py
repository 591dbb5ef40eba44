"""Per-group report export.

Each report kind is exported as one output per (report, product group), sorted
by its group keys, together with a manifest listing every group of the kind
with its row count, empty groups included. One partitioned write produces all
outputs; a group without rows gets an empty folder holding only a marker, so
every group has an output. Each export is a new version: older exports are
replaced by the pointer commit, never partly.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.operators.keys import sum_or_zero
from lotbook.sinks.tables import VersionedTable, _escape, create_empty

#: Outputs that one task writes, one after the other.
TASK_OUTPUTS = 64
#: Markers of empty groups that are created at the same time.
MARKERS_AT_ONCE = 16


def group_manifest(rows: DataFrame, reports: DataFrame, groups: list[str]) -> DataFrame:
    """One row per (report_path, product_group): rows and quantity exported, 0 if none.

    ``reports`` holds the report paths (one row per file). ``groups`` is the
    list of product group names of the kind, a fixed handful taken from the
    routes; each report row is expanded to all of them.
    """
    counts = rows.groupBy("report_path", "product_group").agg(
        F.count(F.lit(1)).alias("rows"), sum_or_zero("quantity").alias("quantity"))
    names = F.array(*[F.lit(g) for g in sorted(set(groups))])
    grid = reports.select("report_path").distinct().select(
        "report_path", F.explode(names).alias("product_group"))
    return (grid.join(counts, ["report_path", "product_group"], "left")
            .select("report_path", "product_group",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity")))


def export_groups(rows: DataFrame, manifest: DataFrame, root: str, sort_keys, extra: dict | None = None) -> str:
    """Write one output per (report_path, product_group), the manifest and the
    side tables in ``extra``; returns the version path.

    Creating an output takes longer than writing its few rows, so the number of
    tasks follows the number of outputs and not the size of the rows.
    """
    spark = rows.sparkSession
    table = VersionedTable(spark, root)
    tasks = max(spark.sparkContext.defaultParallelism, -(-manifest.where("rows > 0").count() // TASK_OUTPUTS))
    ordered = (rows.repartition(tasks, "report_path", "product_group")
               .sortWithinPartitions("report_path", "product_group", *sort_keys))

    def mark_empty_groups(path: str) -> None:
        # Metadata only: one small marker per empty group (groups x report files).
        def names(some):
            return [f"report_path={_escape(r['report_path'])}/product_group={_escape(r['product_group'])}/_EMPTY" for r in some]

        empty = manifest.where(F.col("rows") == 0).select("report_path", "product_group").toLocalIterator()
        create = create_empty(spark, path)
        with ThreadPoolExecutor(MARKERS_AT_ONCE) as pool:
            while some := names(islice(empty, 1000)):
                list(pool.map(create, some))

    return table.commit(ordered, partition_by=["report_path", "product_group"], extra={"_manifest": manifest} | (extra or {}),
                        finish=mark_empty_groups)
