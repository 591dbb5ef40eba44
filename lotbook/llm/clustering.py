"""Clusters of embeddings around centroids, each assignment exact.

The nearest centroid is found by equal-average, equal-variance search: with
centroids sorted by the mean of their components, a vector looks outward from
its own mean. The squared distance between two vectors is at least the squared
difference of their means, and of their means and deviations together, times
the number of components. The first bound ends the search on a side, the second
skips a centroid; only what is left is measured, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.vectors import as_matrix, decimal_digest, group_sums, new_centres, whole_vectors
from lotbook.sinks.scratch import materialize

SCALE = 256
#: Vectors measured at once.
ROWS_AT_ONCE = 8192


def _spread(values: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The deviation times the number of components."""
    return np.sqrt((values.shape[1] * np.einsum("ij,ij->i", values, values) - sums * sums).astype(np.float64))


class Centroids:
    """Centroids in the order of their sums, which is that of their means."""

    def __init__(self, centres: np.ndarray):
        sums = centres.sum(axis=1)
        self.number = np.argsort(sums, kind="stable")
        self.centres, self.sums = centres[self.number], sums[self.number]
        self.spreads = _spread(self.centres, self.sums)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid, the smaller number where two are as near."""
        dims, n = vectors.shape[1], len(self.sums)
        sums = vectors.sum(axis=1)
        spreads = _spread(vectors, sums)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        found = np.full(len(vectors), n)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        rows = np.arange(len(vectors))
        while len(rows):
            low, high, own = below[rows], above[rows], sums[rows]
            down = np.where(low >= 0, own - self.sums[np.maximum(low, 0)], np.iinfo(np.int64).max)
            up = np.where(high < n, self.sums[np.minimum(high, n - 1)] - own, np.iinfo(np.int64).max)
            gap = np.minimum(down, up)  # of the closer mean on either side: all others are further
            # Compared as a quotient, so that nothing overflows.
            going_on = (gap < np.iinfo(np.int64).max) & (gap.astype(np.float64) ** 2 <= best[rows] * (dims * (1 + 1e-9)))
            rows, gap, low, high = rows[going_on], gap[going_on], low[going_on], high[going_on]
            from_below = down[going_on] <= up[going_on]
            at = np.where(from_below, low, high)
            below[rows] -= from_below
            above[rows] += ~from_below
            bound = gap.astype(np.float64) ** 2 + (spreads[rows] - self.spreads[at]) ** 2
            near = bound * (1 - 1e-9) - 1 <= best[rows] * float(dims)
            at, close = at[near], rows[near]
            apart = vectors[close] - self.centres[at]
            distance, number = np.einsum("ij,ij->i", apart, apart), self.number[at]
            better = (distance < best[close]) | (distance == best[close]) & (number < found[close])
            best[close[better]], found[close[better]] = distance[better], number[better]
        return found, best


def _first_centres(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select("whole", name.alias("name")).orderBy(F.asc_nulls_last("name"), "whole").limit(k).collect()
    return np.array([r["whole"] for r in rows], np.int64)


def cluster(rows: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, dims: int = 64) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, and the centroids.

    Vectors of another length, or with a component that is missing or not
    finite, are left out. Components are counted in steps of 1/256. Centroids
    start as the ``k`` vectors whose hashed ids come first, fewer if there are
    fewer; rows without an id come last there. Repeated rows count each. An
    empty table gives no rows and no centroids.
    """
    sound, whole = whole_vectors(rows, SCALE, dims)
    vectors = materialize(rows.where(sound).select(F.col("vec_id").cast("long"), whole.alias("whole")), "whole-vectors")
    centres = _first_centres(vectors, k, seed)

    def slices(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield part, as_matrix(part.column("whole"), dims)

    def summed(centres):
        def add(batches):
            search, sums = Centroids(centres), np.zeros((len(centres), dims + 1), np.int64)
            for _, values in slices(batches):
                sums += group_sums(values, search.nearest(values)[0], len(centres))
            yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(sums), dtype=np.int32), "sums": list(sums)})
        return add

    for _ in range(rounds if len(centres) else 0):
        # One row per task and centroid is summed up; as many rows as centroids reach the driver.
        parts = vectors.select("whole").mapInArrow(summed(centres), "cluster int, sums array<long>")
        total = parts.groupBy("cluster").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(dims + 1)]).alias("sums"))
        sums = np.zeros((len(centres), dims + 1), np.int64)
        for row in total.collect():
            sums[row["cluster"]] = row["sums"]
        centres = new_centres(centres, sums)

    def assigned(batches):
        search = Centroids(centres) if len(centres) else None
        for part, values in slices(batches):
            found, distance = search.nearest(values)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(found, pa.int32()), pa.array(distance, pa.int64())],
                                             names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assigned, "vec_id long, cluster int, distance long"), centres


def clustered_embeddings(spark, data_dir: str) -> DataFrame:
    """The cluster of every embedding, how tight it and all clusters are, and a digest of its centroid."""
    found, centres = cluster(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    found = materialize(found, "clusters")
    sums = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(i, sums.get(i, 0), sum(sums.values()), decimal_digest(c)) for i, c in enumerate(centres)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
