"""Embeddings compressed to one code per part, with codebooks trained by ball k-means.

The parts of one codebook entry form a ball around it. An entry's neighbours are
those at most twice the ball's radius away; all others are too far for any part
in the ball. A part closer to its entry than half the way to the nearest
neighbour is in the ball's stable core and stays without a look at others. The
rest lie in rings: a part is measured only against neighbours at most twice as
far from the entry as itself (after Xia et al., "Ball k-means", 2020). All
comparisons are between whole numbers, so no result is approximate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from lotbook.llm.vectors import as_matrix, decimal_digest, group_sums, new_centres, whole_vectors
from lotbook.sinks.scratch import Latest, materialize

SCALE = 4096


def nearest_entries(parts: np.ndarray, own: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its squared distance, the lower index where two are as near.

    ``own`` is the entry whose ball each part lies in so far.
    """
    apart = entries[:, None] - entries[None]
    between = np.einsum("ijk,ijk->ij", apart, apart)
    away = parts - entries[own]
    reach = 4 * np.einsum("ij,ij->i", away, away)  # (2 * distance)^2
    best, found = reach // 4, own.copy()
    widest = np.full(len(entries), -1)
    np.maximum.at(widest, own, reach)
    np.fill_diagonal(between, np.iinfo(np.int64).max)
    neighbours = np.argsort(between, axis=1, kind="stable")
    steps = np.take_along_axis(between, neighbours, axis=1)
    ring = np.arange(len(parts))
    for nth in range(int((steps <= widest[:, None]).sum(axis=1).max(initial=0))):
        ring = ring[steps[own[ring], nth] <= reach[ring]]  # at first, this leaves out the stable cores
        other = neighbours[own[ring], nth]
        away = parts[ring] - entries[other]
        distance = np.einsum("ij,ij->i", away, away)
        better = (distance < best[ring]) | (distance == best[ring]) & (other < found[ring])
        best[ring[better]], found[ring[better]] = distance[better], other[better]
    return found, best


def compress(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, dims: int = 64) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``codes`` (a byte per part) and ``error`` of every vector, and the codebooks.

    ``error`` is the squared distance to the vector that the codes stand for, in
    steps of 1/4096. Vectors of another length than ``dims``, or with a component
    that is missing or not finite, are left out. Codebooks start as the parts of
    the vectors with the smallest ids (of those with equal ids, the smallest
    vectors; those without an id last), fewer if there are fewer. Repeated rows
    count each; an empty table gives no rows and empty codebooks.

    Each round's codes are written beside the vectors, as the next round starts
    from them; the copy before is removed then.
    """
    width = dims // parts
    kept = Latest("vector-codes")
    sound, whole = whole_vectors(rows, SCALE, dims)
    state = kept.keep(rows.where(sound).select(
        F.col("vec_id").cast("long"), "label", whole.alias("whole"), F.lit(bytes(parts)).alias("codes"), F.lit(0).cast("long").alias("error")))
    schema = StructType([*state.schema.fields, StructField("slot", IntegerType()), StructField("sums", ArrayType(LongType()))])
    first = state.select("vec_id", "whole").orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).collect()
    books = np.array([r["whole"] for r in first], np.int64).reshape(-1, parts, width).swapaxes(0, 1)
    slots = parts * books.shape[1]

    def coded(books):
        def assign(batches):
            sums, types = np.zeros((parts, books.shape[1], width + 1), np.int64), None
            for batch in batches:
                types = batch.schema.types
                values = as_matrix(batch.column("whole"), dims)
                own = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
                codes, error = np.zeros((len(values), parts), np.uint8), np.zeros(len(values), np.int64)
                for p in range(parts):
                    part = values[:, p * width:(p + 1) * width]
                    codes[:, p], distance = nearest_entries(part, own[:, p], books[p])
                    error += distance
                    sums[p] += group_sums(part, codes[:, p], books.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), batch.column("whole"), pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array(error), pa.nulls(len(values), pa.int32()), pa.nulls(len(values), pa.list_(pa.int64()))], names=schema.names)
            if types:  # after a task's vectors come the sums of what it gave to each entry
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(slots, t) for t in types] + [pa.array(np.arange(slots), pa.int32()), pa.array(list(sums.reshape(slots, -1)))],
                    names=schema.names)
        return assign

    for nth in range(rounds + 1 if slots else 0):
        written = kept.keep(state.mapInArrow(coded(books), schema))
        state = written.where("slot is null").select(*state.columns)
        if nth < rounds:
            total = written.where("slot is not null").groupBy("slot").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums"))
            sums = np.array([r["sums"] for r in sorted(total.collect())], np.int64).reshape(*books.shape[:2], width + 1)
            books = np.stack([new_centres(book, s) for book, s in zip(books, sums)])
    return state.select("vec_id", "label", "codes", "error"), books


def coded_embeddings(spark, data_dir: str) -> DataFrame:
    """Every embedding's code, what it loses by it, what its label loses in all, and a digest of the codebooks."""
    found, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    labels = materialize(found.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    same = found["label"].eqNullSafe(labels["label"])
    return found.join(labels, same).select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
                                           F.lit(decimal_digest(books)).alias("codebooks_sha256"))
