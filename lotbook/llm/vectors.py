"""Embeddings as whole numbers, so that distances, ties and means are exact on every machine."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components from this size on would make squared distances too large for 64 bits; such vectors count as not finite.
TOO_LARGE = 2**15


def whole_vectors(rows: DataFrame, scale: int, dims: int, vector: str = "embedding") -> tuple[Column, Column]:
    """Whether a row's vector has ``dims`` finite components, and ``floor(scale * x)`` of each."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < TOO_LARGE, F.lit(False)))  # false for NaN, the largest of all
    return (F.size(vector) == dims) & sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))


def as_matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A column of equally long lists as rows of 64-bit integers."""
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, dims)


def group_sums(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """For each group the sum of its rows, and at the end their number."""
    order = np.argsort(group, kind="stable")
    counts = np.bincount(group, minlength=groups)
    sums = np.zeros((groups, values.shape[1] + 1), np.int64)
    used = np.flatnonzero(counts)
    if len(used):
        starts = np.cumsum(counts) - counts
        sums[used, :-1] = np.add.reduceat(values[order], starts[used])
    sums[:, -1] = counts
    return sums


def new_centres(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Exact floors of the means; groups without members keep their centre."""
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centres)


def decimal_digest(numbers: np.ndarray) -> str:
    """SHA-256 of the numbers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()
