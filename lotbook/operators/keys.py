"""Join conditions and grouping helpers for keys where NULL equals NULL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, keys, right_keys=None) -> Column:
    """``left.k <=> right.k`` for every key: NULL matches NULL.

    Spark plans ``<=>`` keys as ordinary equi-join keys (hash or sort-merge),
    not as a nested loop.
    """
    right_keys = right_keys or keys
    return reduce(lambda a, b: a & b,
                  [left[lk].eqNullSafe(right[rk]) for lk, rk in zip(keys, right_keys)])


def distinct_with_null(c) -> Column:
    """Distinct count that counts NULL as one more value."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.countDistinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))).cast("bigint")


def sum_or_zero(c) -> Column:
    """Sum ignoring NULLs, 0 when there is nothing to add."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
