"""Stock snapshot operators.

A snapshot row is (product, batch, quantity, snapshot_ts). A product-batch
key compares exactly (case and blanks matter) and a NULL batch equals a NULL
batch. Snapshot days are UTC days of ``snapshot_ts``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.dates import utc_date, utc_day_range
from lotbook.operators.keys import distinct_with_null, null_safe_on

KEY = ["product", "batch"]
SNAPSHOT_COLUMNS = ["product", "batch", "quantity", "snapshot_ts"]


def snapshots_on_day(snapshots: DataFrame, day) -> DataFrame:
    """Rows whose snapshot falls on UTC ``day``; the range filter is pushed to the scan."""
    return (snapshots.where(utc_day_range("snapshot_ts", day))
            .select("product", "batch", "quantity"))


def _pair_sides(opening: DataFrame, closing: DataFrame, keys, carried=()) -> DataFrame:
    """Full outer join of opening and closing rows on null-safe keys; ``carried`` columns come along as start_ and end_.

    A key on both sides pairs every opening row with every closing row; a key
    on one side keeps its rows with the other side absent. Presence flags
    (not a NULL quantity) tell an absent side from a stored NULL.
    """
    o = opening.select(*[F.col(k).alias(f"o_{k}") for k in keys],
                       F.col("quantity").alias("quantity_start"), F.lit(True).alias("_o"),
                       *[F.col(c).alias(f"start_{c}") for c in carried])
    c = closing.select(*[F.col(k).alias(f"c_{k}") for k in keys],
                       F.col("quantity").alias("quantity_end"), F.lit(True).alias("_c"),
                       *[F.col(c).alias(f"end_{c}") for c in carried])
    joined = o.join(c, null_safe_on(o, c, [f"o_{k}" for k in keys], [f"c_{k}" for k in keys]), "full")
    qs = F.when(F.col("_o").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("quantity_start"))
    qe = F.when(F.col("_c").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("quantity_end"))
    return joined.select(
        *[F.when(F.col("_o").isNotNull(), F.col(f"o_{k}")).otherwise(F.col(f"c_{k}")).alias(k) for k in keys],
        *[f"{side}_{c}" for c in carried for side in ("start", "end")],
        qs.alias("quantity_start"), qe.alias("quantity_end"), (qe - qs).alias("change"))


class DuplicateSnapshotError(ValueError):
    """A product-batch key has more than one snapshot row on a compared day."""


def stock_change(snapshots: DataFrame, start_day, end_day, duplicates: str = "pair") -> DataFrame:
    """Opening stock, closing stock and change per product and batch.

    Only the two snapshot days are read. A key present on one day only gets a
    stand-in 0 on the other; m opening and n closing rows give m x n rows; a
    stored NULL quantity gives a NULL change. With ``duplicates='error'`` a key
    repeated on either day raises instead of multiplying rows.
    """
    opening = snapshots_on_day(snapshots, start_day)
    closing = snapshots_on_day(snapshots, end_day)
    if duplicates == "error":
        for side in (opening, closing):
            if not side.groupBy(*KEY).count().where(F.col("count") > 1).isEmpty():
                raise DuplicateSnapshotError("a product-batch key has several snapshots on one day")
    elif duplicates != "pair":
        raise ValueError("duplicates must be 'pair' or 'error'")
    return _pair_sides(opening, closing, KEY)


def stock_change_asof(snapshots: DataFrame, start_day, end_day, today, max_age: int = 7) -> DataFrame:
    """``stock_change`` that bridges days without a snapshot.

    On either day a key uses all its rows of its latest snapshot day up to then,
    if that is at most ``max_age`` days earlier; ``start_snapshot`` and
    ``end_snapshot`` name it. Snapshots after ``today`` don't count. A key with
    such a day on one side only gets 0 units and no day on the other.
    """
    def latest(day):
        first = day - dt.timedelta(days=max_age)
        lo, hi = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (first, min(day, today) + dt.timedelta(days=1)))
        rows = snapshots.where((F.col("snapshot_ts") >= F.lit(lo)) & (F.col("snapshot_ts") < F.lit(hi))).select(
            *KEY, "quantity", utc_date("snapshot_ts").alias("snapshot"))
        return (rows.withColumn("_latest", F.max("snapshot").over(Window.partitionBy(*KEY)))
                .where(F.col("snapshot") == F.col("_latest")).drop("_latest"))

    return _pair_sides(latest(start_day), latest(end_day), KEY, ["snapshot"]).select(
        *KEY, "start_snapshot", "end_snapshot", "quantity_start", "quantity_end", "change")


def stock_statement(snapshots: DataFrame, start_day, end_day) -> DataFrame:
    """Opening, change and closing sections, as the statement readers see them.

    Opening and closing list every snapshot row of their day plus one 0 row per
    key seen only on the other day; change is exactly the stock change rows.
    """
    opening = snapshots_on_day(snapshots, start_day)
    closing = snapshots_on_day(snapshots, end_day)
    o_keys = opening.select(*KEY).distinct()
    c_keys = closing.select(*KEY).distinct()
    only_closing = c_keys.join(o_keys, null_safe_on(c_keys, o_keys, KEY), "left_anti")
    only_opening = o_keys.join(c_keys, null_safe_on(o_keys, c_keys, KEY), "left_anti")
    zero = F.lit(0).cast("bigint").alias("quantity")
    sections = [
        opening.select(F.lit("opening").alias("section"), *KEY, "quantity"),
        only_closing.select(F.lit("opening").alias("section"), *KEY, zero),
        closing.select(F.lit("closing").alias("section"), *KEY, "quantity"),
        only_opening.select(F.lit("closing").alias("section"), *KEY, zero),
        stock_change(snapshots, start_day, end_day)
        .select(F.lit("change").alias("section"), *KEY, F.col("change").alias("quantity")),
    ]
    out = sections[0]
    for part in sections[1:]:
        out = out.unionByName(part)
    return out


def weekly_stock_change(snapshots: DataFrame) -> DataFrame:
    """Stock change for every Monday-to-Sunday week of the history in one job.

    Monday rows open and Sunday rows close the week they belong to; the join
    key gains ``week_start``, so all weeks are paired in one shuffle instead of
    one job per week.
    """
    day = utc_date("snapshot_ts")
    dated = snapshots.select("product", "batch", "quantity", day.alias("d"))
    # dayofweek: 1 = Sunday, 2 = Monday
    opening = dated.where(F.dayofweek("d") == 2).select(F.col("d").alias("week_start"), *KEY, "quantity")
    closing = dated.where(F.dayofweek("d") == 1).select(F.date_sub("d", 6).alias("week_start"), *KEY, "quantity")
    return _pair_sides(opening, closing, ["week_start"] + KEY)


def stock_change_by_product(change: DataFrame) -> DataFrame:
    """Roll stock change rows up to products; a sum over only NULLs stays NULL."""
    return change.groupBy("product").agg(
        distinct_with_null("batch").alias("batches"),
        F.sum("quantity_start").cast("bigint").alias("quantity_start"),
        F.sum("quantity_end").cast("bigint").alias("quantity_end"),
        F.sum("change").cast("bigint").alias("change"))


def batches_new_and_gone(snapshots: DataFrame, start_day, end_day) -> DataFrame:
    """Keys present on ``end_day`` but not ``start_day`` ('new') and the reverse ('gone')."""
    s = snapshots_on_day(snapshots, start_day).select(*KEY).distinct()
    e = snapshots_on_day(snapshots, end_day).select(*KEY).distinct()
    new = e.join(s, null_safe_on(e, s, KEY), "left_anti").withColumn("kind", F.lit("new"))
    gone = s.join(e, null_safe_on(s, e, KEY), "left_anti").withColumn("kind", F.lit("gone"))
    return new.unionByName(gone)


def daily_closing_stock(snapshots: DataFrame) -> DataFrame:
    """End-of-day stock per product, batch and UTC day.

    The quantity is that of the latest snapshot of the day; among rows sharing
    that time the largest non-NULL one. One partial-plus-final aggregate: the
    max of (time, quantity) structs orders NULL quantities below values.
    """
    latest = F.max(F.struct(F.col("snapshot_ts").alias("ts"), F.col("quantity").alias("q")))
    return (snapshots.groupBy(utc_date("snapshot_ts").alias("stock_date"), *KEY)
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("snapshots"))
            .select("stock_date", *KEY, F.col("_l.q").alias("quantity"), "snapshots",
                    F.col("_l.ts").alias("last_ts")))


def duplicate_snapshot_keys(snapshots: DataFrame) -> DataFrame:
    """Keys with more than one snapshot row on a day."""
    return (snapshots.groupBy(utc_date("snapshot_ts").alias("stock_date"), *KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(F.struct("quantity", "snapshot_ts")).alias("distinct_rows"),
                 F.min("quantity").alias("min_quantity"), F.max("quantity").alias("max_quantity"))
            .where(F.col("rows") > 1))


def snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Days strictly inside a key's observed life with no snapshot at all.

    Distinct key-days first (a partial aggregate), then each day is compared
    with the key's previous day and the missing days in between are generated.
    """
    days = snapshots.groupBy(*KEY, utc_date("snapshot_ts").alias("d")).agg(F.lit(1).alias("_one"))
    w = Window.partitionBy(*KEY).orderBy("d")
    prev = days.withColumn("prev", F.lag("d").over(w)).where(F.datediff("d", "prev") > 1)
    return prev.select(*KEY, F.explode(F.sequence(F.date_add("prev", 1), F.date_sub("d", 1)))
                       .alias("missing_date"))


def stock_jumps(closing: DataFrame) -> DataFrame:
    """Day-over-day rises of end-of-day stock per key; days without a row are skipped."""
    rows = closing.where(F.col("batch").isNotNull() & F.col("quantity").isNotNull())
    w = Window.partitionBy(*KEY).orderBy("stock_date")
    paired = rows.select(*KEY, "stock_date", "quantity",
                         F.lag("stock_date").over(w).alias("prev_date"),
                         F.lag("quantity").over(w).alias("prev_quantity"))
    return (paired.where(F.col("prev_date").isNotNull() & (F.col("quantity") > F.col("prev_quantity")))
            .select(*KEY, "prev_date", "stock_date", "prev_quantity", "quantity",
                    (F.col("quantity") - F.col("prev_quantity")).alias("rise")))


def closing_stock_on(snapshots: DataFrame, day) -> DataFrame:
    """End-of-day stock of one UTC day; only that day's snapshots are scanned."""
    return daily_closing_stock(snapshots.where(utc_day_range("snapshot_ts", day)))


__all__ = ["stock_change", "stock_statement", "weekly_stock_change", "stock_change_by_product",
           "batches_new_and_gone", "daily_closing_stock", "duplicate_snapshot_keys", "snapshot_gaps",
           "stock_jumps", "snapshots_on_day", "closing_stock_on"]
