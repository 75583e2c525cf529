"""Ordering helpers: top-k cuts and distributed global positions.

``top_k`` keeps a ranking inside the plan (Spark plans ``orderBy().limit()``
as a per-partition top-k followed by one small merge), then numbers the k
survivors.  ``global_positions`` gives every row its position in a total
order without funnelling all rows through one task: rows are first split
into coarse buckets that respect the order, ranked inside each bucket in
parallel, and shifted by the sizes of all earlier buckets.  ``value_ranges``
takes the limits of such buckets from the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order (end it with the key columns), so the
    cut and the numbering are deterministic however the data is split.
    """
    cut = df.orderBy(*order).limit(k)
    return cut.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_positions(
    df: DataFrame,
    bucket: Column,
    order: Sequence[Column],
    weight: Column | None = None,
    index_col: str = "_index",
    before_col: str = "_before",
) -> DataFrame:
    """Add each row's 1-based position in ``order`` and the weight before it.

    ``bucket`` must be non-decreasing along ``order`` (rows of a smaller
    bucket always come first).  ``index_col`` receives the row's position
    and ``before_col`` the total ``weight`` (default 1 per row) of all rows
    strictly before it.  Work per task is bounded by one bucket; the
    bucket sizes themselves are one row per bucket.
    """
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    in_bucket = Window.partitionBy("_bucket").orderBy(*order)
    ranked = (
        df.withColumn("_bucket", bucket)
        .withColumn("_weight", w)
        .withColumn("_idx_in", F.row_number().over(in_bucket))
        .withColumn(
            "_before_in",
            F.sum("_weight").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
            - F.col("_weight"),
        )
    )
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranked.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_rows_b"), F.sum("_weight").alias("_weight_b"))
        .select(
            "_bucket",
            F.coalesce(F.sum("_rows_b").over(earlier), F.lit(0)).alias("_idx_off"),
            F.coalesce(F.sum("_weight_b").over(earlier), F.lit(0)).alias("_before_off"),
        )
    )
    return (
        ranked.join(offsets, "_bucket")
        .withColumn(index_col, F.col("_idx_off") + F.col("_idx_in"))
        .withColumn(before_col, F.col("_before_off") + F.col("_before_in"))
        .drop("_bucket", "_weight", "_idx_in", "_before_in", "_idx_off", "_before_off")
    )


def value_ranges(df: DataFrame, column: str, range_col: str, ranges: int = 64) -> DataFrame:
    """Adds a bucket id that never decreases along ``column``, with about as many distinct values in each.

    The limits are taken from a fixed number of values, those with the smallest
    hashes, so they are the same whenever the rows are.
    """
    few = df.select(column).distinct().orderBy(F.xxhash64(column), column).limit(16 * ranges)
    values = few.agg(F.array_sort(F.collect_list(column)).alias("values"))
    step = F.greatest(F.lit(1), F.floor(F.size("values") / ranges))
    limits = values.select(F.filter("values", lambda _, i: i % step == 0).alias("limits"))
    below = F.size(F.filter("_limits", lambda limit: limit <= F.col(column)))
    return df.withColumn("_limits", limits.scalar()).withColumn(range_col, below).drop("_limits")


def magnitude_bucket(x: Column, per_doubling: int = 16) -> Column:
    """A bucket id that never decreases as ``x`` grows.

    Splits each doubling of ``|x|`` into ``per_doubling`` buckets, so a
    64-bit range yields at most about 2 * 64 * per_doubling buckets.
    """
    a = F.abs(x.cast("double"))
    mag = F.floor(F.log2(a + 1.0) * per_doubling)
    return F.when(x >= 0, mag).otherwise(-mag - 1).cast("long")
