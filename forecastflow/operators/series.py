"""Keyed time series: totals, top-k keys and running sums.

Running sums use a two-level scan so that one hot key cannot pull its whole
history into one task:

1. rows are clustered by ``(key, bucket)`` where the bucket is a coarse,
   order-preserving function of the leading sort columns (for example the UTC
   day of arrival); a ``ROWS`` window computes the sum and position within
   each bucket;
2. a partial-aggregated ``groupBy(key, bucket)`` gives per-bucket totals, a
   table whose size is keys times buckets, not rows (its shuffle carries one
   partial row per bucket and task);
3. a window over that small table gives the total of all earlier buckets of
   the key, which is joined back and added.

A window partitioned by the key alone would be the textbook plan, but with a
key holding a third of all rows it puts a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecastflow.functions.numbers import weight_sum


def totals(df: DataFrame, key: str, value: str, total: str = "total_weight",
           count: str | None = "n_rows") -> DataFrame:
    """Sum of ``value`` per non-null ``key``, skipping null and NaN, 0.0 when none.

    Aggregated map-side first, so a hot key costs one partial row per task.
    """
    aggs = [weight_sum(F.col(value)).alias(total)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def top_keys(totals_df: DataFrame, key: str, total: str, k: int = 5,
             rank: str | None = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``total``, ties to the smaller key.

    Planned as a per-task top-k followed by a merge of at most ``k`` rows per
    task (``TakeOrderedAndProject``); no full sort. ``rank`` numbers the
    winners 1..k over those ``k`` rows only.
    """
    order = [F.col(total).desc_nulls_last(), F.col(key).asc_nulls_last()]
    top = totals_df.orderBy(*order).limit(k)
    if rank:
        top = top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top


def keep_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys`` (a left semi join).

    ``keys`` must be small and bounded (such as a top-k result); it is broadcast.
    """
    return df.join(F.broadcast(keys.select(key)), on=key, how="left_semi")


def running_sum(df: DataFrame, keys: Sequence[str], buckets: Sequence[str | Column],
                order: Sequence[Column], value: str | None = None,
                sum_col: str | None = "cumsum", position_col: str | None = None) -> DataFrame:
    """Running sum (and/or position) of ``value`` per ``keys`` in ``order``, one row at a time.

    ``buckets`` are non-null columns or expressions that never decrease along
    ``order`` within a key; rows are processed per ``(keys, buckets)`` and the
    totals of earlier buckets are added. The cumulative sum skips null values
    and is null on rows whose value is null. Positions are 1..n without gaps.
    Rows that tie on every ``order`` column get distinct, interchangeable
    positions and sums.
    """
    bucket_names = []
    data = df
    for i, b in enumerate(buckets):
        if isinstance(b, str):
            bucket_names.append(b)
        else:
            name = f"_bucket{i}"
            data = data.withColumn(name, b)
            bucket_names.append(name)
    group = list(keys) + bucket_names
    frame = Window.partitionBy(*group).orderBy(*order)
    rows = frame.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local = data
    bucket_aggs = []
    if sum_col:
        local = local.withColumn("_local_sum", F.sum(value).over(rows))
        bucket_aggs.append(F.sum(value).alias("_bucket_sum"))
    if position_col:
        local = local.withColumn("_local_pos", F.row_number().over(frame))
        bucket_aggs.append(F.count(F.lit(1)).alias("_bucket_rows"))

    # Bucket totals: a map-side combined aggregate (one partial row per bucket
    # and task is shuffled), then a window over keys x buckets rows only.
    earlier = Window.partitionBy(*keys).orderBy(*bucket_names).rowsBetween(
        Window.unboundedPreceding, -1)
    prefix_cols = []
    if sum_col:
        prefix_cols.append(F.sum("_bucket_sum").over(earlier).alias("_prior_sum"))
    if position_col:
        prefix_cols.append(F.sum("_bucket_rows").over(earlier).alias("_prior_rows"))
    prefix = data.groupBy(*group).agg(*bucket_aggs).select(*group, *prefix_cols)

    out = local.join(prefix, on=group, how="inner")
    if sum_col:
        out = out.withColumn(sum_col, F.when(
            F.col(value).isNotNull(),
            F.coalesce(F.col("_prior_sum"), F.lit(0.0)) + F.coalesce(F.col("_local_sum"), F.lit(0.0))))
    if position_col:
        out = out.withColumn(position_col,
                             F.coalesce(F.col("_prior_rows"), F.lit(0)) + F.col("_local_pos"))
    drop = [c for c in ("_local_sum", "_local_pos", "_prior_sum", "_prior_rows")
            if c in out.columns] + [b for b in bucket_names if b.startswith("_bucket")]
    return out.drop(*drop)
