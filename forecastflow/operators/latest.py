"""Latest row per key.

``max(struct(order..., rest...))`` per key picks the row that wins the order,
with the remaining columns as final tie-breakers, so rows equal in every
column collapse into one and the choice never depends on row order. It is an
ordinary aggregate: Spark combines it map-side, so a key with millions of
versions costs one partial row per task, and it needs no window sort.
Struct comparison puts nulls lowest, orders strings by code point and puts
NaN above every number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the greatest by ``order``, then by every other column."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_win")
    out = df.groupBy(*keys).agg(winner)
    return out.select(*keys, *[F.col("_win")[c].alias(c) for c in (*order, *rest)]).select(*df.columns)


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Merge a batch of versions into a table of latest rows.

    Idempotent and order-free: merging the same batch twice, or batches in
    any order, gives the table that :func:`latest_per_key` gives on all rows.
    """
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_per_key(rows, keys, order)
