"""Per-group complement of a key set without a cross join.

Question answered: for every group (an upload), which keys of a universe
(the solution's target IDs) does it *not* have? The naive plan pairs every
group with every key and anti-joins, which costs groups times keys even when
almost every upload is complete.

Here keys are hashed into blocks of a bounded number of keys. One aggregate
collects the keys each group has in each block, and ``array_except`` against
the block's own keys leaves the missing ones. A group that lacks a whole block
gets all of its keys. Keys may be of any type that can be hashed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_KEYS = 1000


def missing_keys(groups: DataFrame, group: str, present: DataFrame, universe: DataFrame,
                 key: str, block_keys: int = BLOCK_KEYS) -> DataFrame:
    """Rows ``(group, key)`` for each distinct group of ``groups`` and each distinct
    non-null key of ``universe`` that ``present`` does not pair with that group.

    ``present`` has columns ``group`` and ``key``; pairs whose key is outside
    the universe are ignored. Blocks have about ``block_keys`` keys; counting
    the universe is the only eager step.
    """
    keys = universe.select(key).where(F.col(key).isNotNull()).distinct()
    n_blocks = keys.count() // block_keys + 1
    block = F.pmod(F.xxhash64(F.col(key)), F.lit(n_blocks)).cast("int").alias("_block")
    blocks = keys.groupBy(block).agg(F.collect_list(key).alias("_keys"))
    have = (present.select(group, F.col(key).cast(universe.schema[key].dataType).alias(key))
            .where(F.col(key).isNotNull()).groupBy(group, block).agg(F.collect_set(key).alias("_have")))
    wanted = groups.select(group).distinct().select(group, F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_block"))
    missing = F.when(F.col("_have").isNull(), F.col("_keys")).otherwise(F.array_except("_keys", "_have"))
    return wanted.join(have, on=[group, "_block"], how="left").join(blocks, on="_block").select(
        group, F.explode(missing).alias(key))
