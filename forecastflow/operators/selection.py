"""The k-th smallest value of every group, exactly, where no task could hold or sort a whole group.

Values are counted by range. The range that holds the wanted one is found from
the counts, and only its values are looked at again, in finer ranges. What is
left after two rounds is a few values per group, which a window can order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecastflow.session import work_dir

FINE_RANGES = 4096


def magnitude(value: Column) -> Column:
    """A coarse range of a finite number that never decreases with it: 64 per factor of e, on both sides of zero."""
    step = F.floor(F.log(F.abs(value)) * 64) + F.lit(1 << 20)
    return F.when(value > 0, step).when(value < 0, -step).otherwise(F.lit(0))


def value_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Every distinct finite ``value`` of a group with its number of rows ``n``, stored once for several selections."""
    work_dir(rows.sparkSession)
    return rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")).checkpoint()


def kth_smallest(counts: DataFrame, keys: Sequence[str], value: str, k: Column, name: str) -> DataFrame:
    """``keys`` and the k-th smallest value of each group as ``name``, from :func:`value_counts`.

    ``k`` may use the group's number of rows, ``total``. Groups with fewer rows have no result.
    """
    left = counts.join(counts.groupBy(*keys).agg(F.sum("n").alias("total")).select(*keys, k.alias("_k")), [*keys])
    ranges = [magnitude(F.col(value)),
              F.coalesce(F.floor(F.try_divide(F.col(value) - F.col("_low"), F.col("_high") - F.col("_low")) * FINE_RANGES), F.lit(0))]
    for part in ranges:
        left = left.withColumn("_range", part)
        upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range"))
        found = left.groupBy(*keys, "_range").agg(
            F.sum("n").alias("_n"), F.min("_k").alias("_k"), F.min(value).alias("_low"), F.max(value).alias("_high"))
        found = found.withColumn("_before", upto - F.col("_n")).where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_n")))
        left = left.select(*keys, value, "n", "_range").join(
            found.select(*keys, "_range", (F.col("_k") - F.col("_before")).alias("_k"), "_low", "_high"), [*keys, "_range"])
    upto = F.sum("n").over(Window.partitionBy(*keys).orderBy(value))
    return left.withColumn("_upto", upto).where(F.col("_upto") >= F.col("_k")).groupBy(*keys).agg(F.min(value).alias(name))
