"""Mixing sources to target weights, cut to the word.

Each source gets a budget of words in proportion to its weight. Its documents
are put in the order of a hash of their content, and the budget is taken from
the front of that order. A budget larger than the source takes whole epochs
first. The last document taken is cut, so a source meets its budget exactly.

The order is split into hash ranges of about equal row counts. Running sums
are computed inside each range and moved by the totals of earlier ranges, so a
source that holds a large part of all rows is never sorted by one task.

Null texts have no words. A null source is a source of its own, last in order.
Repeated rows each count, and each gets its own place in the order. Documents
without words take nothing. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from forecastflow.llm.storage import SPACES, WORD, stored

ROWS_PER_RANGE = 2000
MIX_FIELDS = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """The word target of every source, from rows of (source, source_size).

    Sources in code point order get ``weights`` in turn. The targets share all
    words by weight, but none exceeds ``max_epochs`` times its source: with
    sources in ascending order of limit per weight, those that reach their
    limit come first, and the rest share what remains.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    by_level = W.orderBy("full_level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy(F.lit(0))
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("limit", max_epochs * F.col("source_size").cast("double"))
              .withColumn("full_level", F.col("limit") / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                          / F.sum("weight").over(by_level.rowsBetween(0, W.unboundedFollowing))))
    open_level = F.when(F.col("full_level") > F.col("level"), F.struct("full_level", "level"))
    shared = F.min(open_level).over(everything)["level"]
    return ranked.withColumn("shared", shared).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("shared"), F.lit(0.0)) * F.col("weight")).alias("target"))


def with_mix(docs: DataFrame, name: str = "mix", weights: tuple[float, ...] = (5.0, 2.0, 1.0),
             max_epochs: int = 3) -> DataFrame:
    """``docs`` with a struct column ``name`` holding ``MIX_FIELDS``.

    ``taken`` is the number of words that the mix takes from the row, repeats
    counted. Needs the columns doc_id, text and source; a column called
    ``name`` is replaced, all others are kept.
    """
    bits = max(1, (docs.count() // ROWS_PER_RANGE).bit_length())
    key = F.xxhash64("doc_id", "text")
    parts = docs.select("source", word_count(F.col("text")).alias("size"),
                        F.shiftrightunsigned(key, 64 - bits).alias("key_range"))
    ranges = stored(parts.groupBy("source", "key_range").agg(F.sum("size").alias("range_size")), "mixing-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_epochs)
    earlier = W.partitionBy("source").orderBy("key_range").rowsBetween(W.unboundedPreceding, -1)
    placed = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    offsets = placed.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select(
        F.col("p.source").alias("of_source"), F.col("key_range").alias("of_range"),
        F.struct("range_start", "source_size", "target").alias("of"))

    columns = [c for c in docs.columns if c != name]
    row = docs.select(*columns, F.struct(
        word_count(F.col("text")).alias("size"), key.alias("key"),
        F.shiftrightunsigned(key, 64 - bits).alias("key_range")).alias(name))
    in_range = W.partitionBy("source", f"{name}.key_range").orderBy(f"{name}.key").rowsBetween(W.unboundedPreceding, -1)
    row = row.withColumn(name, F.struct(
        f"{name}.size", f"{name}.key_range", F.coalesce(F.sum(f"{name}.size").over(in_range), F.lit(0)).alias("before")))
    joined = row.join(offsets, row["source"].eqNullSafe(F.col("of_source"))
                      & (row[name]["key_range"] == F.col("of_range")))
    size, source_size = F.col(f"{name}.size"), F.col("of.source_size")
    budget = F.round("of.target").cast("long")
    whole = F.when(source_size > 0, F.floor(budget / source_size)).otherwise(0)
    rest = budget - whole * source_size - (F.col("of.range_start") + F.col(f"{name}.before"))
    taken = whole * size + F.greatest(F.lit(0), F.least(size, rest))
    return joined.select(*columns, F.struct(
        size.alias("size"), source_size.alias("source_size"), F.col("of.target").alias("target"),
        taken.cast("long").alias("taken")).alias(name))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    pieces = F.split(text, rf"(?<=[^{SPACES}])(?=[{SPACES}])")
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_epochs: int = 3) -> DataFrame:
    """The mix itself: a row for each time a document is taken, cut where its source's budget ends."""
    name = "mix"
    while name in docs.columns:
        name += "_"
    mix = with_mix(docs, name, weights, max_epochs).where(F.col(name)["taken"] > 0)
    size, taken = F.col(name)["size"], F.col(name)["taken"]
    copies = mix.withColumn(name, F.explode(F.transform(F.sequence(F.lit(1), F.ceil(taken / size)), lambda i: F.struct(
        size.alias("size"), F.least(size, taken - (i - 1) * size).alias("words")))))
    text = F.when(F.col(name)["words"] < F.col(name)["size"], first_words(F.col("text"), F.col(name)["words"])).otherwise(F.col("text"))
    return copies.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes at weights of 5, 2 and 1 in turn."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    return with_mix(docs).select("doc_id", *[f"mix.{field}" for field in MIX_FIELDS])
