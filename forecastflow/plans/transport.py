"""Truck weighings at the gate: links to receivals, weight mismatches and
haulier names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastflow.functions.numbers import is_missing
from forecastflow.functions.text import canonical_name
from forecastflow.plans.receivals import RECEIVAL_KEY, latest_receivals
from forecastflow.sources.tables import read_table


def weighings(transportation: DataFrame) -> DataFrame:
    """One row per weighing: rows equal in ``transport_id`` are copies."""
    return transportation.dropDuplicates(["transport_id"])


def transport_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Weighings that cannot be tied to a receival, with the reason."""
    w = weighings(read_table(spark, root, "transportation")).select("transport_id", *RECEIVAL_KEY)
    null_key = F.col(RECEIVAL_KEY[0]).isNull()
    for c in RECEIVAL_KEY[1:]:
        null_key = null_key | F.col(c).isNull()
    keyed = w.where(~null_key)
    keys = read_table(spark, root, "receivals").select(*RECEIVAL_KEY)
    no_receival = keyed.join(keys, on=RECEIVAL_KEY, how="left_anti").withColumn("reason", F.lit("no_receival"))
    nulls = w.where(null_key).withColumn("reason", F.lit("null_key"))
    return nulls.unionByName(no_receival).select("transport_id", *RECEIVAL_KEY, "reason")


def transport_weight_mismatch(spark: SparkSession, root: str, tolerance_kg: float = 1.0) -> DataFrame:
    """Weighings whose gross minus tare differs by more than ``tolerance_kg`` from the
    registered (latest) receival weight."""
    w = weighings(read_table(spark, root, "transportation"))
    r = latest_receivals(read_table(spark, root, "receivals")).select(*RECEIVAL_KEY, "net_weight")
    j = w.join(r, on=RECEIVAL_KEY, how="inner")
    net = F.col("gross_weight") - F.col("tare_weight")
    out = j.select("transport_id", *RECEIVAL_KEY, net.alias("weighed_net"), "net_weight")
    diff = F.col("weighed_net") - F.col("net_weight")
    return (out.where(~is_missing(F.col("weighed_net")) & ~is_missing(F.col("net_weight"))
                      & (F.abs(diff) > tolerance_kg))
            .withColumn("diff", diff))


def transporter_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Haulier names unified over case and white space, with weighing counts.

    Weighings are first counted per stored spelling, so the Python name
    canonicalisation runs once per spelling, not per weighing.
    """
    w = weighings(read_table(spark, root, "transportation"))
    spellings = w.groupBy(F.col("transporter_name").alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    named = spellings.withColumn("name", canonical_name(F.col("spelling")))
    out = named.groupBy("name").agg(
        F.sum("n").alias("n_weighings"),
        F.count("spelling").alias("n_variants"),
        F.min(F.when(F.col("spelling").isNotNull(),
                     F.struct((-F.col("n")).alias("neg_n"), F.col("spelling").alias("s")))).alias("_best"))
    return out.select("name", F.when(F.col("name").isNotNull(), F.col("_best")["s"]).alias("display"),
                      "n_weighings", "n_variants")


# Reference SQL (DuckDB, tables as views) for testing the jobs above.
TRANSPORT_ORPHANS_SQL = """
WITH w AS (SELECT DISTINCT transport_id, purchase_order_id, purchase_order_item_no, receival_item_no
           FROM transportation)
SELECT transport_id, purchase_order_id, purchase_order_item_no, receival_item_no,
       CASE WHEN purchase_order_id IS NULL OR purchase_order_item_no IS NULL OR receival_item_no IS NULL
            THEN 'null_key' ELSE 'no_receival' END AS reason
FROM w
WHERE purchase_order_id IS NULL OR purchase_order_item_no IS NULL OR receival_item_no IS NULL
   OR NOT EXISTS (SELECT 1 FROM receivals r
                  WHERE r.purchase_order_id = w.purchase_order_id
                    AND r.purchase_order_item_no = w.purchase_order_item_no
                    AND r.receival_item_no = w.receival_item_no)
"""


def weighing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per current receival: its registered weight next to the truck weighings of its key.

    One row per receival key (latest registered version). n_weighings counts
    distinct weighings of the key; weighed_net sums their gross minus tare
    (null when none has both weights); diff = weighed_net - net_weight.
    Weighings are aggregated per key before the join, so a key weighed many
    times costs one row on the join's build side.
    """
    w = weighings(read_table(spark, root, "transportation"))
    net = F.col("gross_weight") - F.col("tare_weight")
    per_key = w.groupBy(*RECEIVAL_KEY).agg(
        F.count(F.lit(1)).alias("n_weighings"),
        F.sum(F.when(~is_missing(net), net)).alias("weighed_net"))
    r = latest_receivals(read_table(spark, root, "receivals")).select(*RECEIVAL_KEY, "rm_id", "net_weight")
    j = r.join(per_key, on=RECEIVAL_KEY, how="left")
    return j.select(*RECEIVAL_KEY, "rm_id", "net_weight",
                    F.coalesce(F.col("n_weighings"), F.lit(0)).alias("n_weighings"), "weighed_net",
                    (F.col("weighed_net") - F.col("net_weight")).alias("diff"))
