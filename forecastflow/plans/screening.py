"""Receivals whose weight can't be right, and what to put in its place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastflow.functions.numbers import finite
from forecastflow.functions.timestamps import ARRIVAL_UTC_SQL
from forecastflow.operators.selection import kth_smallest, value_counts
from forecastflow.plans.receivals import RECEIVAL_KEY, latest_receivals
from forecastflow.plans.transport import weighings
from forecastflow.session import job_path, work_dir
from forecastflow.sources.tables import read_table

TYPO_FACTOR = 100.0     # a thousandfold typing error stands out from deliveries that differ tenfold


def typical_weights(latest: DataFrame) -> DataFrame:
    """(rm_id, typical_weight): the lower median of each material's finite weights above zero, one per receival."""
    rows = latest.where(F.col("rm_id").isNotNull() & finite(F.col("net_weight")) & (F.col("net_weight") > 0))
    return kth_smallest(value_counts(rows, ["rm_id"], "net_weight"), ["rm_id"], "net_weight", F.expr("(total + 1) div 2"), "typical_weight")


def weight_typos(receivals: DataFrame, factor: float = TYPO_FACTOR) -> DataFrame:
    """Current receivals at least ``factor`` times as heavy as is typical for their material.

    Typical is the lower median of the material's weights above zero, so the
    errors themselves hardly move it. A material without such a weight has no rows.
    """
    rows = latest_receivals(receivals).where(F.col("rm_id").isNotNull() & finite(F.col("net_weight"))).select(*RECEIVAL_KEY, "rm_id", "net_weight")
    weight = F.abs(F.col("net_weight"))
    return rows.join(typical_weights(rows), "rm_id").where(weight >= factor * F.col("typical_weight")).select(
        *RECEIVAL_KEY, "rm_id", "net_weight", "typical_weight", (weight / F.col("typical_weight")).alias("ratio"))


def weight_typo_screen(spark: SparkSession, root: str) -> DataFrame:
    """Receivals far too heavy for their material, which would distort every total and ranking."""
    return weight_typos(read_table(spark, root, "receivals"))


def truck_weights(transportation: DataFrame) -> DataFrame:
    """(receival key, weighed): the load of all trucks of a receival.

    It is null if one of them has no finite load above zero: part of a receival is no substitute for its weight.
    """
    load = F.col("gross_weight") - F.col("tare_weight")
    usable = F.coalesce(finite(load) & (load > 0), F.lit(False))
    return weighings(transportation).groupBy(*RECEIVAL_KEY).agg(F.when(F.bool_and(usable), F.sum(load)).alias("weighed"))


def repaired_receivals(receivals: DataFrame, transportation: DataFrame, factor: float = TYPO_FACTOR) -> DataFrame:
    """Current receivals with a ``weight`` fit for totals and the ``source`` it comes from.

    A finite registered weight stays unless it is absurd: ``factor`` times what is
    typical for the material. Otherwise the trucks' weighing takes its place if
    that isn't absurd either, or else the source is ``none`` and the weight null.
    """
    latest = latest_receivals(receivals)
    rows = latest.join(typical_weights(latest), "rm_id", "left").join(truck_weights(transportation), RECEIVAL_KEY, "left")
    sound = lambda weight: finite(weight) & F.coalesce(F.abs(weight) < factor * F.col("typical_weight"), F.lit(True))
    source = (F.when(sound(F.col("net_weight")), F.lit("registered")).when(sound(F.col("weighed")), F.lit("weighed"))
              .otherwise(F.lit("none")))
    weight = F.when(F.col("source") == "registered", F.col("net_weight")).when(F.col("source") == "weighed", F.col("weighed"))
    return rows.withColumn("source", source).select(*RECEIVAL_KEY, "rm_id", "date_arrival", weight.alias("weight"), "source")


def receivals_repair(spark: SparkSession, root: str) -> DataFrame:
    """Write current receivals with repaired weights as a table, and those beyond repair to a quarantine; return both."""
    work_dir(spark)
    folder = job_path(spark, "receivals_repair", root)
    rows = repaired_receivals(read_table(spark, root, "receivals"), read_table(spark, root, "transportation")).checkpoint()
    rows.where(F.col("source") != "none").write.mode("overwrite").parquet(f"{folder}/receivals")
    rows.where(F.col("source") == "none").write.mode("overwrite").parquet(f"{folder}/quarantine")
    return rows


WEIGHT_TYPO_SCREEN_SQL = """
WITH latest AS (
  SELECT * FROM receivals QUALIFY row_number() OVER (
    PARTITION BY purchase_order_id, purchase_order_item_no, receival_item_no
    ORDER BY registered_at DESC, net_weight DESC NULLS LAST, batch_id DESC NULLS LAST, rm_id DESC NULLS LAST) = 1),
r AS (SELECT * FROM latest WHERE rm_id IS NOT NULL AND isfinite(net_weight)),
t AS (SELECT rm_id, quantile_disc(net_weight, 0.5) AS typical_weight FROM r WHERE net_weight > 0 GROUP BY rm_id)
SELECT purchase_order_id, purchase_order_item_no, receival_item_no, rm_id, net_weight, typical_weight,
       abs(net_weight) / typical_weight AS ratio
FROM r JOIN t USING (rm_id) WHERE abs(net_weight) >= 100 * typical_weight
"""

RECEIVALS_REPAIR_SQL = f"""
WITH latest AS (
  SELECT *, {ARRIVAL_UTC_SQL} AS arrival FROM receivals QUALIFY row_number() OVER (
    PARTITION BY purchase_order_id, purchase_order_item_no, receival_item_no
    ORDER BY registered_at DESC, net_weight DESC NULLS LAST, batch_id DESC NULLS LAST, rm_id DESC NULLS LAST,
             supplier_id DESC NULLS LAST, date_arrival DESC NULLS LAST) = 1),
typical AS (SELECT rm_id, quantile_disc(net_weight, 0.5) AS typical FROM latest WHERE isfinite(net_weight) AND net_weight > 0 GROUP BY rm_id),
trucks AS (
  SELECT purchase_order_id, purchase_order_item_no, receival_item_no,
         CASE WHEN bool_and(coalesce(isfinite(load) AND load > 0, false)) THEN sum(load) END AS weighed
  FROM (SELECT DISTINCT ON (transport_id) *, gross_weight - tare_weight AS load FROM transportation) t GROUP BY ALL),
judged AS (
  SELECT *, CASE WHEN isfinite(net_weight) AND coalesce(abs(net_weight) < 100 * typical, true) THEN 'registered'
                 WHEN isfinite(weighed) AND coalesce(weighed < 100 * typical, true) THEN 'weighed' ELSE 'none' END AS source
  FROM latest LEFT JOIN typical USING (rm_id) LEFT JOIN trucks USING (purchase_order_id, purchase_order_item_no, receival_item_no))
SELECT purchase_order_id, purchase_order_item_no, receival_item_no, rm_id, arrival AS date_arrival,
       CASE source WHEN 'registered' THEN net_weight WHEN 'weighed' THEN weighed END AS weight, source
FROM judged
"""
