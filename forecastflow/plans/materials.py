"""Raw material master data: current versions, enrichment of receivals and
alloy-level aggregates with unified alloy names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastflow.functions.numbers import weight_sum
from forecastflow.functions.text import canonical_name
from forecastflow.operators.latest import latest_per_key
from forecastflow.functions.timestamps import utc_wall_time
from forecastflow.plans.deliveries import normalize_receivals
from forecastflow.sources.tables import read_table

MATERIAL_COLUMNS = ["product_version", "raw_material_alloy", "raw_material_format_type", "stock_location"]


def current_materials(materials: DataFrame) -> DataFrame:
    """Each material's row with the greatest product version (then latest update,
    then greatest product id); text unchanged."""
    return latest_per_key(materials, ["rm_id"], ["product_version", "updated_at", "product_id"])


def materials_current(spark: SparkSession, root: str) -> DataFrame:
    """Current master data of each raw material."""
    return current_materials(read_table(spark, root, "materials"))


def enrich_receivals(receivals: DataFrame, materials: DataFrame) -> DataFrame:
    """Receivals (arrival as UTC, NaN weight as null) with their material's current
    master data; ``known`` is false when the material is absent or null.

    The master data has one row per material (a few hundred rows), so the
    planner broadcasts it and the receivals are never shuffled.
    """
    current = current_materials(materials).select(
        "rm_id", F.lit(True).alias("known"), *MATERIAL_COLUMNS)
    n = normalize_receivals(receivals)
    joined = n.join(current, on="rm_id", how="left")
    return joined.select(
        "purchase_order_id", "purchase_order_item_no", "receival_item_no", "rm_id", "date_arrival",
        "net_weight", F.coalesce(F.col("known"), F.lit(False)).alias("known"), *MATERIAL_COLUMNS)


def receivals_with_materials(spark: SparkSession, root: str) -> DataFrame:
    """Receivals enriched with the current master data of their raw material."""
    return enrich_receivals(read_table(spark, root, "receivals"), read_table(spark, root, "materials"))


def alloy_monthly_weight(spark: SparkSession, root: str) -> DataFrame:
    """Received weight per unified alloy name and UTC month.

    Receivals are first reduced to one row per (material, month), combined
    map-side, so a hot material costs one partial row per task and month;
    the alloy name is canonicalised on the current master data (one row per
    material) and joined to that small table.
    """
    receivals = read_table(spark, root, "receivals")
    month = F.trunc(F.to_date(utc_wall_time(F.col("date_arrival"), "date_arrival")), "month")
    per_material = (receivals.select("rm_id", month.alias("month"), "net_weight")
                    .groupBy("rm_id", "month")
                    .agg(F.count(F.lit(1)).alias("n_rows"), weight_sum(F.col("net_weight")).alias("w"),
                         F.count("month").alias("_dated"))
                    .where(F.col("_dated") > 0))
    current = current_materials(read_table(spark, root, "materials")).select(
        "rm_id", canonical_name(F.col("raw_material_alloy")).alias("alloy"))
    joined = per_material.join(current, on="rm_id", how="left")
    return joined.groupBy("alloy", "month").agg(
        F.count_distinct("rm_id").alias("n_materials"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("w").alias("total_weight"))


# Reference SQL (DuckDB, tables as views) for testing the jobs above.
MATERIALS_CURRENT_SQL = """
SELECT rm_id, product_id, product_version, raw_material_alloy, raw_material_format_type, stock_location,
       updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY rm_id ORDER BY product_version DESC NULLS LAST,
        updated_at DESC NULLS LAST, product_id DESC NULLS LAST, raw_material_alloy DESC NULLS LAST,
        raw_material_format_type DESC NULLS LAST, stock_location DESC NULLS LAST) AS rn
      FROM materials) m
WHERE rn = 1
"""
