"""Receival analytics: current versions, repeats, data quality, registration
delays, calendar aggregates, material and supplier profiles.

Arrival text is read as UTC with :func:`utc_wall_time`; malformed text fails
a job unless the job only reports it. Weights skip null and NaN in sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecastflow.functions.numbers import nan_to_null, weight_sum
from forecastflow.functions.timestamps import (ARRIVAL_UTC_SQL, datetime_text_valid, hours_between, parse_utc,
                                               utc_wall_time)
from forecastflow.operators.latest import latest_per_key
from forecastflow.plans.deliveries import normalize_receivals
from forecastflow.sources.tables import read_table

RECEIVAL_KEY = ["purchase_order_id", "purchase_order_item_no", "receival_item_no"]
RECEIVAL_ORDER = ["registered_at", "net_weight", "batch_id", "rm_id", "supplier_id", "date_arrival", "receival_status"]
LATE_HOURS = 48.0


def _receivals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "receivals")


def latest_receivals(receivals: DataFrame) -> DataFrame:
    """One row per receival key: the latest registered version.

    Ties on ``registered_at`` go to the greatest weight (NaN above numbers,
    null lowest), then batch, material, supplier, arrival text and status.
    ``date_arrival`` of the chosen version becomes UTC wall time (malformed
    text fails the job); it is parsed after the choice, so jobs that do not
    use the arrival never parse it.
    """
    latest = latest_per_key(receivals, RECEIVAL_KEY, RECEIVAL_ORDER)
    return latest.select(*RECEIVAL_KEY, "rm_id", "batch_id",
                         utc_wall_time(F.col("date_arrival"), "date_arrival").alias("date_arrival"),
                         "receival_status", "net_weight", "supplier_id", "registered_at")


def receivals_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current receivals: re-exports and re-weighings count once."""
    return latest_receivals(_receivals(spark, root))


def receival_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Receival keys on two or more rows: exact re-exports against re-weighings."""
    return key_duplicates(_receivals(spark, root))


def key_duplicates(receivals: DataFrame) -> DataFrame:
    """Keys on two or more rows, with their distinct rows and weights.

    Equal rows are added up first, then those of a key with equal weights, then
    the key's. So every row is sent once, and no task keeps rows it has counted.
    """
    registered = [F.min("first_registered").alias("first_registered"), F.max("last_registered").alias("last_registered")]
    rows = receivals.repartition(*RECEIVAL_KEY).groupBy(*receivals.columns).agg(F.count(F.lit(1)).alias("n_rows"))
    weights = rows.groupBy(*RECEIVAL_KEY, "net_weight").agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.min("registered_at").alias("first_registered"), F.max("registered_at").alias("last_registered"))
    return weights.groupBy(*RECEIVAL_KEY).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_distinct").alias("n_distinct"), F.count(F.lit(1)).alias("n_weights"), *registered).where(
        F.col("n_rows") > 1)


def receivals_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row data quality summary of the raw receivals (malformed text is counted, not fatal)."""
    r = _receivals(spark, root)
    arrival = parse_utc(F.col("date_arrival"))
    w = F.col("net_weight")
    counts = r.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("rm_id").isNull()).alias("n_null_rm"),
        F.count_if(F.col("date_arrival").isNull()).alias("n_null_arrival"),
        F.count_if(~datetime_text_valid(F.col("date_arrival"))).alias("n_malformed_arrival"),
        F.count_if(w.isNull()).alias("n_null_weight"),
        F.count_if(F.isnan(w)).alias("n_nan_weight"),
        F.count_if(w < 0).alias("n_negative_weight"),
        F.count_if(w == 0).alias("n_zero_weight"),
        F.count_if(hours_between(F.col("registered_at"), arrival) > LATE_HOURS).alias("n_late"),
        F.count_distinct(F.struct(*r.columns)).alias("n_distinct_rows"),
        F.count_distinct(F.struct(*RECEIVAL_KEY)).alias("n_distinct_keys"))
    return counts.select(
        "n_rows", (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_exact_repeats"),
        "n_null_rm", "n_null_arrival", "n_malformed_arrival", "n_null_weight", "n_nan_weight",
        "n_negative_weight", "n_zero_weight",
        (F.col("n_rows") - F.col("n_distinct_keys")).alias("n_key_repeats"), "n_late")


def late_registrations(spark: SparkSession, root: str, hours: float = LATE_HOURS) -> DataFrame:
    """Receivals registered more than ``hours`` after their UTC arrival, with the delay."""
    r = _receivals(spark, root).withColumn("date_arrival", utc_wall_time(F.col("date_arrival"), "date_arrival"))
    delay = hours_between(F.col("registered_at"), F.col("date_arrival"))
    return (r.select("rm_id", *RECEIVAL_KEY, "date_arrival", "registered_at", delay.alias("delay_hours"))
            .where(F.col("date_arrival").isNotNull() & (F.col("delay_hours") > hours)))


def _calendar_weights(receivals: DataFrame, period) -> DataFrame:
    # Rows with a null arrival or a null material form groups that are
    # dropped after the aggregate, by tests on aggregate values: a filter on
    # the parsed arrival (or on a grouping key) is pushed below the
    # projection and would parse each row twice, or skip checking its text.
    parsed = receivals.select(
        "rm_id", period(F.to_date(utc_wall_time(F.col("date_arrival"), "date_arrival"))).alias("_p"),
        "net_weight")
    return (parsed.groupBy("rm_id", "_p")
            .agg(F.count(F.lit(1)).alias("n_rows"), weight_sum(F.col("net_weight")).alias("total_weight"),
                 F.count("_p").alias("_dated"), F.count("rm_id").alias("_keyed"))
            .where((F.col("_dated") > 0) & (F.col("_keyed") > 0)).drop("_dated", "_keyed"))


def daily_weights(receivals: DataFrame) -> DataFrame:
    """Weight and rows per material and UTC arrival day (null material or arrival left out)."""
    return _calendar_weights(receivals, lambda d: d).select(
        "rm_id", F.col("_p").alias("day"), "n_rows", "total_weight")


def daily_material_weight(spark: SparkSession, root: str) -> DataFrame:
    """Received weight and delivery count per material and UTC calendar day."""
    return daily_weights(_receivals(spark, root))


def monthly_material_weight(spark: SparkSession, root: str) -> DataFrame:
    """Received weight and delivery count per material and UTC calendar month."""
    return _calendar_weights(_receivals(spark, root), lambda d: F.trunc(d, "month")).select(
        "rm_id", F.col("_p").alias("month"), "n_rows", "total_weight")


def year_to_date_weight(spark: SparkSession, root: str) -> DataFrame:
    """Per material and year with deliveries: cumulative weight from 1 January through
    every day of the year, days without deliveries included.

    Daily totals are expanded to a full calendar per (material, year), so each
    window partition holds at most 366 rows however many receivals there are.
    """
    daily = daily_weights(_receivals(spark, root)).select("rm_id", "day", "total_weight")
    years = daily.select("rm_id", F.year("day").alias("year")).distinct()
    calendar = years.select("rm_id", "year", F.explode(F.sequence(
        F.make_date(F.col("year"), F.lit(1), F.lit(1)),
        F.make_date(F.col("year"), F.lit(12), F.lit(31)))).alias("day"))
    filled = calendar.join(daily, on=["rm_id", "day"], how="left")
    w = (Window.partitionBy("rm_id", "year").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.select("rm_id", "day",
                         F.coalesce(F.sum("total_weight").over(w), F.lit(0.0)).alias("ytd_weight"))


def material_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per material: deliveries, active days, first and last arrival, total weight."""
    n = normalize_receivals(_receivals(spark, root))
    a = F.col("date_arrival")
    return n.groupBy("rm_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.to_date(a)).alias("n_active_days"),
        F.min(a).alias("first_arrival"), F.max(a).alias("last_arrival"),
        weight_sum(F.col("net_weight")).alias("total_weight"),
        F.count("rm_id").alias("_keyed")).where(F.col("_keyed") > 0).drop("_keyed")


def supplier_delivery_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: deliveries, weight, materials supplied and the delivery period."""
    n = normalize_receivals(_receivals(spark, root))
    a = F.col("date_arrival")
    return n.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        weight_sum(F.col("net_weight")).alias("total_weight"),
        F.count_distinct("rm_id").alias("n_materials"),
        F.min(a).alias("first_arrival"), F.max(a).alias("last_arrival"),
        F.count("supplier_id").alias("_keyed")).where(F.col("_keyed") > 0).drop("_keyed")


def supplier_share(spark: SparkSession, root: str) -> DataFrame:
    """Each supplier's share of the weight received of each material.

    The share window runs over the aggregated (material, supplier) table,
    whose size is bounded by materials times suppliers, not by rows.
    """
    r = _receivals(spark, root).where(F.col("rm_id").isNotNull() & F.col("supplier_id").isNotNull())
    per = r.groupBy("rm_id", "supplier_id").agg(weight_sum(F.col("net_weight")).alias("weight"))
    material_sum = F.sum("weight").over(Window.partitionBy("rm_id"))
    return per.select("rm_id", "supplier_id", "weight",
                      F.when(material_sum != 0, F.col("weight") / material_sum).alias("share"))


def approx_distinct_suppliers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct suppliers and arrival days per material (HyperLogLog++)."""
    n = normalize_receivals(_receivals(spark, root))
    return n.groupBy("rm_id").agg(
        F.approx_count_distinct("supplier_id", rsd).cast("double").alias("n_suppliers"),
        F.approx_count_distinct(F.to_date("date_arrival"), rsd).cast("double").alias("n_days"),
        F.count("rm_id").alias("_keyed")).where(F.col("_keyed") > 0).drop("_keyed")


def approx_weight_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of single-delivery weight per material."""
    r = _receivals(spark, root)
    w = nan_to_null(F.col("net_weight"))
    kept = r.select("rm_id", w.alias("w")).where(F.col("rm_id").isNotNull() & F.col("w").isNotNull())
    q = F.percentile_approx("w", [0.1, 0.5, 0.9], accuracy)
    return (kept.groupBy("rm_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("rm_id", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views) for testing the jobs above.

_ARRIVALS_SQL = f"""
  SELECT *, {ARRIVAL_UTC_SQL} AS arrival,
         CASE WHEN isnan(net_weight) THEN NULL ELSE net_weight END AS w
  FROM receivals"""

DAILY_MATERIAL_WEIGHT_SQL = f"""
SELECT rm_id, CAST(arrival AS DATE) AS day, count(*) AS n_rows, coalesce(sum(w), 0.0) AS total_weight
FROM ({_ARRIVALS_SQL}) r WHERE rm_id IS NOT NULL AND arrival IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_MATERIAL_WEIGHT_SQL = f"""
SELECT rm_id, CAST(date_trunc('month', arrival) AS DATE) AS month, count(*) AS n_rows,
       coalesce(sum(w), 0.0) AS total_weight
FROM ({_ARRIVALS_SQL}) r WHERE rm_id IS NOT NULL AND arrival IS NOT NULL GROUP BY 1, 2
"""

MATERIAL_ACTIVITY_SQL = f"""
SELECT rm_id, count(*) AS n_rows, count(DISTINCT CAST(arrival AS DATE)) AS n_active_days,
       min(arrival) AS first_arrival, max(arrival) AS last_arrival, coalesce(sum(w), 0.0) AS total_weight
FROM ({_ARRIVALS_SQL}) r WHERE rm_id IS NOT NULL GROUP BY rm_id
"""

SUPPLIER_DELIVERY_STATS_SQL = f"""
SELECT supplier_id, count(*) AS n_rows, coalesce(sum(w), 0.0) AS total_weight,
       count(DISTINCT rm_id) AS n_materials, min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM ({_ARRIVALS_SQL}) r WHERE supplier_id IS NOT NULL GROUP BY supplier_id
"""

SUPPLIER_SHARE_SQL = f"""
WITH per AS (
  SELECT rm_id, supplier_id, coalesce(sum(w), 0.0) AS weight
  FROM ({_ARRIVALS_SQL}) r WHERE rm_id IS NOT NULL AND supplier_id IS NOT NULL GROUP BY 1, 2)
SELECT rm_id, supplier_id, weight,
       CASE WHEN sum(weight) OVER (PARTITION BY rm_id) <> 0
            THEN weight / sum(weight) OVER (PARTITION BY rm_id) END AS share
FROM per
"""

LATE_REGISTRATIONS_SQL = f"""
SELECT rm_id, purchase_order_id, purchase_order_item_no, receival_item_no, date_arrival, registered_at,
       delay_hours
FROM (SELECT rm_id, purchase_order_id, purchase_order_item_no, receival_item_no,
             arrival AS date_arrival, registered_at,
             (epoch_us(registered_at) - epoch_us(arrival)) / 3.6e9 AS delay_hours
      FROM ({_ARRIVALS_SQL}) r) x
WHERE date_arrival IS NOT NULL AND delay_hours > 48
"""

RECEIVALS_LATEST_SQL = f"""
SELECT purchase_order_id, purchase_order_item_no, receival_item_no, rm_id, batch_id,
       {ARRIVAL_UTC_SQL} AS date_arrival, receival_status, net_weight, supplier_id, registered_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY purchase_order_id, purchase_order_item_no, receival_item_no
        ORDER BY registered_at DESC NULLS LAST, net_weight DESC NULLS LAST, batch_id DESC NULLS LAST,
                 rm_id DESC NULLS LAST, supplier_id DESC NULLS LAST, date_arrival DESC NULLS LAST,
                 receival_status DESC NULLS LAST) AS rn
      FROM receivals) r
WHERE rn = 1
"""


def supplier_weight_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier and UTC month with deliveries: weight received and its change from
    the same month one year earlier (null when that month had no deliveries).

    Monthly totals come from one map-side combined aggregate; the year-earlier
    value is an equi-join of that small table with itself shifted by 12 months.
    """
    r = _receivals(spark, root)
    month = F.trunc(F.to_date(utc_wall_time(F.col("date_arrival"), "date_arrival")), "month")
    monthly = (r.select("supplier_id", month.alias("month"), "net_weight")
               .groupBy("supplier_id", "month")
               .agg(F.count(F.lit(1)).alias("n_rows"), weight_sum(F.col("net_weight")).alias("weight"),
                    F.count("month").alias("_dated"), F.count("supplier_id").alias("_keyed"))
               .where((F.col("_dated") > 0) & (F.col("_keyed") > 0)).drop("_dated", "_keyed"))
    prior = monthly.select("supplier_id", F.add_months("month", 12).alias("month"),
                           F.col("weight").alias("weight_year_before"))
    j = monthly.join(prior, on=["supplier_id", "month"], how="left")
    return j.select("supplier_id", "month", "n_rows", "weight", "weight_year_before",
                    (F.col("weight") - F.col("weight_year_before")).alias("change"))
