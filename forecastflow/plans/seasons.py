"""Seasons as they looked when they began.

A season is a target window moved into one of the years 2011 to 2015. Only
what was recorded before 1 January of that year is known to it, so a forecast
or a feature made here never learns from later corrections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecastflow.functions.numbers import finite, nan_to_null, trim_space
from forecastflow.functions.timestamps import ARRIVAL_UTC_SQL, parse_utc, utc_wall_time
from forecastflow.operators.latest import latest_per_key
from forecastflow.plans.forecasts import shifted_windows, window_totals
from forecastflow.plans.orders import LINE_KEY, VERSION_ORDER, line_weights, utc_day, with_kilograms
from forecastflow.plans.receivals import RECEIVAL_KEY, RECEIVAL_ORDER, latest_receivals
from forecastflow.session import job_path, work_dir
from forecastflow.sources.csv import write_csv
from forecastflow.sources.tables import read_table

FIRST_SEASON, LAST_SEASON = 2011, 2015


def known_versions(rows: DataFrame, keys: Sequence[str], order: Sequence[str], recorded_at: str) -> DataFrame:
    """The latest version of each key for every ``season``, among rows recorded before it.

    Rows are shuffled once: a key keeps its latest version of every year of
    recording, and a season knows the greatest of those from the years before it.
    """
    first = F.greatest(F.year(utc_day(F.col(recorded_at))) + 1, F.lit(FIRST_SEASON))
    version = F.struct(*order, *[name for name in rows.columns if name not in (*keys, *order)])
    seasons = range(FIRST_SEASON, LAST_SEASON + 1)
    by_year = rows.withColumn("season", first).groupBy(*keys).agg(
        *[F.max(F.when(F.col("season") == season, version)).alias(f"_{season}") for season in seasons])
    latest = [F.greatest(F.lit(None), *[F.col(f"_{year}") for year in range(FIRST_SEASON, season + 1)]) for season in seasons]
    known = F.array(*[F.struct(F.lit(season).alias("season"), row.alias("row")) for season, row in zip(seasons, latest)])
    return by_year.select(*keys, F.inline(known)).where(F.col("row").isNotNull()).select("season", *keys, "row.*")


def known_receivals(receivals: DataFrame) -> DataFrame:
    """Per season, the receivals known when it began, with their UTC arrival ``day``."""
    known = known_versions(receivals, RECEIVAL_KEY, RECEIVAL_ORDER, "registered_at")
    day = F.to_date(utc_wall_time(F.col("date_arrival"), "date_arrival"))
    return known.select("season", *RECEIVAL_KEY, "rm_id", "net_weight", day.alias("day"))


def season_windows(mapping: DataFrame, years_before: int = 0) -> DataFrame:
    """The target windows of every season, or those of as many years before it."""
    season = F.explode(F.sequence(F.lit(FIRST_SEASON), F.lit(LAST_SEASON))).alias("season")
    return shifted_windows(mapping.select("*", season), F.col("season") - LAST_SEASON - years_before, "season")


def totals_by_season(daily: DataFrame, windows: DataFrame) -> DataFrame:
    """(season, ID, rm_id, weight): window totals of what each season knows.

    The season is part of the series' key: what one season knows of another
    one's days must not enter the other's windows.
    """
    series = F.struct("season", "rm_id")
    windows = windows.withColumn("material", F.col("rm_id")).withColumn("rm_id", series)
    totals = window_totals(daily.withColumn("rm_id", series), windows, ["season", "ID", "material"])
    return totals.withColumnRenamed("material", "rm_id")


def promised_weights(purchase_orders: DataFrame, known: DataFrame) -> DataFrame:
    """(season, rm_id, day, total_weight): open order lines by planned day, split over materials.

    A product is split like the weight already received for it. Lines that are
    overdue when the season begins, or lack a product, a date or an amount, are left out.
    """
    lines = known_versions(purchase_orders, LINE_KEY, VERSION_ORDER, "modified_date_time")
    products = lines.where(F.col("product_id").isNotNull()).select("season", *LINE_KEY, "product_id")
    sound = known.where(F.col("rm_id").isNotNull() & finite(F.col("net_weight")) & (F.col("net_weight") > 0))
    received = sound.join(products, ["season", *LINE_KEY]).groupBy("season", "product_id", "rm_id").agg(
        F.sum("net_weight").alias("weight"))
    all_materials = F.sum("weight").over(Window.partitionBy("season", "product_id"))
    shares = received.select("season", "product_id", "rm_id", (F.col("weight") / all_materials).alias("share"))

    is_open = F.lower(trim_space(F.col("status"))) == "open"
    due = with_kilograms(lines.where(is_open & F.col("product_id").isNotNull())).withColumn(
        "delivery_at", parse_utc(F.col("delivery_date")))
    due = due.where(F.col("delivery_at") >= F.make_date("season", F.lit(1), F.lit(1)).cast("timestamp_ntz"))
    outstanding = F.greatest(nan_to_null(F.col("quantity_kg")) - F.coalesce("received_kg", F.lit(0.0)), F.lit(0.0))
    amounts = due.join(line_weights(known, ["season", *LINE_KEY]), ["season", *LINE_KEY], "left").where(
        ~F.isnan("quantity_kg")).select("season", "product_id", F.to_date("delivery_at").alias("day"), outstanding.alias("outstanding"))
    by_day = amounts.where(finite(F.col("outstanding"))).groupBy("season", "product_id", "day").agg(F.sum("outstanding").alias("outstanding"))
    return by_day.join(shares, ["season", "product_id"]).groupBy("season", "rm_id", "day").agg(
        F.sum(F.col("outstanding") * F.col("share")).alias("total_weight"))


def order_forecasts(mapping: DataFrame, purchase_orders: DataFrame, known: DataFrame) -> DataFrame:
    """(season, ID, rm_id, predicted_weight): what open orders promised for each target window."""
    promised = promised_weights(purchase_orders, known)
    return totals_by_season(promised, season_windows(mapping)).withColumnRenamed("weight", "predicted_weight")


def _inputs(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in ("prediction_mapping", "purchase_orders", "receivals")]


def order_book_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every season forecast from the orders open when it began; the last one is written as a submission."""
    work_dir(spark)
    mapping, purchase_orders, receivals = _inputs(spark, root)
    known = known_receivals(receivals).persist(StorageLevel.DISK_ONLY)
    forecast = order_forecasts(mapping, purchase_orders, known).checkpoint()
    known.unpersist()
    write_csv(forecast.where(F.col("season") == LAST_SEASON).select("ID", "predicted_weight"),
              f"{job_path(spark, 'order_book_forecast', root)}/submission", single_file=True, mode="overwrite")
    return forecast


def season_table(mapping: DataFrame, purchase_orders: DataFrame, receivals: DataFrame) -> DataFrame:
    """Per season and target: features known when the season began, and the weight that then arrived.

    What each season knows is worked out once and kept on the executors' disks until the table is made.
    """
    def by_day(rows: DataFrame, *keys: str) -> DataFrame:
        sound = rows.where(F.col("rm_id").isNotNull() & F.col("day").isNotNull() & finite(F.col("net_weight")))
        return sound.groupBy(*keys, "rm_id", "day").agg(F.sum("net_weight").alias("total_weight"))

    known = known_receivals(receivals).persist(StorageLevel.DISK_ONLY)
    days_before = F.datediff(F.make_date("season", F.lit(1), F.lit(1)), "day")
    weight = F.col("net_weight")
    recent = known.where(F.col("rm_id").isNotNull()).groupBy("season", "rm_id").agg(
        F.sum(F.when(days_before.between(1, 365) & finite(weight), weight)).alias("last_365_weight"),
        F.min(F.when(days_before > 0, days_before)).alias("idle_days"))
    before = totals_by_season(by_day(known, "season"), season_windows(mapping, 1)).select(
        "season", "ID", F.col("weight").alias("last_season_weight"))
    ordered = order_forecasts(mapping, purchase_orders, known).select(
        "season", "ID", F.col("predicted_weight").alias("ordered_weight"))
    latest = latest_receivals(receivals).withColumn("day", F.to_date("date_arrival"))
    windows = season_windows(mapping)
    arrived = window_totals(by_day(latest), windows, ["season", "ID"]).select(
        "season", "ID", F.when(F.col("season") < LAST_SEASON, F.greatest("weight", F.lit(0.0))).alias("target_weight"))
    days = F.datediff("window_end", "window_start") + 1
    table = (windows.select("season", "ID", "rm_id", days.alias("window_days"))
            .join(before, ["season", "ID"]).join(ordered, ["season", "ID"]).join(arrived, ["season", "ID"])
            .join(recent, ["season", "rm_id"], "left")
            .select("season", "ID", "rm_id", "window_days", "last_season_weight",
                    F.coalesce("last_365_weight", F.lit(0.0)).alias("last_365_weight"), "idle_days", "ordered_weight", "target_weight")).checkpoint()
    known.unpersist()
    return table


def season_features(spark: SparkSession, root: str) -> DataFrame:
    """The table that forecast models start from: five seasons with what was known of them and what arrived."""
    return season_table(*_inputs(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views) for testing the jobs above. Every
# season is worked out on its own, and window totals are direct range joins.

_KNOWN_SQL = rf"""
WITH starts AS (SELECT season, make_date(season, 1, 1) AS began FROM (SELECT CAST(unnest(range(2011, 2016)) AS INT) AS season) s),
known AS (
  SELECT season, began, r.*, CAST({ARRIVAL_UTC_SQL} AS DATE) AS day
  FROM starts JOIN receivals r ON CAST(r.registered_at AS TIMESTAMPTZ) < CAST(began AT TIME ZONE 'UTC' AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (
    PARTITION BY season, purchase_order_id, purchase_order_item_no, receival_item_no
    ORDER BY registered_at DESC, net_weight DESC NULLS LAST, batch_id DESC NULLS LAST, rm_id DESC NULLS LAST,
             supplier_id DESC NULLS LAST, date_arrival DESC NULLS LAST) = 1),
versions AS (
  SELECT season, began, o.*,
         quantity * CASE upper(trim(unit)) WHEN 'KG' THEN 1.0 WHEN 'LBS' THEN 0.45359237 WHEN 'T' THEN 1000.0 END AS ordered,
         TRY_CAST(regexp_replace(CASE WHEN regexp_matches(delivery_date, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN delivery_date
                                      ELSE delivery_date || 'Z' END, ' ([+-][0-9]{{2}}:[0-9]{{2}})$', '\1') AS TIMESTAMPTZ) AS delivery
  FROM starts JOIN purchase_orders o ON CAST(o.modified_date_time AS TIMESTAMPTZ) < CAST(began AT TIME ZONE 'UTC' AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (
    PARTITION BY season, purchase_order_id, purchase_order_item_no
    ORDER BY modified_date_time DESC, created_date_time DESC, status DESC NULLS LAST, quantity DESC NULLS LAST, unit DESC NULLS LAST,
             delivery_date DESC NULLS LAST, product_id DESC NULLS LAST, product_version DESC NULLS LAST) = 1),
received AS (
  SELECT season, purchase_order_id, purchase_order_item_no, sum(CASE WHEN isnan(net_weight) THEN 0 ELSE net_weight END) AS kg
  FROM known GROUP BY ALL),
due AS (
  SELECT season, product_id, CAST(delivery AT TIME ZONE 'UTC' AS DATE) AS day, greatest(ordered - coalesce(kg, 0), 0) AS outstanding
  FROM versions LEFT JOIN received USING (season, purchase_order_id, purchase_order_item_no)
  WHERE lower(trim(status)) = 'open' AND isfinite(ordered) AND delivery >= CAST(began AT TIME ZONE 'UTC' AS TIMESTAMPTZ)),
parts AS (
  SELECT season, product_id, k.rm_id, sum(net_weight) AS kg
  FROM known k JOIN versions USING (season, purchase_order_id, purchase_order_item_no)
  WHERE k.rm_id IS NOT NULL AND net_weight > 0 AND isfinite(net_weight) AND product_id IS NOT NULL GROUP BY ALL),
promised AS (
  SELECT season, rm_id, day, sum(outstanding * share) AS kg
  FROM due JOIN (SELECT season, product_id, rm_id, kg / sum(kg) OVER (PARTITION BY season, product_id) AS share FROM parts) p
  USING (season, product_id) GROUP BY ALL),
targets AS (
  SELECT season, ID, rm_id, began,
         CAST(forecast_start_date - to_years(2015 - season) AS DATE) AS a, CAST(forecast_end_date - to_years(2015 - season) AS DATE) AS b,
         CAST(forecast_start_date - to_years(2016 - season) AS DATE) AS a1, CAST(forecast_end_date - to_years(2016 - season) AS DATE) AS b1
  FROM prediction_mapping, starts),
forecast AS (
  SELECT t.season, ID, t.rm_id, coalesce(sum(kg), 0.0)::DOUBLE AS predicted_weight
  FROM targets t LEFT JOIN promised p ON p.season = t.season AND p.rm_id = t.rm_id AND day BETWEEN a AND b GROUP BY ALL)
"""

ORDER_BOOK_FORECAST_SQL = f"{_KNOWN_SQL} SELECT * FROM forecast"

SEASON_FEATURES_SQL = f"""{_KNOWN_SQL},
latest AS (
  SELECT *, CAST({ARRIVAL_UTC_SQL} AS DATE) AS day FROM receivals QUALIFY row_number() OVER (
    PARTITION BY purchase_order_id, purchase_order_item_no, receival_item_no
    ORDER BY registered_at DESC, net_weight DESC NULLS LAST, batch_id DESC NULLS LAST, rm_id DESC NULLS LAST,
             supplier_id DESC NULLS LAST, date_arrival DESC NULLS LAST) = 1),
known_days AS (SELECT season, rm_id, day, sum(net_weight) AS kg FROM known WHERE isfinite(net_weight) GROUP BY ALL),
all_days AS (SELECT rm_id, day, sum(net_weight) AS kg FROM latest WHERE isfinite(net_weight) GROUP BY ALL),
earlier AS (
  SELECT t.season, ID, sum(kg) AS kg FROM targets t JOIN known_days k ON k.season = t.season AND k.rm_id = t.rm_id AND day BETWEEN a1 AND b1 GROUP BY ALL),
arrived AS (SELECT t.season, ID, sum(kg) AS kg FROM targets t JOIN all_days k ON k.rm_id = t.rm_id AND day BETWEEN a AND b GROUP BY ALL),
recent AS (
  SELECT season, rm_id, sum(net_weight) FILTER (WHERE isfinite(net_weight) AND day < began AND day >= began - 365) AS kg,
         min(began - day) FILTER (WHERE day < began) AS idle_days
  FROM known WHERE rm_id IS NOT NULL GROUP BY ALL)
SELECT season, ID, rm_id, CAST(b - a + 1 AS INT) AS window_days, coalesce(earlier.kg, 0.0)::DOUBLE AS last_season_weight,
       coalesce(recent.kg, 0.0)::DOUBLE AS last_365_weight, CAST(recent.idle_days AS INT) AS idle_days, predicted_weight AS ordered_weight,
       CASE WHEN season < 2015 THEN greatest(coalesce(arrived.kg, 0.0), 0.0)::DOUBLE END AS target_weight
FROM targets JOIN forecast USING (season, ID, rm_id) LEFT JOIN earlier USING (season, ID)
LEFT JOIN arrived USING (season, ID) LEFT JOIN recent USING (season, rm_id)
"""
