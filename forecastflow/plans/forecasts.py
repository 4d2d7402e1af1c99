"""Baseline forecasts and backtests from receival history.

A forecast target is a material's total weight received over a window of
days. Windows that start on the same day share one running sum from that day
on, and each window's end is a marker row in it, where its total is read. So
the work grows with days times distinct starts, not with days times windows,
and nothing delivered before a window can enter its total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastflow.functions.numbers import finite, pinball
from forecastflow.functions.timestamps import ARRIVAL_UTC_SQL, shift_years
from forecastflow.operators.series import running_sum
from forecastflow.plans.receivals import daily_weights, latest_receivals
from forecastflow.plans.scoring import Q, submission_checks, typed_predictions
from forecastflow.session import job_path, work_dir
from forecastflow.sources.csv import read_submission_csv, write_csv
from forecastflow.sources.tables import read_table


def window_totals(daily: DataFrame, windows: DataFrame, ids: Sequence[str],
                  start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Total daily weight of each window's material over ``[start, end]`` (days inclusive).

    ``daily`` has rm_id, day, total_weight; ``windows`` has ``ids``, rm_id,
    ``start`` and ``end``. Output: ``ids`` and ``weight`` (0.0 with no deliveries).

    The daily series is bounded by materials times days; it is checkpointed to
    the session's checkpoint folder, which keeps the plan small.
    """
    work_dir(windows.sparkSession)
    daily = daily.select("rm_id", "day", F.col("total_weight").alias("v")).checkpoint()
    w = windows.select(*ids, "rm_id", F.col(start).alias("_start"), F.col(end).alias("day"))
    spans = w.groupBy("rm_id", "_start").agg(F.max("day").alias("_last"))
    inside = daily.join(spans, on="rm_id").where(F.col("day").between(F.col("_start"), F.col("_last")))
    series = (inside.select("rm_id", "_start", "day", "v", F.lit(0).alias("is_end"))
              .unionByName(w.select("rm_id", "_start", "day", F.lit(0.0).alias("v"), F.lit(1).alias("is_end")).distinct()))
    totals = running_sum(series, ["rm_id", "_start"], [F.year("day")], [F.col("day"), F.col("is_end")], "v", sum_col="weight")
    return w.join(totals.where("is_end = 1").select("rm_id", "_start", "day", "weight"), on=["rm_id", "_start", "day"],
                  how="left").select(*ids, F.coalesce("weight", F.lit(0.0)).alias("weight"))


def shifted_windows(mapping: DataFrame, years: Column | int, *others: str) -> DataFrame:
    """Mapping windows moved by whole years (29 February becomes 28 February), with ``others`` of its columns."""
    return mapping.select("ID", "rm_id", *others,
                          shift_years(F.col("forecast_start_date"), years).alias("window_start"),
                          shift_years(F.col("forecast_end_date"), years).alias("window_end"))


def backtest_totals(receivals: DataFrame, mapping: DataFrame, shifts: Sequence[int]) -> DataFrame:
    """Per mapping ID and year shift: the target window moved by ``shift`` years and its total."""
    windows = None
    for s in shifts:
        part = shifted_windows(mapping, s).withColumn("shift", F.lit(s))
        windows = part if windows is None else windows.unionByName(part)
    totals = window_totals(daily_weights(receivals), windows, ["ID", "shift"])
    return windows.join(totals, on=["ID", "shift"], how="left")


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "receivals"), read_table(spark, root, "prediction_mapping")


def backtest_truth(spark: SparkSession, root: str) -> DataFrame:
    """Each target's received weight over the same window one year earlier."""
    t = backtest_totals(*_inputs(spark, root), [-1])
    return t.select("ID", "rm_id", "window_start", "window_end", "weight")


def last_year_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Baseline submission: last year's total of the same window, never negative."""
    t = backtest_totals(*_inputs(spark, root), [-1])
    return t.select("ID", F.greatest(F.col("weight"), F.lit(0.0)).alias("predicted_weight"))


def history_quantile_forecast(spark: SparkSession, root: str, years: int = 5) -> DataFrame:
    """Baseline submission: the lowest of the same window's totals over the past ``years`` years
    (the lower 0.2 quantile of five values), never negative."""
    t = backtest_totals(*_inputs(spark, root), [-k for k in range(1, years + 1)])
    return t.groupBy("ID").agg(F.greatest(F.min("weight"), F.lit(0.0)).alias("predicted_weight"))


def zero_forecast(mapping: DataFrame) -> DataFrame:
    """The all-zero sample submission: one row per mapped target ID."""
    return mapping.select("ID").distinct().select("ID", F.lit(0.0).alias("predicted_weight"))


def zero_submission(spark: SparkSession, root: str) -> DataFrame:
    """Write the all-zero sample submission as one headed CSV file (replacing the
    previous one for the same input) and read it back."""
    path = f"{job_path(spark, 'zero_submission', root)}/sample_submission"
    write_csv(zero_forecast(read_table(spark, root, "prediction_mapping")), path, single_file=True,
              mode="overwrite")
    return read_submission_csv(spark, path)


def baseline_scores(spark: SparkSession, root: str) -> DataFrame:
    """Status and score of the zero and last-year forecasts against the solution."""
    mapping = read_table(spark, root, "prediction_mapping")
    names = {0: "zero", 1: "last_year"}
    zero = typed_predictions(zero_forecast(mapping), submission_id=F.lit(0).cast("bigint"))
    last = typed_predictions(last_year_forecast(spark, root), submission_id=F.lit(1).cast("bigint"))
    checks = submission_checks(zero.unionByName(last), read_table(spark, root, "solution"))
    label = F.when(F.col("submission_id") == 0, F.lit(names[0])).otherwise(F.lit(names[1]))
    return checks.select(label.alias("baseline"), "status", "score")


def rolling_backtest(spark: SparkSession, root: str, first_year: int = 2011, last_year: int = 2014,
                     q: float = Q) -> DataFrame:
    """Score the zero and last-year forecasts on the target windows moved into past years.

    For year Y the truth is the window total in Y and the last-year forecast
    the total in Y - 1 (never negative); negative truths are kept.
    """
    receivals, mapping = _inputs(spark, root)
    target_year = F.year(F.col("forecast_start_date"))
    windows = None
    for y in range(first_year - 1, last_year + 1):
        part = shifted_windows(mapping, F.lit(y) - target_year).withColumn("year", F.lit(y))
        windows = part if windows is None else windows.unionByName(part)
    totals = window_totals(daily_weights(receivals), windows, ["ID", "year"])
    truth = totals.where(F.col("year") >= first_year).withColumnRenamed("weight", "truth")
    prior = totals.select("ID", (F.col("year") + 1).alias("year"),
                          F.greatest(F.col("weight"), F.lit(0.0)).alias("last_year"))
    j = truth.join(prior, on=["ID", "year"], how="inner")
    forecasts = F.array(F.struct(F.lit("zero").alias("forecast"), F.lit(0.0).alias("p")),
                        F.struct(F.lit("last_year").alias("forecast"), F.col("last_year").alias("p")))
    rows = j.select("year", "ID", "truth", F.inline(forecasts))
    return rows.groupBy(F.col("year").cast("int").alias("year"), "forecast").agg(
        F.count(F.lit(1)).alias("n_ids"), F.avg(pinball(F.col("truth") - F.col("p"), q)).alias("score"))


FACTORS = [i / 10 for i in range(11)]


def season_totals(receivals: DataFrame, mapping: DataFrame, years: int) -> DataFrame:
    """(ID, rm_id, totals): each target window's weight 1 to ``years`` years earlier, never negative.

    Every receival counts once, with its latest version; weights that aren't finite don't count.
    """
    latest = latest_receivals(receivals).where(F.col("rm_id").isNotNull() & finite(F.col("net_weight")))
    daily = latest.where(F.col("date_arrival").isNotNull()).groupBy("rm_id", F.to_date("date_arrival").alias("day")).agg(
        F.sum("net_weight").alias("total_weight"))
    shifts = F.explode(F.sequence(F.lit(1), F.lit(years))).alias("years")
    windows = shifted_windows(mapping.select("*", shifts), -F.col("years"), "years")
    totals = window_totals(daily, windows, ["ID", "years"]).withColumn("weight", F.greatest("weight", F.lit(0.0)))
    by_year = F.transform(F.sort_array(F.collect_list(F.struct("years", "weight"))), lambda year: year["weight"])
    return mapping.select("ID", "rm_id").join(totals.groupBy("ID").agg(by_year.alias("totals")), "ID")


def tuned_factors(seasons: DataFrame, factors: Sequence[float] = FACTORS, q: float = Q) -> DataFrame:
    """(rm_id, factor): the share of last year's total that would have forecast each material best.

    Every past year is forecast from the one before it, and the losses of all
    factors are added up in one aggregate. Losses that differ by rounding tie,
    and the smallest factor wins.
    """
    years = F.arrays_zip(F.slice("totals", F.lit(1), F.size("totals") - 1).alias("truth"), F.slice("totals", F.lit(2), F.size("totals") - 1).alias("before"))
    loss = lambda factor: F.sum(F.aggregate(years, F.lit(0.0), lambda total, year: total + pinball(year["truth"] - factor * year["before"], q)))
    losses = seasons.groupBy("rm_id").agg(F.array(*[F.struct(loss(a).alias("loss"), F.lit(a).alias("factor")) for a in factors]).alias("losses"))
    least = F.array_min(F.transform("losses", lambda each: each["loss"]))
    tied = F.filter("losses", lambda each: each["loss"] <= least * (1 + 1e-9))
    return losses.select("rm_id", F.array_min(F.transform(tied, lambda each: each["factor"])).alias("factor"))


def tuned_season_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every target as a share of last year's total, tuned per material on four past years, and written as a submission."""
    work_dir(spark)
    seasons = season_totals(*_inputs(spark, root), years=5).checkpoint()
    forecast = seasons.join(tuned_factors(seasons), "rm_id").select(
        "ID", "rm_id", "factor", (F.col("factor") * F.col("totals")[0]).alias("predicted_weight"))
    write_csv(forecast.select("ID", "predicted_weight"), f"{job_path(spark, 'tuned_season_forecast', root)}/submission",
              single_file=True, mode="overwrite")
    return forecast


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views) for testing the jobs above. The
# window total is a direct range join here; the job avoids that product.

BACKTEST_TRUTH_SQL = """
WITH daily AS (
  SELECT rm_id, CAST(arrival AS DATE) AS day,
         coalesce(sum(CASE WHEN isnan(net_weight) THEN NULL ELSE net_weight END), 0.0) AS w
  FROM (SELECT *, CASE WHEN regexp_matches(date_arrival, '(Z|[+-][0-9][0-9]:[0-9][0-9])$')
                  THEN CAST(CAST(regexp_replace(date_arrival, ' ([+-][0-9][0-9]:[0-9][0-9])$', '\\1')
                                 AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
                  ELSE CAST(date_arrival AS TIMESTAMP) END AS arrival FROM receivals) r
  WHERE rm_id IS NOT NULL AND arrival IS NOT NULL GROUP BY 1, 2),
win AS (
  SELECT ID, rm_id, CAST(forecast_start_date - INTERVAL 1 YEAR AS DATE) AS window_start,
         CAST(forecast_end_date - INTERVAL 1 YEAR AS DATE) AS window_end
  FROM prediction_mapping)
SELECT win.ID, win.rm_id, win.window_start, win.window_end, coalesce(sum(daily.w), 0.0) AS weight
FROM win LEFT JOIN daily ON daily.rm_id = win.rm_id AND daily.day BETWEEN win.window_start AND win.window_end
GROUP BY 1, 2, 3, 4
"""

TUNED_SEASON_FORECAST_SQL = f"""
WITH latest AS (
  SELECT *, {ARRIVAL_UTC_SQL} AS arrival FROM receivals QUALIFY row_number() OVER (
    PARTITION BY purchase_order_id, purchase_order_item_no, receival_item_no
    ORDER BY registered_at DESC, net_weight DESC NULLS LAST, batch_id DESC NULLS LAST, rm_id DESC NULLS LAST) = 1),
daily AS (SELECT rm_id, CAST(arrival AS DATE) AS day, sum(net_weight) AS w FROM latest WHERE isfinite(net_weight) GROUP BY 1, 2),
spans AS (
  SELECT ID, rm_id, k, CAST(forecast_start_date - to_years(k) AS DATE) AS a, CAST(forecast_end_date - to_years(k) AS DATE) AS b
  FROM prediction_mapping, (SELECT CAST(unnest(range(1, 6)) AS INT) AS k) years),
totals AS (
  SELECT ID, spans.rm_id, k, greatest(coalesce(sum(w), 0.0), 0.0) AS t
  FROM spans LEFT JOIN daily ON daily.rm_id = spans.rm_id AND day BETWEEN a AND b GROUP BY ALL),
losses AS (
  SELECT n.rm_id, f / 10 AS factor, sum(greatest(0.2e0 * (n.t - f / 10 * o.t), (0.2e0 - 1) * (n.t - f / 10 * o.t))) AS loss
  FROM totals n JOIN totals o ON o.ID = n.ID AND o.k = n.k + 1, (SELECT unnest(range(11)) AS f) factors GROUP BY ALL),
best AS (
  SELECT rm_id, min(factor) AS factor FROM losses JOIN (SELECT rm_id, min(loss) AS least FROM losses GROUP BY rm_id) l USING (rm_id)
  WHERE loss <= least * (1 + 1e-9) GROUP BY rm_id)
SELECT ID, rm_id, factor, factor * t AS predicted_weight FROM totals JOIN best USING (rm_id) WHERE k = 1
"""

ZERO_SUBMISSION_SQL = """
SELECT DISTINCT ID, 0.0::DOUBLE AS predicted_weight FROM prediction_mapping
"""
