"""A season's forecast learned from earlier seasons with boosted trees.

Every past year gives one example per target: what was known when that season
began, and the weight that then arrived. Weights differ by orders of magnitude
between materials, so the trees forecast a target's ratio to its mean over the
three seasons before. A ratio's loss, weighted by that mean, is the loss of the
weight itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastflow.functions.numbers import pinball
from forecastflow.operators.boosting import Settings, fit
from forecastflow.plans.forecasts import shifted_windows, window_totals
from forecastflow.plans.receivals import daily_weights
from forecastflow.plans.scoring import Q
from forecastflow.session import job_path, work_dir
from forecastflow.sources.csv import write_csv
from forecastflow.sources.tables import read_table

FEATURES = ["share_1", "share_2", "recent", "recent_before", "size", "window_days"]
RECENT_DAYS = 90        # deliveries just before a season show whether a material is still in use
TRAINING_YEARS = 5


def season_examples(receivals: DataFrame, mapping: DataFrame, years: int) -> DataFrame:
    """One row per target and ``years_back`` from 0 (the season to forecast) to ``years``.

    ``truth`` is the weight of that season's window and ``last_year`` that of the
    season before, at least 0. ``scale`` is the mean of the three seasons before,
    ``ratio`` the truth as a share of it. All features stem from deliveries
    before the season. Without any in those three seasons, scale and ratio are 0.
    """
    each_year = F.explode(F.sequence(F.lit(0), F.lit(years + 3))).alias("years_back")
    season = shifted_windows(mapping.select("*", each_year), -F.col("years_back"), "years_back")
    recent = season.select("ID", "rm_id", "years_back", F.date_sub("window_start", RECENT_DAYS).alias("window_start"),
                           F.date_sub("window_start", 1).alias("window_end"))
    windows = season.withColumn("part", F.lit("season")).unionByName(recent.withColumn("part", F.lit("recent")))
    totals = window_totals(daily_weights(receivals), windows, ["ID", "years_back", "part"])

    def by_year(part: str):
        entries = F.collect_list(F.when(F.col("part") == part, F.struct("years_back", "weight")))
        return F.transform(F.sort_array(entries), lambda entry: entry["weight"]).alias(part)

    days = F.datediff("forecast_end_date", "forecast_start_date").cast("double") + 1
    targets = mapping.select("ID", "rm_id", days.alias("window_days")).join(
        totals.groupBy("ID").agg(by_year("season"), by_year("recent")), "ID")
    rows = targets.select("*", F.explode(F.sequence(F.lit(0), F.lit(years))).alias("years_back"))
    before = lambda n: F.greatest(F.get("season", F.col("years_back") + n), F.lit(0.0))
    rows = rows.withColumn("scale", (before(1) + before(2) + before(3)) / 3)
    share = lambda weight: F.when(F.col("scale") > 0, weight / F.col("scale")).otherwise(0.0)
    truth = F.get("season", F.col("years_back"))
    return rows.select(
        "ID", "rm_id", "years_back", truth.alias("truth"), before(1).alias("last_year"), "scale",
        share(truth).alias("ratio"), share(before(1)).alias("share_1"), share(before(2)).alias("share_2"),
        share(F.get("recent", F.col("years_back"))).alias("recent"),
        share(F.get("recent", F.col("years_back") + 1)).alias("recent_before"),
        F.log1p("scale").alias("size"), "window_days")


def boosted_forecast(examples: DataFrame, years_back: int, settings: Settings = Settings(quantile=Q)) -> DataFrame:
    """The examples of one season with ``predicted_weight``, learned from the seasons before it alone.

    A target without deliveries in its last three seasons is forecast as 0.
    """
    known = examples.where((F.col("years_back") > years_back) & (F.col("scale") > 0)
                           & (F.col("years_back") <= years_back + TRAINING_YEARS))
    model = fit(known, FEATURES, "ratio", "scale", settings)
    predicted = F.greatest(model.forecast() * F.col("scale"), F.lit(0.0))
    return examples.where(F.col("years_back") == years_back).withColumn("predicted_weight", predicted)


def backtest_losses(forecast: DataFrame, q: float = Q) -> DataFrame:
    """(forecast, n_ids, score): mean pinball loss of the learned, last-year and zero forecasts of a past season."""
    models = {"boosted": F.col("predicted_weight"), "last_year": F.col("last_year"), "zero": F.lit(0.0)}
    rows = forecast.select("truth", F.inline(F.array(*[
        F.struct(F.lit(name).alias("forecast"), value.alias("p")) for name, value in models.items()])))
    return rows.groupBy("forecast").agg(F.count("*").alias("n_ids"), F.avg(pinball(F.col("truth") - F.col("p"), q)).alias("score"))


def gradient_boosted_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every target forecast by boosted trees and written as a submission.

    Next to it lies the table ``backtest``: the same method's loss on last
    year's windows, learned only from earlier years, beside simple forecasts.
    """
    work_dir(spark)
    folder = job_path(spark, "gradient_boosted_forecast", root)
    receivals, mapping = read_table(spark, root, "receivals"), read_table(spark, root, "prediction_mapping")
    examples = season_examples(receivals, mapping, TRAINING_YEARS + 1).checkpoint()
    backtest_losses(boosted_forecast(examples, 1)).write.mode("overwrite").parquet(f"{folder}/backtest")
    forecast = boosted_forecast(examples, 0).select("ID", "predicted_weight")
    write_csv(forecast, f"{folder}/submission", single_file=True, mode="overwrite")
    return forecast
