"""Competition views built on the per-upload status and score: leaderboard,
final submissions, progress over time, loss breakdowns and a post-hoc scale
search.

Uploads number in the thousands while their lines number in the millions, so
windows here run over per-upload rows, never over lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecastflow.functions.numbers import pinball
from forecastflow.operators.series import running_sum
from forecastflow.plans.scoring import OK, Q, parse_submissions, submission_checks, valid_pairs
from forecastflow.session import work_dir
from forecastflow.sources.tables import read_table


def _checked(spark: SparkSession, root: str):
    parsed = parse_submissions(read_table(spark, root, "submissions"))
    solution = read_table(spark, root, "solution")
    return parsed, solution, submission_checks(parsed, solution)


def _magnitude(value: Column) -> Column:
    """A coarse bucket of a non-negative number that never decreases with it: 64 per factor of e."""
    return F.when(value > 0, F.floor(F.log(value) * 64)).otherwise(F.lit(-(2 ** 31)))


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Teams ranked by their best valid score, lowest first; equal scores share a rank.

    Teams are counted per score and summed within ranges of scores, so no task
    ranks all teams.
    """
    _, _, c = _checked(spark, root)
    ok = F.col("status") == OK
    per_team = c.groupBy("team_id").agg(
        F.count_distinct("submission_id").alias("n_submissions"),
        F.count_if(ok).alias("n_valid"),
        F.min(F.when(ok, F.col("score"))).alias("best_score"),
        F.min(F.when(ok, F.struct("score", "submitted_at", "submission_id"))).alias("_best"))
    # Stored once: the ranks are joined by score, which a second evaluation could sum in another order.
    work_dir(spark)
    per_team = per_team.checkpoint()
    scores = per_team.where(F.col("best_score").isNotNull()).groupBy("best_score").agg(F.count(F.lit(1)).alias("n_teams"))
    upto = running_sum(scores, [], [_magnitude(F.col("best_score"))], [F.col("best_score").asc()], "n_teams", sum_col="upto")
    ranks = upto.select("best_score", (F.col("upto") - F.col("n_teams") + 1).cast("int").alias("rank"))
    return per_team.join(ranks, on="best_score", how="left").select(
        "team_id", "rank",
        "best_score", F.col("_best")["submission_id"].alias("best_submission_id"),
        "n_submissions", "n_valid")


def team_final_submission(spark: SparkSession, root: str) -> DataFrame:
    """Each team's latest upload (ties to the greater id) with its status and score."""
    _, _, c = _checked(spark, root)
    last = F.max(F.struct("submitted_at", "submission_id", "status", "score")).alias("_last")
    return c.groupBy("team_id").agg(last).select(
        "team_id", F.col("_last")["submission_id"].alias("submission_id"),
        F.col("_last")["submitted_at"].alias("submitted_at"),
        F.col("_last")["status"].alias("status"), F.col("_last")["score"].alias("score"))


def best_so_far(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: the team's best valid score up to and including it, and whether it improved."""
    _, _, c = _checked(spark, root)
    order = Window.partitionBy("team_id").orderBy("submitted_at", "submission_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ok_score = F.when(F.col("status") == OK, F.col("score"))
    prior = F.min(ok_score).over(before)
    improved = (F.col("status") == OK) & (prior.isNull() | (F.col("score") < prior))
    return c.select("submission_id", "team_id", "submitted_at", "status", "score",
                    F.min(ok_score).over(upto).alias("best_so_far"),
                    F.coalesce(improved, F.lit(False)).alias("improved"))


def _mapped_pairs(spark: SparkSession, root: str) -> DataFrame:
    parsed, solution, c = _checked(spark, root)
    pairs = valid_pairs(parsed, solution, c)
    mapping = read_table(spark, root, "prediction_mapping").select("ID", "rm_id", "forecast_end_date")
    return pairs.join(mapping, on="ID", how="inner").withColumn(
        "loss", pinball(F.col("weight") - F.col("predicted_weight"), Q))


def loss_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Mean pinball loss of every valid upload per forecast end date."""
    p = _mapped_pairs(spark, root)
    return p.groupBy("submission_id", "forecast_end_date").agg(
        F.count(F.lit(1)).alias("n_ids"), F.avg("loss").alias("loss"))


def loss_by_material(spark: SparkSession, root: str) -> DataFrame:
    """Mean pinball loss of every valid upload per material, with under- and over-forecast shares."""
    p = _mapped_pairs(spark, root)
    w, v = F.col("weight"), F.col("predicted_weight")
    return p.groupBy("submission_id", "rm_id").agg(
        F.count(F.lit(1)).alias("n_ids"), F.avg("loss").alias("loss"),
        F.avg((v < w).cast("double")).alias("under"), F.avg((v > w).cast("double")).alias("over"))


def loss_by_material_week(spark: SparkSession, root: str) -> DataFrame:
    """Mean pinball loss of every valid upload per material and week of the forecast end
    date (weeks start on Monday), to show where a forecast drifts over the horizon."""
    p = _mapped_pairs(spark, root)
    week = F.to_date(F.date_trunc("week", F.col("forecast_end_date")))
    return p.groupBy("submission_id", "rm_id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_ids"), F.avg("loss").alias("loss"))


def shrink_factor_search(spark: SparkSession, root: str, q: float = Q, max_alpha: float = 10.0) -> DataFrame:
    """Per valid upload, the factor ``alpha`` in ``[0, max_alpha]`` on all predictions
    that minimises the mean pinball loss, with the loss before and after.

    The loss is convex and piecewise linear in ``alpha`` with kinks at
    ``w / p``; its minimiser is the ``q``-quantile of the kinks weighted by
    ``p``: the smallest kink where the cumulative weight reaches ``q`` times
    the total. That cumulative sum is a running sum per upload (two-level, so
    a big upload is not one task), followed by a ``min`` and one more pass to
    evaluate the loss at ``alpha``.
    """
    parsed, solution, c = _checked(spark, root)
    work_dir(spark)
    c = c.checkpoint()
    pairs = valid_pairs(parsed, solution, c).select("submission_id", "weight", "predicted_weight").checkpoint()
    w, p = F.col("weight"), F.col("predicted_weight")
    kinks = pairs.where(p > 0).select("submission_id", (w / p).alias("kink"), p.alias("p"))
    cum = running_sum(kinks, ["submission_id"], [_magnitude(F.col("kink"))], [F.col("kink").asc()], "p", sum_col="cum_p")
    total = kinks.groupBy("submission_id").agg(F.sum("p").alias("total_p"))
    best = (cum.join(total, on="submission_id")
            .where(F.col("cum_p") >= F.lit(q) * F.col("total_p"))
            .groupBy("submission_id").agg(F.min("kink").alias("kink_star")))
    ok = c.where(F.col("status") == OK).select("submission_id", F.col("score").alias("base_loss"))
    alpha = ok.join(best, on="submission_id", how="left").select(
        "submission_id", "base_loss",
        F.least(F.coalesce(F.col("kink_star"), F.lit(0.0)), F.lit(max_alpha)).alias("alpha"))
    at_alpha = (pairs.join(alpha.select("submission_id", "alpha"), on="submission_id")
                .groupBy("submission_id")
                .agg(F.avg(pinball(w - F.col("alpha") * p, q)).alias("min_loss")))
    return alpha.join(at_alpha, on="submission_id").select("submission_id", "alpha", "base_loss", "min_loss")
