"""Forecasts made from the uploads of a whole competition: sound versions of single ones and the consensus of all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecastflow.functions.numbers import pinball
from forecastflow.operators.selection import kth_smallest, value_counts
from forecastflow.plans.scoring import OK, PARSED_SQL, Q, SCORE_SUBMISSION_SQL, parse_submissions, submission_checks, valid_pairs
from forecastflow.session import job_path, work_dir
from forecastflow.sources.csv import write_csv
from forecastflow.sources.tables import read_table


def never_falling(pairs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``repaired``: the smallest prediction of an upload for the same series at an equal or later end date.

    ``pairs`` has submission_id, ID and predicted_weight. A series is a material
    and a start date, so its length is that of the calendar. Targets without a
    mapping keep their prediction.
    """
    series = Window.partitionBy("submission_id", "rm_id", "forecast_start_date").orderBy(F.desc("forecast_end_date"))
    later = F.min("predicted_weight").over(series.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    mapped = pairs.join(mapping.select("ID", "rm_id", "forecast_start_date", "forecast_end_date"), "ID")
    return mapped.withColumn("repaired", later).select(*pairs.columns, "repaired").unionByName(
        pairs.join(mapping, "ID", "left_anti").withColumn("repaired", F.col("predicted_weight")))


def cumulative_forecast_repair(spark: SparkSession, root: str) -> DataFrame:
    """Every valid upload without falls in its cumulative forecasts: how many predictions it lowers, and the score before and after.

    The repaired uploads are written as one headed CSV file each.
    """
    parsed, solution = parse_submissions(read_table(spark, root, "submissions")), read_table(spark, root, "solution")
    work_dir(spark)
    checks = submission_checks(parsed, solution).checkpoint()
    repaired = never_falling(valid_pairs(parsed, solution, checks), read_table(spark, root, "prediction_mapping")).checkpoint()
    write_csv(repaired.select("submission_id", "ID", F.col("repaired").alias("predicted_weight")),
              f"{job_path(spark, 'cumulative_forecast_repair', root)}/submissions", partition_by=["submission_id"], mode="overwrite")
    sums = repaired.groupBy("submission_id").agg(
        F.count_if(F.col("repaired") < F.col("predicted_weight")).alias("n_lowered"),
        F.avg(pinball(F.col("weight") - F.col("repaired"), Q)).alias("repaired_score"))
    # The order of a sum may change its last digit; without a change the score is the same.
    score = F.when(F.col("n_lowered") == 0, F.col("score")).otherwise(F.col("repaired_score"))
    return checks.select("submission_id", "score").join(sums, "submission_id").select(
        "submission_id", "n_lowered", "score", score.alias("repaired_score"))


def consensus(pairs: DataFrame) -> DataFrame:
    """Median, lowest and highest prediction of every ID from pairs (ID, predicted_weight).

    For an even number of predictions the median is the mean of the middle two.
    """
    counts = value_counts(pairs, ["ID"], "predicted_weight")
    middle = [kth_smallest(counts, ["ID"], "predicted_weight", F.expr(k), name)
              for k, name in (("(total + 1) div 2", "_lower"), ("total div 2 + 1", "_upper"))]
    spread = counts.groupBy("ID").agg(F.min("predicted_weight").alias("lowest"), F.max("predicted_weight").alias("highest"))
    # Half the distance is added, as the sum of two large numbers could be infinite.
    median = F.col("_lower") + (F.col("_upper") - F.col("_lower")) / 2
    return middle[0].join(middle[1], "ID").join(spread, "ID").select("ID", median.alias("predicted_weight"), "lowest", "highest")


def field_consensus_forecast(spark: SparkSession, root: str) -> DataFrame:
    """One forecast from the whole field: the median of the teams' best valid uploads, with its spread, also written as a submission.

    Among a team's uploads of equal score the earliest counts, then the one with the smaller id.
    """
    parsed, solution = parse_submissions(read_table(spark, root, "submissions")), read_table(spark, root, "solution")
    work_dir(spark)
    valid = submission_checks(parsed, solution).where(F.col("status") == OK).checkpoint()
    best = valid.groupBy("team_id").agg(F.min(F.struct("score", "submitted_at", "submission_id")).alias("best"))
    chosen = valid.join(best.select(F.col("best.submission_id").alias("submission_id")), "submission_id", "left_semi")
    forecast = consensus(valid_pairs(parsed, solution, chosen)).checkpoint()
    write_csv(forecast.select("ID", "predicted_weight"), f"{job_path(spark, 'field_consensus_forecast', root)}/submission",
              single_file=True, mode="overwrite")
    return forecast


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views) for testing the jobs above.

CUMULATIVE_FORECAST_REPAIR_SQL = f"""
WITH valid AS (SELECT submission_id, score FROM ({SCORE_SUBMISSION_SQL}) s WHERE status = 'OK'),
pairs AS (
  SELECT p.submission_id, p.ID, s.weight, p.predicted_weight AS p, m.rm_id, m.forecast_start_date, m.forecast_end_date
  FROM ({PARSED_SQL}) p JOIN valid USING (submission_id) JOIN solution s ON s.ID = p.ID LEFT JOIN prediction_mapping m ON m.ID = p.ID),
repaired AS (
  SELECT *, CASE WHEN rm_id IS NULL THEN p ELSE min(p) OVER (
    PARTITION BY submission_id, rm_id, forecast_start_date ORDER BY forecast_end_date DESC
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS r FROM pairs)
SELECT submission_id, count(*) FILTER (WHERE r < p) AS n_lowered, any_value(score) AS score,
       avg(greatest(0.2e0 * (weight - r), (0.2e0 - 1) * (weight - r))) AS repaired_score
FROM repaired JOIN valid USING (submission_id) GROUP BY submission_id
"""

FIELD_CONSENSUS_FORECAST_SQL = f"""
WITH best AS (
  SELECT submission_id FROM ({SCORE_SUBMISSION_SQL}) s
  JOIN (SELECT DISTINCT submission_id, submitted_at FROM submissions) t USING (submission_id) WHERE status = 'OK'
  QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY score, submitted_at, submission_id) = 1)
SELECT ID, quantile_cont(predicted_weight, 0.5) AS predicted_weight, min(predicted_weight) AS lowest, max(predicted_weight) AS highest
FROM ({PARSED_SQL}) p JOIN best USING (submission_id) WHERE ID IN (SELECT ID FROM solution) GROUP BY ID
"""
