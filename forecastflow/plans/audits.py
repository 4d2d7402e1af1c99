"""One-row audits of the competition's fixed tables: the solution and the
prediction mapping.

Each audit is a union of small per-metric aggregates folded into one row by
a final aggregate, so no step joins unrelated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecastflow.functions.numbers import finite, is_missing
from forecastflow.sources.tables import read_table


def _metric(df: DataFrame, name: str, value) -> DataFrame:
    return df.agg(value.cast("bigint").alias("n")).select(
        F.lit(name).alias("metric"), "n", F.lit(None).cast("date").alias("d"))


def _date_metric(df: DataFrame, name: str, value) -> DataFrame:
    return df.agg(value.alias("d")).select(
        F.lit(name).alias("metric"), F.lit(None).cast("bigint").alias("n"), "d")


def _fold(parts: list[DataFrame], names: list[str], dates: tuple[str, ...] = ()) -> DataFrame:
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    cols = []
    for n in names:
        if n in dates:
            cols.append(F.max(F.when(F.col("metric") == n, F.col("d"))).alias(n))
        else:
            cols.append(F.coalesce(F.max(F.when(F.col("metric") == n, F.col("n"))), F.lit(0)).alias(n))
    return u.agg(*cols)


def solution_audit(spark: SparkSession, root: str) -> DataFrame:
    """Unique IDs, usable non-negative weights, coverage of the mapping and
    cumulative targets that never decrease as the end date grows."""
    sol = read_table(spark, root, "solution")
    mapping = read_table(spark, root, "prediction_mapping")
    w = F.col("weight")
    per_id = sol.groupBy("ID").agg(F.count(F.lit(1)).alias("n"), F.any_value("weight").alias("weight"))
    mapped = mapping.join(per_id, on="ID", how="left")
    prev = F.lag("weight").over(Window.partitionBy("rm_id", "forecast_start_date").orderBy("forecast_end_date"))
    decreasing = mapped.select(prev.alias("prev"), "weight").where(
        finite(F.col("prev")) & finite(F.col("weight")) & (F.col("weight") < F.col("prev")))
    parts = [
        _metric(sol, "n_rows", F.count(F.lit(1))),
        _metric(per_id, "n_duplicate_ids", F.count_if(F.col("n") > 1)),
        _metric(sol, "n_missing_weight", F.count_if(is_missing(w))),
        _metric(sol, "n_infinite", F.count_if(F.abs(w) == F.lit(float("inf")))),
        _metric(sol, "n_negative", F.count_if(w < 0)),
        _metric(sol.join(mapping.select("ID"), on="ID", how="left_anti"), "n_unmapped", F.count(F.lit(1))),
        _metric(mapping.select("ID").distinct().join(sol.select("ID"), on="ID", how="left_anti"),
                "n_unscored", F.count(F.lit(1))),
        _metric(decreasing, "n_decreasing", F.count(F.lit(1))),
    ]
    names = ["n_rows", "n_duplicate_ids", "n_missing_weight", "n_infinite", "n_negative",
             "n_unmapped", "n_unscored", "n_decreasing"]
    return _fold(parts, names)


def mapping_audit(spark: SparkSession, root: str) -> DataFrame:
    """Unique IDs, known materials, sound windows and materials with receival history."""
    mapping = read_table(spark, root, "prediction_mapping")
    materials = read_table(spark, root, "materials").select("rm_id")
    receivals = read_table(spark, root, "receivals").select("rm_id")
    mapped_rm = mapping.select("rm_id").distinct()
    parts = [
        _metric(mapping, "n_rows", F.count(F.lit(1))),
        _metric(mapping, "n_rm_ids", F.count_distinct("rm_id")),
        _metric(mapping.groupBy("ID").count(), "n_duplicate_ids", F.count_if(F.col("count") > 1)),
        _metric(mapped_rm.join(materials, on="rm_id", how="left_anti"), "n_unknown_rm", F.count(F.lit(1))),
        _metric(mapping, "n_bad_window", F.count_if(F.col("forecast_start_date") > F.col("forecast_end_date"))),
        _metric(mapped_rm.join(receivals, on="rm_id", how="left_anti"), "n_no_history", F.count(F.lit(1))),
        _date_metric(mapping, "min_end", F.min("forecast_end_date")),
        _date_metric(mapping, "max_end", F.max("forecast_end_date")),
    ]
    names = ["n_rows", "n_rm_ids", "n_duplicate_ids", "n_unknown_rm", "n_bad_window", "n_no_history",
             "min_end", "max_end"]
    return _fold(parts, names, dates=("min_end", "max_end"))


# Reference SQL (DuckDB, tables as views) for testing the jobs above.
MAPPING_AUDIT_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT rm_id) AS n_rm_ids,
       (SELECT count(*) FROM (SELECT ID FROM prediction_mapping GROUP BY ID HAVING count(*) > 1) d)
         AS n_duplicate_ids,
       (SELECT count(*) FROM (SELECT DISTINCT rm_id FROM prediction_mapping) m
        WHERE rm_id NOT IN (SELECT rm_id FROM materials WHERE rm_id IS NOT NULL)) AS n_unknown_rm,
       count(*) FILTER (WHERE forecast_start_date > forecast_end_date) AS n_bad_window,
       (SELECT count(*) FROM (SELECT DISTINCT rm_id FROM prediction_mapping) m
        WHERE rm_id NOT IN (SELECT rm_id FROM receivals WHERE rm_id IS NOT NULL)) AS n_no_history,
       min(forecast_end_date) AS min_end, max(forecast_end_date) AS max_end
FROM prediction_mapping
"""

SOLUTION_AUDIT_SQL = """
WITH per AS (SELECT ID, count(*) AS n, any_value(weight) AS weight FROM solution GROUP BY ID),
mapped AS (
  SELECT m.rm_id, m.forecast_start_date, m.forecast_end_date, p.weight,
         lag(p.weight) OVER (PARTITION BY m.rm_id, m.forecast_start_date ORDER BY m.forecast_end_date) AS prev
  FROM prediction_mapping m JOIN per p ON p.ID = m.ID)
SELECT count(*) AS n_rows,
       (SELECT count(*) FROM per WHERE n > 1) AS n_duplicate_ids,
       count(*) FILTER (WHERE weight IS NULL OR isnan(weight)) AS n_missing_weight,
       count(*) FILTER (WHERE isinf(weight)) AS n_infinite,
       count(*) FILTER (WHERE weight < 0) AS n_negative,
       count(*) FILTER (WHERE ID NOT IN (SELECT ID FROM prediction_mapping)) AS n_unmapped,
       (SELECT count(DISTINCT ID) FROM prediction_mapping WHERE ID NOT IN (SELECT ID FROM solution WHERE ID IS NOT NULL))
         AS n_unscored,
       (SELECT count(*) FROM mapped WHERE isfinite(prev) AND isfinite(weight) AND weight < prev) AS n_decreasing
FROM solution
"""
