"""Forecast validation and scoring.

An upload is a set of ``(ID, predicted_weight)`` lines; the solution holds the
true weight per ID. Scoring follows the competition rules: predictions for IDs
outside the solution are dropped before any check, and the first failure wins
in this order:

====================  =====================================================
NON_NUMERIC           some line of the upload is not a number
DUPLICATE_ID          the solution repeats an ID, or the upload repeats a
                      relevant ID
MISSING_PREDICTION    a solution ID has no relevant line with a usable value
NEGATIVE_VALUE        a relevant prediction or a solution weight is below 0
NON_FINITE            the mean loss is not finite (missing or NaN weight,
                      infinite value, empty solution)
OK                    score = mean pinball loss at q = 0.2 over solution rows
====================  =====================================================

All checks and the score of every upload come from one pass: a
``groupBy(submission_id, ID)`` over all upload lines, a join with per-ID
solution facts, and a ``groupBy(submission_id)``. Both aggregates combine
map-side, so a team with a tenth of all uploads or an upload repeating one ID
a million times costs one partial row per task. Solution-wide facts (a few
counts) are computed once and attached as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecastflow.functions.numbers import (KIND_MISSING, KIND_NON_NUMERIC, KIND_NUMBER,
                                            is_missing, pinball, prediction_kind, prediction_value)
from forecastflow.operators.complement import missing_keys
from forecastflow.sources.tables import read_table

Q = 0.2

OK = "OK"
NON_NUMERIC = "NON_NUMERIC"
DUPLICATE_ID = "DUPLICATE_ID"
MISSING_PREDICTION = "MISSING_PREDICTION"
NEGATIVE_VALUE = "NEGATIVE_VALUE"
NON_FINITE = "NON_FINITE"

INF = float("inf")


class SubmissionSchemaError(ValueError):
    """The submissions table lacks its ID or prediction column."""


def check_submission_columns(subs: DataFrame, id_col: str = "ID",
                             prediction_col: str = "predicted_weight") -> None:
    """Fail unless columns named exactly ``id_col`` then ``prediction_col`` exist (case matters)."""
    for name in (id_col, prediction_col):
        if name not in subs.columns:
            raise SubmissionSchemaError(f"Submission is missing column: {name}")


def parse_submissions(subs: DataFrame) -> DataFrame:
    """Typed upload lines: the stored text, its kind and its value.

    Columns: submission_id, team_id, submitted_at, ID, predicted_text,
    predicted_weight (double or null), kind ('number', 'missing', 'non_numeric').
    """
    check_submission_columns(subs)
    text = F.col("predicted_weight")
    return subs.select("submission_id", "team_id", "submitted_at", "ID",
                       text.alias("predicted_text"),
                       prediction_value(text).alias("predicted_weight"),
                       prediction_kind(text).alias("kind"))


def typed_predictions(df: DataFrame, submission_id: str | Column = "submission_id",
                      team_id: Column | None = None) -> DataFrame:
    """Lines with a double ``predicted_weight`` in the parsed shape; null and NaN are missing."""
    sid = F.col(submission_id) if isinstance(submission_id, str) else submission_id
    v = F.col("predicted_weight").cast("double")
    return df.select(
        sid.alias("submission_id"),
        (team_id if team_id is not None else F.lit(None).cast("bigint")).alias("team_id"),
        F.lit(None).cast("timestamp").alias("submitted_at"),
        F.col("ID"), F.lit(None).cast("string").alias("predicted_text"),
        F.when(~is_missing(v), v).alias("predicted_weight"),
        F.when(is_missing(v), F.lit(KIND_MISSING)).otherwise(F.lit(KIND_NUMBER)).alias("kind"))


# ---------------------------------------------------------------------------
# Solution facts


def solution_by_id(solution: DataFrame) -> DataFrame:
    """Per solution ID: its row count and (for unique IDs) its weight."""
    return solution.groupBy("ID").agg(
        F.count(F.lit(1)).alias("n_sol"),
        F.any_value("weight").alias("weight"))


@dataclass(frozen=True)
class SolutionFacts:
    n_rows: int
    n_ids: int
    n_duplicate_ids: int
    n_negative: int
    n_missing_weight: int
    n_infinite: int


def solution_facts(solution: DataFrame) -> SolutionFacts:
    """Solution-wide counts, computed with one small aggregate and collected."""
    w = F.col("weight")
    per_id = solution.groupBy("ID").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(w < 0).alias("neg"),
        F.count_if(is_missing(w)).alias("miss"),
        F.count_if(F.abs(w) == F.lit(INF)).alias("inf"))
    row = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.count(F.lit(1)).alias("n_ids"),  # a null ID is a target no line can match
        F.count_if(F.col("n") > 1).alias("dups"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("neg"),
        F.coalesce(F.sum("miss"), F.lit(0)).alias("miss"),
        F.coalesce(F.sum("inf"), F.lit(0)).alias("inf")).first()
    return SolutionFacts(int(row["n_rows"]), int(row["n_ids"]), int(row["dups"]),
                         int(row["neg"]), int(row["miss"]), int(row["inf"]))


# ---------------------------------------------------------------------------
# The one-pass check


def id_groups(parsed: DataFrame, solution: DataFrame) -> DataFrame:
    """Per (submission_id, ID): line counts by kind, value facts and the solution
    facts of the ID (``n_sol`` is null when the ID is not in the solution)."""
    v = F.col("predicted_weight")
    kind = F.col("kind")
    groups = parsed.groupBy("submission_id", "ID").agg(
        F.max("team_id").alias("team_id"),
        F.max("submitted_at").alias("submitted_at"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(kind == KIND_NON_NUMERIC).alias("n_nonnum"),
        F.min(F.when(kind == KIND_NON_NUMERIC, F.col("predicted_text"))).alias("first_nonnum"),
        F.count_if((kind == KIND_NUMBER) & ~F.isnan(v)).alias("n_usable"),
        F.count_if(v < 0).alias("n_neg"),
        F.count_if(v == F.lit(INF)).alias("n_posinf"),
        F.max(v).alias("value"))
    return groups.join(solution_by_id(solution), on="ID", how="left")


def _relevant() -> Column:
    return F.col("n_sol").isNotNull()


def submission_checks(parsed: DataFrame, solution: DataFrame, q: float = Q) -> DataFrame:
    """Every violation count, the status and the score of each upload.

    Columns: submission_id, team_id, submitted_at, n_rows, n_relevant, n_non_numeric,
    first_non_numeric, n_duplicate_ids, n_missing, n_negative,
    n_negative_predicted, n_infinite_predicted, n_negative_weight,
    n_missing_weight, status, score.
    """
    facts = solution_facts(solution)
    rel = _relevant()
    single = rel & (F.col("n") == 1) & (F.col("n_sol") == 1) & (F.col("n_usable") == 1)
    per = id_groups(parsed, solution).groupBy("submission_id").agg(
        F.max("team_id").alias("team_id"),
        F.max("submitted_at").alias("submitted_at"),
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(rel, F.col("n"))), F.lit(0)).alias("n_relevant"),
        F.sum("n_nonnum").alias("n_non_numeric"),
        F.min("first_nonnum").alias("first_non_numeric"),
        F.count_if(rel & (F.col("n") > 1)).alias("n_sub_dup"),
        F.count_if(rel & (F.col("n") > 1) & (F.col("n_sol") > 1)).alias("n_both_dup"),
        F.count_if(rel & (F.col("n_usable") > 0)).alias("n_usable_ids"),
        F.coalesce(F.sum(F.when(rel, F.col("n_neg"))), F.lit(0)).alias("n_negative_predicted"),
        F.coalesce(F.sum(F.when(rel, F.col("n_posinf"))), F.lit(0)).alias("n_infinite_predicted"),
        F.sum(F.when(single, pinball(F.col("weight") - F.col("value"), q))).alias("loss_sum"))

    n_dup = F.lit(facts.n_duplicate_ids) + F.col("n_sub_dup") - F.col("n_both_dup")
    n_missing = F.lit(facts.n_ids) - F.col("n_usable_ids")
    n_negative = F.col("n_negative_predicted") + F.lit(facts.n_negative)
    mean = F.col("loss_sum") / F.lit(facts.n_rows) if facts.n_rows else F.lit(None).cast("double")
    finite = (F.lit(facts.n_rows > 0) & F.lit(facts.n_missing_weight == 0) & mean.isNotNull()
              & ~F.isnan(mean) & (F.abs(mean) != F.lit(INF)))
    status = (F.when(F.col("n_non_numeric") > 0, F.lit(NON_NUMERIC))
              .when((F.lit(facts.n_duplicate_ids) > 0) | (F.col("n_sub_dup") > 0), F.lit(DUPLICATE_ID))
              .when(n_missing > 0, F.lit(MISSING_PREDICTION))
              .when(n_negative > 0, F.lit(NEGATIVE_VALUE))
              .when(~finite, F.lit(NON_FINITE))
              .otherwise(F.lit(OK)))
    return per.select(
        "submission_id", "team_id", "submitted_at", "n_rows", "n_relevant", "n_non_numeric", "first_non_numeric",
        n_dup.alias("n_duplicate_ids"), n_missing.alias("n_missing"), n_negative.alias("n_negative"),
        "n_negative_predicted", "n_infinite_predicted",
        F.lit(facts.n_negative).cast("bigint").alias("n_negative_weight"),
        F.lit(facts.n_missing_weight).cast("bigint").alias("n_missing_weight"),
        status.alias("status"),
        F.when(status == OK, mean).alias("score"))


def valid_pairs(parsed: DataFrame, solution: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """(submission_id, ID, weight, predicted_weight) of every upload whose status is OK.

    For such uploads each solution ID has exactly one usable prediction, so
    these are all of its scored pairs.
    """
    checks = checks if checks is not None else submission_checks(parsed, solution)
    ok = checks.where(F.col("status") == OK).select("submission_id")
    single = (_relevant() & (F.col("n") == 1) & (F.col("n_sol") == 1) & (F.col("n_usable") == 1))
    pairs = id_groups(parsed, solution).where(single)
    return pairs.join(ok, on="submission_id", how="left_semi").select(
        "submission_id", "ID", "weight", F.col("value").alias("predicted_weight"))


def missing_pairs(parsed: DataFrame, solution: DataFrame) -> DataFrame:
    """(submission_id, ID, reason) for each solution ID an upload gives no usable value:
    'absent' when it has no line with the ID, 'no_value' when its lines hold none."""
    g = id_groups(parsed, solution).where(_relevant())
    no_value = g.where(F.col("n_usable") == 0).select("submission_id", "ID", F.lit("no_value").alias("reason"))
    absent = missing_keys(parsed.select("submission_id"), "submission_id",
                          g.select("submission_id", "ID"), solution, "ID")
    return absent.withColumn("reason", F.lit("absent")).unionByName(no_value)


def mean_pinball_by_id(pairs: DataFrame, q: float = Q) -> DataFrame:
    """One row: number of IDs and mean pinball loss of ``weight`` against ``predicted_weight``."""
    return pairs.agg(F.count(F.lit(1)).alias("n_ids"),
                     F.avg(pinball(F.col("weight") - F.col("predicted_weight"), q)).alias("score"))


# ---------------------------------------------------------------------------
# Jobs over a data set folder


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (parse_submissions(read_table(spark, root, "submissions")),
            read_table(spark, root, "solution"))


def submissions_parsed(spark: SparkSession, root: str) -> DataFrame:
    return parse_submissions(read_table(spark, root, "submissions"))


def submission_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per upload with every violation count, the status and the score."""
    c = submission_checks(*_inputs(spark, root))
    return c.select("submission_id", "team_id", "n_rows", "n_relevant", "n_non_numeric",
                    "n_duplicate_ids", "n_missing", "n_negative", "n_missing_weight", "status", "score")


def score_submission(spark: SparkSession, root: str) -> DataFrame:
    """Status code and, when valid, the mean pinball loss at q = 0.2 of every upload."""
    c = submission_checks(*_inputs(spark, root))
    return c.select("submission_id", "team_id", "status", "score")


def schema_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: lines, non-numeric lines, the smallest non-numeric text and a numeric flag.
    Fails when the submissions table lacks ``ID`` or ``predicted_weight``."""
    p = submissions_parsed(spark, root)
    non = F.col("kind") == KIND_NON_NUMERIC
    return p.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(non).alias("n_non_numeric"),
        F.min(F.when(non, F.col("predicted_text"))).alias("first_non_numeric"),
    ).withColumn("numeric", F.col("n_non_numeric") == 0)


def value_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: negative and infinite relevant predictions, negative and missing weights."""
    c = submission_checks(*_inputs(spark, root))
    return c.select("submission_id", "n_negative_predicted", "n_infinite_predicted",
                    "n_negative_weight", "n_missing_weight",
                    ((F.col("n_negative_predicted") + F.col("n_negative_weight")) > 0).alias("any_negative"))


def relevant_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Upload lines whose ID is a solution ID, each once; others are dropped before any check."""
    parsed, solution = _inputs(spark, root)
    return (parsed.join(solution.select("ID"), on="ID", how="left_semi")
            .select("submission_id", "team_id", "ID", "predicted_text", "predicted_weight"))


def row_loss(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    """Every (solution row, upload line) pair of equal ID with residual and pinball loss."""
    parsed, solution = _inputs(spark, root)
    pairs = parsed.join(solution, on="ID", how="inner")
    residual = F.col("weight") - F.col("predicted_weight")
    return pairs.select("submission_id", "ID", "weight", "predicted_weight",
                        residual.alias("residual"), pinball(residual, q).alias("loss"))


def quantile_loss(spark: SparkSession, root: str, qs: tuple[float, ...] = (0.2, 0.5, 0.8)) -> DataFrame:
    """Mean pinball loss of each upload's pairs at several q, null when a value is negative."""
    parsed, solution = _inputs(spark, root)
    pairs = parsed.join(solution, on="ID", how="inner")
    w, p = F.col("weight"), F.col("predicted_weight")
    d = w - p
    aggs = [F.count(F.lit(1)).alias("n_pairs"),
            F.count_if((w < 0) | (p < 0)).alias("n_negative"),
            F.count_if(is_missing(w) | is_missing(p)).alias("n_missing")]
    aggs += [F.sum(pinball(d, q)).alias(f"sum_{i}") for i, q in enumerate(qs)]
    per = pairs.groupBy("submission_id").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.col(f"sum_{i}").alias("s"))
                     for i, q in enumerate(qs)])
    out = per.select("submission_id", "n_pairs", "n_negative", "n_missing", F.inline(rows))
    has_negative = F.col("n_negative") > 0
    loss = (F.when(has_negative, F.lit(None).cast("double"))
            .when(F.col("n_missing") > 0, F.lit(float("nan")))
            .otherwise(F.col("s") / F.col("n_pairs")))
    return out.select("submission_id", "q", "n_pairs", has_negative.alias("has_negative"), loss.alias("loss"))


def align_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every solution row with each upload's predictions for its ID; rows an upload
    has no line for appear once with a null prediction."""
    parsed, solution = _inputs(spark, root)
    present = parsed.join(solution, on="ID", how="inner").select(
        "submission_id", "ID", "weight", "predicted_weight", F.lit(True).alias("has_prediction"))
    absent = (missing_keys(parsed.select("submission_id"), "submission_id",
                           present.select("submission_id", "ID"), solution, "ID")
              .join(solution, on="ID", how="inner")
              .select("submission_id", "ID", "weight", F.lit(None).cast("double").alias("predicted_weight"),
                      F.lit(False).alias("has_prediction")))
    return present.unionByName(absent)


def duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """IDs on two or more solution rows, or on two or more relevant lines of an upload."""
    parsed, solution = _inputs(spark, root)
    sol = (solution.groupBy("ID").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
           .select(F.lit("solution").alias("side"), F.lit(None).cast("bigint").alias("submission_id"),
                   "ID", "n_rows"))
    sub = (id_groups(parsed, solution).where(_relevant() & (F.col("n") > 1))
           .select(F.lit("submission").alias("side"), "submission_id", "ID", F.col("n").alias("n_rows")))
    return sol.unionByName(sub)


def missing_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per upload, the solution IDs with no usable prediction and why."""
    return missing_pairs(*_inputs(spark, root))


def missing_summary(spark: SparkSession, root: str, shown: int = 5) -> DataFrame:
    """Per upload with missing predictions: the count, the smallest IDs and the message.

    The smallest IDs come from ``row_number() <= shown`` per upload, which
    Spark plans with a map-side group limit, so at most ``shown`` IDs per task
    and upload are shuffled.
    """
    m = missing_pairs(*_inputs(spark, root))
    counts = m.groupBy("submission_id").agg(F.count(F.lit(1)).alias("n_missing"))
    first = (m.withColumn("_rn", F.row_number().over(Window.partitionBy("submission_id").orderBy("ID")))
             .where(F.col("_rn") <= shown)
             .groupBy("submission_id")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list("ID")), lambda x: x.cast("string")),
                               ", ").alias("sample")))
    more = F.col("n_missing") > shown
    message = F.concat(F.lit("Missing predictions for required ID(s): ["), F.col("sample"), F.lit("]"),
                       F.when(more, F.lit("...")).otherwise(F.lit("")))
    return counts.join(first, on="submission_id").select(
        "submission_id", "n_missing", "sample", more.alias("more"), message.alias("message"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views) for testing the jobs above.

PARSED_SQL = r"""
  SELECT submission_id, team_id, ID, predicted_weight AS predicted_text, t,
         CASE WHEN t IS NULL OR t IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null',
                                      'None', '<NA>', '#N/A') THEN 'missing'
              WHEN regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                OR regexp_matches(lower(t), '^[+-]?inf(inity)?$') THEN 'number'
              ELSE 'non_numeric' END AS kind,
         CASE WHEN regexp_matches(lower(t), '^[+-]?inf(inity)?$')
                THEN CASE WHEN starts_with(t, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END
              WHEN regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(t AS DOUBLE) END AS predicted_weight
  FROM (SELECT *, trim(predicted_weight, E' \t\n\r') AS t FROM submissions) s"""

RELEVANT_PREDICTIONS_SQL = f"""
SELECT submission_id, team_id, ID, predicted_text, predicted_weight
FROM ({PARSED_SQL}) p WHERE ID IN (SELECT ID FROM solution)
"""

SCHEMA_CHECKS_SQL = f"""
SELECT submission_id, count(*) AS n_rows, count(*) FILTER (WHERE kind = 'non_numeric') AS n_non_numeric,
       min(predicted_text) FILTER (WHERE kind = 'non_numeric') AS first_non_numeric,
       count(*) FILTER (WHERE kind = 'non_numeric') = 0 AS numeric
FROM ({PARSED_SQL}) p GROUP BY submission_id
"""

SCORE_SUBMISSION_SQL = f"""
WITH parsed AS ({PARSED_SQL}),
sol AS (SELECT ID, count(*) AS n_sol, any_value(weight) AS weight FROM solution GROUP BY ID),
facts AS (
  SELECT coalesce(sum(n), 0) AS sol_rows, count(*) AS sol_ids, count(*) FILTER (WHERE n > 1) AS sol_dups,
         coalesce(sum(neg), 0) AS sol_neg, coalesce(sum(miss), 0) AS sol_miss
  FROM (SELECT ID, count(*) AS n, count(*) FILTER (WHERE weight < 0) AS neg,
               count(*) FILTER (WHERE weight IS NULL OR isnan(weight)) AS miss
        FROM solution GROUP BY ID) x),
g AS (
  SELECT submission_id, ID, max(team_id) AS team_id, count(*) AS n,
         count(*) FILTER (WHERE kind = 'non_numeric') AS n_nonnum,
         count(*) FILTER (WHERE kind = 'number' AND NOT isnan(predicted_weight)) AS n_usable,
         count(*) FILTER (WHERE predicted_weight < 0) AS n_neg, max(predicted_weight) AS v
  FROM parsed GROUP BY 1, 2),
per AS (
  SELECT g.submission_id, max(g.team_id) AS team_id, sum(g.n_nonnum) AS n_non_numeric,
         count(*) FILTER (WHERE s.n_sol IS NOT NULL AND g.n > 1) AS sub_dups,
         count(*) FILTER (WHERE s.n_sol IS NOT NULL AND g.n_usable > 0) AS usable_ids,
         coalesce(sum(g.n_neg) FILTER (WHERE s.n_sol IS NOT NULL), 0) AS n_neg,
         sum(greatest(0.2e0 * (s.weight - g.v), (0.2e0 - 1) * (s.weight - g.v)))
           FILTER (WHERE s.n_sol = 1 AND g.n = 1 AND g.n_usable = 1) AS loss_sum
  FROM g LEFT JOIN sol s ON s.ID = g.ID GROUP BY g.submission_id),
st AS (
  SELECT per.*, facts.*,
         CASE WHEN n_non_numeric > 0 THEN 'NON_NUMERIC'
              WHEN sol_dups > 0 OR sub_dups > 0 THEN 'DUPLICATE_ID'
              WHEN sol_ids - usable_ids > 0 THEN 'MISSING_PREDICTION'
              WHEN n_neg + sol_neg > 0 THEN 'NEGATIVE_VALUE'
              WHEN sol_rows = 0 OR sol_miss > 0 OR loss_sum IS NULL OR NOT isfinite(loss_sum / sol_rows)
                THEN 'NON_FINITE'
              ELSE 'OK' END AS status
  FROM per, facts)
SELECT submission_id, team_id, status, CASE WHEN status = 'OK' THEN loss_sum / sol_rows END AS score FROM st
"""
