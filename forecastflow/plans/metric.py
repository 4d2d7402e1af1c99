"""The competition metric as a function call: ``score(solution, submission)``.

These are the entry points for a scoring service or a notebook: they take
DataFrames, run the one-pass check of :mod:`forecastflow.plans.scoring`,
collect its single result row and either return the score as a Python float
or raise :class:`ParticipantError` with the first failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from forecastflow.functions.numbers import pinball
from forecastflow.plans import scoring

# Participant-facing messages of the metric, by failure.
MISSING_COLUMN_MESSAGE = "Submission is missing column: {column}"
ID_TYPE_MESSAGE = "Column {column} holds {given} values in the submission, but {wanted} values in the solution."
NON_NUMERIC_MESSAGE = "'predicted_weight' in submission must be numeric."
DUPLICATE_ID_MESSAGE = "IDs must be unique in the solution and among relevant predictions."
MISSING_PREDICTION_MESSAGE = "Missing predictions for required ID(s): [{ids}]{more}"
NEGATIVE_VALUE_MESSAGE = "Error during underestimation quantile calculation: Values must be non-negative."
NON_FINITE_MESSAGE = "Final quantile error is not a finite number."


class ParticipantError(ValueError):
    """A submission failed validation; ``code`` names the failure."""

    def __init__(self, code: str, message: str):
        super().__init__(message)
        self.code = code


def _prepared(submission: DataFrame, id_col: str) -> DataFrame:
    for column in (id_col, "predicted_weight"):
        if column not in submission.columns:
            raise ParticipantError("MISSING_COLUMN", MISSING_COLUMN_MESSAGE.format(column=column))
    value_type = submission.schema["predicted_weight"].dataType
    sub = submission.select(F.col(id_col).alias("ID"), "predicted_weight")
    if isinstance(value_type, StringType):
        sub = sub.select(F.lit(0).cast("bigint").alias("submission_id"),
                         F.lit(None).cast("bigint").alias("team_id"),
                         F.lit(None).cast("timestamp").alias("submitted_at"), "ID", "predicted_weight")
        return scoring.parse_submissions(sub)
    if not isinstance(value_type, (NumericType, BooleanType)):
        raise ParticipantError(scoring.NON_NUMERIC, NON_NUMERIC_MESSAGE)
    return scoring.typed_predictions(sub, submission_id=F.lit(0).cast("bigint"))


def score(solution: DataFrame, submission: DataFrame, row_id_column_name: str = "ID",
          q: float = scoring.Q) -> float:
    """Mean pinball loss of ``submission`` against ``solution``, or :class:`ParticipantError`.

    ``solution`` has the ID column and ``weight``; ``submission`` has the ID
    column and ``predicted_weight`` (numeric, or text read with the upload
    rules). Predictions for IDs outside the solution are ignored.
    """
    sub = _prepared(submission, row_id_column_name)
    sol = solution.select(F.col(row_id_column_name).alias("ID"), F.col("weight").cast("double").alias("weight"))
    given, wanted = sub.schema["ID"].dataType, sol.schema["ID"].dataType
    if isinstance(given, StringType) != isinstance(wanted, StringType):
        raise ParticipantError("ID_TYPE", ID_TYPE_MESSAGE.format(
            column=row_id_column_name, given=given.simpleString(), wanted=wanted.simpleString()))
    checks = scoring.submission_checks(sub, sol, q)
    row = checks.collect()
    if not row:
        # No submission rows at all: every solution ID is missing.
        raise ParticipantError(scoring.MISSING_PREDICTION, _missing_message(sub, sol))
    r = row[0]
    if r.status == scoring.OK:
        return float(r.score)
    if r.status == scoring.NON_NUMERIC:
        raise ParticipantError(r.status, NON_NUMERIC_MESSAGE)
    if r.status == scoring.DUPLICATE_ID:
        raise ParticipantError(r.status, DUPLICATE_ID_MESSAGE)
    if r.status == scoring.MISSING_PREDICTION:
        raise ParticipantError(r.status, _missing_message(sub, sol))
    if r.status == scoring.NEGATIVE_VALUE:
        raise ParticipantError(r.status, NEGATIVE_VALUE_MESSAGE)
    raise ParticipantError(r.status, NON_FINITE_MESSAGE)


def _missing_message(sub: DataFrame, sol: DataFrame, shown: int = 5) -> str:
    missing = sol.select("ID").distinct().join(scoring.id_groups(sub, sol).where("n_usable > 0"), "ID", "left_anti")
    # Fetched only on failure: the count and the smallest few IDs.
    n = missing.count()
    ids = [r.ID for r in missing.select("ID").orderBy("ID").limit(shown).collect()]
    return MISSING_PREDICTION_MESSAGE.format(ids=", ".join(str(i) for i in ids),
                                             more="..." if n > shown else "")


def quantile_error(df: DataFrame, actual: str, predicted: str, q: float = scoring.Q) -> float:
    """Mean pinball loss of two columns of one table; negative values raise.

    Unlike :func:`score` there is no ID alignment and no finiteness check: a
    missing value gives NaN, as the plain arithmetic would.
    """
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    r = df.agg(F.count_if((a < 0) | (p < 0)).alias("neg"),
               F.count_if(a.isNull() | p.isNull()).alias("nulls"),
               F.avg(pinball(a - p, q)).alias("loss")).collect()[0]
    if r.neg:
        raise ParticipantError(scoring.NEGATIVE_VALUE, "Values must be non-negative.")
    if r.nulls or r.loss is None:
        return float("nan")
    return float(r.loss)
