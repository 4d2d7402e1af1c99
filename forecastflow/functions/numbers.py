"""Numeric column helpers: forecast text parsing and the pinball loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prediction text that means "no value", compared after trimming white space.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan",
                  "NULL", "null", "None", "<NA>", "#N/A")

# A signed decimal with optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# inf or infinity in any case, with optional sign.
INFINITY_PATTERN = r"^(?i)[+-]?inf(inity)?$"

KIND_MISSING = "missing"
KIND_NUMBER = "number"
KIND_NON_NUMERIC = "non_numeric"


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space (blank, tab, newline, CR, FF, VT)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def prediction_kind(text: Column) -> Column:
    """'missing', 'number' or 'non_numeric' for a prediction text."""
    t = trim_space(text)
    return (F.when(text.isNull() | t.isin(*MISSING_TOKENS), F.lit(KIND_MISSING))
            .when(t.rlike(DECIMAL_PATTERN) | t.rlike(INFINITY_PATTERN), F.lit(KIND_NUMBER))
            .otherwise(F.lit(KIND_NON_NUMERIC)))


def prediction_value(text: Column) -> Column:
    """The double a prediction text stands for; null unless its kind is 'number'."""
    t = trim_space(text)
    infinity = F.when(F.substring(t, 1, 1) == "-", F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (F.when(t.rlike(INFINITY_PATTERN), infinity)
            .when(t.rlike(DECIMAL_PATTERN), t.cast("double")))


def nan_to_null(c: Column) -> Column:
    """Turn NaN into null so that sums, orderings and tests treat it as missing."""
    return F.when(~F.isnan(c), c)


def is_missing(c: Column) -> Column:
    """Null or NaN."""
    return c.isNull() | F.isnan(c)


def pinball(residual: Column, q: float | Column = 0.2) -> Column:
    """Pinball (quantile) loss of one residual ``actual - predicted``.

    An under-forecast by one unit costs ``q`` and an over-forecast ``1 - q``.
    Null when the residual is null; NaN and infinities follow IEEE arithmetic.
    """
    q = q if isinstance(q, Column) else F.lit(float(q))
    return F.when(residual.isNotNull(), F.greatest(q * residual, (q - F.lit(1.0)) * residual))


def finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def weight_sum(c: Column) -> Column:
    """Sum skipping null and NaN, 0.0 when nothing is left (aggregate)."""
    return F.coalesce(F.sum(nan_to_null(c)), F.lit(0.0))
