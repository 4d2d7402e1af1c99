import math

from pyspark.sql import functions as F

from forecastflow.functions.numbers import pinball, prediction_kind, prediction_value

TEXTS = [
    (" 12.5 ", "number", 12.5), ("1.2345e+04", "number", 12345.0), ("-3", "number", -3.0),
    ("inf", "number", math.inf), ("-Infinity", "number", -math.inf), ("+INF", "number", math.inf),
    (".5", "number", 0.5), ("NaN", "missing", None), ("nan", "missing", None), ("-NaN", "missing", None),
    ("", "missing", None), ("  ", "missing", None), ("NA", "missing", None), ("N/A", "missing", None),
    ("n/a", "missing", None), ("NULL", "missing", None), ("null", "missing", None), ("None", "missing", None),
    ("<NA>", "missing", None), ("#N/A", "missing", None), (None, "missing", None),
    ("12,5", "non_numeric", None), ("abc", "non_numeric", None), ("4 000", "non_numeric", None),
    ("1.2.3", "non_numeric", None), ("1e", "non_numeric", None),
]


def test_prediction_text_kinds_and_values(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TEXTS], "t string")
    rows = df.select(prediction_kind(F.col("t")).alias("k"), prediction_value(F.col("t")).alias("v")).collect()
    for (text, kind, value), row in zip(TEXTS, rows):
        assert row.k == kind, text
        assert row.v == value, text


def test_pinball_weights_under_and_over_forecasts(spark):
    df = spark.createDataFrame([(10.0,), (-10.0,), (0.0,), (None,)], "d double")
    got = [r.l for r in df.select(pinball(F.col("d"), 0.2).alias("l")).collect()]
    assert got[0] == 2.0 and got[1] == 8.0 and got[2] == 0.0 and got[3] is None
