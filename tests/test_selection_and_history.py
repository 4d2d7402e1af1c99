"""Selection, repair, consensus and backlog over small tables, next to values worked out by hand."""

import datetime as dt
import random

from pyspark.sql import functions as F

from forecastflow.operators.selection import kth_smallest, value_counts
from forecastflow.plans import field, orders, screening
from forecastflow.plans.forecasts import tuned_factors
from forecastflow.sources import schemas


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def at(year, month, day=1, hour=0):
    return dt.datetime(year, month, day, hour)


def test_selection_equals_sorting(spark):
    draw = random.Random(2)
    values = {"hot": [draw.choice([draw.uniform(-1e6, 1e6), draw.gauss(5, 0.001), 5.0, 0.0]) for _ in range(3000)],
              "same": [7.5] * 40, "one": [-3.0], "tiny": [5e-324, 1e308, -1e308]}
    df = spark.createDataFrame([(key, value) for key, of in values.items() for value in of], "key string, value double")
    counts = value_counts(df, ["key"], "value")
    for k, place in (("(total + 1) div 2", lambda n: (n + 1) // 2), ("total", lambda n: n), ("1L", lambda n: 1), ("total div 5 + 1", lambda n: n // 5 + 1)):
        got = dict(map(tuple, kth_smallest(counts, ["key"], "value", F.expr(k), "kth").collect()))
        assert got == {key: sorted(of)[place(len(of)) - 1] for key, of in values.items()}


def test_weight_typos_use_the_lower_median(spark):
    row = lambda material, number, weight, hour=0: (material, 1, 10, number, None, "2014-01-01 00:00:00", "Completed", weight, 1, at(2014, 1, 2, hour))
    weights = [10.0, 20.0, 1000.0, 2000.0, -2000.0, 1999.0, 0.0, None, float("nan"), float("inf")]     # median of the five above 0: 1000
    receivals = [row(1, i, weight) for i, weight in enumerate(weights)] + [row(2, 20 + i, weight) for i, weight in enumerate([1.0, 2.0, 100.0, -150.0])]
    receivals += [row(3, 30, -5.0), row(None, 31, 1e9), row(2, 40, 1e6), row(2, 40, 3.0, hour=1), receivals[-1]]
    got = screening.weight_typos(spark.createDataFrame(receivals, schemas.RECEIVALS))
    assert rows(got) == []
    got = screening.weight_typos(spark.createDataFrame(receivals, schemas.RECEIVALS), factor=50)
    assert rows(got) == [(1, 10, 22, 2, 100.0, 2.0, 50.0), (1, 10, 23, 2, -150.0, 2.0, 75.0)]


def test_repaired_forecasts_never_fall(spark):
    day = lambda n: dt.date(2015, 1, n)
    mapping = spark.createDataFrame([(i, 7, day(1), day(i)) for i in (1, 2, 3, 4)] + [(5, 8, day(1), day(1)), (6, 7, day(2), day(2))], schemas.PREDICTION_MAPPING)
    given = {1: 5.0, 2: 9.0, 3: 4.0, 4: 6.0, 5: 1.0, 6: 99.0, 7: 50.0}       # 7 has no mapping
    pairs = spark.createDataFrame([(1, i, value) for i, value in given.items()], "submission_id long, ID long, predicted_weight double")
    repaired = field.never_falling(pairs, mapping)
    assert {row["ID"]: row["repaired"] for row in repaired.collect()} == given | {1: 4.0, 2: 4.0}
    again = field.never_falling(repaired.select("submission_id", "ID", F.col("repaired").alias("predicted_weight")), mapping)
    assert again.where("repaired != predicted_weight").count() == 0


def test_consensus_is_the_median(spark):
    pairs = spark.createDataFrame([(1, v) for v in (3.0, 1.0, 2.0, 2.0)] + [(2, v) for v in (5.0, 1e308, 0.0)] + [(3, 1e308), (3, 1.7e308)], "ID long, predicted_weight double")
    assert rows(field.consensus(pairs)) == [(1, 2.0, 1.0, 3.0), (2, 5.0, 0.0, 1e308), (3, 1.35e308, 1e308, 1.7e308)]


def test_factor_ties_go_to_the_smallest(spark):
    seasons = spark.createDataFrame([(1, 1, [10.0, 20.0, 40.0]), (2, 2, [0.0, 0.0, 0.0]), (3, 3, [9.0, 0.0, 5.0])], "ID long, rm_id long, totals array<double>")
    assert dict(map(tuple, tuned_factors(seasons).collect())) == {1: 0.5, 2: 0.0, 3: 0.0}


def test_backlog_shows_what_was_known(spark):
    version = lambda modified, status, quantity, unit="KG", product=5, delivery="2010-02-10 00:00:00": (
        1, 10, product, 1, 1, quantity, unit, delivery, at(2010, 1), modified, status, None)
    purchase_orders = [version(at(2010, 1, 5), " open ", 100.0), version(at(2010, 3, 1), "Open", 1.0, "T"), version(at(2010, 5, 9), "Closed", 1.0, "T"),
                       (2, 10, None, 1, 1, None, "KG", "TBD", at(2010, 1), at(2010, 4, 2), "Open", None)]
    weighed = lambda registered, number, weight: (1, 1, 10, number, None, None, "Completed", weight, 1, registered)
    receivals = [weighed(at(2010, 1, 20), 1, 30.0), weighed(at(2010, 2, 20), 1, 50.0), weighed(at(2010, 2, 21), 2, float("nan")), weighed(at(2010, 4, 3), 3, 2000.0)]
    history = lambda extra: orders.backlog_history(spark.createDataFrame(purchase_orders + extra, schemas.PURCHASE_ORDERS),
                                                   spark.createDataFrame(receivals, schemas.RECEIVALS), last="2010-07-01")
    month = lambda n: dt.date(2010, n, 1)
    expected = [(month(2), 5, 1, 0, 70.0, 0.0), (month(3), 5, 1, 0, 50.0, 50.0), (month(4), 5, 1, 0, 950.0, 950.0), (month(5), 5, 1, 0, 0.0, 0.0),
                *((month(n), None, 1, 1, 0.0, 0.0) for n in (5, 6, 7))]
    assert rows(history([])) == sorted(expected, key=repr)
    later = rows(history([version(at(2010, 6, 3), "Open", 9999.0)]))
    assert [row for row in later if row[0] < month(7)] == [row for row in rows(history([])) if row[0] < month(7)] and len(later) == len(expected) + 1
