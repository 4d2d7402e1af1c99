import random

import numpy as np

from forecastflow.operators import boosting
from forecastflow.plans import forecasts, learned
from forecastflow.session import job_path


def pinball_loss(residuals, q=0.2):
    return sum(max(q * r, (q - 1) * r) for r in residuals)


def test_first_cut_and_steps_match_a_plain_search(spark):
    rng = random.Random(5)
    rows = [(float(rng.randint(0, 9)), float(rng.randint(0, 3)), float(rng.randint(1, 4))) for _ in range(300)]
    rows = [(a, b, (0.7 if a > 5 else -0.4) + rng.choice([0.0, 0.1, 0.3]), w) for a, b, w in rows]
    frame = spark.createDataFrame(rows, "a double, b double, y double, w double").repartition(5)
    settings = boosting.Settings(n_trees=1, depth=1, rate=1.0)
    tree = boosting.fit(frame, ["a", "b"], "y", "w", settings).trees[0]

    def gain(feature, cut):
        sides = [[row for row in rows if (row[feature] > cut) == right] for right in (False, True)]
        pulls = [(sum(w * (0.2 if y > 0 else -0.8) for *_, y, w in side), sum(w for *_, w in side)) for side in sides if side]
        return sum(g * g / w for g, w in pulls) if len(pulls) == 2 else -1
    assert np.isclose(gain(int(tree.feature[0]), tree.cut[0]), max(gain(f, cut) for f in (0, 1) for cut in range(9)))
    for right in (False, True):
        side = [(y, w) for *x, y, w in rows if (x[tree.feature[0]] > tree.cut[0]) == right]
        best = min(sum(w * pinball_loss([y - step]) for y, w in side) for step in boosting.STEPS)
        assert np.isclose(sum(w * pinball_loss([y - tree.steps[int(right)]]) for y, w in side), best)


def test_trees_find_the_quantile_of_each_group(spark):
    rng = random.Random(6)
    rows = [(float(i % 4), rng.random() + i % 4) for i in range(4000)]
    frame = spark.createDataFrame(rows, "x double, y double").selectExpr("*", "1d as w")
    model = boosting.fit(frame, ["x"], "y", "w", boosting.Settings(n_trees=15, depth=2))
    got = dict(frame.select("x", model.forecast()).distinct().collect())
    assert all(abs(got[float(g)] - (g + 0.2)) < 0.08 for g in range(4))


def test_no_rows_give_zero(spark):
    none = spark.createDataFrame([], "x double, y double, w double")
    model = boosting.fit(none, ["x"], "y", "w", boosting.Settings(n_trees=1))
    assert model.values(np.array([[3.0]])).tolist() == [0.0]


def test_learned_forecast_beats_simple_ones_on_last_year(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    forecast = learned.gradient_boosted_forecast(spark, root).toPandas()
    mapping = spark.read.parquet(f"{root}/prediction_mapping.parquet").count()
    assert len(forecast) == forecast["ID"].nunique() == mapping
    assert np.isfinite(forecast["predicted_weight"]).all() and (forecast["predicted_weight"] >= 0).all()
    scores = dict(spark.read.parquet(f"{job_path(spark, 'gradient_boosted_forecast', root)}/backtest")
                  .select("forecast", "score").collect())
    simple = {r.forecast: r.score for r in forecasts.rolling_backtest(spark, root, 2014, 2014).collect()}
    assert np.isclose(scores["zero"], simple["zero"]) and np.isclose(scores["last_year"], simple["last_year"])
    assert scores["boosted"] < simple["zero"] and scores["boosted"] <= simple["last_year"]
