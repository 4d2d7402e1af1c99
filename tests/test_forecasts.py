import datetime as dt
import random


from forecastflow.functions.text import canonical_name_py
from forecastflow.plans import forecasts, leaderboard
from tests.conftest import write_tables


def test_window_totals_match_brute_force(spark):
    rng = random.Random(2)
    start = dt.date(2012, 1, 1)
    daily = {}
    for _ in range(600):
        key = (rng.randint(1, 6), start + dt.timedelta(days=rng.randint(0, 900)))
        daily[key] = daily.get(key, 0.0) + rng.randint(-3, 40)
    windows = []
    for i in range(200):
        a = start + dt.timedelta(days=rng.randint(-20, 900))
        windows.append((i, rng.randint(1, 7), a, a + dt.timedelta(days=rng.randint(0, 200))))
    d = spark.createDataFrame([(k, day, w) for (k, day), w in daily.items()], "rm_id bigint, day date, total_weight double")
    w = spark.createDataFrame(windows, "wid int, rm_id bigint, window_start date, window_end date")
    got = {r.wid: r.weight for r in forecasts.window_totals(d, w, ["wid"]).collect()}
    for wid, rm, a, b in windows:
        want = sum(v for (k, day), v in daily.items() if k == rm and a <= day <= b)
        assert abs(got[wid] - want) < 1e-9


def test_shrink_factor_is_the_grid_minimum(spark, scratch):
    rng = random.Random(4)
    sol = [(i, float(rng.randint(0, 1000))) for i in range(1, 61)]
    lines = [(1, 10, dt.datetime(2014, 12, 1), i, str(float(rng.randint(0, 1500)))) for i, _ in sol]
    root = write_tables(spark, scratch, {"solution": sol, "submissions": lines})
    r = leaderboard.shrink_factor_search(spark, root).collect()[0]
    preds = {i: float(t) for _, _, _, i, t in lines}

    def loss(a):
        return sum(max(0.2 * (w - a * preds[i]), -0.8 * (w - a * preds[i])) for i, w in sol) / len(sol)
    grid = min(loss(k / 1000) for k in range(0, 10001))
    assert r.min_loss <= grid + 1e-9 and abs(r.min_loss - loss(r.alpha)) < 1e-6
    assert r.min_loss <= r.base_loss and abs(r.base_loss - loss(1.0)) < 1e-6


def test_canonical_names():
    # Made-up haulier spellings with case, blank and composition variants.
    assert canonical_name_py(" Grålia  Bulkfrakt ") == "grålia bulkfrakt"
    assert canonical_name_py("GRÅLIA BULKFRAKT") == "grålia bulkfrakt"
    assert canonical_name_py("   ") is None and canonical_name_py(None) is None


def test_weekly_material_losses_average_to_the_score(spark, data_dir):
    from forecastflow.plans import scoring
    root = f"{data_dir}/sf0.01"
    weekly = leaderboard.loss_by_material_week(spark, root).toPandas()
    scores = {r.submission_id: r.score for r in scoring.score_submission(spark, root).collect() if r.status == "OK"}
    assert set(weekly["submission_id"]) == set(scores)
    assert (weekly["week_start"].map(lambda d: d.weekday()) == 0).all()
    for sid, g in weekly.groupby("submission_id"):
        mean = (g["loss"] * g["n_ids"]).sum() / g["n_ids"].sum()
        assert abs(mean - scores[sid]) < 1e-6 * scores[sid]
