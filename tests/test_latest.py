import datetime as dt
import random


from forecastflow.operators.latest import latest_per_key, merge_latest
from forecastflow.plans import orders
from forecastflow.sources import schemas


def test_latest_per_key_matches_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        w = rng.choice([None, float("nan"), 1.0, 2.0, 3.0])
        rows.append((rng.randint(1, 30), rng.randint(0, 3), w, rng.choice([None, "a", "b", "B"])))
    rows += rows[:50]  # exact repeats
    df = spark.createDataFrame(rows, "k int, t int, w double, s string")
    got = {r.k: (r.t, r.w, r.s) for r in latest_per_key(df, ["k"], ["t", "w"]).collect()}

    def rank(r):  # nulls lowest, NaN above every number
        w = r[2]
        wkey = (0, 0.0) if w is None else ((2, 0.0) if w != w else (1, w))
        return (r[1], wkey, (r[3] is not None, r[3] or ""))
    for k in {r[0] for r in rows}:
        best = max((r for r in rows if r[0] == k), key=rank)
        t, w, s = got[k]
        assert t == best[1] and s == best[3]
        assert (w is None and best[2] is None) or (w != w and best[2] != best[2]) or w == best[2]


def test_merge_is_idempotent_and_order_free(spark):
    rng = random.Random(9)
    rows = [(rng.randint(1, 20), rng.randint(0, 50), rng.random()) for _ in range(200)]
    df = spark.createDataFrame(rows, "k int, t int, v double")
    a, b = df.where("t < 25"), df.where("t >= 25")
    once = latest_per_key(df, ["k"], ["t"])
    ab = merge_latest(merge_latest(None, a, ["k"], ["t"]), b, ["k"], ["t"])
    ba = merge_latest(merge_latest(None, b, ["k"], ["t"]), a, ["k"], ["t"])
    abb = merge_latest(ab, b, ["k"], ["t"])
    for other in (ab, ba, abb):
        assert other.exceptAll(once).count() == 0 and once.exceptAll(other).count() == 0


def test_order_line_upsert_twice_changes_nothing(spark, scratch):
    t0 = dt.datetime(2014, 1, 1)
    versions = [
        (1, 10, 5, 1, 9, 100.0, "KG", "2014-02-01 00:00:00", t0, t0, "Open", None),
        (1, 10, 5, 1, 9, 120.0, "KG", "2014-02-03 00:00:00", t0, t0 + dt.timedelta(days=1), "Open", None),
        (1, 20, 6, 1, 9, 50.0, "T", None, t0, t0, "Closed", "made-up note"),
        (2, 10, 7, 2, 8, None, "LBS", "N/A", t0, t0, " open", None),
    ]
    po = spark.createDataFrame(versions, schemas.PURCHASE_ORDERS)
    table = f"{scratch}/lines"
    orders.upsert_order_lines(spark, table, po.where("quantity = 120 or quantity is null"))
    orders.upsert_order_lines(spark, table, po)
    orders.upsert_order_lines(spark, table, po)
    got = orders.read_order_lines(spark, table).drop("bucket")
    want = orders.current_lines(po)
    assert got.count() == 3
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    kg = {(r.purchase_order_id, r.purchase_order_item_no): (r.unit_known, r.quantity_kg)
          for r in orders.with_kilograms(got).collect()}
    assert kg[(1, 10)] == (True, 120.0) and kg[(1, 20)] == (True, 50000.0) and kg[(2, 10)] == (True, None)
