import datetime as dt
import math

from pyspark.sql import functions as F

from forecastflow.plans import forecasts, ingest, scoring
from forecastflow.sources.csv import read_submission_csv, write_csv
from tests.conftest import write_tables

REG = dt.datetime(2014, 1, 1, 12, 0)


def _receivals(n=40):
    rows = []
    for i in range(n):
        text = ["2014-01-01 10:00:00 +01:00", "2014-02-01T09:00:00Z", None, "2014-02-30 10:00:00"][i % 4]
        w = [1.0, float("nan"), None, -2.5][i % 4]
        rows.append((i % 5 or None, 100 + i // 3, 10, i, None, text, "Completed", w, 7,
                     REG + dt.timedelta(hours=i)))
    return rows + rows[:3]


def test_ingest_quarantines_and_reruns_in_place(spark, scratch):
    root = write_tables(spark, f"{scratch}/data", {"receivals": _receivals()})
    first = ingest.receivals_ingest(spark, root).count()
    second = ingest.receivals_ingest(spark, root)
    assert second.count() == first == 43 - 10
    assert second.where(F.isnan("net_weight")).count() == 0
    base = ingest.job_path(spark, "receivals_ingest", root)
    q = spark.read.parquet(f"{base}/quarantine")
    assert q.count() == 10 and q.select("reason").distinct().collect()[0].reason == ingest.MALFORMED_ARRIVAL
    months = {r.arrival_month for r in spark.read.parquet(f"{base}/curated").select("arrival_month").distinct().collect()}
    assert months == {"2014-01", "2014-02", None}


def test_incremental_load_resumes_without_loss_or_repeats(spark, scratch):
    root = write_tables(spark, f"{scratch}/data", {"receivals": _receivals(120)})
    raw = spark.read.parquet(f"{root}/receivals.parquet")
    base = f"{scratch}/incremental"
    ingest.load_incrementally(spark, raw, base, batch_rows=20, stop_after=2)
    ingest.load_incrementally(spark, raw, base, batch_rows=20, stop_after=1)
    done = ingest.load_incrementally(spark, raw, base, batch_rows=20)
    once = ingest.read_curated(spark, _full(spark, raw, f"{scratch}/full"))
    assert done.exceptAll(once).count() == 0 and once.exceptAll(done).count() == 0
    again = ingest.load_incrementally(spark, raw, base, batch_rows=20)
    assert again.count() == once.count()


def test_incremental_load_keeps_rows_without_registration_time(spark, scratch):
    rows = [(*row[:-1], None) if i % 8 == 0 else row for i, row in enumerate(_receivals(40))]
    raw = spark.read.parquet(f"{write_tables(spark, f'{scratch}/data', {'receivals': rows})}/receivals.parquet")
    once = ingest.read_curated(spark, _full(spark, raw, f"{scratch}/full"))
    for _ in range(2):
        done = ingest.load_incrementally(spark, raw, f"{scratch}/incremental", batch_rows=20)
        assert done.where("registered_at is null").count() == 6
        assert done.exceptAll(once).count() == 0 and once.exceptAll(done).count() == 0


def _full(spark, raw, path):
    ingest.write_curated(raw, path, f"{path}_quarantine")
    return path


def test_submission_csv_round_trip_is_exact(spark, scratch):
    values = [0.1, 1e-300, 123456789.123456789, -0.0, float("inf"), float("-inf"), None, 2.0 ** 60]
    rows = [(1, i, v) for i, v in enumerate(values)] + [(2, None, 1.5), (2, 7, None)]
    df = spark.createDataFrame(rows, "submission_id bigint, ID bigint, predicted_weight double")
    write_csv(df, f"{scratch}/files", partition_by=["submission_id"])
    back = read_submission_csv(spark, f"{scratch}/files").collect()
    got = sorted(((int(r.submission_id), r.ID, r.predicted_weight) for r in back), key=repr)
    want = sorted(rows, key=repr)
    assert len(got) == len(want)
    for (sa, ia, va), (sb, ib, vb) in zip(got, want):
        assert (sa, ia) == (sb, ib)
        assert (va is None and vb is None) or (math.copysign(1, va) == math.copysign(1, vb) and va == vb)


def test_zero_submission_scores_q_times_mean(spark, scratch):
    mapping = [(i, 1, dt.date(2015, 1, 1), dt.date(2015, 1, i)) for i in range(1, 11)]
    solution = [(i, float(i * 10)) for i in range(1, 11)]
    root = write_tables(spark, f"{scratch}/data", {"prediction_mapping": mapping, "solution": solution})
    zero = forecasts.zero_submission(spark, root)
    assert zero.count() == 10 and zero.where("predicted_weight != 0").count() == 0
    typed = scoring.typed_predictions(zero, submission_id=F.lit(1).cast("bigint"))
    r = scoring.submission_checks(typed, spark.read.parquet(f"{root}/solution.parquet")).collect()[0]
    assert r.status == "OK" and math.isclose(r.score, 0.2 * 55.0)


def test_curated_period_prunes_months(spark, scratch):
    root = write_tables(spark, f"{scratch}/data", {"receivals": _receivals()})
    ingest.receivals_ingest(spark, root)
    table = f"{ingest.job_path(spark, 'receivals_ingest', root)}/curated"
    p = ingest.curated_period(spark, table, "2014-01-01 00:00:00", "2014-02-01 00:00:00")
    assert p.count() == 11
    plan = p._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(arrival_month" in plan and "GreaterThanOrEqual(date_arrival" in plan


def test_empty_tables_stay_empty(spark, scratch):
    root = write_tables(spark, scratch, {"receivals": [], "submissions": []})
    assert ingest.receivals_ingest(spark, root).count() == 0
    assert ingest.submission_roundtrip(spark, root).count() == 0
