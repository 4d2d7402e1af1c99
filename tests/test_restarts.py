"""Loads that meet a grown input, a stop at a bad moment or a new process."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from forecastflow.plans import audits, forecasts, ingest
from forecastflow.plans.metric import ParticipantError, score
from forecastflow.functions.timestamps import datetime_text_valid
from forecastflow.sources.tables import SchemaMismatch, read_table
from tests.conftest import write_tables

START = dt.datetime(2014, 1, 1, 12, 0)


def receivals(n):
    return [(i % 5, 100 + i, 10, i, None, "2014-01-01T09:00:00Z", "Completed", float(i), 7, START + dt.timedelta(minutes=i // 3)) for i in range(n)]


def items(df):
    return sorted(row["receival_item_no"] for row in df.collect())


def test_load_takes_in_rows_the_input_has_gained(spark, scratch):
    base = f"{scratch}/load"
    for n in (90, 91, 200, 200):
        root = write_tables(spark, f"{scratch}/data{n}", {"receivals": receivals(n)})
        assert items(ingest.load_incrementally(spark, read_table(spark, root, "receivals"), base, batch_rows=20)) == list(range(n))


def test_load_survives_batches_and_progress_cut_short(spark, scratch):
    root, base = write_tables(spark, f"{scratch}/data", {"receivals": receivals(120)}), f"{scratch}/load"
    table = read_table(spark, root, "receivals")
    os.makedirs(f"{base}/_progress/_temporary/0")
    ingest.load_incrementally(spark, table, base, batch_rows=20, stop_after=2)
    # Written, but stopped before the commit: another plan may never use this folder again.
    ingest.split_receivals(table)[0].drop("arrival_month").limit(5).write.parquet(f"{base}/table/batch=1")
    assert items(ingest.load_incrementally(spark, table, base, batch_rows=35)) == list(range(120))


def test_load_plans_few_batches_at_a_time(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "PLANNED_BATCHES", 2)
    root = write_tables(spark, f"{scratch}/data", {"receivals": receivals(150)})
    got = ingest.load_incrementally(spark, read_table(spark, root, "receivals"), f"{scratch}/load", batch_rows=20)
    assert items(got) == list(range(150))
    sizes = [row["count"] for row in spark.read.parquet(f"{scratch}/load/table").groupBy("batch").count().collect()]
    assert max(sizes) <= 40


def test_batches_are_written_and_committed_together(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "BATCHES_AT_ONCE", 3)
    root, base = write_tables(spark, f"{scratch}/data", {"receivals": receivals(150)}), f"{scratch}/load"
    got = ingest.load_incrementally(spark, read_table(spark, root, "receivals"), base, batch_rows=20)
    assert items(got) == list(range(150))
    lines = spark.read.json(f"{base}/_progress").where(F.col("batch") != ingest.UNREGISTERED)
    batches = lines.count()
    assert batches > 4 and lines.select(F.input_file_name()).distinct().count() == -(-batches // 3)


def test_load_quarantines_a_row_once_when_batches_change(spark, scratch):
    rows = receivals(60)
    rows[50] = (*rows[50][:5], "no time", *rows[50][6:])     # malformed for the test
    base = f"{scratch}/load"
    for name, size in (("first", 60), ("second", 10)):
        root = write_tables(spark, f"{scratch}/{name}", {"receivals": rows})
        ingest.load_incrementally(spark, read_table(spark, root, "receivals"), base, batch_rows=size)
    assert items(spark.read.parquet(f"{base}/quarantine")) == [50]


def test_batch_limits_reach_the_scan(spark, scratch):
    root = write_tables(spark, f"{scratch}/data", {"receivals": receivals(30)})
    rows = ingest.registered_between(read_table(spark, root, "receivals"), 1_388_577_600_000_000, 1_388_577_700_000_000)
    assert "GreaterThanOrEqual(registered_at" in rows._jdf.queryExecution().executedPlan().toString()


def test_another_process_finds_the_same_job_folder(scratch):
    code = ("from forecastflow.session import get_session, job_path\n"
            f"spark = get_session('local[1]', conf={{'spark.checkpoint.dir': {scratch!r}}})\n"
            "print('PATH', job_path(spark, 'load', '/data'))")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = lambda: subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=root, check=True,
                                 env={k: v for k, v in os.environ.items() if "GATEWAY" not in k}).stdout.split("PATH ")[1]
    assert run() == run()


def test_window_totals_hold_only_their_window(spark):
    day = lambda d: dt.date(2014, 1, d)
    daily = spark.createDataFrame([(1, day(1), float("inf")), (1, day(3), 0.1), (1, day(4), 0.2), (2, day(9), 0.3)],
                                  "rm_id long, day date, total_weight double")
    windows = [(1, 1, day(2), day(3)), (2, 1, day(2), day(4)), (3, 1, day(5), day(8)), (4, 1, day(1), day(4)), (5, 3, day(1), day(4))]
    df = spark.createDataFrame(windows, "ID long, rm_id long, window_start date, window_end date")
    got = {row["ID"]: row["weight"] for row in forecasts.window_totals(daily, df, ["ID"]).collect()}
    assert got == {1: 0.1, 2: pytest.approx(0.3), 3: 0.0, 4: float("inf"), 5: 0.0}


def test_unscored_target_between_two_scored_ones_is_no_decrease(spark, scratch):
    mapping = [(i, 1, dt.date(2015, 1, 1), dt.date(2015, 1, i)) for i in (1, 2, 3)]
    root = write_tables(spark, scratch, {"prediction_mapping": mapping, "solution": [(1, 9.0), (3, 5.0)]})
    row = audits.solution_audit(spark, root).first()
    assert (row["n_unscored"], row["n_decreasing"]) == (1, 0)


def test_rewritten_table_is_checked_again(spark, scratch):
    root = write_tables(spark, scratch, {"solution": [(1, 9.0)]})
    assert read_table(spark, root, "solution").count() == 1
    spark.createDataFrame([(1, "9")], "ID long, weight string").write.mode("overwrite").parquet(f"{root}/solution.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "solution")


def test_second_sixty_is_malformed(spark):
    df = spark.createDataFrame([("2014-01-01 10:00:60",), ("2014-01-01 10:00:59",)], "t string")
    assert [row[0] for row in df.select(datetime_text_valid(F.col("t"))).collect()] == [False, True]


def test_score_takes_text_ids_but_not_against_numbers(spark):
    solution = spark.createDataFrame([("a", 10.0), ("b", 20.0)], "ID string, weight double")
    full = spark.createDataFrame([("a", 10.0), ("b", 10.0)], "ID string, predicted_weight double")
    assert score(solution, full) == pytest.approx(1.0)
    with pytest.raises(ParticipantError, match="b") as error:
        score(solution, full.limit(1))
    assert error.value.code == "MISSING_PREDICTION"
    with pytest.raises(ParticipantError) as error:
        score(solution, full.select(F.lit(1).alias("ID"), "predicted_weight"))
    assert error.value.code == "ID_TYPE"
