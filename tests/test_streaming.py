import datetime as dt
import os

from forecastflow.sources import schemas
from forecastflow.streaming.receivals import run_daily_totals, run_running_totals
from forecastflow.streaming.weighings import HEARTBEAT, run_unregistered_loads

T0 = dt.datetime(2014, 3, 1, 8, 0)


def _rows(offset_hours, n):
    rows = []
    for i in range(n):
        reg = T0 + dt.timedelta(hours=offset_hours + i)
        late = i % 7 == 0
        arrival = (reg - dt.timedelta(hours=60 if late else 1)).strftime("%Y-%m-%d %H:%M:%S")
        text = "junk" if i % 11 == 0 else arrival + " +00:00"
        rows.append((i % 4 or None, 1000 + offset_hours + i, 10, 1, None, text, "Completed",
                     float(i) if i % 5 else float("nan"), 3, reg))
    return rows


def test_streams_restart_and_match_batch(spark, scratch):
    landing = f"{scratch}/landing"
    parts = [_rows(0, 30), _rows(100, 30), _rows(200, 30)]
    frames = [spark.createDataFrame(p, schemas.RECEIVALS) for p in parts]
    frames[0].coalesce(1).write.parquet(f"{landing}/part=0")
    first = run_running_totals(spark, f"{landing}/part=*", f"{scratch}/out").count()
    assert first > 0
    frames[1].coalesce(1).write.parquet(f"{landing}/part=1")
    frames[2].coalesce(1).write.parquet(f"{landing}/part=2")
    running = {r.rm_id: (r.n_rows, r.total_weight) for r in
               run_running_totals(spark, f"{landing}/part=*", f"{scratch}/out").collect()}
    allrows = [r for p in parts for r in p]
    for k in {r[0] for r in allrows if r[0] is not None}:
        mine = [r for r in allrows if r[0] == k]
        total = sum(r[7] for r in mine if r[7] == r[7])
        assert running[k] == (len(mine), total)
    daily = run_daily_totals(spark, f"{landing}/part=*", f"{scratch}/daily")
    late = spark.read.parquet(f"{scratch}/daily/late")
    quarantine = spark.read.parquet(f"{scratch}/daily/quarantine")
    assert quarantine.count() == sum(1 for r in allrows if r[5] == "junk")
    assert late.count() == sum(1 for i, r in enumerate(allrows) if r[5] != "junk" and (i % 30) % 7 == 0)
    assert daily.count() > 0


def test_daily_totals_read_the_stream_once_and_add_up_over_restarts(spark, scratch):
    parts, days = [_rows(0, 30), _rows(10, 30)], {}
    for i, part in enumerate(parts):
        spark.createDataFrame(part, schemas.RECEIVALS).coalesce(1).write.parquet(f"{scratch}/landing/part={i}")
        daily = run_daily_totals(spark, f"{scratch}/landing/part=*", f"{scratch}/daily")
        for n, row in enumerate(part):
            if row[0] and row[5] != "junk" and n % 7:
                key = row[0], dt.date.fromisoformat(row[5][:10])
                count, weight = days.get(key, (0, 0.0))
                days[key] = count + 1, weight + (row[7] if row[7] == row[7] else 0.0)
    assert {(row["rm_id"], row["day"]): (row["n_rows"], row["total_weight"]) for row in daily.collect()} == days
    assert len(os.listdir(f"{scratch}/daily/_checkpoint")) == 1


def test_unregistered_loads_wait_for_both_streams(spark, scratch):
    truck = lambda number, order, hours: (number, order, 10, 1, None, None, 2.0, 1.0, None, T0 + dt.timedelta(hours=hours))
    receival = lambda order, hours: (1, order, 10, 1, None, None, "Completed", 1.0, 3, T0 + dt.timedelta(hours=hours))
    beat = 24 * 365 * 50
    trucks = [[truck(1, 1, 0), truck(2, 2, 1), truck(2, 2, 1), truck(3, None, 1)], [truck(4, 4, 100), truck(5, 5, 101)], [truck(6, 6, 300)],
              [truck(HEARTBEAT, HEARTBEAT, beat)]]
    registered = [[receival(4, 51)], [receival(4, 52), receival(5, 150)], [receival(1, 400), receival(6, 348)], [receival(HEARTBEAT, beat)]]
    expected = {(1, T0 + dt.timedelta(hours=48)), (2, T0 + dt.timedelta(hours=49)), (5, T0 + dt.timedelta(hours=149))}      # 4 and 6 are registered 48 hours before and after

    def land(name, parts, schema, first, last):
        for i in range(first, last):
            spark.createDataFrame(parts[i], schema).coalesce(1).write.parquet(f"{scratch}/{name}/part={i}")

    for case, (stop, files) in {"stopped": (2, (1, 1)), "ahead": (0, (4, 1)), "behind": (0, (1, 4))}.items():
        sources = [f"{scratch}/{case}-{name}/part=*" for name in ("trucks", "receivals")]
        for low, high in ((0, stop), (stop, 4)) if stop else ((0, 4),):
            land(f"{case}-trucks", trucks, schemas.TRANSPORTATION, low, high)
            land(f"{case}-receivals", registered, schemas.RECEIVALS, low, high)
            reports = run_unregistered_loads(spark, *sources, f"{scratch}/{case}", files)
        assert sorted((row["transport_id"], row["deadline"]) for row in reports.collect()) == sorted(expected)


def test_unregistered_loads_pass_on_only_what_later_batches_need(spark, scratch):
    beat = 24 * 365 * 50
    for i, hours in enumerate([*range(0, 400, 100), beat]):
        order = HEARTBEAT if hours == beat else hours
        at = T0 + dt.timedelta(hours=hours)
        trucks = [(n, order + n % 2, 10, 1, None, None, 2.0, 1.0, None, at) for n in range(hours, hours + 50)] if order >= 0 else [
            (HEARTBEAT, HEARTBEAT, 10, 1, None, None, 2.0, 1.0, None, at)]
        spark.createDataFrame(trucks, schemas.TRANSPORTATION).coalesce(1).write.parquet(f"{scratch}/trucks/part={i}")
        spark.createDataFrame([(1, order, 10, 1, None, None, "Completed", 1.0, 3, at)], schemas.RECEIVALS).coalesce(1).write.parquet(
            f"{scratch}/receivals/part={i}")
    reports = run_unregistered_loads(spark, f"{scratch}/trucks/part=*", f"{scratch}/receivals/part=*", f"{scratch}/out")
    assert sorted(row["transport_id"] for row in reports.collect()) == [n for hours in range(0, 400, 100) for n in range(hours, hours + 50) if n % 2]
    assert [spark.read.parquet(f"{scratch}/out/waiting/batch={i}").count() for i in range(5)] == [51, 51, 51, 51, 2]
