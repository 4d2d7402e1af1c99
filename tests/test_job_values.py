"""Results of whole jobs over small tables, next to values worked out by hand."""

import datetime as dt

from forecastflow.plans import ingest, leaderboard, orders, receivals, scoring, transport
from forecastflow.sources.csv import read_csv_table
from forecastflow.streaming import submissions as streaming
from tests.conftest import write_tables

NAN = float("nan")


def at(day, hour=12, month=12, year=2014):
    return dt.datetime(year, month, day, hour)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def same(df, expected):
    assert rows(df) == sorted(expected, key=repr)


def uploads(spark, folder):
    """Team 1 fails, scores 5 and then 5 again; team 2 scores 5; team 3 scores 1; team 4 never succeeds."""
    lines = {(10, 1, at(1)): ["x", "0"], (11, 1, at(2)): ["50", "0"], (12, 1, at(3)): ["50", "0"],
             (20, 2, at(2)): ["50", "0"], (30, 3, at(2)): ["90", "0"], (31, 3, at(2)): ["0", "0"],
             (40, 4, at(2)): ["-1", "inf"]}
    submissions = [(*key, i + 1, text) for key, texts in lines.items() for i, text in enumerate(texts)]
    submissions += [(40, 4, at(2), 1, "-1"), (40, 4, at(2), 9, "-7"), (40, 4, at(2), 9, "-7")]
    return write_tables(spark, folder, {
        "submissions": submissions, "solution": [(1, 100.0), (2, 0.0)],
        "prediction_mapping": [(1, 7, dt.date(2015, 1, 1), dt.date(2015, 1, 2)), (2, 7, dt.date(2015, 1, 1), dt.date(2015, 1, 3))]})


def test_competition_views(spark, scratch):
    root = uploads(spark, scratch)
    same(leaderboard.leaderboard(spark, root), [
        (3, 1, 1.0, 30, 2, 2), (1, 2, 5.0, 11, 3, 2), (2, 2, 5.0, 20, 1, 1), (4, None, None, None, 1, 0)])
    same(leaderboard.team_final_submission(spark, root).select("team_id", "submission_id", "score"), [
        (1, 12, 5.0), (2, 20, 5.0), (3, 31, 10.0), (4, 40, None)])
    same(leaderboard.best_so_far(spark, root).select("submission_id", "best_so_far", "improved"), [
        (10, None, False), (11, 5.0, True), (12, 5.0, False), (20, 5.0, True), (30, 1.0, True), (31, 1.0, False), (40, None, False)])
    same(leaderboard.loss_by_horizon(spark, root).where("submission_id = 30"), [
        (30, dt.date(2015, 1, 2), 1, 2.0), (30, dt.date(2015, 1, 3), 1, 0.0)])
    same(leaderboard.loss_by_material(spark, root).where("submission_id in (30, 40)"), [(30, 7, 2, 1.0, 0.5, 0.0)])


def test_upload_checks(spark, scratch):
    root = uploads(spark, scratch)
    same(scoring.value_checks(spark, root).where("submission_id in (30, 40)"), [
        (30, 0, 0, 0, 0, False), (40, 2, 1, 0, 0, True)])
    same(scoring.duplicate_ids(spark, root), [("submission", 40, 1, 2)])
    same(scoring.row_loss(spark, root).where("submission_id in (10, 20)"), [
        (10, 1, 100.0, None, None, None), (10, 2, 0.0, 0.0, 0.0, 0.0), (20, 1, 100.0, 50.0, 50.0, 10.0), (20, 2, 0.0, 0.0, 0.0, 0.0)])


def receival(rm_id, order, number, arrival, weight, supplier=5, registered=at(1)):
    return rm_id, order, 10, number, None, arrival, "Completed", weight, supplier, registered


def line(order, quantity, unit, delivery, modified=at(1)):
    return order, 10, 1, 1, 5, quantity, unit, delivery, at(1), modified, "Open", None


def test_orders_against_receivals(spark, scratch):
    root = write_tables(spark, scratch, {
        "purchase_orders": [line(1, 9.0, "KG", "TBD"), line(1, 2.0, " t", "2014-01-03 23:30:00 -01:00", at(2)),
                            line(2, 0.0, "kg", "N/A"), line(3, 5.0, None, None)],
        "receivals": [receival(1, 1, 1, "2014-01-02 00:00:00", 400.0), receival(1, 1, 1, "2014-01-06 00:00:00", 500.0, registered=at(2)),
                      receival(1, 1, 2, "2014-01-04 23:00:00", NAN), receival(1, 2, 1, "2014-01-01 00:00:00", 7.0, supplier=6),
                      receival(1, 9, 1, "2014-01-01 00:00:00", 7.0)]})
    same(orders.po_fill_rate(spark, root), [(1, 10, 2000.0, 2, 500.0, 0.25), (2, 10, 0.0, 1, 7.0, None), (3, 10, None, 0, 0.0, None)])
    same(orders.po_delivery_dates(spark, root).select("purchase_order_id", "delivery_at", "valid"), [
        (1, None, False), (1, dt.datetime(2014, 1, 4, 0, 30), True), (2, None, False), (3, None, True)])
    same(orders.po_delivery_delay(spark, root).select("purchase_order_id", "receival_item_no", "delay_days"), [(1, 1, 2), (1, 2, 0), (2, 1, None)])
    same(orders.supplier_on_time_rate(spark, root), [(5, 2, 2, 0.5, 1.0), (6, 1, 0, None, None)])


def test_weighings(spark, scratch):
    weighing = lambda i, number, name, gross, tare: (i, 1, 10, number, name, None, gross, tare, None, at(1))
    root = write_tables(spark, scratch, {
        "receivals": [receival(1, 1, 1, None, 100.0), receival(1, 1, 2, None, NAN)],
        "transportation": [weighing(1, 1, "Øst  Frakt", 300.0, 199.0), weighing(2, 1, " øst frakt", 300.0, 190.0), weighing(2, 1, " øst frakt", 300.0, 190.0),
                           weighing(3, 2, " øst frakt", 300.0, 100.0), weighing(4, 1, " ", None, 1.0), weighing(5, 8, None, 9.0, 1.0)]})
    same(transport.transport_weight_mismatch(spark, root), [(2, 1, 10, 1, 110.0, 100.0, 10.0)])
    same(transport.transporter_canonical(spark, root), [("øst frakt", " øst frakt", 3, 2), (None, None, 2, 1)])


def test_year_to_date_covers_every_day_of_a_year_with_deliveries(spark, scratch):
    root = write_tables(spark, scratch, {"receivals": [
        receival(1, 1, 1, "2012-03-01 00:00:00", 5.0), receival(1, 1, 2, "2012-12-31 23:30:00 -01:00", 2.0), receival(1, 1, 3, None, 9.0)]})
    found = {day: weight for _, day, weight in rows(receivals.year_to_date_weight(spark, root))}
    assert len(found) == 366 + 365
    assert [found[dt.date(*d)] for d in ((2012, 2, 29), (2012, 3, 1), (2012, 12, 31), (2013, 1, 1), (2013, 12, 31))] == [0.0, 5.0, 5.0, 2.0, 2.0]


def test_types_of_an_undeclared_csv_come_from_its_values(spark, scratch):
    text = spark.createDataFrame([("n,w,when,name,none",), ("1,NA,2014-01-01T00:00:00Z,a b,",), ("NA,2.5,,7,NA",), ("3,1e3,null,NaN,",)], "line string")
    text.coalesce(1).write.text(f"{scratch}/export")
    table = read_csv_table(spark, f"{scratch}/export")
    assert [t for _, t in table.dtypes] == ["bigint", "double", "timestamp", "string", "string"]
    same(table.select("n", "w", "name"), [(1, None, "a b"), (None, 2.5, "7"), (3, 1000.0, None)])


def test_curated_months_lie_in_few_files(spark, scratch):
    many = [receival(1, 1, i, f"2014-0{i % 3 + 1}-01 00:00:00", 1.0) for i in range(600)]
    root = write_tables(spark, scratch, {"receivals": many})
    raw = spark.read.parquet(f"{root}/receivals.parquet").repartition(16)
    ingest.write_curated(raw, f"{scratch}/curated", f"{scratch}/quarantine")
    assert len(spark.read.parquet(f"{scratch}/curated").inputFiles()) <= 6


def test_rescoring_reads_only_the_buckets_of_touched_uploads(spark, scratch):
    root = uploads(spark, scratch)
    solution, batch = spark.read.parquet(f"{root}/solution.parquet"), spark.read.parquet(f"{root}/submissions.parquet")
    handle = streaming.score_batch(spark, solution, f"{scratch}/staging", f"{scratch}/results")
    handle(batch.where("ID = 1"), 0)
    handle(batch.where("ID != 1"), 1)
    handle(batch.where("ID != 1"), 1)
    result = spark.read.schema(streaming.RESULT).parquet(f"{scratch}/results").select("submission_id", "team_id", "status", "score")
    same(result, rows(scoring.score_submission(spark, root)))
    one = streaming.staged_lines(spark, f"{scratch}/staging", [next(iter(
        r.bucket for r in spark.read.schema(streaming.STAGED).parquet(f"{scratch}/staging").select("bucket").collect()))])
    assert len(one.select("bucket").distinct().collect()) == 1
    assert "PartitionFilters: [isnotnull(bucket" in one._jdf.queryExecution().executedPlan().toString()
