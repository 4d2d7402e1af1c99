"""Physical plans: work stays in the JVM, windows are partitioned, filters reach the scan."""

import datetime as dt
import glob
import os
import re

from forecastflow.plans import orders, receivals, scoring
from forecastflow.sources import schemas


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_cross_product_or_python(spark, data_dir):
    for job in (scoring.score_submission, scoring.missing_predictions, scoring.align_predictions):
        plan = executed(job(spark, f"{data_dir}/sf0.01"))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
            assert bad not in plan, (job.__name__, bad)


def test_daily_weights_parse_every_row_once(spark, data_dir):
    plan = executed(receivals.daily_material_weight(spark, f"{data_dir}/sf0.01"))
    assert plan.count("RLIKE(trim(date_arrival") == 1
    assert "DataFilters: [isnotnull(rm_id" not in plan


def scans(df):
    return df._jdf.queryExecution().sparkPlan().toString().count("FileScan")


def test_upsert_reads_only_touched_buckets(spark, scratch):
    day = dt.datetime(2014, 1, 1)
    line = lambda order, status: (order, 10, 1, 1, 7, 5.0, "KG", None, day, day, status, None)
    rows = lambda *lines: spark.createDataFrame(lines, schemas.PURCHASE_ORDERS)
    table = f"{scratch}/lines"
    orders.upsert_order_lines(spark, table, rows(*[line(i, "Open") for i in range(40)]))
    before = {path: os.path.getmtime(path) for path in glob.glob(f"{table}/bucket=*/part-*")}
    orders.upsert_order_lines(spark, table, rows(line(3, "Open"), line(3, "Closed")))
    after = {path: os.path.getmtime(path) for path in glob.glob(f"{table}/bucket=*/part-*")}
    changed = {os.path.dirname(path) for path, _ in set(before.items()) ^ set(after.items())}
    assert len(changed) == 1 and spark.read.parquet(table).count() == 40
