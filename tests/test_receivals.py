"""Receival reports against pandas brute force on tables with nulls, NaN and repeated rows."""

import math

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq

from forecastflow.plans import receivals, transport
from forecastflow.sources import schemas

KEY = ["purchase_order_id", "purchase_order_item_no", "receival_item_no"]


def _raw(odd_dir):
    return pd.read_parquet(f"{odd_dir}/receivals.parquet")


def _row_key(df):
    # Rows compared with nulls equal and NaN equal to NaN.
    return df.astype(object).where(df.notna(), "<missing>").astype(str).agg("|".join, axis=1)


def test_quality_report_matches_pandas(spark, odd_dir):
    r = _raw(odd_dir)
    got = receivals.receivals_quality_report(spark, odd_dir).collect()[0]
    w = r["net_weight"]
    assert got.n_rows == len(r)
    assert got.n_exact_repeats == len(r) - _row_key(r).nunique()
    assert got.n_null_rm == r["rm_id"].isna().sum()
    assert got.n_null_arrival == r["date_arrival"].isna().sum()
    column = pq.read_table(f"{odd_dir}/receivals.parquet", columns=["net_weight"]).column(0)
    assert got.n_null_weight == column.null_count
    assert got.n_nan_weight == pc.sum(pc.is_nan(column)).as_py()
    assert got.n_negative_weight == (w < 0).sum() and got.n_zero_weight == (w == 0).sum()
    assert got.n_key_repeats == len(r) - len(r[KEY].drop_duplicates())


def test_key_duplicates_match_pandas(spark, odd_dir):
    r = _raw(odd_dir)
    got = {tuple(x[k] for k in KEY): x for x in receivals.receival_key_duplicates(spark, odd_dir).collect()}
    r["_row"] = _row_key(r.drop(columns=[]))
    sizes = r.groupby(KEY).size()
    dup = sizes[sizes > 1]
    assert set(got) == set(dup.index)
    for key, n in dup.items():
        g = r[(r[KEY] == pd.Series(key, index=KEY)).all(axis=1)]
        row = got[key]
        assert row.n_rows == n and row.n_distinct == g["_row"].nunique()
        weights = {("nan" if isinstance(v, float) and math.isnan(v) else v) for v in g["net_weight"].tolist()}
        assert row.n_weights == len(weights)


def test_orphan_weighings_match_pandas(spark, odd_dir):
    t = pd.read_parquet(f"{odd_dir}/transportation.parquet").drop_duplicates("transport_id")
    r = _raw(odd_dir)
    keys = set(map(tuple, r[KEY].dropna().astype("int64").to_numpy().tolist()))
    want = {}
    for row in t.itertuples(index=False):
        k = (row.purchase_order_id, row.purchase_order_item_no, row.receival_item_no)
        if any(pd.isna(v) for v in k):
            want[row.transport_id] = "null_key"
        elif tuple(int(v) for v in k) not in keys:
            want[row.transport_id] = "no_receival"
    got = {x.transport_id: x.reason for x in transport.transport_orphans(spark, odd_dir).collect()}
    assert got == want


def test_supplier_weight_trend_matches_pandas(spark, odd_dir):
    r = _raw(odd_dir).dropna(subset=["supplier_id", "date_arrival"])
    text = r["date_arrival"].str.replace(r" ([+-]\d\d:\d\d)$", r"\1", regex=True)
    r["month"] = pd.to_datetime(text, utc=True, format="ISO8601").dt.tz_localize(None).dt.to_period("M")
    monthly = r.groupby(["supplier_id", "month"])["net_weight"].sum(min_count=0)
    got = {(x.supplier_id, x.month.strftime("%Y-%m")): x for x in
           receivals.supplier_weight_trend(spark, odd_dir).collect()}
    assert len(got) == len(monthly)
    for (sup, month), w in monthly.items():
        row = got[(int(sup), str(month))]
        assert math.isclose(row.weight, w, rel_tol=1e-9, abs_tol=1e-6)
        before = monthly.get((sup, month - 12))
        assert (row.weight_year_before is None) == (before is None)


def test_weighing_reconciliation_counts(spark, odd_dir):
    t = pd.read_parquet(f"{odd_dir}/transportation.parquet").drop_duplicates("transport_id")
    t = t.dropna(subset=KEY)
    counts = t.groupby(KEY).size()
    got = transport.weighing_reconciliation(spark, odd_dir).collect()
    keys = {tuple(x[k] for k in KEY) for x in got}
    assert len(keys) == len(got) == len(_raw(odd_dir)[KEY].drop_duplicates())
    for x in got:
        key = tuple(x[k] for k in KEY)
        assert x.n_weighings == int(counts.get(key, 0))


def test_key_duplicates_send_every_row_once(spark):
    row = (1, 7, 10, 1, None, None, "Completed")
    rows = [(*row, weight, 3, None) for weight in (1.0, 1.0, 2.0, None, None, float("nan"))] + [(1, 8, 10, 1, None, None, None, 1.0, 3, None)]
    got = receivals.key_duplicates(spark.createDataFrame(rows, schemas.RECEIVALS))
    assert [tuple(row) for row in got.collect()] == [(7, 10, 1, 6, 4, 4, None, None)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
