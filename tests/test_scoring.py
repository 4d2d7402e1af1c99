import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecastflow.operators.complement import missing_keys
from forecastflow.plans import scoring
from forecastflow.plans.scoring import SubmissionSchemaError, parse_submissions, submission_checks
from tests.conftest import write_tables

BASE_SOLUTION = [(1, 100.0), (2, 50.0), (3, 0.0), (4, 20.0)]
BASE_UPLOAD = [(1, "80"), (2, "60"), (3, "0"), (4, "25")]
TS = "2014-12-01 00:00:00"


def _score(spark, solution, upload, q=0.2):
    sol = spark.createDataFrame(solution, "ID bigint, weight double")
    sub = spark.createDataFrame([(7, 70, TS, i, v) for i, v in upload],
                                "submission_id bigint, team_id bigint, submitted_at string, ID bigint, predicted_weight string")
    sub = sub.withColumn("submitted_at", F.col("submitted_at").cast("timestamp"))
    row = submission_checks(parse_submissions(sub), sol, q).collect()
    assert len(row) == 1
    return row[0]


def _replace(rows, key, value):
    return [(k, value if k == key else v) for k, v in rows]


@pytest.mark.parametrize("q,expected", [(0.2, 4.0), (0.5, 4.375), (0.8, 4.75)])
def test_base_case_scores(spark, q, expected):
    r = _score(spark, BASE_SOLUTION, BASE_UPLOAD, q)
    assert r.status == "OK" and abs(r.score - expected) < 1e-9


@pytest.mark.parametrize("upload,expected", [
    ([(1, "0"), (2, "0"), (3, "0"), (4, "0")], 8.5),
    ([(1, "100"), (2, "50"), (3, "0"), (4, "20")], 0.0),
    (BASE_UPLOAD + [(99, "-5"), (99, None), (None, "7")], 4.0),
    ([(1, " 80 "), (2, "6e1"), (3, "0.0"), (4, "+25")], 4.0),
])
def test_ok_variants(spark, upload, expected):
    r = _score(spark, BASE_SOLUTION, upload)
    assert r.status == "OK" and abs(r.score - expected) < 1e-9


@pytest.mark.parametrize("solution,upload,status", [
    (BASE_SOLUTION, _replace(BASE_UPLOAD, 2, "abc"), "NON_NUMERIC"),
    (BASE_SOLUTION, BASE_UPLOAD + [(77, "12,5")], "NON_NUMERIC"),
    (BASE_SOLUTION, BASE_UPLOAD + [(1, "80")], "DUPLICATE_ID"),
    (BASE_SOLUTION + [(1, 100.0)], BASE_UPLOAD, "DUPLICATE_ID"),
    (BASE_SOLUTION, [r for r in BASE_UPLOAD if r[0] != 2], "MISSING_PREDICTION"),
    (BASE_SOLUTION, _replace(BASE_UPLOAD, 2, None), "MISSING_PREDICTION"),
    (BASE_SOLUTION, _replace(BASE_UPLOAD, 2, "NaN"), "MISSING_PREDICTION"),
    (BASE_SOLUTION, [(1, "-1"), (3, "0"), (4, "25")], "MISSING_PREDICTION"),
    (BASE_SOLUTION, _replace(BASE_UPLOAD, 1, "-1"), "NEGATIVE_VALUE"),
    ([(1, -1.0)] + BASE_SOLUTION[1:], BASE_UPLOAD, "NEGATIVE_VALUE"),
    ([(1, None)] + BASE_SOLUTION[1:], BASE_UPLOAD, "NON_FINITE"),
    ([(1, float("nan"))] + BASE_SOLUTION[1:], BASE_UPLOAD, "NON_FINITE"),
    (BASE_SOLUTION, _replace(BASE_UPLOAD, 1, "inf"), "NON_FINITE"),
    ([], BASE_UPLOAD, "NON_FINITE"),
    ([(None, 20.0)] + BASE_SOLUTION[:3], BASE_UPLOAD[:3] + [(None, "25")], "MISSING_PREDICTION"),
])
def test_failures_first_failure_wins(spark, solution, upload, status):
    r = _score(spark, solution, upload)
    assert r.status == status and r.score is None


def test_missing_column_fails(spark):
    sub = spark.createDataFrame([(1, 1, 1)], "submission_id bigint, team_id bigint, ID bigint")
    with pytest.raises(SubmissionSchemaError, match="predicted_weight"):
        parse_submissions(sub)
    sub = spark.createDataFrame([(1, 1, "1")], "submission_id bigint, id bigint, predicted_weight string")
    with pytest.raises(SubmissionSchemaError, match="ID"):
        parse_submissions(sub)


def _upload_rows(sid, team, lines):
    return [(sid, team, None, i, v) for i, v in lines]


@pytest.mark.parametrize("extra,more", [(5, False), (6, True)])
def test_missing_summary_shows_five_ids(spark, scratch, extra, more):
    sol = BASE_SOLUTION + [(100 + i, 1.0) for i in range(extra)]
    write_tables(spark, scratch, {"solution": sol, "submissions": _upload_rows(1, 1, BASE_UPLOAD)})
    r = scoring.missing_summary(spark, scratch).collect()[0]
    assert r.n_missing == extra and r.more is more
    assert r.sample == ", ".join(str(100 + i) for i in range(5))
    assert r.message == f"Missing predictions for required ID(s): [{r.sample}]" + ("..." if more else "")


def test_missing_predictions_reasons(spark, scratch):
    write_tables(spark, scratch, {
        "solution": BASE_SOLUTION,
        "submissions": _upload_rows(1, 1, [(1, "80"), (2, "NaN"), (3, "x")]) + _upload_rows(2, 2, [(99, "1")])})
    got = sorted((r.submission_id, r.ID, r.reason) for r in scoring.missing_predictions(spark, scratch).collect())
    assert got == [(1, 2, "no_value"), (1, 3, "no_value"), (1, 4, "absent"),
                   (2, 1, "absent"), (2, 2, "absent"), (2, 3, "absent"), (2, 4, "absent")]


def test_align_and_quantile_loss(spark, scratch):
    write_tables(spark, scratch, {
        "solution": BASE_SOLUTION,
        "submissions": _upload_rows(1, 1, BASE_UPLOAD) + _upload_rows(2, 2, [(1, "80"), (1, "90"), (5, "1")])})
    al = scoring.align_predictions(spark, scratch).collect()
    assert len([r for r in al if r.submission_id == 1]) == 4
    two = sorted((r.ID, r.predicted_weight, r.has_prediction) for r in al if r.submission_id == 2)
    assert two == [(1, 80.0, True), (1, 90.0, True), (2, None, False), (3, None, False), (4, None, False)]
    ql = {(r.submission_id, r.q): r for r in scoring.quantile_loss(spark, scratch).collect()}
    assert abs(ql[(1, 0.2)].loss - 4.0) < 1e-9 and abs(ql[(1, 0.5)].loss - 4.375) < 1e-9
    mae = (20 + 10 + 0 + 5) / 4
    assert abs(ql[(1, 0.5)].loss - mae / 2) < 1e-9
    assert ql[(2, 0.2)].n_pairs == 2


def test_report_counts_everything(spark, scratch):
    write_tables(spark, scratch, {
        "solution": BASE_SOLUTION,
        "submissions": _upload_rows(1, 1, [(1, "80"), (1, "80"), (2, "-3"), (3, "bad"), (99, "x")])})
    r = scoring.submission_report(spark, scratch).collect()[0]
    assert (r.n_rows, r.n_relevant, r.n_non_numeric, r.n_duplicate_ids, r.n_missing, r.n_negative) == (5, 4, 2, 1, 2, 1)
    assert r.status == "NON_NUMERIC" and r.score is None


def test_score_properties(spark):
    rng = random.Random(3)
    weights = [float(rng.randint(0, 500)) for _ in range(40)]
    sol = [(i, w) for i, w in enumerate(weights)]
    for q in (0.0, 0.2, 0.5, 1.0):
        perfect = _score(spark, sol, [(i, repr(w)) for i, w in sol], q)
        assert perfect.status == "OK" and perfect.score == 0.0
    zero = _score(spark, sol, [(i, "0") for i, _ in sol], 0.2)
    assert abs(zero.score - 0.2 * sum(weights) / len(weights)) < 1e-9


def test_missing_keys_matches_brute_force(spark):
    rng = random.Random(11)
    universe = sorted(rng.sample(range(10_000), 1500))
    groups = list(range(12))
    present = []
    for g in groups:
        share = [0.0, 0.3, 0.97, 1.0][g % 4]
        present += [(g, k) for k in universe if rng.random() < share]
        present += [(g, 20_000 + g)]  # a key outside the universe
    u = spark.createDataFrame([(k,) for k in universe], "k bigint")
    p = spark.createDataFrame(present, "g bigint, k bigint")
    gs = spark.createDataFrame([(g,) for g in groups], "g bigint")
    got = sorted(tuple(r) for r in missing_keys(gs, "g", p, u, "k", block_keys=100).collect())
    have = set(present)
    expected = sorted((g, k) for g, k in itertools.product(groups, universe) if (g, k) not in have)
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(st.sets(st.integers(-50, 400), max_size=60),
       st.lists(st.tuples(st.integers(0, 4), st.integers(-60, 420)), max_size=120),
       st.integers(1, 8))
def test_missing_keys_property(spark, universe, present, block_keys):
    groups = sorted({g for g, _ in present} | {0, 5})
    u = spark.createDataFrame([(k,) for k in sorted(universe)], "k bigint")
    p = spark.createDataFrame(present, "g bigint, k bigint")
    gs = spark.createDataFrame([(g,) for g in groups], "g bigint")
    got = sorted(tuple(r) for r in missing_keys(gs, "g", p, u, "k", block_keys=block_keys).collect())
    have = set(present)
    assert got == sorted((g, k) for g in groups for k in universe if (g, k) not in have)
