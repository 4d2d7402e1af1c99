import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecastflow.plans.metric import ParticipantError, quantile_error, score

SOLUTION = [(1, 100.0), (2, 50.0), (3, 0.0), (4, 20.0)]
PREDICTIONS = [(1, 80.0), (2, 60.0), (3, 0.0), (4, 25.0)]


def frames(spark, sol, sub, id_col="ID", value_type="double"):
    return (spark.createDataFrame(sol, f"{id_col} bigint, weight double"),
            spark.createDataFrame(sub, f"{id_col} bigint, predicted_weight {value_type}"))


def test_score_base_and_renamed_id(spark):
    assert math.isclose(score(*frames(spark, SOLUTION, PREDICTIONS)), 4.0)
    assert math.isclose(score(*frames(spark, SOLUTION, PREDICTIONS, id_col="row_id"), row_id_column_name="row_id"), 4.0)


def test_score_ignores_extra_ids(spark):
    sub = PREDICTIONS + [(99, -5.0), (99, None)]
    assert math.isclose(score(*frames(spark, SOLUTION, sub)), 4.0)


def test_score_failures(spark):
    sol, sub = frames(spark, SOLUTION, PREDICTIONS)
    with pytest.raises(ParticipantError, match="missing column: predicted_weight"):
        score(sol, sub.drop("predicted_weight"))
    with pytest.raises(ParticipantError) as e:
        score(*frames(spark, SOLUTION, [(1, 80.0), (3, 0.0), (4, 25.0)]))
    assert e.value.code == "MISSING_PREDICTION" and str(e.value) == "Missing predictions for required ID(s): [2]"
    extra = SOLUTION + [(100 + i, 1.0) for i in range(6)]
    with pytest.raises(ParticipantError, match=r"\[2, 100, 101, 102, 103\]\.\.\.$"):
        score(*frames(spark, extra, [(1, 80.0), (3, 0.0), (4, 25.0)]))
    with pytest.raises(ParticipantError, match="non-negative"):
        score(*frames(spark, SOLUTION, [(1, -1.0)] + PREDICTIONS[1:]))
    with pytest.raises(ParticipantError, match="not a finite number"):
        score(*frames(spark, [(1, None)] + SOLUTION[1:], PREDICTIONS))
    with pytest.raises(ParticipantError) as e:
        score(*frames(spark, SOLUTION, PREDICTIONS + [(1, 80.0)]))
    assert e.value.code == "DUPLICATE_ID"
    text = [(i, str(v)) for i, v in PREDICTIONS[:3]] + [(4, "abc")]
    with pytest.raises(ParticipantError, match="must be numeric"):
        score(*frames(spark, SOLUTION, text, value_type="string"))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(0, 1000)), min_size=1, max_size=20),
       st.sampled_from([0.0, 0.2, 0.5, 0.8, 1.0]))
def test_quantile_error_properties(spark, pairs, q):
    df = spark.createDataFrame([(float(a), float(p)) for a, p in pairs], "a double, p double")
    loss = quantile_error(df, "a", "p", q)
    assert loss >= 0
    expected = sum(max(q * (a - p), (q - 1) * (a - p)) for a, p in pairs) / len(pairs)
    assert math.isclose(loss, expected, rel_tol=1e-9, abs_tol=1e-9)
    if q == 0.5:
        mae = sum(abs(a - p) for a, p in pairs) / len(pairs)
        assert math.isclose(loss, mae / 2, rel_tol=1e-9, abs_tol=1e-9)
    perfect = spark.createDataFrame([(float(a), float(a)) for a, _ in pairs], "a double, p double")
    assert quantile_error(perfect, "a", "p", q) == 0.0


def test_score_call_agrees_with_upload_scoring(spark, data_dir):
    from forecastflow.plans import scoring
    root = f"{data_dir}/sf0.01"
    solution = spark.read.parquet(f"{root}/solution.parquet")
    uploads = spark.read.parquet(f"{root}/submissions.parquet")
    report = {r.submission_id: r for r in scoring.score_submission(spark, root).collect()}
    for sid, row in sorted(report.items())[:4]:
        upload = uploads.where(F.col("submission_id") == sid).select("ID", "predicted_weight")
        if row.status == "OK":
            assert math.isclose(score(solution, upload), row.score, rel_tol=1e-9)
        else:
            with pytest.raises(ParticipantError) as e:
                score(solution, upload)
            assert e.value.code == row.status
