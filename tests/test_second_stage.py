"""Default probabilities at request time, and models compared on the same loans."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.outcomes import compare_models
from riskloom.operators.second_stage import STAGE_ONE, default_model
from riskloom.plans import model_jobs


def auc(risk, bad):
    return np.mean((risk[bad][:, None] > risk[~bad]) + (risk[bad][:, None] == risk[~bad]) / 2)


@pytest.fixture(scope="module")
def requests(spark):
    """Two requests for each of 300 clients; some features are missing."""
    rng = np.random.default_rng(5)
    rows = [
        (k, k // 2, *[None if rng.random() < 0.05 else float(v) for v in rng.gamma(2.0, 50.0, len(STAGE_ONE) - 1)], float(rng.random())) for k in range(600)
    ]
    return spark.createDataFrame(rows, ["request_id", "client_id", *STAGE_ONE])


def test_held_out_defaults_are_predicted_without_their_outcomes(spark, requests):
    loans = requests.where("request_id % 10 > 0").select("request_id", (F.col("gambling_spend_ratio") > 0.7).alias("defaulted"))
    rows = default_model(requests, loans, n_trees=10).toPandas()
    assert sorted(rows.request_id) == list(range(600))
    assert rows.groupby("client_id").held_out.nunique().max() == 1 and 60 < rows.held_out.sum() < 180
    assert (rows.defaulted.isna() == (rows.request_id % 10 == 0)).all()
    unseen = rows[rows.held_out & rows.defaulted.notna()]
    assert auc(unseen.default_probability.to_numpy(), unseen.defaulted.to_numpy(bool)) > 0.95

    held_out = [int(i) for i in rows.request_id[rows.held_out]]
    turned = loans.withColumn("defaulted", F.when(F.col("request_id").isin(held_out), ~F.col("defaulted")).otherwise(F.col("defaulted")))
    again = default_model(requests, turned, n_trees=10).toPandas()
    both = rows.merge(again, on="request_id")
    assert np.allclose(both.default_probability_x, both.default_probability_y, atol=1e-6)


def test_without_closed_loans_there_is_an_anomaly_score_only(spark, requests):
    rows = default_model(requests, spark.createDataFrame([], "request_id long, defaulted boolean"), n_trees=3).toPandas()
    assert len(rows) == 600 and rows.raw_score.notna().all() and rows.default_probability.isna().all()


def test_models_are_compared_as_by_a_count_over_all_pairs(spark):
    rng = np.random.default_rng(2)
    bad = rng.random(120) < 0.3
    risks = {"a": rng.integers(0, 9, 120) + 3.0 * bad, "b": rng.random(120).round(1), "c": -rng.integers(0, 5, 120) * 1.0}
    rows = [(i, bool(bad[i]), *[float(r[i]) for r in risks.values()]) for i in range(120)]
    loans = spark.createDataFrame(rows, "request_id long, defaulted boolean, a double, b double, c double")
    got = {r.model: r for r in compare_models(loans, list(risks)).collect()}
    assert sorted(got) == ["a", "b", "c"]

    def placements(risk):
        wins = (risk[:, None] > risk) + (risk[:, None] == risk) / 2
        return np.where(bad, wins[:, ~bad].mean(axis=1), 1 - wins[:, bad].mean(axis=1))

    for name, risk in risks.items():
        lead = placements(risk) - placements(risks["a"])
        error = np.sqrt(lead[bad].var(ddof=1) / bad.sum() + lead[~bad].var(ddof=1) / (~bad).sum())
        assert (got[name].loans, got[name].defaults) == (120, bad.sum())
        assert got[name].auc == pytest.approx(auc(risk, bad))
        assert got[name].gain == pytest.approx(auc(risk, bad) - auc(risks["a"], bad))
        assert got[name].gain_error == pytest.approx(error)
    assert got["a"].gain == 0

    repaid = compare_models(loans.where("NOT defaulted"), ["a", "b"]).collect()
    assert [(r.loans, r.defaults, r.auc, r.gain, r.gain_error) for r in repaid] == [((~bad).sum(), 0, None, None, None)] * 2


def test_profiles_explain_the_scores_of_chosen_holders(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    everyone = {r.client_id: r for r in model_jobs.user_risk_profiles(spark, data_dir).collect()}
    lengths = {r.client_id: r.expected_path_length for r in model_jobs.anomaly_scores(spark, data_dir).collect()}
    values = {(r.client_id, r.feature): (r.feature_value, r.attribution) for r in model_jobs.explanation_rows(spark, data_dir).collect()}
    assert sorted(everyone) == sorted(lengths)
    for i, r in everyone.items():
        assert [s.feature for s in r.explanation] == list(model_jobs.MODEL_COLUMNS)
        assert all((s.feature_value, s.attribution) == values[i, s.feature] for s in r.explanation)
        assert r.base_value + sum(s.attribution for s in r.explanation) == pytest.approx(lengths[i])

    known = min(everyone)
    outside = next(r.client_id for r in model_jobs.profile_summary(spark, data_dir).collect() if r.client_id not in everyone)
    few = {r.client_id: r for r in model_jobs.user_risk_profiles(spark, data_dir, [known, known, outside, -5]).collect()}
    assert set(few) == {known, outside, -5} and few[known] == everyone[known]
    assert (few[outside].risk_score, few[outside].explanation) == (None, None) and few[outside].income_text is not None
    assert tuple(few[-5])[1:] == (None,) * 10
