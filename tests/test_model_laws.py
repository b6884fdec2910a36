"""Laws of the split, model, scoring and approximate queries on real tables.

These queries have no single right output (the split and the models depend on
seeded hashes); each test checks the properties every correct output has.
"""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.features import MODEL_COLUMNS
from riskloom.plans import approx_jobs, feature_jobs, ingest_jobs, model_jobs
from riskloom.plans.inputs import load_inputs
from riskloom.plans.pipeline import pipeline_for


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def pipe(spark, data_dir):
    p = pipeline_for(spark, data_dir)
    p.run()
    return p


def test_split_and_manifest(spark, pipe, data_dir):
    feats = pipe.features().toPandas()
    n = len(feats)
    test_ids = set(feats.loc[feats.cohort == "test", "client_id"])
    assert len(test_ids) == math.ceil(0.2 * n)
    manifest = {r.client_id for r in model_jobs.holdout_manifest(spark, data_dir).collect()}
    assert manifest == test_ids
    counts = {r.cohort: r for r in feature_jobs.cohort_counts(spark, data_dir).collect()}
    assert counts["test"].users == len(test_ids) and counts["train"].users == n - len(test_ids)


def test_centroids_are_means_of_their_points(spark, data_dir):
    cents = model_jobs.fit_geo_clusters(spark, data_dir).toPandas().sort_values("geo_cluster")
    assert list(cents.geo_cluster) == list(range(10))
    assert list(zip(cents.latitude, cents.longitude)) == sorted(zip(cents.latitude, cents.longitude))
    assigned = model_jobs.assign_geo_clusters(spark, data_dir).toPandas().dropna(subset=["geo_cluster"])
    users = ingest_jobs.prepare_users(spark, data_dir).toPandas().set_index("client_id")
    pts = users.loc[assigned.client_id, ["latitude", "longitude"]].to_numpy()
    c = cents[["latitude", "longitude"]].to_numpy()
    d2 = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    assert (d2.argmin(axis=1) == assigned.geo_cluster.to_numpy()).all()
    for k in range(10):
        members = pts[assigned.geo_cluster.to_numpy() == k]
        assert len(members) > 0
        assert np.allclose(members.mean(axis=0), c[k], atol=1e-6)


def test_forest_node_table(pipe):
    nodes = pipe.train()["forest"].toPandas()
    assert sorted(nodes.tree_id.unique()) == list(range(100))
    psi = int(nodes.loc[nodes.node_id == 1, "n_samples"].iloc[0])
    limit = math.ceil(math.log2(max(psi, 2)))
    idx = nodes.set_index(["tree_id", "node_id"])
    for (t, n), row in idx.iterrows():
        inner = not pd.isna(row.feature)
        if inner:
            assert idx.loc[(t, 2 * n), "n_samples"] + idx.loc[(t, 2 * n + 1), "n_samples"] == row.n_samples
            assert row.depth < limit and row.n_samples > 1
        else:
            assert (t, 2 * n) not in idx.index
            assert row.depth <= limit


def test_scores_and_attributions_agree(spark, pipe, data_dir):
    scores = model_jobs.anomaly_scores(spark, data_dir).toPandas().set_index("client_id")
    forest = pipe.forest()
    c = 2 * (math.log(forest.psi - 1) + 0.5772156649) - 2 * (forest.psi - 1) / forest.psi
    assert np.allclose(scores.raw_score, 0.5 - 2 ** (-scores.expected_path_length / c))
    assert ((scores.raw_score > -0.5) & (scores.raw_score < 0.5)).all()
    attr = model_jobs.feature_attributions(spark, data_dir).toPandas()
    assert set(attr.feature) == set(MODEL_COLUMNS)
    total = attr.groupby("client_id").attribution.sum() + attr.groupby("client_id").base_value.first()
    assert np.allclose(total.loc[scores.index], scores.expected_path_length, atol=1e-9)


def test_risk_profiles(spark, pipe, data_dir):
    prof = model_jobs.score_test_cohort(spark, data_dir).toPandas()
    assert prof.risk_score.between(5, 95).all()
    assert ((prof.decision == "REJECT") == (prof.risk_score >= 70)).all()
    assert ((prof.risk_band == "high") == (prof.risk_score >= 70)).all()
    curve = model_jobs.threshold_acceptance_curve(spark, data_dir).toPandas().sort_values("threshold")
    assert len(curve) == 101 and curve.accepted.is_monotonic_increasing
    assert (curve.loc[curve.threshold <= 5, "accepted"] == 0).all()
    assert (curve.loc[curve.threshold > 95, "accepted"] == len(prof)).all()
    drivers = model_jobs.top_risk_drivers(spark, data_dir).toPandas()
    last = drivers[drivers.step == 8].set_index("client_id").cumulative
    scores = model_jobs.anomaly_scores(spark, data_dir).toPandas().set_index("client_id")
    assert np.allclose(last.loc[scores.index], scores.expected_path_length, atol=1e-9)


def _rank_ok(values, v, p, tol):
    """v is one of values, and some copy of it sits within tol * n of rank p * n."""
    xs = sorted(values)
    n = len(xs)
    ranks = [i + 1 for i, x in enumerate(xs) if x == v]
    return bool(ranks) and min(abs(r - p * n) for r in ranks) <= max(tol * n, 1)


def test_approximate_quantiles_stay_within_their_rank_error(spark, data_dir):
    active = ingest_jobs.active_users(spark, data_dir)
    users = ingest_jobs.ingest_users(spark, data_dir).join(active, "client_id", "left_semi").collect()
    inc = [float(r.yearly_income) for r in users if r.yearly_income is not None]
    deciles = approx_jobs.approx_income_percentiles(spark, data_dir).orderBy("prob").collect()
    assert [round(r.prob, 1) for r in deciles] == [round(0.1 * i, 1) for i in range(1, 10)]
    assert all(a.income <= b.income for a, b in zip(deciles, deciles[1:]))
    assert all(_rank_ok(inc, r.income, r.prob, 0.001) for r in deciles)
    ranked = feature_jobs.financial_discipline_score(spark, data_dir).toPandas()
    approx = {(r.feature, r.prob): r.value for r in approx_jobs.approx_feature_quantiles(spark, data_dir).collect()}
    disc = [0.0 if pd.isna(x) else float(x) for x in ranked.financial_discipline_score]
    for p in (0.01, 0.99):
        assert _rank_ok(disc, approx[("financial_discipline_score", p)], p, 0.001)


def test_profile_lookup_and_summaries(spark, pipe, data_dir):
    prof = model_jobs.score_test_cohort(spark, data_dir).toPandas()
    requests = load_inputs(spark, data_dir).raw_loan_requests.select("client_id").distinct().toPandas()
    looked = model_jobs.lookup_user_profiles(spark, data_dir).toPandas().set_index("client_id")
    assert sorted(looked.index) == sorted(requests.client_id)
    scored = set(prof.client_id)
    for cid, row in looked.iterrows():
        assert (cid in scored) == (not pd.isna(row.risk_score))
    bands = model_jobs.risk_band_distribution(spark, data_dir).toPandas()
    assert bands.users.sum() == len(prof)
    assert set(bands.loc[bands.risk_band == "high", "decision"]) <= {"REJECT"}
    assert set(bands.loc[bands.risk_band != "high", "decision"]) <= {"ACCEPT"}
    geo = model_jobs.geo_cluster_risk_summary(spark, data_dir).toPandas()
    assert geo.users.sum() == len(prof)
    assert ((geo.reject_share >= 0) & (geo.reject_share <= 1)).all()
