"""Drift and stability reports, and result tables that are compared by value."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.drift import decile_bounds, stability_index
from riskloom.operators.features import MODEL_COLUMNS
from riskloom.plans import feature_jobs, model_jobs
from riskloom.plans.monitor_jobs import cohort_score_stability
from riskloom.plans.pipeline import pipeline_for


def test_index_of_a_case_worked_by_hand(spark):
    # base: ten users with 1 to 10; other: five users, none in the last two bins
    rows = [("a", float(v), v % 2) for v in range(1, 11)] + [("b", v, None) for v in (0.0, 1.0, 2.5, 8.0, 8.0)]
    df = spark.createDataFrame(rows, "cohort string, x double, k int")
    assert decile_bounds(df.where("cohort = 'a'"), ["x"]) == {"x": [float(v) for v in range(1, 10)]}
    got = {r.feature: r for r in stability_index(df, ["x", "k"], ["k"], "a", "b").collect()}
    counts = [2, 0.5, 1, 0.5, 0.5, 0.5, 0.5, 2, 0.5, 0.5]
    psi = lambda pairs: sum((b / 5 - a / 10) * math.log((b / 5) / (a / 10)) for a, b in pairs)
    assert got["x"].bins == 10 and got["x"].psi == pytest.approx(psi((1, c) for c in counts))
    assert got["k"].bins == 3 and got["k"].psi == pytest.approx(psi([(5, 0.5), (5, 0.5), (0.5, 5)]))


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_scores_stay_when_nobody_lands_late(spark, data_dir):
    rows = cohort_score_stability(spark, data_dir, "2100-01-01 00:00:00").collect()
    assert len(rows) == pipeline_for(spark, data_dir).score().count()
    assert all(r.score_change == 0 and not r.decision_changed for r in rows)
    fewer = cohort_score_stability(spark, data_dir, "2014-01-01 00:00:00").collect()
    assert 0 < len(fewer) < len(rows) and any(r.score_change for r in fewer)


def test_explanations_and_importance_by_value(spark, data_dir):
    p = pipeline_for(spark, data_dir)
    features = p.features("test").toPandas().set_index("client_id")
    attributions = p.attributions().toPandas()
    given = attributions.set_index(["client_id", "feature"]).attribution
    rows = model_jobs.explanation_rows(spark, data_dir).collect()
    assert len(rows) == len(features) * len(MODEL_COLUMNS)
    for r in rows:
        value = features.loc[r.client_id, r.feature]
        assert MODEL_COLUMNS[r.position] == r.feature and r.attribution == given[r.client_id, r.feature]
        assert r.feature_value == value or (r.feature_value is None and np.isnan(value))
    mean = attributions.assign(size=attributions.attribution.abs()).groupby("feature")["size"].mean()
    expected = sorted(mean.items(), key=lambda kv: (-kv[1], kv[0]))[:12]
    got = sorted(model_jobs.global_feature_importance(spark, data_dir).collect(), key=lambda r: r["rank"])
    assert [(r["rank"], r.feature) for r in got] == [(i, f) for i, (f, _) in enumerate(expected, 1)]
    assert np.allclose([r.mean_abs_attribution for r in got], [v for _, v in expected])


def test_cohort_counts_and_model_tables_by_value(spark, data_dir):
    p = pipeline_for(spark, data_dir)
    per_client = p.inputs.transactions.groupBy("client_id").count().toPandas().set_index("client_id")["count"]
    counts = {r.cohort: r.transactions for r in feature_jobs.cohort_counts(spark, data_dir).collect()}
    for cohort in ("train", "test"):
        ids = [r.client_id for r in p.features(cohort).select("client_id").collect()]
        assert counts[cohort] == per_client[ids].sum()
    report = {r.model_table: (r.rows, r.round_trip_equal) for r in model_jobs.model_tables_round_trip(spark, data_dir).collect()}
    forest = p.train()["forest"]
    assert report == {"centroids": (10, True), "scaler": (len(MODEL_COLUMNS), True), "forest": (forest.count(), True)}
    assert forest.agg(F.countDistinct("tree_id")).first()[0] == 100
