"""Jobs that watch the model: drift between cohorts, and how stable scores are as a cohort grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.operators import isolation, scaling, scoring
from riskloom.operators.activity import client_activity
from riskloom.operators.drift import stability_index
from riskloom.operators.features import MODEL_COLUMNS, features_of_clients
from riskloom.operators.split import TEST, TRAIN
from riskloom.plans.pipeline import BY, pipeline_for
from riskloom.session import materialize

MODERATE_DRIFT, SIGNIFICANT_DRIFT = 0.1, 0.25


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of every model feature between train and test cohort."""
    p = pipeline_for(spark, data_dir)
    psi = F.col("psi")
    level = F.when(psi < MODERATE_DRIFT, "stable").when(psi < SIGNIFICANT_DRIFT, "moderate").otherwise("significant")
    return stability_index(p.build_features(), MODEL_COLUMNS, ["geo_cluster"], TRAIN, TEST, p.settings.ranks).withColumn("drift", level)


def cohort_score_stability(spark: SparkSession, data_dir: str, cutoff: str = "2018-01-01 00:00:00") -> DataFrame:
    """How far test users' scores move when those who landed from ``cutoff`` on join the cohort.

    Risk is a rank within the scored cohort, so newcomers move everyone. The earlier
    cohort is scored anew with the same centroids, scaler and forest.
    """
    p = pipeline_for(spark, data_dir)
    after, inp, ranks = p.score(), p.inputs, p.settings.ranks
    landed = inp.transactions.groupBy("client_id").agg(F.min("ingested_at").alias("landed"))
    early = landed.where(F.col("landed") < F.to_timestamp(F.lit(cutoff))).join(after.select("client_id"), "client_id", "left_semi")
    early = materialize(early.select("client_id", F.lit(TEST).alias("cohort")), "early-users")

    clients = materialize(client_activity(inp.days.join(early, "client_id"), BY), "client-activity")
    features = features_of_clients(clients, inp.prepared_users.join(early, "client_id"), BY, ranks)
    homes = p.features(TEST).select("client_id", "geo_cluster")
    features = materialize(features.join(homes, "client_id").select("client_id", "cohort", *MODEL_COLUMNS), "early-features")
    scaled = scaling.scale_columns(features, p.train()["scaler"])
    scores = isolation.anomaly_scores(scaled, MODEL_COLUMNS, p.forest()).withColumn("cohort", F.lit(TEST))
    before = scoring.score_cohort(materialize(scores, "early-scores"), features, BY, ranks)

    side = lambda df, name: df.select("client_id", F.col("risk_score").alias(f"score_{name}"), F.col("decision").alias(f"decision_{name}"))
    return side(before, "before").join(side(after, "after"), "client_id").select(
        "client_id",
        "score_before",
        "score_after",
        (F.col("score_after") - F.col("score_before")).alias("score_change"),
        (F.col("decision_after") != F.col("decision_before")).alias("decision_changed"),
    )
