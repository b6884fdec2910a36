"""The credit-risk batch pipeline: features, training, scoring, decisions.

Each stage writes its tables to the run folder and is skipped when its
completed output is already there, so a run stopped anywhere resumes from the
last finished stage. The run folder is named from a fingerprint of the input
files, so changed inputs never reuse stale outputs.

1. **Feature job.** Clean inputs, split active users 80/20, fit home-location
   clusters on train users, build the fifteen features separately per cohort
   and attach each user's cluster. Writes the feature table partitioned by
   cohort, the test id list and the centroid table.
2. **Training job.** Scaler moments and isolation forest on train rows.
3. **Scoring job.** Scale test rows with the train scaler, score them, turn
   scores into rule-adjusted risk and decisions, and attribute each user's
   path length to the model features.
4. **Decisions.** Decide every loan request against the scored test cohort.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.functions.ranks import DEFAULT_RANK_SETTINGS, RankSettings
from riskloom.operators import geo, isolation, scaling, scoring
from riskloom.operators.features import FEATURE_COLUMNS, MODEL_COLUMNS, behavioral_features
from riskloom.operators.split import TEST, TRAIN, split_users
from riskloom.plans.inputs import Inputs, load_inputs
from riskloom.session import materialize, run_folder
from riskloom.sources import model_store
from riskloom.sources.raw import input_fingerprint

BY = ["cohort"]


@dataclass
class PipelineSettings:
    seed: int = 42
    test_size: float = 0.2
    n_clusters: int = 10
    cluster_restarts: int = 10
    n_trees: int = 100
    max_samples: int = 256
    ranks: RankSettings = DEFAULT_RANK_SETTINGS


class CreditRiskPipeline:
    """Runs and resumes the four stages over one folder of raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        settings: PipelineSettings | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings or PipelineSettings()
        self.inputs: Inputs = load_inputs(spark, data_dir, self.settings.ranks)
        if out_dir is None:
            key = hashlib.sha1(f"{input_fingerprint(spark, data_dir)}:{self.settings!r}".encode()).hexdigest()[:16]
            out_dir = run_folder(spark, "credit-risk", key)
        self.out_dir = out_dir.rstrip("/")

    # -------------------------------------------------------------- paths
    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def _done(self, name: str) -> bool:
        return model_store.table_done(self.spark, self.path(name))

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # -------------------------------------------------------------- stage 1
    def build_features(self) -> DataFrame:
        """Feature job; returns the feature table of both cohorts."""
        if not (self._done("features") and self._done("centroids") and self._done("holdout_ids")):
            s, inp = self.settings, self.inputs
            assignment = materialize(split_users(inp.active, s.test_size, s.seed, s.ranks), "assignment")
            users = inp.prepared_users.join(assignment, "client_id")
            centroids = geo.fit_geo_clusters(
                users.where(F.col("cohort") == TRAIN), s.n_clusters, s.cluster_restarts, s.seed
            )
            clusters = geo.assign_geo_clusters(users, centroids).select("client_id", "geo_cluster")
            feats = behavioral_features(inp.cohort_days(assignment), users, BY, s.ranks)
            feats = feats.join(clusters, "client_id", "left").select("client_id", "cohort", *MODEL_COLUMNS)
            model_store.write_table(centroids, self.path("centroids"))
            model_store.write_table(feats, self.path("features"), partition_by=["cohort"])
            model_store.write_id_list(assignment.where(F.col("cohort") == TEST), self.path("holdout_ids"))
        return self.features()

    def features(self, cohort: str | None = None) -> DataFrame:
        f = self._read("features").select("client_id", "cohort", *MODEL_COLUMNS)
        return f if cohort is None else f.where(F.col("cohort") == cohort)

    def holdout_ids(self) -> DataFrame:
        return model_store.read_id_list(self.spark, self.path("holdout_ids"))

    # -------------------------------------------------------------- stage 2
    def train(self) -> dict[str, DataFrame]:
        """Training job; returns the scaler and forest tables."""
        if not (self._done("scaler") and self._done("forest")):
            self.build_features()
            s = self.settings
            train = self.features(TRAIN)
            scaler = scaling.fit_scaler(train, MODEL_COLUMNS)
            model_store.write_table(scaler, self.path("scaler"))
            scaled = materialize(scaling.scale_columns(train, self._read("scaler")), "scaled-train")
            nodes = isolation.fit_isolation_forest(scaled, MODEL_COLUMNS, s.n_trees, s.max_samples, s.seed)
            model_store.write_table(nodes, self.path("forest"))
        return {"scaler": self._read("scaler"), "forest": self._read("forest")}

    def forest(self) -> isolation.Forest:
        models = self.train()
        return isolation.load_forest(models["forest"], len(MODEL_COLUMNS))

    def scaled_test(self) -> DataFrame:
        models = self.train()
        return scaling.scale_columns(self.features(TEST), models["scaler"])

    # -------------------------------------------------------------- stage 3
    def score(self) -> DataFrame:
        """Scoring job; returns the risk profile table of the test cohort."""
        if not (self._done("anomaly_scores") and self._done("risk_profiles")):
            forest = self.forest()
            scores = isolation.anomaly_scores(self.scaled_test(), MODEL_COLUMNS, forest)
            model_store.write_table(scores, self.path("anomaly_scores"))
            scores = self._read("anomaly_scores").withColumn("cohort", F.lit(TEST))
            profiles = scoring.score_cohort(scores, self.features(TEST), BY, self.settings.ranks).drop("cohort")
            model_store.write_table(profiles, self.path("risk_profiles"))
        return self._read("risk_profiles")

    def anomaly_scores(self) -> DataFrame:
        self.score()
        return self._read("anomaly_scores")

    def attributions(self) -> DataFrame:
        """Per test user and model feature: attribution and base value."""
        if not self._done("attributions"):
            forest = self.forest()
            attr = isolation.feature_attributions(self.scaled_test(), MODEL_COLUMNS, forest)
            model_store.write_table(attr, self.path("attributions"))
        return self._read("attributions")

    # -------------------------------------------------------------- stage 4
    def decide(self) -> DataFrame:
        if not self._done("loan_decisions"):
            profiles = self.score()
            decisions = scoring.decide_requests(self.inputs.raw_loan_requests, profiles)
            model_store.write_table(decisions, self.path("loan_decisions"))
        return self._read("loan_decisions")

    def run(self) -> DataFrame:
        """All stages in order; each finished stage is skipped on a rerun."""
        self.build_features()
        self.train()
        self.score()
        self.attributions()
        return self.decide()


_PIPELINES: dict[tuple[int, str, str], CreditRiskPipeline] = {}


def pipeline_for(spark: SparkSession, data_dir: str) -> CreditRiskPipeline:
    """The pipeline over ``data_dir`` in this session (stages are reused while
    the input files are unchanged)."""
    key = (id(spark), data_dir, input_fingerprint(spark, data_dir))
    if key not in _PIPELINES:
        _PIPELINES[key] = CreditRiskPipeline(spark, data_dir)
    return _PIPELINES[key]


__all__ = ["CreditRiskPipeline", "PipelineSettings", "pipeline_for", "FEATURE_COLUMNS", "MODEL_COLUMNS"]
