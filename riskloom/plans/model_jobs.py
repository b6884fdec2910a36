"""Model, scoring and explanation queries over one data folder.

Queries that depend on the train/test split read the stage outputs of the
credit-risk pipeline for the folder, which are computed once per session and
resumed from the run folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riskloom.operators import geo, scaling, scoring
from riskloom.operators.features import FEATURE_COLUMNS, MODEL_COLUMNS
from riskloom.operators.split import TEST, TRAIN
from riskloom.plans.feature_jobs import _final
from riskloom.plans.inputs import load_inputs
from riskloom.plans.pipeline import CreditRiskPipeline, pipeline_for
from riskloom.session import run_folder, scratch_path
from riskloom.sources import model_store
from riskloom.sources.raw import TRANSACTION_COLUMNS, input_fingerprint, read_transactions, read_users, write_text_inputs

TOP_DRIVERS = 7
TOP_GLOBAL_FEATURES = 12


def build_cohort_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature job: features per cohort plus home cluster, both cohorts."""
    return pipeline_for(spark, data_dir).build_features().select("client_id", "cohort", *MODEL_COLUMNS)


def train_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job; returns the scaler table (forest saved beside it)."""
    return pipeline_for(spark, data_dir).train()["scaler"].select("position", "feature", "mean", "scale")


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node table of the 100-tree isolation forest fitted on train users."""
    return pipeline_for(spark, data_dir).train()["forest"]


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean path length and raw score of every test user."""
    return pipeline_for(spark, data_dir).anomaly_scores().select("client_id", "expected_path_length", "raw_score")


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tree Shapley values of the mean path length per test user."""
    return pipeline_for(spark, data_dir).attributions().select("client_id", "feature", "attribution", "base_value")


def _unscaled_long(features: DataFrame) -> DataFrame:
    return features.select(
        "client_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("position"), F.col(c).cast("double").alias("feature_value"))
                    for i, c in enumerate(MODEL_COLUMNS)
                ]
            )
        ).alias("s"),
    ).select("client_id", "s.position", "s.feature_value")


def explanation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions paired with feature names and unscaled feature values."""
    p = pipeline_for(spark, data_dir)
    attr = p.attributions()
    values = _unscaled_long(p.features("test"))
    return attr.join(values, ["client_id", "position"]).select(
        "client_id", F.col("position").cast("int"), "feature", "feature_value", "attribution", "base_value"
    )


def top_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test user: the seven strongest attributions and the summed rest."""
    rows = explanation_rows(spark, data_dir)
    # Sixteen rows per user: small per-user windows.
    w = Window.partitionBy("client_id").orderBy(F.desc(F.abs("attribution")), F.asc("position"))
    ranked = rows.withColumn("r", F.row_number().over(w))
    top = ranked.where(F.col("r") <= TOP_DRIVERS).select(
        "client_id", F.col("r").alias("step"), "feature", "feature_value", "attribution", "base_value"
    )
    n_rest = len(MODEL_COLUMNS) - TOP_DRIVERS
    rest = (
        ranked.where(F.col("r") > TOP_DRIVERS)
        .groupBy("client_id")
        .agg(F.sum("attribution").alias("attribution"), F.first("base_value").alias("base_value"))
        .select(
            "client_id",
            F.lit(TOP_DRIVERS + 1).alias("step"),
            F.lit(f"{n_rest} other features").alias("feature"),
            F.lit(None).cast("double").alias("feature_value"),
            "attribution",
            "base_value",
        )
    )
    steps = top.unionByName(rest)
    run = Window.partitionBy("client_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        "client_id",
        F.col("step").cast("int"),
        "feature",
        "feature_value",
        "attribution",
        (F.col("base_value") + F.sum("attribution").over(run)).alias("cumulative"),
    )


def global_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve features with the largest mean absolute attribution."""
    attr = pipeline_for(spark, data_dir).attributions()
    imp = attr.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    top = imp.orderBy(F.desc("mean_abs_attribution"), F.asc("feature")).limit(TOP_GLOBAL_FEATURES)
    # At most sixteen features: a tiny window.
    w = Window.orderBy(F.desc("mean_abs_attribution"), F.asc("feature"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs_attribution")


def score_test_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring job's risk profiles, one row per test user."""
    return pipeline_for(spark, data_dir).score().select(
        "client_id",
        "raw_score",
        "base_risk",
        "discount",
        "adjusted_risk",
        "risk_score",
        "reasons",
        "risk_band",
        "decision",
        "notice_base",
        "notice_adjusted",
    )


def decide_loan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct loan request decided against the scored test cohort."""
    return pipeline_for(spark, data_dir).decide()


def threshold_acceptance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected test users for every threshold 0..100."""
    profiles = pipeline_for(spark, data_dir).score()
    hist = profiles.groupBy(F.col("risk_score").alias("t")).agg(F.count(F.lit(1)).alias("cnt"))
    grid = spark.range(0, 101).select(F.col("id").cast("int").alias("t"))
    # 101 thresholds: a bounded histogram and running sum.
    dense = grid.join(F.broadcast(hist), "t", "left").select("t", F.coalesce("cnt", F.lit(0)).alias("cnt"))
    below = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(F.lit(1))
    out = dense.select(
        F.col("t").alias("threshold"),
        F.coalesce(F.sum("cnt").over(below), F.lit(0)).cast("bigint").alias("accepted"),
        F.sum("cnt").over(everyone).cast("bigint").alias("n"),
    )
    return out.select(
        "threshold",
        "accepted",
        (F.col("n") - F.col("accepted")).alias("rejected"),
        F.when(F.col("n") > 0, F.col("accepted") / F.col("n")).alias("accept_share"),
    )


def risk_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test users per risk band and decision at the default threshold."""
    profiles = pipeline_for(spark, data_dir).score()
    return profiles.groupBy("risk_band", "decision").agg(F.count(F.lit(1)).alias("users"))


def geo_cluster_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test users, mean risk score and rejection share per home cluster."""
    p = pipeline_for(spark, data_dir)
    j = p.features("test").select("client_id", "geo_cluster").join(p.score(), "client_id")
    return j.groupBy("geo_cluster").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("risk_score").alias("mean_risk_score"),
        F.avg((F.col("decision") == "REJECT").cast("double")).alias("reject_share"),
    )


def holdout_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test user ids, read back from the written list file."""
    p = pipeline_for(spark, data_dir)
    p.build_features()
    return p.holdout_ids()


def model_tables_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save centroids, scaler and forest to a new folder, load them back, and
    report per table its rows and whether the loaded rows equal the saved."""
    p = pipeline_for(spark, data_dir)
    p.train()
    models = {name: spark.read.parquet(p.path(name)) for name in model_store.MODEL_TABLES}
    folder = scratch_path(spark, "model-tables")
    model_store.save_models(models, folder)
    loaded = model_store.load_models(spark, folder)
    rows = []
    for name in model_store.MODEL_TABLES:
        a, b = models[name], loaded[name]
        same = a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0
        rows.append((name, b.count(), same))
    return spark.createDataFrame(rows, "model_table string, rows bigint, round_trip_equal boolean")


def run_credit_risk_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four jobs in order, resuming finished stages; returns the decisions."""
    return pipeline_for(spark, data_dir).run()


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display fields of every card holder."""
    inp = load_inputs(spark, data_dir)
    return scoring.profile_summary(inp.users)


def lookup_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk profile and display fields of the holders named in loan requests.

    Scores come from the whole scored test cohort; the lookup only selects.
    """
    p = pipeline_for(spark, data_dir)
    wanted = p.inputs.raw_loan_requests.select(F.col("client_id").cast("bigint")).distinct()
    prof = p.score().select("client_id", "risk_score", "risk_band", "reasons")
    disp = scoring.profile_summary(p.inputs.users).select("client_id", "income_text", "debt_text", "coordinates_text")
    return wanted.join(prof, "client_id", "left").join(disp, "client_id", "left")


def user_risk_profiles(spark: SparkSession, data_dir: str, client_ids: Iterable[int] | None = None) -> DataFrame:
    """Everything that explains the scores of chosen holders, one row per distinct id.

    Without ``client_ids``, the whole test cohort. Scores are ranks in that cohort, whoever is
    chosen; ids outside it have NULL scores, and ids without a holder record NULL display fields.
    ``explanation`` lists the model features in order: value and effect on the mean path length.
    """
    p = pipeline_for(spark, data_dir)
    if client_ids is None:
        p.build_features()
        wanted = p.holdout_ids().select("client_id").distinct()
    else:
        wanted = spark.createDataFrame([(int(i),) for i in set(client_ids)], "client_id bigint")
    chosen = p.attributions().join(wanted, "client_id", "left_semi").join(_unscaled_long(p.features(TEST)), ["client_id", "position"])
    steps = F.array_sort(F.collect_list(F.struct("position", "feature", "feature_value", "attribution")))
    explained = chosen.groupBy("client_id").agg(
        F.first("base_value").alias("base_value"),
        F.transform(steps, lambda s: F.struct(s["feature"].alias("feature"), s["feature_value"].alias("feature_value"), s["attribution"].alias("attribution"))).alias("explanation"),
    )
    scores = p.score().select("client_id", "risk_score", "risk_band", "reasons", "decision")
    joined = wanted.join(scores, "client_id", "left").join(explained, "client_id", "left")
    return joined.join(scoring.profile_summary(p.inputs.users), "client_id", "left")


def _active_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids over all active users, written once as a table and reread."""
    inp = load_inputs(spark, data_dir)

    def fit() -> DataFrame:
        path = run_folder(spark, "geo", input_fingerprint(spark, data_dir)) + "/centroids"
        model_store.write_table(geo.fit_geo_clusters(inp.active), path)
        return spark.read.parquet(path)

    return inp._memo("centroids_all", fit)


def fit_geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten home-location centroids over active users, best of ten restarts."""
    return _active_centroids(spark, data_dir)


def assign_geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fitted centroid per active user; NULL without coordinates."""
    inp = load_inputs(spark, data_dir)
    cents = _active_centroids(spark, data_dir)
    return geo.assign_geo_clusters(inp.active, cents).select(
        "client_id", "geo_cluster", "centroid_latitude", "centroid_longitude"
    )


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of the fifteen features, one cohort."""
    inp = load_inputs(spark, data_dir)
    return scaling.fit_scaler(_final(inp), FEATURE_COLUMNS)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature of every active user, standardised, as a long table."""
    inp = load_inputs(spark, data_dir)
    f = _final(inp)
    params = scaling.scaler_params(scaling.fit_scaler(f, FEATURE_COLUMNS))
    return f.select(
        "client_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("feature"),
                        F.col(name).cast("double").alias("value"),
                        ((F.col(name).cast("double") - F.lit(mean)) / F.lit(scale)).alias("scaled_value"),
                    )
                    for _, name, mean, scale in params
                ]
            )
        ).alias("s"),
    ).select("client_id", "s.feature", "s.value", "s.scaled_value")


def _text_inputs(spark: SparkSession, data_dir: str) -> str:
    """Write the raw tables as the text files that the jobs also accept; returns their folder."""
    inp = load_inputs(spark, data_dir)
    folder = run_folder(spark, "text-inputs", input_fingerprint(spark, data_dir))
    # Only the columns that scoring needs; any others would be ignored.
    transactions = inp.raw_transactions.select(*TRANSACTION_COLUMNS)
    write_text_inputs({"card_transactions": transactions, "card_users": inp.raw_users, "mcc_codes": inp.raw_mcc}, folder)
    return folder


def score_text_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Run features, training and scoring on two headed CSV files and one JSON object.

    Fails before any work if a required column is missing or a category code is no
    whole number. Writes each cohort's features as CSV and the test users' ids as one JSON list under ``out_dir``.
    """
    pipe = CreditRiskPipeline(spark, folder)
    read_transactions(spark, folder)
    read_users(spark, folder)
    pipe.inputs.mcc.agg(F.max("mcc")).first()
    features = pipe.build_features()
    for cohort in (TRAIN, TEST):
        model_store.write_table(features.where(F.col("cohort") == cohort).drop("cohort"), f"{out_dir}/{cohort}_features.csv", fmt="csv")
    model_store.write_id_list(features.where(F.col("cohort") == TEST), f"{out_dir}/test_user_ids.json")
    return pipe.score()


def score_from_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the test cohort from text copies of the raw tables, equal to those from the tables."""
    folder = _text_inputs(spark, data_dir)
    scored = score_text_files(spark, folder, f"{folder}/output")
    return scored.select("client_id", "raw_score", "base_risk", "discount", "risk_score", "decision")
