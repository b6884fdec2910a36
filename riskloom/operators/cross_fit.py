"""Cross-fitting: every user is scored by a model that never saw them.

Users fall into folds of equal size. Each fold is the test cohort of one model, whose
train cohort is everyone else. All models are built together: rows carry the number
of their model, so features, scalers, samples, trees and scores of all folds take one
pass each, not one per fold. Only the home clusters are fitted model by model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from riskloom.functions.ranks import DEFAULT_RANK_SETTINGS, RankSettings, row_positions
from riskloom.operators import geo, isolation
from riskloom.operators.features import MODEL_COLUMNS, features_of_clients
from riskloom.operators.scoring import score_cohort
from riskloom.operators.split import TEST, TRAIN, split_draw
from riskloom.session import materialize

BY = ["model", "cohort"]


def assign_folds(users: DataFrame, n_folds: int = 5, seed: int = 42, settings: RankSettings = DEFAULT_RANK_SETTINGS) -> DataFrame:
    """``client_id, fold``: users in the order of a seeded hash, dealt out in turn."""
    drawn = users.select("client_id").withColumn("_u", split_draw(F.col("client_id"), seed))
    return row_positions(drawn, ["_u", "client_id"], settings).select("client_id", (F.col("position") % n_folds).cast("int").alias("fold"))


def _in_every_model(users: DataFrame, n_folds: int) -> DataFrame:
    """Each user once per model: in the test cohort of their own fold's, else in the train cohort."""
    models = users.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
    return models.withColumn("cohort", F.when(F.col("model") == F.col("fold"), TEST).otherwise(TRAIN)).drop("fold")


def _home_clusters(users: DataFrame, n_folds: int, n_clusters: int, restarts: int, seed: int) -> DataFrame:
    """``model, client_id, geo_cluster`` by centroids fitted on each model's train cohort."""

    def fit(model: int) -> list[tuple[int, float, float]]:
        train = users.where((F.col("model") == model) & (F.col("cohort") == TRAIN))
        return [tuple(r) for r in geo.fit_geo_clusters(train, n_clusters, restarts, seed).collect()]

    with ThreadPoolExecutor(max_workers=n_folds) as pool:
        centroids = list(pool.map(fit, range(n_folds)))
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    nearest = F.coalesce(*[F.when(F.col("model") == m, geo.nearest_centroid(lat, lon, c).geo_cluster) for m, c in enumerate(centroids)])
    return users.select("model", "client_id", nearest.alias("geo_cluster"))


def _scaled(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns standardised with the moments of their model's train cohort; NULL gives 0."""
    moments = [f(F.col(c).cast("double")).alias(f"{kind}_{c}") for c in columns for kind, f in (("mean", F.avg), ("sd", F.stddev_pop))]
    # one row per model
    train = F.broadcast(features.where(F.col("cohort") == TRAIN).groupBy("model").agg(*moments))
    scale = lambda c: F.when(F.col(f"sd_{c}") > 0, F.col(f"sd_{c}")).otherwise(1.0)
    z = lambda c: F.coalesce((F.col(c).cast("double") - F.col(f"mean_{c}")) / scale(c), F.lit(0.0)).alias(c)
    return features.join(train, "model").select("model", "cohort", "client_id", *map(z, columns))


def _anomaly_scores(scaled: DataFrame, columns: Sequence[str], nodes: pd.DataFrame, n_trees: int) -> DataFrame:
    """``model, client_id, raw_score``, each row by its own model's trees."""
    columns = list(columns)
    forests = {int(m): isolation.Forest(part, len(columns)) for m, part in nodes.groupby(nodes["tree_id"] // n_trees)}

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model, rows in batch.groupby("model"):
                forest = forests[int(model)]
                scores = forest.raw_scores(forest.path_lengths(rows[columns].to_numpy(dtype=float)))
                yield pd.DataFrame({"model": rows["model"], "client_id": rows["client_id"], "raw_score": scores})

    return scaled.select("model", "client_id", *columns).mapInPandas(score, "model int, client_id bigint, raw_score double")


def cross_fitted_scores(
    clients: DataFrame,
    users: DataFrame,
    n_folds: int = 5,
    seed: int = 42,
    n_clusters: int = 10,
    cluster_restarts: int = 10,
    n_trees: int = 100,
    max_samples: int = 256,
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
) -> DataFrame:
    """Risk profiles of all ``users``, each held out of the model that scores them.

    ``clients`` are per-client totals (``client_activity`` without cohorts) and
    ``users`` the prepared users. Returns ``fold`` and the columns of ``score_cohort``;
    ranks and the discipline threshold are taken within the fold.
    """
    folds = materialize(assign_folds(users, n_folds, seed, settings), "folds")
    people = materialize(_in_every_model(users.join(folds, "client_id"), n_folds), "users-by-model")
    homes = _home_clusters(people, n_folds, n_clusters, cluster_restarts, seed)
    totals = clients.join(people.select("client_id", *BY), "client_id")
    features = features_of_clients(totals, people, BY, settings).join(homes, ["model", "client_id"])
    features = materialize(features.select(*BY, "client_id", *MODEL_COLUMNS), "features-by-model")

    scaled = materialize(_scaled(features, MODEL_COLUMNS), "scaled-by-model")
    train = scaled.where(F.col("cohort") == TRAIN)
    fewest = train.groupBy("model").count().agg(F.min("count")).first()[0] or 0
    nodes = isolation.fit_isolation_forest(train, MODEL_COLUMNS, n_trees, max_samples, seed, F.col("model") * n_trees, fewest)
    # at most n_folds * n_trees * (2 * max_samples - 1) nodes
    scores = _anomaly_scores(scaled.where(F.col("cohort") == TEST), MODEL_COLUMNS, nodes.toPandas(), n_trees)
    scores = materialize(scores, "cross-fitted-scores")
    held_out = features.where(F.col("cohort") == TEST)
    return score_cohort(scores, held_out, ["model"], settings).withColumnRenamed("model", "fold")
