"""Default probability from behaviour at the time of a loan request, in two stages.

First, an isolation forest says how unusual the client's behaviour was when the request
arrived. It needs no outcomes, so it learns from all requests. Then a logistic regression
on closed loans turns that score and the features themselves into a probability of default.

Clients, not loans, are held out: a client's loans are alike, so a model that has
seen one of them would look better on the others than it is.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from riskloom.functions.columns import log_compress
from riskloom.operators import isolation, scaling
from riskloom.operators.split import split_draw
from riskloom.session import materialize

#: Features of ``request_features``; amounts and counts are skewed and get compressed.
SKEWED = ("txn_count", "txn_sum", "txn_mean", "txn_max", "txn_regularity_days", "days_since_last_txn", "distress_txn_count")
PLAIN = ("activity_years", "gambling_spend_ratio")
STAGE_ONE = (*SKEWED, *PLAIN)


def default_model(
    requests: DataFrame, loans: DataFrame, held_out_share: float = 0.2, seed: int = 42, n_trees: int = 100, max_samples: int = 256, penalty: float = 10.0
) -> DataFrame:
    """Anomaly score and default probability of every request.

    ``requests`` are rows of ``request_features``, ``loans`` has ``request_id, defaulted``. Returns
    ``request_id, client_id, held_out, raw_score, default_probability, defaulted``. Neither stage learns from
    the requests of held-out clients. ``defaulted`` is NULL for loans that still run. A missing feature
    counts as average. ``penalty`` keeps weights small; it counts for less the more closed loans there
    are. Without any to learn from, probabilities are NULL.
    """
    held_out = split_draw(F.col("client_id"), seed) < held_out_share
    signed = lambda c: F.signum(F.col(c).cast("double")) * log_compress(F.abs(F.col(c).cast("double")))
    known = requests.join(loans.select("request_id", "defaulted"), "request_id", "left")
    known = materialize(
        known.select("request_id", "client_id", held_out.alias("held_out"), "defaulted", *[signed(c).alias(c) for c in SKEWED], *PLAIN), "request-features"
    )
    moments = scaling.fit_scaler(known.where("NOT held_out"), STAGE_ONE)
    scaled = materialize(scaling.scale_columns(known, moments, keep=("request_id", "client_id", "held_out", "defaulted")), "scaled-requests")

    # the forest draws and names rows by ``client_id``; here, a row is a request
    rows = scaled.select(F.col("request_id").alias("client_id"), "held_out", *STAGE_ONE)
    nodes = isolation.fit_isolation_forest(rows.where("NOT held_out"), STAGE_ONE, n_trees, max_samples, seed)
    unusual = isolation.anomaly_scores(rows, STAGE_ONE, isolation.load_forest(nodes, len(STAGE_ONE)))
    scored = scaled.join(unusual.select(F.col("client_id").alias("request_id"), "raw_score"), "request_id")
    points = materialize(scored, "scored-requests")

    out = ["request_id", "client_id", "held_out", "raw_score", "default_probability", "defaulted"]
    closed = points.where("NOT held_out AND defaulted IS NOT NULL").withColumn("label", F.col("defaulted").cast("double"))
    n_closed = closed.count()
    if not n_closed:
        return points.withColumn("default_probability", F.lit(None).cast("double")).select(out)
    vectors = VectorAssembler(inputCols=[*STAGE_ONE, "raw_score"], outputCol="features")
    model = LogisticRegression(family="binomial", regParam=penalty / n_closed, maxIter=50).fit(vectors.transform(closed).select("features", "label"))
    return model.transform(vectors.transform(points)).withColumn("default_probability", vector_to_array("probability")[1]).select(out)
