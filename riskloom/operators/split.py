"""Reproducible train/test split of users, and per-cohort counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from riskloom.functions.ranks import DEFAULT_RANK_SETTINGS, RankSettings, row_positions

TRAIN, TEST = "train", "test"


def split_draw(client_id, seed: int) -> F.Column:
    """A uniform number in [0, 1) fixed by seed and client id (53 hash bits)."""
    h = F.xxhash64(F.lit(seed), client_id)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def split_users(
    users: DataFrame,
    test_size: float = 0.2,
    seed: int = 42,
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
) -> DataFrame:
    """Assign each user to ``train`` or ``test``, unstratified, by user.

    Users are ordered by a seeded hash of their id (ties by id) and exactly
    ``ceil(test_size * n)`` lowest are test. The result depends only on the
    ids and the seed, never on partitioning, unlike ``randomSplit``.
    """
    ids = users.select("client_id")
    n = ids.count()
    k = math.ceil(test_size * n - 1e-9)
    drawn = ids.withColumn("_u", split_draw(F.col("client_id"), seed))
    pos = row_positions(drawn, ["_u", "client_id"], settings, n_rows=n)
    return pos.select(
        "client_id", F.when(F.col("position") < k, F.lit(TEST)).otherwise(F.lit(TRAIN)).alias("cohort")
    )


def cohort_counts(assignment: DataFrame, txns: DataFrame) -> DataFrame:
    """Users and valid transactions per cohort; unknown clients are in none.

    Transactions are counted per client first (partial aggregation), so the
    join sees one row per client however skewed the activity.
    """
    per_client = txns.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    j = assignment.join(per_client, "client_id", "left")
    out = j.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("transactions")
    )
    return out.select("cohort", F.col("users").cast("bigint"), "transactions")
