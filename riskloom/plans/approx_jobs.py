"""Approximate counterparts of exact statistics, with stated error bounds.

Each uses a mergeable sketch built with partial aggregation, so the work is
one pass over the data and the state per task is bounded by the sketch size,
not by the number of distinct values.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.functions.columns import month_of
from riskloom.operators.features import CLIP_PROBS, CLIPPED_COLUMNS
from riskloom.plans.feature_jobs import _ranked
from riskloom.plans.inputs import load_inputs

# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Quantile grid used to locate values for approximate ranks.
RANK_GRID = 4000
# HyperLogLog++ relative standard deviation; 5% is five deviations away.
DISTINCT_RSD = 0.01


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st and 99th percentiles of the three clipped features."""
    inp = load_inputs(spark, data_dir)
    r = _ranked(inp).select(*[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in CLIPPED_COLUMNS])
    probs = F.array(*[F.lit(p) for p in CLIP_PROBS])
    q = r.agg(*[F.percentile_approx(c, probs, QUANTILE_ACCURACY).alias(c) for c in CLIPPED_COLUMNS])
    rows = q.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.lit(p).alias("prob"), F.col(c)[i].alias("value"))
                    for c in CLIPPED_COLUMNS
                    for i, p in enumerate(CLIP_PROBS)
                ]
            )
        ).alias("s")
    )
    return rows.select("s.feature", "s.prob", "s.value")


def approx_distinct_clients_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct transacting clients per UTC month."""
    inp = load_inputs(spark, data_dir)
    t = inp.transactions.where(F.col("transaction_time").isNotNull())
    return t.groupBy(month_of(F.col("transaction_time")).alias("month")).agg(
        F.approx_count_distinct("client_id", DISTINCT_RSD).cast("double").alias("clients_estimate")
    )


def approx_income_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of parsed yearly income over active users."""
    inp = load_inputs(spark, data_dir)
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    q = inp.active.agg(
        F.percentile_approx(
            F.col("yearly_income").cast("double"), F.array(*[F.lit(p) for p in probs]), QUANTILE_ACCURACY
        ).alias("q")
    )
    return q.select(F.posexplode("q").alias("i", "income")).select(
        ((F.col("i") + 1) / 10.0).alias("prob"), F.col("income").cast("double")
    )


def approx_income_pct_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based percentile ranks of income and debt for large cohorts.

    A grid of ``RANK_GRID + 1`` approximate quantiles per column (one bounded
    aggregate) locates every value: the grid points below v and at or below v
    bracket its rank, and their midpoint is the average-tie rank. The lookup
    is a binary search (``Bucketizer``) over the distinct grid values plus
    literal arrays of cumulative counts, all in the JVM. Rank error stays
    under 1 / (2 grid) plus the quantile error. Equal values always get
    equal ranks.
    """
    inp = load_inputs(spark, data_dir)
    users = inp.prepared_users.select(
        "client_id", F.col("yearly_income").cast("double").alias("inc"), F.col("total_debt").cast("double").alias("debt")
    )
    probs = F.array(*[F.lit(i / RANK_GRID) for i in range(RANK_GRID + 1)])
    row = users.agg(
        F.percentile_approx("inc", probs, QUANTILE_ACCURACY).alias("gi"),
        F.percentile_approx("debt", probs, QUANTILE_ACCURACY).alias("gd"),
        F.count("inc").alias("ni"),
        F.count("debt").alias("nd"),
    ).first()
    located = users
    out = []
    for col, grid, n, name in (("inc", row["gi"], row["ni"], "income_pct_rank"), ("debt", row["gd"], row["nd"], "debt_pct_rank")):
        located, rank = _grid_rank(located, col, [float(g) for g in (grid or [])], max(int(n), 1))
        out.append(rank.alias(name))
    return located.select("client_id", *out)


def _grid_rank(df: DataFrame, col: str, grid: list[float], n: int):
    """Approximate average-tie rank of ``col`` from a sorted quantile grid."""
    if not grid:
        return df, F.lit(None).cast("double")
    values, counts = np.unique(np.asarray(grid), return_counts=True)
    steps = float(len(grid) - 1) or 1.0
    # Bucket j holds v in [splits[j], splits[j+1]) with splits = -inf, values..., +inf.
    at_or_below = np.concatenate([[0], np.cumsum(counts)])
    bucket = f"_b_{col}"
    filled = f"_f_{col}"
    df = df.withColumn(filled, F.coalesce(F.col(col), F.lit(0.0)))
    df = Bucketizer(
        splits=[-math.inf, *values.tolist(), math.inf], inputCol=filled, outputCol=bucket, handleInvalid="keep"
    ).transform(df).drop(filled)
    j = F.col(bucket).cast("int")
    le = F.element_at(F.array(*[F.lit(int(c)) for c in at_or_below]), j + 1)
    lower = F.element_at(F.array(F.lit(None).cast("double"), *[F.lit(float(v)) for v in values]), j + 1)
    mult = F.element_at(F.array(F.lit(0), *[F.lit(int(c)) for c in counts]), j + 1)
    lt = le - F.when(F.col(col) == lower, mult).otherwise(F.lit(0))

    def share(c):
        return F.least(F.greatest((c - 0.5) / steps, F.lit(0.0)), F.lit(1.0))

    rank = F.when(F.col(col).isNotNull(), F.least((share(lt) + share(le)) / 2.0 + 0.5 / n, F.lit(1.0)))
    return df, rank


def approx_top_merchants(spark: SparkSession, data_dir: str, min_share: float = 0.005) -> DataFrame:
    """Heavy-hitter merchants (at least ``min_share`` of valid rows).

    Spark's frequent-items sketch (one pass, bounded state per task) returns
    every merchant above a support of ``0.8 * min_share``, possibly with false
    positives; at most ``1 / support`` candidates reach the driver. Their rows
    are then counted exactly with a broadcast semi-join, so every merchant at
    ``min_share`` is reported with its exact count and no other is.
    """
    inp = load_inputs(spark, data_dir)
    t = inp.transactions.select("merchant_id")
    support = 0.8 * min_share
    found = t.stat.freqItems(["merchant_id"], support).first()[0] or []
    candidates = spark.createDataFrame([(int(m),) for m in found if m is not None], "merchant_id bigint")
    counts = t.join(F.broadcast(candidates), "merchant_id", "left_semi").groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("c")
    )
    total = t.agg(F.count(F.lit(1)).alias("n")).withColumn("_k", F.lit(1))
    counts = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return counts.where(F.col("c") >= F.lit(min_share) * F.col("n")).select(
        "merchant_id", F.col("c").cast("bigint").alias("txn_count_estimate")
    )


