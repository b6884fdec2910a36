"""Cohort membership and the cleaned user table the features read."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riskloom.functions.ranks import DEFAULT_RANK_SETTINGS, RankSettings, exact_quantiles


def transacting_clients(txns: DataFrame) -> DataFrame:
    """Distinct client ids of valid transactions (partial aggregation first)."""
    return txns.select("client_id").distinct()


def active_users(users: DataFrame, txns: DataFrame) -> DataFrame:
    """Card holders with at least one valid transaction.

    A semi join: ids without a holder row produce nothing, and each holder
    appears once however many transactions it has.
    """
    return users.join(transacting_clients(txns), "client_id", "left_semi")


def income_medians(active: DataFrame, settings: RankSettings = DEFAULT_RANK_SETTINGS) -> DataFrame:
    """Exact medians of yearly and per-capita income over active users.

    NULL (missing or unparseable) values are ignored; an even count gives the
    mean of the two middle values. One row; NULL where nothing parsed.
    """
    q = exact_quantiles(
        active.select(
            F.col("yearly_income").cast("double").alias("yearly_income"),
            F.col("per_capita_income").cast("double").alias("per_capita_income"),
            F.lit("all").alias("_g"),
        ),
        ["yearly_income", "per_capita_income"],
        [0.5],
        by=["_g"],
        settings=settings,
    )
    return q.agg(
        F.max(F.when(F.col("feature") == "yearly_income", F.col("value"))).alias("yearly_income_median"),
        F.max(F.when(F.col("feature") == "per_capita_income", F.col("value"))).alias("per_capita_income_median"),
    )


def prepare_users(active: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill missing incomes with the medians and missing debt with 0.

    Missing or unparseable debt becomes 0 and so counts as debt-free later, a
    deliberate parity with the scoring rules. Money becomes doubles equal to
    the parsed decimals.
    """
    m = medians.first()
    yim = m["yearly_income_median"] if m else None
    pcm = m["per_capita_income_median"] if m else None
    return active.select(
        "client_id",
        "current_age",
        F.coalesce(F.col("yearly_income").cast("double"), F.lit(yim).cast("double")).alias("yearly_income"),
        F.coalesce(F.col("per_capita_income").cast("double"), F.lit(pcm).cast("double")).alias("per_capita_income"),
        F.coalesce(F.col("total_debt").cast("double"), F.lit(0.0)).alias("total_debt"),
        "latitude",
        "longitude",
    )
