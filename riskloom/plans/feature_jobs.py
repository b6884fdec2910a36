"""Feature queries over one data folder, all active users as one cohort.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. They are
the building blocks of the feature job, exposed one by one so each can be
inspected and tested against a plain SQL statement of what it computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riskloom.functions.ranks import exact_quantiles, percent_ranks
from riskloom.operators import activity
from riskloom.operators.features import (
    CLIP_PROBS,
    CLIPPED_COLUMNS,
    FEATURE_COLUMNS,
    final_features,
    raw_user_features,
    with_rank_features,
)
from riskloom.operators.scoring import risk_discounts as discount_rules
from riskloom.operators.split import cohort_counts as count_cohorts
from riskloom.operators.split import split_users as split_active_users
from riskloom.plans.inputs import Inputs, load_inputs
from riskloom.session import materialize

BY = ["cohort"]


def _raw(inp: Inputs) -> DataFrame:
    """Raw per-user values, one cohort, written once and reread."""
    return inp._memo(
        "raw_one",
        lambda: materialize(
            raw_user_features(inp.cohort_days(inp.one_cohort), inp.prepared_users.join(inp.one_cohort, "client_id"), BY),
            "raw-one-cohort",
        ),
    )


def _ranked(inp: Inputs) -> DataFrame:
    return inp._memo(
        "ranked_one", lambda: materialize(with_rank_features(_raw(inp), BY, inp.settings), "ranked-one-cohort")
    )


def _final(inp: Inputs) -> DataFrame:
    return inp._memo(
        "final_one", lambda: materialize(final_features(_ranked(inp), BY, inp.settings), "features-one-cohort")
    )


def txn_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active user: sum, mean, count and max of signed amounts."""
    inp = load_inputs(spark, data_dir)
    c = activity.client_activity(inp.cohort_days(inp.one_cohort), BY)
    return c.select(
        "client_id",
        F.col("txn_sum").cast("double").alias("txn_sum"),
        (F.col("txn_sum").cast("double") / F.col("txn_count")).alias("txn_mean"),
        F.col("txn_count").cast("bigint").alias("txn_count"),
        F.col("txn_max").cast("double").alias("txn_max"),
    )


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net spend per active user and UTC month with at least one timed row."""
    inp = load_inputs(spark, data_dir)
    m = activity.monthly_spend(inp.transactions)
    return m.join(inp.active.select("client_id"), "client_id", "left_semi").select(
        "client_id", "month", "spend", F.col("txn_count").cast("bigint")
    )


def monthly_spend_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-by-month spend over the cohort's observed months, zero-filled.

    The output is users times months by definition. The month axis has at
    most one row per calendar month of the cohort's span and is broadcast.
    """
    inp = load_inputs(spark, data_dir)
    sparse = activity.monthly_spend(inp.transactions).join(inp.active.select("client_id"), "client_id", "left_semi")
    axis = sparse.select("month").distinct().withColumn("cohort", F.lit("all"))
    users = inp.one_cohort
    grid = users.join(F.broadcast(axis), "cohort")
    return grid.join(sparse.select("client_id", "month", "spend"), ["client_id", "month"], "left").select(
        "client_id", "month", F.coalesce(F.col("spend"), F.lit(0).cast("decimal(28,2)")).alias("spend")
    )


def spending_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of variation of monthly spend over the month axis, raw."""
    return _raw(load_inputs(spark, data_dir)).select("client_id", "spending_cv")


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days since the client's previous transaction, per timed row of an active user.

    The few clients without a holder row are left out by name, so the transactions
    needn't be shuffled to meet the active users.
    """
    inp = load_inputs(spark, data_dir)
    active = inp.active.select("client_id")
    strangers = materialize(inp.days.select("client_id").distinct().join(active, "client_id", "left_anti"), "strangers")
    known = inp.transactions.where(F.col("client_id").isNotNull()).join(strangers, "client_id", "left_anti")
    return activity.transaction_gaps(known, inp.days.join(strangers, "client_id", "left_anti"))


def txn_regularity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the floored gaps between consecutive transactions, unclipped."""
    return _raw(load_inputs(spark, data_dir)).select("client_id", "txn_regularity_days")


def days_since_last_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from the user's last transaction to the cohort's last."""
    return _raw(load_inputs(spark, data_dir)).select("client_id", "days_since_last_txn")


def activity_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from first to last transaction, and that over 365.25."""
    return _raw(load_inputs(spark, data_dir)).select("client_id", "activity_days", "activity_years")


def category_spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distress count and gambling and discretionary shares of net spend."""
    return _raw(load_inputs(spark, data_dir)).select(
        "client_id",
        F.coalesce(F.col("distress_txn_count"), F.lit(0)).cast("bigint").alias("distress_txn_count"),
        "gambling_spend_ratio",
        "wants_spend_ratio",
    )


def debt_and_savings_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debt-to-income, savings rate, and the debt-free and high-savings flags."""
    return _raw(load_inputs(spark, data_dir)).select(
        "client_id", "dti_ratio", "estimated_savings_rate", "is_debt_free", "high_savings_behavior"
    )


def income_debt_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-tie percentile ranks of income and debt, and their difference."""
    inp = load_inputs(spark, data_dir)
    users = inp.prepared_users.withColumn("cohort", F.lit("all"))
    r = percent_ranks(
        users,
        ["client_id"],
        ["yearly_income", "total_debt"],
        by=BY,
        out_names=["income_pct_rank", "debt_pct_rank"],
        settings=inp.settings,
    )
    return r.select(
        "client_id",
        "income_pct_rank",
        "debt_pct_rank",
        (F.col("income_pct_rank") - F.col("debt_pct_rank")).alias("financial_cushion"),
    )


def financial_discipline_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discipline from spending-stability and discretionary-share ranks."""
    return _ranked(load_inputs(spark, data_dir)).select("client_id", "financial_discipline_score")


def age_cushion_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age risk over financial cushion plus one, unclipped."""
    return _ranked(load_inputs(spark, data_dir)).select("client_id", "age_risk", "age_cushion_interaction")


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1st and 99th percentiles of the three clipped features."""
    inp = load_inputs(spark, data_dir)
    r = _ranked(inp).select(*BY, *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in CLIPPED_COLUMNS])
    q = exact_quantiles(r, list(CLIPPED_COLUMNS), CLIP_PROBS, by=BY, settings=inp.settings)
    return q.select("feature", "prob", "value")


def behavioral_features_one_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen final features, all active users as one cohort."""
    return _final(load_inputs(spark, data_dir)).select("client_id", *FEATURE_COLUMNS)


def readme_extra_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distress flag and savings rate times discipline (not model inputs)."""
    f = _final(load_inputs(spark, data_dir))
    return f.select(
        "client_id",
        (F.col("distress_txn_count") > 0).cast("int").alias("high_risk_behavior_flag"),
        (F.col("estimated_savings_rate") * F.col("financial_discipline_score")).alias("savings_x_discipline"),
    )


def risk_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based risk discount and its reasons, one cohort."""
    inp = load_inputs(spark, data_dir)
    f = _final(inp)
    return discount_rules(f, BY, inp.settings).select("client_id", "discount", "capped_discount", "reasons")


def unstable_spenders(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` active users with the highest spending CV (a top-k report)."""
    raw = _raw(load_inputs(spark, data_dir))
    order = [F.desc(F.round("spending_cv", 9)), F.asc("client_id")]
    best = raw.where(F.col("spending_cv").isNotNull()).orderBy(*order).limit(top)
    # At most ``top`` rows remain, so this window is tiny.
    w = Window.orderBy(*order)
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "client_id", "txn_count", "spending_cv", "dti_ratio"
    )


def split_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users split 80/20 into train and test by seed 42."""
    inp = load_inputs(spark, data_dir)
    return split_active_users(inp.active, settings=inp.settings)


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and valid transactions per cohort after the split."""
    inp = load_inputs(spark, data_dir)
    return count_cohorts(split_active_users(inp.active, settings=inp.settings), inp.transactions)
