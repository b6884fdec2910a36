"""The fifteen behavioural model features, per cohort.

Every cohort-wide statistic (month axis, latest time, ranks, clip bounds) is
computed within the cohort given by the ``by`` columns, so train and test are
built in one pass and never see each other. The order of operations is:
raw values and ratios, percentile ranks, NULL to 0, ``ln(1 + x)`` on five
columns, then clipping three columns to their cohort's 1st and 99th
percentiles (computed on the filled values, zeros included).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from riskloom.functions.columns import EPSILON, log_compress
from riskloom.functions.ranks import (
    DEFAULT_RANK_SETTINGS,
    RankSettings,
    exact_quantiles,
    percent_ranks,
    quantile_columns,
)
from riskloom.operators.activity import calendar_from_clients, client_activity, client_features_raw
from riskloom.session import materialize

FEATURE_COLUMNS = (
    "txn_sum",
    "txn_mean",
    "txn_count",
    "txn_max",
    "spending_cv",
    "txn_regularity_days",
    "days_since_last_txn",
    "dti_ratio",
    "estimated_savings_rate",
    "distress_txn_count",
    "gambling_spend_ratio",
    "is_debt_free",
    "high_savings_behavior",
    "financial_discipline_score",
    "age_cushion_interaction",
)
MODEL_COLUMNS = (*FEATURE_COLUMNS, "geo_cluster")
LOGGED_COLUMNS = ("txn_sum", "txn_mean", "txn_max", "dti_ratio", "spending_cv")
CLIPPED_COLUMNS = ("financial_discipline_score", "age_cushion_interaction", "txn_regularity_days")
CLIP_PROBS = (0.01, 0.99)
FEATURE_TYPES = {
    "txn_count": "bigint",
    "days_since_last_txn": "bigint",
    "distress_txn_count": "bigint",
    "is_debt_free": "int",
    "high_savings_behavior": "int",
}


def age_risk(age) -> F.Column:
    """``max(0, 30 - age) + 1.5 max(0, age - 60)``; a missing age gives 0."""
    young = F.greatest(F.lit(0.0), F.lit(30.0) - age)
    old = F.greatest(F.lit(0.0), age - F.lit(60.0))
    return F.coalesce(young + 1.5 * old, F.lit(0.0))


def raw_user_features(days: DataFrame, users: DataFrame, by: Sequence[str]) -> DataFrame:
    """Raw (unfilled, unlogged, unclipped) per-user values of one or more cohorts.

    ``days`` is the day summary of the cohorts' valid transactions and
    ``users`` the prepared users; both carry the ``by`` columns.
    """
    # The client-level table is holder-sized; writing it once means the day
    # rows are shuffled a single time for both the totals and the calendar.
    return raw_features_of_clients(materialize(client_activity(days, by), "client-activity"), users, by)


def raw_features_of_clients(clients: DataFrame, users: DataFrame, by: Sequence[str]) -> DataFrame:
    """``raw_user_features`` from written per-client totals (``client_activity``)."""
    by = list(by)
    calendar = calendar_from_clients(clients, by)
    raw = client_features_raw(clients, calendar, by)
    u = users.select(*by, "client_id", "current_age", "yearly_income", "total_debt")
    f = u.join(raw, [*by, "client_id"], "left")
    income_years = F.col("yearly_income") * F.col("activity_years")
    savings = (income_years - F.col("txn_sum")) / (income_years + EPSILON)
    return f.select(
        "*",
        (F.col("total_debt") / (F.col("yearly_income") + EPSILON)).alias("dti_ratio"),
        savings.alias("estimated_savings_rate"),
        (F.col("total_debt") == 0).cast("int").alias("is_debt_free"),
        F.when(savings > 0.25, 1).otherwise(0).alias("high_savings_behavior"),
        age_risk(F.col("current_age").cast("double")).alias("age_risk"),
    )


def with_rank_features(
    raw: DataFrame, by: Sequence[str], settings: RankSettings = DEFAULT_RANK_SETTINGS, n_rows: int | None = None
) -> DataFrame:
    """Add the rank-based features: discipline score and age-cushion term.

    Spending CV and wants share are rounded to 9 places before ranking so that
    mathematically equal values tie. A user without a wants transaction (or a
    cohort with one month, where CV is NULL) gets discipline 0, the worst
    value: parity with the scoring rules, which reward high discipline.
    """
    by = list(by)
    keyed = raw.select(
        *by,
        "client_id",
        F.round("spending_cv", 9).alias("cv_key"),
        F.round("wants_spend_ratio", 9).alias("wants_key"),
        "yearly_income",
        "total_debt",
    )
    ranks = percent_ranks(
        keyed,
        ["client_id"],
        ["cv_key", "wants_key", "yearly_income", "total_debt"],
        by=by,
        out_names=["cv_rank", "wants_rank", "income_pct_rank", "debt_pct_rank"],
        settings=settings,
        n_rows=n_rows,
    )
    f = raw.join(ranks, [*by, "client_id"], "left")
    discipline = F.coalesce(1 - (F.col("cv_rank") + F.col("wants_rank")) / 2, F.lit(0.0))
    cushion = F.col("income_pct_rank") - F.col("debt_pct_rank")
    return f.select(
        "*",
        discipline.alias("financial_discipline_score"),
        cushion.alias("financial_cushion"),
        (F.col("age_risk") / (cushion + 1)).alias("age_cushion_interaction"),
    )


def clip_bounds(filled: DataFrame, by: Sequence[str], settings: RankSettings, n_rows: int | None = None) -> DataFrame:
    """Per cohort: 1st and 99th percentiles of the three clipped features."""
    q = exact_quantiles(filled, list(CLIPPED_COLUMNS), CLIP_PROBS, by=by, settings=settings, n_rows=n_rows)
    names = {}
    for c in CLIPPED_COLUMNS:
        names[(c, 0.01)] = f"{c}_lo"
        names[(c, 0.99)] = f"{c}_hi"
    return quantile_columns(q, by, names)


def final_features(
    with_ranks: DataFrame, by: Sequence[str], settings: RankSettings = DEFAULT_RANK_SETTINGS, n_rows: int | None = None
) -> DataFrame:
    """NULL to 0, log-compress five columns, clip three to cohort quantiles."""
    by = list(by)
    filled = with_ranks.select(
        *by,
        "client_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast(FEATURE_TYPES.get(c, "double")).alias(c) for c in FEATURE_COLUMNS],
    )
    bounds = clip_bounds(filled, by, settings, n_rows)
    # One bounds row per cohort: a broadcast of bounded size.
    joined = filled.join(F.broadcast(bounds), by, "left")
    out = []
    for c in FEATURE_COLUMNS:
        x = F.col(c)
        if c in LOGGED_COLUMNS:
            x = log_compress(x)
        if c in CLIPPED_COLUMNS:
            x = F.least(F.greatest(x, F.col(f"{c}_lo")), F.col(f"{c}_hi"))
        out.append(x.cast(FEATURE_TYPES.get(c, "double")).alias(c))
    return joined.select(*by, "client_id", *out)


def behavioral_features(
    days: DataFrame,
    users: DataFrame,
    by: Sequence[str],
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
) -> DataFrame:
    """The fifteen final features per user of each cohort in ``by``."""
    return features_of_clients(materialize(client_activity(days, by), "client-activity"), users, by, settings)


def features_of_clients(
    clients: DataFrame, users: DataFrame, by: Sequence[str], settings: RankSettings = DEFAULT_RANK_SETTINGS
) -> DataFrame:
    """The final features from written per-client totals.

    Totals don't depend on the cohort, so a client that belongs to several cohorts
    is summed up once. The raw per-user table is written once to the work folder: ranks, clip
    quantiles and the final projection all reread it.
    """
    by = list(by)
    raw = materialize(raw_features_of_clients(clients, users, by), "raw-features")
    n = raw.count()
    ranked = materialize(with_rank_features(raw, by, settings, n_rows=n), "ranked-features")
    return final_features(ranked, by, settings, n_rows=n)
