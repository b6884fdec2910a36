"""From anomaly scores to rule-adjusted risk scores and loan decisions.

Risk is a rank within the scored cohort, not a probability of default: adding
users changes existing scores. Rule discounts reward debt-free users, high
savers and the most disciplined quarter of the cohort. Missing or unparseable
debt counts as debt-free, a deliberate parity with the original scoring
rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from riskloom.functions.ranks import DEFAULT_RANK_SETTINGS, RankSettings, exact_quantiles, value_positions

DEBT_FREE_DISCOUNT = 0.40
HIGH_SAVINGS_DISCOUNT = 0.25
HIGH_DISCIPLINE_DISCOUNT = 0.15
MAX_DISCOUNT = 0.75
DISCIPLINE_QUANTILE = 0.75
DEFAULT_THRESHOLD = 70
SCORE_FLOOR, SCORE_CEILING = 5, 95
# Reason names, in the order they are reported.
REASON_DEBT_FREE, REASON_HIGH_SAVINGS, REASON_HIGH_DISCIPLINE = "Debt-Free", "High Savings", "High Discipline"


def risk_discounts(
    features: DataFrame, by: Sequence[str], settings: RankSettings = DEFAULT_RANK_SETTINGS
) -> DataFrame:
    """Discount and reasons per user from the final (clipped) features.

    The discipline threshold is the cohort's 0.75 quantile of the clipped
    score (linear interpolation); the rule fires at or above it.
    """
    by = list(by)
    q = exact_quantiles(
        features.select(*by, "financial_discipline_score"),
        ["financial_discipline_score"],
        [DISCIPLINE_QUANTILE],
        by=by,
        settings=settings,
    ).select(*by, F.col("value").alias("discipline_threshold"))
    f = features.join(F.broadcast(q), by, "left")
    debt_free = F.col("is_debt_free") == 1
    saver = F.col("high_savings_behavior") == 1
    disciplined = F.coalesce(F.col("financial_discipline_score") >= F.col("discipline_threshold"), F.lit(False))
    discount = (
        F.when(debt_free, F.lit(DEBT_FREE_DISCOUNT)).otherwise(F.lit(0.0))
        + F.when(saver, F.lit(HIGH_SAVINGS_DISCOUNT)).otherwise(F.lit(0.0))
        + F.when(disciplined, F.lit(HIGH_DISCIPLINE_DISCOUNT)).otherwise(F.lit(0.0))
    )
    reasons = F.array_join(
        F.array_compact(
            F.array(
                F.when(debt_free, F.lit(REASON_DEBT_FREE)),
                F.when(saver, F.lit(REASON_HIGH_SAVINGS)),
                F.when(disciplined, F.lit(REASON_HIGH_DISCIPLINE)),
            )
        ),
        ", ",
    )
    return f.select(
        "*",
        discount.alias("discount"),
        F.least(discount, F.lit(MAX_DISCOUNT)).alias("capped_discount"),
        F.when(reasons != "", reasons).alias("reasons"),
    )


def base_risk(
    scores: DataFrame, by: Sequence[str], settings: RankSettings = DEFAULT_RANK_SETTINGS
) -> DataFrame:
    """``100 - percentile_of_score`` of each raw score within its cohort.

    With L scores below and R at or below among n:
    ``100 - (L + R + [R > L]) * 50 / n``. Scores are rounded to 9 places so
    equal scores tie. Uses the distributed exact positions.
    """
    by = list(by)
    keyed = scores.withColumn("_key", F.round("raw_score", 9))
    pos = value_positions(keyed.select(*by, "_key"), ["_key"], by, settings).select(
        *by, F.col("value").alias("_key"), "c", "below", "n"
    )
    lo = F.col("below")
    hi = F.col("below") + F.col("c")
    pct = (lo + hi + F.when(hi > lo, 1).otherwise(0)) * 50.0 / F.col("n")
    return keyed.join(pos, [*by, "_key"], "left").select(
        *[c for c in scores.columns], (F.lit(100.0) - pct).alias("base_risk")
    )


def adjusted_risk(base: Column, capped_discount: Column) -> Column:
    return base * (1 - capped_discount)


def final_risk_score(adjusted: Column) -> Column:
    """Clip to 5..95, then round half to even (72.5 gives 72)."""
    return F.bround(F.least(F.greatest(adjusted, F.lit(float(SCORE_FLOOR))), F.lit(float(SCORE_CEILING))), 0).cast(
        "int"
    )


def risk_band(score: Column) -> Column:
    """Gauge zones, half-open: low below 40, medium below 70, else high."""
    return F.when(score < 40, F.lit("low")).when(score < 70, F.lit("medium")).otherwise(F.lit("high"))


def loan_decision(score: Column, threshold: Column | int = DEFAULT_THRESHOLD) -> Column:
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.when(score >= t, F.lit("REJECT")).otherwise(F.lit("ACCEPT"))


def score_cohort(
    scores: DataFrame, features: DataFrame, by: Sequence[str], settings: RankSettings = DEFAULT_RANK_SETTINGS
) -> DataFrame:
    """Risk profiles: rank-based base risk, discounts, clip, round, band, decision.

    ``scores`` has ``client_id, raw_score`` and ``features`` the final
    features, both with the ``by`` columns. The notice columns repeat the
    base and the unclipped adjusted risk when a discount applies, so a notice
    may say 2 while the decision uses 5.
    """
    by = list(by)
    base = base_risk(scores.select(*by, "client_id", "raw_score"), by, settings)
    disc = risk_discounts(features, by, settings).select(*by, "client_id", "discount", "capped_discount", "reasons")
    j = base.join(disc, [*by, "client_id"], "left")
    adj = adjusted_risk(F.col("base_risk"), F.col("capped_discount"))
    score = final_risk_score(adj)
    notice = F.col("discount") > 0
    return j.select(
        *by,
        "client_id",
        "raw_score",
        "base_risk",
        "discount",
        adj.alias("adjusted_risk"),
        score.alias("risk_score"),
        "reasons",
        risk_band(score).alias("risk_band"),
        loan_decision(score).alias("decision"),
        F.when(notice, F.bround(F.col("base_risk"), 0).cast("int")).alias("notice_base"),
        F.when(notice, F.bround(adj, 0).cast("int")).alias("notice_adjusted"),
    )


def decide_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Decide each distinct loan request against its requester's risk score.

    Exact copies collapse to one request. The threshold is the request's own,
    70 when missing, and invalid outside 0..100. Requests of clients without
    a score (train, inactive or unknown) get ``NO_SCORE``.
    """
    r = requests.dropDuplicates(["request_id"])
    t = F.col("risk_threshold")
    threshold = F.when(t.isNull(), F.lit(DEFAULT_THRESHOLD)).when((t >= 0) & (t <= 100), t)
    r = r.select("request_id", "client_id", F.col("requested_at").cast("timestamp").alias("requested_at"),
                 threshold.cast("int").alias("threshold_used"))
    j = r.join(profiles.select("client_id", "risk_score"), "client_id", "left")
    decision = (
        F.when(F.col("threshold_used").isNull(), F.lit("INVALID_THRESHOLD"))
        .when(F.col("risk_score").isNull(), F.lit("NO_SCORE"))
        .when(F.col("risk_score") >= F.col("threshold_used"), F.lit("REJECT"))
        .otherwise(F.lit("ACCEPT"))
    )
    return j.select("request_id", "client_id", "requested_at", "threshold_used", "risk_score", decision.alias("decision"))


def profile_summary(users: DataFrame) -> DataFrame:
    """Display fields per card holder from the cleaned user table.

    Income and debt show missing values as 0 (not the median used by the
    features), rounded half to even to whole dollars with separators;
    coordinates show two decimals, ``nan`` when missing.
    """

    def dollars(c: str) -> Column:
        v = F.bround(F.coalesce(F.col(c), F.lit(0).cast("decimal(18,2)")), 0)
        return F.concat(F.lit("$"), F.format_number(v, 0))

    def coord(c: str) -> Column:
        x = F.col(c)
        return F.when(x.isNull() | F.isnan(x), F.lit("nan")).otherwise(F.format_string("%.2f", x))

    return users.select(
        "client_id",
        "current_age",
        dollars("yearly_income").alias("income_text"),
        dollars("total_debt").alias("debt_text"),
        F.concat_ws(", ", coord("latitude"), coord("longitude")).alias("coordinates_text"),
    )
