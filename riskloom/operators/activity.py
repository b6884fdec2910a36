"""Per-client transaction activity, built from one skew-proof day summary.

Transactions are first reduced to one row per (cohort, client, UTC day) with
map-side partial aggregation, so a client holding a third of all rows costs no
more than one row per day after the first exchange. Every per-client feature
(sums, monthly spend moments, gap statistics, category shares) is then derived
from the day rows on a single partitioning by client:

- Two transactions on the same UTC day are less than 24 hours apart, so their
  floored gap is 0. Only the gap into each day's first transaction needs the
  previous active day's last time, a ``lag`` over the client's day series.
- Monthly spend sums day rows; the spread of monthly spend over the cohort's
  month axis comes from exact decimal moments, without a dense matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from riskloom.functions.columns import (
    DISTRESS_MCCS,
    EPSILON,
    GAMBLING_MCCS,
    MICROS_PER_DAY,
    WANTS_MCCS,
    guarded_ratio,
    in_codes,
    month_of,
    utc_day,
    whole_days,
)

MONEY_SUM = "decimal(28,2)"
# Copies of one row expanded by one task at most.
COPY_CHUNK = 10_000


def daily_activity(txns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (``by``, client, UTC day); transactions without a time
    form one row with a NULL day.

    ``txns`` has ``client_id``, ``transaction_time``, ``amount`` (decimal) and
    ``mcc``. Carries counts, sums, extremes and category sums.
    """
    by = list(by)
    amount = F.col("amount")
    mcc = F.col("mcc")
    return txns.groupBy(*by, "client_id", utc_day(F.col("transaction_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(amount).cast(MONEY_SUM).alias("amount_sum"),
        F.max(amount).alias("amount_max"),
        F.min("transaction_time").alias("t_min"),
        F.max("transaction_time").alias("t_max"),
        F.count_if(in_codes(mcc, DISTRESS_MCCS)).alias("distress_n"),
        F.sum(F.when(in_codes(mcc, GAMBLING_MCCS), amount)).cast(MONEY_SUM).alias("gambling_sum"),
        F.sum(F.when(in_codes(mcc, WANTS_MCCS), amount)).cast(MONEY_SUM).alias("wants_sum"),
    )


def merge_daily_activity(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fold several day summaries of the same days into one (all mergeable)."""
    by = list(by)
    return days.groupBy(*by, "client_id", "day").agg(
        F.sum("n").alias("n"),
        F.sum("amount_sum").cast(MONEY_SUM).alias("amount_sum"),
        F.max("amount_max").alias("amount_max"),
        F.min("t_min").alias("t_min"),
        F.max("t_max").alias("t_max"),
        F.sum("distress_n").alias("distress_n"),
        F.sum("gambling_sum").cast(MONEY_SUM).alias("gambling_sum"),
        F.sum("wants_sum").cast(MONEY_SUM).alias("wants_sum"),
    )


def with_entry_gaps(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``entry_gap``: whole days from the previous active day's last
    transaction to this day's first. NULL for the client's first timed day."""
    by = list(by)
    w = Window.partitionBy(*by, "client_id").orderBy(F.col("day").asc_nulls_first())
    return days.withColumn("entry_gap", whole_days(F.col("t_min"), F.lag("t_max").over(w)))


def client_activity(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-client totals from the day summary.

    Returns ``(*by, client_id, txn_count, txn_sum, txn_max, timed_count,
    first_time, last_time, gap_sum, active_months, month_sum, month_sumsq,
    distress_txn_count, gambling_sum, wants_sum)``; money as decimals.
    """
    by = list(by)
    g = with_entry_gaps(days, by).withColumn(
        "month", F.when(F.col("day").isNotNull(), month_of(F.col("t_min")))
    )
    months = g.groupBy(*by, "client_id", "month").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("day").isNotNull(), F.col("n"))).alias("timed_n"),
        F.sum("amount_sum").cast(MONEY_SUM).alias("spend"),
        F.max("amount_max").alias("amount_max"),
        F.min("t_min").alias("t_min"),
        F.max("t_max").alias("t_max"),
        F.sum("entry_gap").alias("gap_sum"),
        F.sum("distress_n").alias("distress_n"),
        F.sum("gambling_sum").cast(MONEY_SUM).alias("gambling_sum"),
        F.sum("wants_sum").cast(MONEY_SUM).alias("wants_sum"),
    )
    timed = F.col("month").isNotNull()
    return months.groupBy(*by, "client_id").agg(
        F.sum("n").alias("txn_count"),
        F.sum("spend").cast(MONEY_SUM).alias("txn_sum"),
        F.max("amount_max").alias("txn_max"),
        F.coalesce(F.sum("timed_n"), F.lit(0)).cast("bigint").alias("timed_count"),
        F.min("t_min").alias("first_time"),
        F.max("t_max").alias("last_time"),
        F.sum("gap_sum").alias("gap_sum"),
        F.count_if(timed).alias("active_months"),
        F.coalesce(F.sum(F.when(timed, F.col("spend"))), F.lit(0)).cast(MONEY_SUM).alias("month_sum"),
        F.coalesce(F.sum(F.when(timed, F.col("spend") * F.col("spend"))), F.lit(0))
        .cast("decimal(38,4)")
        .alias("month_sumsq"),
        F.sum("distress_n").alias("distress_txn_count"),
        F.sum("gambling_sum").cast(MONEY_SUM).alias("gambling_sum"),
        F.sum("wants_sum").cast(MONEY_SUM).alias("wants_sum"),
        # At most one entry per calendar month of the data's span.
        F.collect_set("month").alias("months"),
    )


def calendar_from_clients(clients: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per cohort: month-axis length and latest time, from ``client_activity``.

    Reads the client-level table instead of the day rows, so the day rows
    are shuffled only once per feature job.
    """
    by = list(by)
    months = clients.select(*by, F.explode("months").alias("month")).distinct()
    m = months.groupBy(*by).agg(F.count(F.lit(1)).alias("axis_months"))
    latest = clients.groupBy(*by).agg(F.max("last_time").alias("cohort_last_time"))
    return m.join(latest, by, "full")


def client_features_raw(clients: DataFrame, calendar: DataFrame, by: Sequence[str]) -> DataFrame:
    """Raw per-client behavioural values from ``client_activity`` and the
    cohort calendar (``axis_months``, ``cohort_last_time``).

    Adds ``txn_mean``, ``spending_cv``, ``txn_regularity_days``,
    ``days_since_last_txn``, ``activity_days``, ``activity_years``,
    ``gambling_spend_ratio``, ``wants_spend_ratio`` as doubles (money as
    doubles too), unlogged and unclipped.
    """
    by = list(by)
    # One calendar row per cohort: a broadcast of bounded size.
    c = clients.join(F.broadcast(calendar), by, "left")
    m = F.col("axis_months")
    sx = F.col("month_sum")
    # M * sum(x^2) - (sum x)^2 is exact in decimals, so equal months give 0.
    spread = (m.cast("decimal(20,0)") * F.col("month_sumsq") - sx * sx).cast("double")
    sd = F.sqrt(F.greatest(spread, F.lit(0.0)) / (m * (m - 1)).cast("double"))
    mean = sx.cast("double") / m.cast("double")
    # With all spend in one month the ratio is exactly the root of the month
    # count; computing it through the deviation would break ties in the last bit.
    one_month = (sx != 0) & (F.col("month_sumsq") == sx * sx)
    cv = F.when(
        m > 1,
        F.when(one_month, F.signum(mean) * F.sqrt(m.cast("double"))).otherwise(
            sd / F.when(sx == 0, F.lit(EPSILON)).otherwise(mean)
        ),
    )
    txn_sum = F.col("txn_sum").cast("double")
    activity_days = whole_days(F.col("last_time"), F.col("first_time"))
    return c.select(
        *by,
        "client_id",
        txn_sum.alias("txn_sum"),
        (txn_sum / F.col("txn_count")).alias("txn_mean"),
        F.col("txn_count").cast("bigint").alias("txn_count"),
        F.col("txn_max").cast("double").alias("txn_max"),
        F.col("timed_count"),
        cv.alias("spending_cv"),
        # Gaps inside a day are 0 and are not in gap_sum; they still count.
        F.when(
            F.col("timed_count") >= 2, F.coalesce(F.col("gap_sum"), F.lit(0)) / (F.col("timed_count") - 1)
        ).alias("txn_regularity_days"),
        whole_days(F.col("cohort_last_time"), F.col("last_time")).alias("days_since_last_txn"),
        activity_days.alias("activity_days"),
        (activity_days / 365.25).alias("activity_years"),
        F.col("distress_txn_count").cast("bigint").alias("distress_txn_count"),
        F.coalesce(guarded_ratio(F.col("gambling_sum").cast("double"), txn_sum), F.lit(0.0)).alias(
            "gambling_spend_ratio"
        ),
        guarded_ratio(F.col("wants_sum").cast("double"), txn_sum).alias("wants_spend_ratio"),
    )


def monthly_spend(txns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Net spend and count per client and UTC month, timed rows only."""
    by = list(by)
    return (
        txns.where(F.col("transaction_time").isNotNull())
        .groupBy(*by, "client_id", month_of(F.col("transaction_time")).alias("month"))
        .agg(F.sum("amount").cast(MONEY_SUM).alias("spend"), F.count(F.lit(1)).alias("txn_count"))
    )


def transaction_gaps(txns: DataFrame, days: DataFrame | None = None, copy_chunk: int | None = None) -> DataFrame:
    """Whole days since the client's previous transaction, per timed row.

    Rows are first reduced to one row per (client, exact time) with a copy
    count. The day's first time takes the day's entry gap and
    every other row 0 (same-day gaps floor to 0). Copies at one time give one
    row with the gap and the rest 0. No window runs over a client's rows.
    Entry gaps are looked up by the same client and time, so the transactions are shuffled once.
    ``days``, when given, is the day summary of exactly these transactions.
    """
    timed = txns.where(F.col("transaction_time").isNotNull())
    stamps = timed.groupBy("client_id", "transaction_time").agg(F.count(F.lit(1)).alias("copies"))
    if days is None:
        days = stamps.groupBy("client_id", utc_day(F.col("transaction_time")).alias("day")).agg(
            F.min("transaction_time").alias("t_min"), F.max("transaction_time").alias("t_max")
        )
    else:
        # A day summary of the same transactions (already written) saves a
        # second pass over them.
        days = days.where(F.col("day").isNotNull()).select("client_id", "day", "t_min", "t_max")
    entries = with_entry_gaps(days).select("client_id", F.col("t_min").alias("transaction_time"), "entry_gap", F.lit(True).alias("enters"))
    zero = F.lit(0).cast("bigint")
    gaps = stamps.join(entries, ["client_id", "transaction_time"], "left").withColumn("g", F.when(F.col("enters"), F.col("entry_gap")).otherwise(zero))
    limit = copy_chunk or COPY_CHUNK

    def expanded(rows: DataFrame, size: F.Column, first: F.Column) -> DataFrame:
        copies = rows.select("client_id", "transaction_time", "g", first.alias("first"), F.explode(F.sequence(F.lit(1), size)).alias("i"))
        gap = F.when(F.col("first") & (F.col("i") == 1), F.col("g")).otherwise(zero)
        return copies.select("client_id", "transaction_time", gap.alias("gap_days"))

    few = expanded(gaps.where(F.col("copies") <= limit), F.col("copies").cast("int"), F.lit(True))
    # Times with very many copies are cut into chunks and spread over tasks
    # before they are expanded, so no single task emits a huge group of them.
    # The fixed number of tasks keeps Spark from merging small-looking ones.
    tasks = int(txns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk = F.explode(F.sequence(F.lit(0), ((F.col("copies") - 1) / F.lit(limit)).cast("int"))).alias("chunk")
    many = gaps.where(F.col("copies") > limit).select("client_id", "transaction_time", "copies", "g", chunk)
    many = many.repartition(tasks, "client_id", "transaction_time", "chunk")
    size = F.least(F.lit(limit), F.col("copies") - F.col("chunk") * limit).cast("int")
    return few.unionByName(expanded(many, size, F.col("chunk") == 0))


__all__ = [
    "MICROS_PER_DAY",
    "daily_activity",
    "merge_daily_activity",
    "client_activity",
    "calendar_from_clients",
    "client_features_raw",
    "monthly_spend",
    "transaction_gaps",
]
