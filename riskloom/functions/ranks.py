"""Exact percentile ranks and quantiles without a single-partition window.

A window ordered over a whole cohort runs in one task. Instead:

1. count rows per distinct value (ties collapse, so a value held by a third of
   the rows is one row),
2. cut the value range into buckets at approximate quantile boundaries,
3. take running counts inside each (group, bucket) window,
4. add each bucket's offset, a running total over the small bucket table that
   is broadcast back.

The bucket boundaries only balance the work; results are exact. The number of
rows decides how many buckets there are, at least two, and nothing else.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, functions as F


@dataclass(frozen=True)
class RankSettings:
    """How finely rank work is split: about ``rows_per_bucket`` rows per
    window task, at most ``max_buckets`` buckets per ranked column."""

    rows_per_bucket: int = 2_000_000
    max_buckets: int = 4096


DEFAULT_RANK_SETTINGS = RankSettings()


def _bucketed(
    base: DataFrame, value_cols: Sequence[str], n_rows: int, settings: RankSettings
) -> tuple[DataFrame, dict[str, str]]:
    buckets = max(2, min(settings.max_buckets, math.ceil(n_rows / max(1, settings.rows_per_bucket))))
    names = {c: f"_bkt_{i}" for i, c in enumerate(value_cols)}
    probs = [i / buckets for i in range(1, buckets)]
    bounds = base.approxQuantile(list(value_cols), probs, 1.0 / (4 * buckets))
    splits = []
    for b in bounds:
        # Adding 0.0 turns -0.0 into 0.0, so equal zeros share a bucket. A
        # column without finite values is cut at 0.
        inner = sorted({float(x) + 0.0 for x in b if x is not None and math.isfinite(x)})
        splits.append([-math.inf, *(inner or [0.0]), math.inf])
    # Bucketizer needs non-null input; nulls are set aside and kept as bucket 0.
    # It also orders -0.0 below 0.0 while Spark's sorts and groupings tie them,
    # so zeros are bucketed as 0.0.
    tmp_in = {c: f"_bin_{i}" for i, c in enumerate(value_cols)}

    def bucket_input(c: str):
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        return F.when(v == 0.0, F.lit(0.0)).otherwise(v).alias(tmp_in[c])

    pre = base.select("*", *[bucket_input(c) for c in value_cols])
    out = Bucketizer(
        splitsArray=splits,
        inputCols=[tmp_in[c] for c in value_cols],
        outputCols=[names[c] for c in value_cols],
        handleInvalid="keep",
    ).transform(pre)
    return out.drop(*tmp_in.values()), names


def value_positions(
    df: DataFrame,
    value_cols: Sequence[str],
    by: Sequence[str] = (),
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
    n_rows: int | None = None,
) -> DataFrame:
    """Distinct values of each column with their exact positions.

    Returns ``(*by, feature, value, c, below, n)``: ``c`` rows hold ``value``,
    ``below`` rows of the same group and feature hold a smaller one, and ``n``
    is the group's count of non-NULL values. NULLs are left out.
    """
    by = list(by)
    if n_rows is None:
        n_rows = df.count()
    base, bucket_of = _bucketed(df.select(*by, *value_cols), value_cols, n_rows, settings)
    stacked = base.select(
        *by,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col(c).cast("double").alias("value"),
                        F.col(bucket_of[c]).cast("int").alias("bucket"),
                    )
                    for c in value_cols
                ]
            )
        ).alias("s"),
    ).select(*by, "s.feature", "s.value", "s.bucket")
    stacked = stacked.where(F.col("value").isNotNull())
    group = [*by, "feature"]
    counts = stacked.groupBy(*group, "bucket", "value").agg(F.count(F.lit(1)).alias("c"))
    within = Window.partitionBy(*group, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("below_in_bucket", F.coalesce(F.sum("c").over(within), F.lit(0)))
    totals = counts.groupBy(*group, "bucket").agg(F.sum("c").alias("bucket_rows"))
    before = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group,
        "bucket",
        F.coalesce(F.sum("bucket_rows").over(before), F.lit(0)).alias("bucket_offset"),
        F.sum("bucket_rows").over(Window.partitionBy(*group)).alias("n"),
    )
    # The bucket table has at most max_buckets rows per group and feature.
    return counts.join(F.broadcast(offsets), [*group, "bucket"]).select(
        *by,
        "feature",
        "value",
        "c",
        (F.col("bucket_offset") + F.col("below_in_bucket")).alias("below"),
        "n",
    )


def percent_ranks(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
    out_names: Sequence[str] | None = None,
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
    n_rows: int | None = None,
) -> DataFrame:
    """Average-tie percentile rank of each value column within its group.

    ``(values below + (ties + 1) / 2) / n``, n counting non-NULL values, so
    1, 2, 2, 5 give 0.25, 0.625, 0.625, 1. NULL stays NULL. Neither
    ``percent_rank`` nor ``cume_dist`` gives this. Returns ``key_cols``,
    ``by`` and one rank column per value column.
    """
    key_cols, by = list(key_cols), list(by)
    out_names = list(out_names or [f"{c}_pct_rank" for c in value_cols])
    pos = value_positions(df, value_cols, by, settings, n_rows).select(
        *by,
        "feature",
        "value",
        ((F.col("below") + (F.col("c") + 1) / 2.0) / F.col("n")).alias("pct"),
        F.lit(0).alias("_spread"),
    )
    # NULLs have no rank. Their rows are spread by key instead of meeting in one task.
    spread = F.when(F.col("value").isNull(), F.crc32(F.concat_ws(",", *key_cols))).otherwise(0)
    stacked = df.select(
        *key_cols,
        *[c for c in by if c not in key_cols],
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in value_cols])
        ).alias("s"),
    ).select(*key_cols, *[c for c in by if c not in key_cols], "s.feature", "s.value")
    joined = stacked.withColumn("_spread", spread).join(pos, [*by, "feature", "value", "_spread"], "left")
    aggs = [F.max(F.when(F.col("feature") == c, F.col("pct"))).alias(o) for c, o in zip(value_cols, out_names)]
    group_cols = list(dict.fromkeys([*key_cols, *by]))
    return joined.groupBy(*group_cols).agg(*aggs)


def exact_quantiles(
    df: DataFrame,
    value_cols: Sequence[str],
    probs: Sequence[float],
    by: Sequence[str] = (),
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
    n_rows: int | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles, exact, as a small table.

    With the n non-NULL values sorted as x0..x(n-1) and h = p (n - 1), the
    quantile is x(floor h) + (h - floor h) (x(floor h + 1) - x(floor h)),
    the rule of pandas ``quantile`` and DuckDB ``quantile_cont``. Only the two
    order statistics around each h are read from the distributed position
    table; nothing holds all values in one buffer. Returns
    ``(*by, feature, prob, value)``.
    """
    by = list(by)
    pos =value_positions(df, value_cols, by, settings, n_rows)
    targets = F.array(
        *[
            F.struct(
                F.lit(float(p)).alias("prob"),
                (F.lit(float(p)) * (F.col("n") - 1)).alias("h"),
            )
            for p in probs
        ]
    )
    hits = (
        pos.select(*by, "feature", "value", "c", "below", "n", F.explode(targets).alias("t"))
        .select(*by, "feature", "value", "c", "below", "n", "t.prob", "t.h")
        .withColumn("lo", F.floor("h").cast("bigint"))
        .withColumn("hi", F.least(F.col("lo") + 1, F.col("n") - 1))
        .withColumn("has_lo", (F.col("lo") >= F.col("below")) & (F.col("lo") < F.col("below") + F.col("c")))
        .withColumn("has_hi", (F.col("hi") >= F.col("below")) & (F.col("hi") < F.col("below") + F.col("c")))
        .where(F.col("has_lo") | F.col("has_hi"))
    )
    q = hits.groupBy(*by, "feature", "prob").agg(
        F.max(F.when(F.col("has_lo"), F.col("value"))).alias("x_lo"),
        F.max(F.when(F.col("has_hi"), F.col("value"))).alias("x_hi"),
        F.first("h").alias("h"),
        F.first("lo").alias("lo"),
    )
    return q.select(
        *by,
        "feature",
        "prob",
        (F.col("x_lo") + (F.col("h") - F.col("lo")) * (F.col("x_hi") - F.col("x_lo"))).alias("value"),
    )


def quantile_columns(
    quantiles: DataFrame, by: Sequence[str], names: dict[tuple[str, float], str]
) -> DataFrame:
    """Pivot a small quantile table to one row per group with named columns."""
    aggs = [
        F.max(F.when((F.col("feature") == f) & (F.abs(F.col("prob") - p) < 1e-12), F.col("value"))).alias(name)
        for (f, p), name in names.items()
    ]
    if by:
        return quantiles.groupBy(*by).agg(*aggs)
    return quantiles.agg(*aggs)


def row_positions(
    df: DataFrame,
    order_cols: Sequence[str],
    settings: RankSettings = DEFAULT_RANK_SETTINGS,
    n_rows: int | None = None,
) -> DataFrame:
    """0-based position of every row in the order of ``order_cols``.

    The order must be total (unique keys). The first order column is numeric
    and decides the bucket; rows are numbered inside each bucket and shifted
    by the broadcast bucket offsets.
    """
    order_cols = list(order_cols)
    if n_rows is None:
        n_rows = df.count()
    base, bucket_of = _bucketed(df, [order_cols[0]], n_rows, settings)
    b = bucket_of[order_cols[0]]
    numbered = base.withColumn("_in_bucket", F.row_number().over(Window.partitionBy(b).orderBy(*order_cols)) - 1)
    totals = numbered.groupBy(b).agg(F.count(F.lit(1)).alias("_rows"))
    # At most max_buckets rows: a tiny window and a broadcast of bounded size.
    offsets = totals.select(
        b, F.coalesce(F.sum("_rows").over(Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    return numbered.join(F.broadcast(offsets), b).select(
        *df.columns, (F.col("_off") + F.col("_in_bucket")).cast("bigint").alias("position")
    )
