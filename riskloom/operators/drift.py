"""Population stability index of model features between two cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from riskloom.functions.ranks import DEFAULT_RANK_SETTINGS, RankSettings, value_positions

BINS = 10


def decile_bounds(values: DataFrame, columns: Sequence[str], settings: RankSettings = DEFAULT_RANK_SETTINGS) -> dict[str, list[float]]:
    """Upper bin bounds per column: the smallest values that 1 to 9 tenths of the rows don't exceed.

    Equal bounds are merged, so there are at most nine per column.
    """
    tenths = F.array(*[F.lit(k) for k in range(1, BINS)])
    reached = F.exists(tenths, lambda k: (F.col("below") * BINS < k * F.col("n")) & (k * F.col("n") <= (F.col("below") + F.col("c")) * BINS))
    found = value_positions(values, columns, settings=settings).where(reached).select("feature", "value").collect()
    return {c: sorted(r["value"] for r in found if r["feature"] == c) for c in columns}


def stability_index(
    features: DataFrame, columns: Sequence[str], categories: Sequence[str], base: str, other: str, settings: RankSettings = DEFAULT_RANK_SETTINGS
) -> DataFrame:
    """``position, feature, bins, psi`` of each column between the cohorts ``base`` and ``other``.

    Columns are cut at the deciles of ``base``; ``categories`` have one bin per value
    and one for NULL. A bin that is empty in one cohort counts as half a user there.
    """
    numeric = [c for c in columns if c not in categories]
    rounded = features.where(F.col("cohort").isin(base, other)).select(
        "cohort", *[F.round(F.col(c).cast("double"), 9).alias(c) for c in numeric], *[F.col(c).cast("double").alias(c) for c in categories]
    )
    bounds = decile_bounds(rounded.where(F.col("cohort") == base), numeric, settings)

    def bin_of(c: str) -> Column:
        if c in categories:
            return F.coalesce(F.col(c).cast("string"), F.lit("none"))
        return sum(((F.col(c) > b).cast("int") for b in bounds[c]), F.lit(0)).cast("string")

    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"), bin_of(c).alias("bin")) for i, c in enumerate(columns)])
    users = F.count_if(F.col("cohort") == base).alias("base"), F.count_if(F.col("cohort") == other).alias("other")
    counts = rounded.select("cohort", F.explode(cells).alias("s")).groupBy("s.position", "s.feature", "s.bin").agg(*users)
    totals = rounded.agg(*users).first()
    share = lambda name: F.greatest(F.col(name).cast("double"), F.lit(0.5)) / max(totals[name], 1)
    term = (share("other") - share("base")) * F.log(share("other") / share("base"))
    return counts.groupBy("position", "feature").agg(F.count(F.lit(1)).cast("int").alias("bins"), F.sum(term).alias("psi"))
