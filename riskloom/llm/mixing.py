"""Sampling documents so that their tokens meet target shares.

The token counts of source, language and topic combinations are raked by
iterative proportional fitting: each target in turn rescales its own groups
until all targets hold at once. A combination's fitted tokens over its present
tokens give the chance that a document of it is drawn.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

OTHERS = "*"
MOST_CELLS = 1_000_000
MOST_VALUES = 2000
Targets = dict[str, dict[str, float]]


def rake(tokens: np.ndarray, groups: list[np.ndarray], shares: list[np.ndarray], turns: int = 500, within: float = 1e-9) -> np.ndarray:
    """Rescale ``tokens`` so that every grouping meets its shares.

    ``groups[k]`` numbers each cell's group under the k-th target and
    ``shares[k]`` gives the groups' wanted shares. Groups without tokens get
    none; the rest of their target shares the gap.
    """
    fitted = tokens / max(tokens.sum(), 1e-300)
    for _ in range(turns):
        change = 0.0
        for group, share in zip(groups, shares):
            now = np.bincount(group, fitted, len(share))
            wanted = np.where(now > 0, share, 0)
            factor = np.divide(wanted / max(wanted.sum(), 1e-300), now, out=np.zeros(len(share)), where=now > 0)
            change = max(change, np.abs(factor[now > 0] - 1).max(initial=0))
            fitted = fitted * factor[group]
        if change < within:
            break
    return fitted


def chances(tokens: np.ndarray, fitted: np.ndarray, keep: float) -> np.ndarray:
    """Chance per cell, in proportion to fitted over present tokens, that keeps a ``keep`` share of all tokens.

    Where that would take a chance above 1, all chances are lowered alike, so the shares hold.
    """
    ratio = np.divide(fitted, tokens, out=np.zeros(len(tokens)), where=tokens > 0)
    return ratio * min(keep * tokens.sum() / max(fitted.sum(), 1e-300), 1 / max(ratio.max(initial=0), 1e-300))


def _count(docs: DataFrame, tokens: Column, names: dict[str, list[str]]) -> tuple[DataFrame, np.ndarray, list[tuple]]:
    """``docs`` with token counts and groups, and the tokens and groups of every combination that occurs.

    A group is a named value, or null for all others.
    """
    group = lambda c: F.when(F.col(c).cast("string").isin(names[c]), F.col(c).cast("string")) if names[c] else F.lit(None).cast("string")
    places = {f"_group{k}": group(c) for k, c in enumerate(names)}
    known = docs.withColumns({"mix_tokens": F.greatest(F.coalesce(tokens.cast("long"), F.lit(0)), F.lit(0)), **places})
    rows = known.groupBy(*places).agg(F.sum("mix_tokens").alias("n")).limit(MOST_CELLS + 1).collect()
    if len(rows) > MOST_CELLS:
        raise ValueError(f"the targets make over {MOST_CELLS} combinations; name fewer values")
    return known, np.array([float(row["n"] or 0) for row in rows]), [tuple(row)[:-1] for row in rows]


def reachable_targets(docs: DataFrame, tokens: Column, columns: list[str], power: float = 0.7, growth: float = 1.25) -> Targets:
    """Targets for every value of ``columns`` that lift rare values and that a sample can meet together.

    A value's tokens are weighted by their share to the power of ``power`` - 1,
    up to ``growth``. The targets are the shares of the tokens weighted in all
    columns at once, so there is a sample that meets them. Beyond the
    ``MOST_VALUES`` largest values of a column, the rest are one group with nulls.
    """
    size = F.greatest(F.coalesce(tokens.cast("long"), F.lit(0)), F.lit(0))
    names = {}
    for column in columns:
        value = F.col(column).cast("string").alias("value")
        found = docs.where(F.col(column).isNotNull() & (F.col(column).cast("string") != OTHERS)).groupBy(value).agg(F.sum(size).alias("n"))
        names[column] = [row["value"] for row in found.orderBy(F.desc("n"), "value").limit(MOST_VALUES).collect()]
    _, counts, cells = _count(docs, tokens, names)
    weighted, groups = counts / max(counts.sum(), 1e-300), []
    for k, column in enumerate(columns):
        at = {None: 0} | {name: n for n, name in enumerate(names[column], 1)}
        groups.append(np.array([at[cell[k]] for cell in cells], dtype=np.int64))
        share = np.bincount(groups[k], counts, len(at)) / max(counts.sum(), 1e-300)
        lift = np.where(share > 0, np.maximum(share, 1e-300) ** (power - 1), 0)
        low, high = 0.0, 1.0
        for _ in range(60):  # the scale at which the lifted shares still add up to 1
            middle = (low + high) / 2
            low, high = (middle, high) if (share * np.minimum(growth, middle * lift)).sum() < 1 else (low, middle)
        weighted = weighted * np.minimum(growth, high * lift)[groups[k]]
    weighted = weighted / max(weighted.sum(), 1e-300)
    shares = [np.bincount(group, weighted, len(names[c]) + 1).tolist() for c, group in zip(columns, groups)]
    return {c: dict(zip([OTHERS, *names[c]], share)) for c, share in zip(columns, shares)}


def mix_sources(docs: DataFrame, tokens: Column, targets: Targets, keep: float = 1.0, id_col: str = "doc_id", seed: int = 1) -> DataFrame:
    """Draw documents so that tokens meet ``targets``; ``keep`` is the largest share of all tokens to draw.

    Fewer are drawn if the targets can't be met with so many. ``targets`` maps a
    column to the wanted share of each value; ``"*"`` stands for all other
    values, null included, and has share 0 if it isn't named. The combinations,
    not the data, bound what the driver holds. A document is drawn by a hash of
    its id, so reruns draw the same ones and repeated rows stay together.
    Columns ``mix_tokens`` and ``mix_chance`` are added or replaced. Null or
    negative token counts are 0. An empty table gives no rows.
    """
    names = {column: [n for n in shares if n != OTHERS] for column, shares in targets.items()}
    known, counts, cells = _count(docs.drop("mix_tokens", "mix_chance"), tokens, names)
    at = [{None: 0} | {name: n for n, name in enumerate(names[c], 1)} for c in targets]
    groups = [np.array([places[cell[k]] for cell in cells], dtype=np.int64) for k, places in enumerate(at)]
    shares = [np.array([targets[c].get(OTHERS, 0.0), *(targets[c][n] for n in names[c])]) for c in targets]
    chance = chances(counts, rake(counts, groups, shares), keep)
    made = [f"_group{k}" for k in range(len(at))]
    schema = ", ".join([*(f"_of{g} string" for g in made), "mix_chance double"])
    table = docs.sparkSession.createDataFrame([(*cell, float(c)) for cell, c in zip(cells, chance)], schema)
    same = [F.col(g).eqNullSafe(F.col(f"_of{g}")) for g in made]
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 53)) < F.col("mix_chance") * F.lit(float(1 << 53))
    # the table has at most MOST_CELLS short rows
    joined = known.join(F.broadcast(table), same) if same else known.crossJoin(table)
    return joined.where(drawn).drop(*made, *(f"_of{g}" for g in made))
