"""Isolation forest: fitting, scoring and exact tree Shapley attributions.

Not in MLlib, so the forest is built as a Spark job around small NumPy
kernels:

- **Sampling (Spark).** Every tree draws ``psi = min(256, n)`` distinct users
  uniformly without replacement from all users: those with the lowest
  (seed, tree, user) hash. A cut on the hash keeps the work after the scan
  from growing with the table.
- **Growing (one Python task per tree).** ``applyInPandas`` over ``tree_id``.
  Feature and threshold draws come from hashes of (seed, tree, node,
  purpose), so the node table is the same under any partitioning.
- **Scoring and attributions (Arrow batches).** The node table has at most
  ``n_trees * (2 * psi - 1)`` rows; it is broadcast with the function, and
  every batch of users is walked through all trees with vectorised NumPy.

Path length of a user in a tree is the leaf depth plus ``c(leaf size)``;
``raw_score = 0.5 - 2 ** (-mean path / c(psi))``, lower is more anomalous.
Attributions are exact path-dependent tree Shapley values of the mean path
length (no background data): positive means more normal.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

EULER_GAMMA = 0.5772156649015329
NODE_SCHEMA = "tree_id int, node_id int, depth int, n_samples int, feature int, threshold double"


def average_path_length(n) -> np.ndarray:
    """``c(n)``: expected path length of an unsuccessful search in n rows."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    out = np.where(n == 2, 1.0, out)
    big = n > 2
    safe = np.where(big, n, 3.0)
    out = np.where(big, 2.0 * (np.log(safe - 1.0) + EULER_GAMMA) - 2.0 * (safe - 1.0) / safe, out)
    return out


def uniform_draw(seed: int, tree: int, node: int, purpose: str) -> float:
    """A number in [0, 1) fixed by (seed, tree, node, purpose): 52 md5 bits."""
    digest = hashlib.md5(f"{seed}:{tree}:{node}:{purpose}".encode()).hexdigest()
    return int(digest[:13], 16) / float(1 << 52)


def max_depth_for(psi: int) -> int:
    return int(math.ceil(math.log2(max(psi, 2))))


def grow_tree(x: np.ndarray, tree_id: int, seed: int, psi: int) -> list[tuple]:
    """Grow one isolation tree on the rows of ``x``; returns node tuples.

    Nodes are numbered as a heap: root 1, children 2i (value at most the
    threshold) and 2i+1. A node is a leaf at the depth limit, with one row,
    or when no feature varies in it.
    """
    limit = max_depth_for(psi)
    nodes: list[tuple] = []
    stack = [(1, 0, np.arange(x.shape[0]))]
    while stack:
        node_id, depth, rows = stack.pop()
        sub = x[rows]
        n = len(rows)
        if depth >= limit or n <= 1:
            nodes.append((tree_id, node_id, depth, n, None, None))
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if varying.size == 0:
            nodes.append((tree_id, node_id, depth, n, None, None))
            continue
        f = int(varying[min(int(uniform_draw(seed, tree_id, node_id, "feature") * varying.size), varying.size - 1)])
        a, b = float(lo[f]), float(hi[f])
        thr = a + uniform_draw(seed, tree_id, node_id, "threshold") * (b - a)
        if not a < thr < b:
            thr = a + (b - a) / 2.0
        nodes.append((tree_id, node_id, depth, n, f, thr))
        left = sub[:, f] <= thr
        stack.append((2 * node_id + 1, depth + 1, rows[~left]))
        stack.append((2 * node_id, depth + 1, rows[left]))
    return nodes


def _hash_unit(*cols) -> F.Column:
    """Uniform [0, 1) from a 64-bit hash of the columns (53 bits kept)."""
    return F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def draw_tree_samples(
    scaled: DataFrame, columns: Sequence[str], n_trees: int, max_samples: int, seed: int, n_rows: int, first_tree: Column | int = 0
) -> tuple[DataFrame, int]:
    """Rows of every tree's sample: ``(tree_id, client_id, *columns)``.

    ``first_tree`` is the number of the first of the ``n_trees`` trees that may draw a row.
    """
    first_tree = first_tree if isinstance(first_tree, Column) else F.lit(first_tree)
    psi = min(max_samples, n_rows)
    # Every tree draws from all rows: of each tree's hashes, those below the cut
    # are about 8 * psi + 64, so one that lacks psi of them is out of the
    # question, and nothing but them leaves the scan.
    share = min(1.0, (8.0 * psi + 64) / max(n_rows, 1))
    draw = lambda tree: _hash_unit(F.lit(seed), tree, F.col("client_id"))
    drawn = F.filter(F.sequence(first_tree, first_tree + (n_trees - 1)), lambda tree: draw(tree) < share)
    trees = scaled.select("client_id", *columns, F.explode(drawn).alias("tree_id")).withColumn("_v", draw(F.col("tree_id")))
    w = Window.partitionBy("tree_id").orderBy("_v", "client_id")
    picked = trees.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi)
    return picked.select("tree_id", "client_id", *columns), psi


def fit_isolation_forest(
    scaled: DataFrame,
    columns: Sequence[str],
    n_trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
    first_tree: Column | int = 0,
    n_rows: int | None = None,
) -> DataFrame:
    """Grow ``n_trees`` isolation trees; returns the node table.

    To fit several forests at once, give each row the number of its forest's first
    tree, and the rows of the smallest forest as ``n_rows``.
    """
    columns = list(columns)
    n = scaled.count() if n_rows is None else n_rows
    samples, psi = draw_tree_samples(scaled, columns, n_trees, max_samples, seed, n, first_tree)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("client_id")
        x = pdf[columns].to_numpy(dtype=float)
        tree_id = int(pdf["tree_id"].iloc[0])
        nodes = grow_tree(x, tree_id, seed, psi)
        out = pd.DataFrame(nodes, columns=["tree_id", "node_id", "depth", "n_samples", "feature", "threshold"])
        out["feature"] = out["feature"].astype("Int32")
        return out

    return samples.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)


class Forest:
    """Heap-indexed arrays of a node table, for vectorised traversal."""

    def __init__(self, nodes: pd.DataFrame, n_features: int):
        nodes = nodes.sort_values(["tree_id", "node_id"])
        self.n_features = n_features
        self.tree_ids = sorted(nodes["tree_id"].unique().tolist())
        self.n_trees = len(self.tree_ids)
        roots = nodes[nodes["node_id"] == 1]
        self.psi = int(roots["n_samples"].max()) if len(roots) else 1
        size = int(nodes["node_id"].max()) + 1 if len(nodes) else 2
        size = max(size, 2)
        t_index = {t: i for i, t in enumerate(self.tree_ids)}
        ti = nodes["tree_id"].map(t_index).to_numpy()
        ni = nodes["node_id"].to_numpy()
        self.feature = np.full((self.n_trees, size), -1, dtype=np.int64)
        self.threshold = np.zeros((self.n_trees, size))
        self.n_samples = np.zeros((self.n_trees, size))
        self.depth = np.zeros((self.n_trees, size))
        feat = nodes["feature"].astype("float").fillna(-1).astype(np.int64).to_numpy()
        self.feature[ti, ni] = feat
        self.threshold[ti, ni] = nodes["threshold"].astype("float").fillna(0.0).to_numpy()
        self.n_samples[ti, ni] = nodes["n_samples"].to_numpy()
        self.depth[ti, ni] = nodes["depth"].to_numpy()
        self.leaf_value = self.depth + average_path_length(self.n_samples)
        self.max_depth = int(nodes["depth"].max()) if len(nodes) else 0
        c = float(average_path_length(self.psi))
        self.norm = c if c > 0 else 1.0
        self._paths = [self._leaf_paths(t) for t in range(self.n_trees)]

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean path length over trees for each row of ``x``."""
        b = x.shape[0]
        total = np.zeros(b)
        rows = np.arange(b)
        for t in range(self.n_trees):
            node = np.ones(b, dtype=np.int64)
            feat, thr = self.feature[t], self.threshold[t]
            for _ in range(self.max_depth):
                f = feat[node]
                inner = f >= 0
                if not inner.any():
                    break
                right = x[rows, np.where(inner, f, 0)] > thr[node]
                node = np.where(inner, 2 * node + right, node)
            total += self.leaf_value[t][node]
        return total / max(self.n_trees, 1)

    def raw_scores(self, path_length: np.ndarray) -> np.ndarray:
        return 0.5 - np.power(2.0, -path_length / self.norm)

    def _leaf_paths(self, t: int):
        """Per leaf: path nodes, directions, feature slots, z fractions."""
        feat, ns = self.feature[t], self.n_samples[t]
        leaves, path_nodes, path_dirs = [], [], []
        stack = [(1, [], [])]
        while stack:
            node, pn, pd_ = stack.pop()
            if node >= feat.shape[0] or ns[node] == 0:
                continue
            if feat[node] < 0:
                leaves.append(node)
                path_nodes.append(pn)
                path_dirs.append(pd_)
                continue
            stack.append((2 * node, pn + [node], pd_ + [0]))
            stack.append((2 * node + 1, pn + [node], pd_ + [1]))
        n_leaves = len(leaves)
        depth = max((len(p) for p in path_nodes), default=0)
        depth = max(depth, 1)
        p_node = np.zeros((n_leaves, depth), dtype=np.int64)
        p_dir = np.zeros((n_leaves, depth), dtype=np.int64)
        p_slot = np.full((n_leaves, depth), -1, dtype=np.int64)
        slot_feat = np.full((n_leaves, depth), -1, dtype=np.int64)
        z = np.ones((n_leaves, depth))
        for li, (pn, pdirs) in enumerate(zip(path_nodes, path_dirs)):
            slots: dict[int, int] = {}
            for d, (node, direction) in enumerate(zip(pn, pdirs)):
                f = int(feat[node])
                s = slots.setdefault(f, len(slots))
                child = 2 * node + direction
                p_node[li, d], p_dir[li, d], p_slot[li, d] = node, direction, s
                slot_feat[li, s] = f
                z[li, s] *= ns[child] / ns[node]
        values = self.leaf_value[t][np.array(leaves, dtype=np.int64)] if n_leaves else np.zeros(0)
        sizes = ns[np.array(leaves, dtype=np.int64)] if n_leaves else np.zeros(0)
        return p_node, p_dir, p_slot, slot_feat, z, values, sizes

    def base_value(self) -> float:
        """Tree average of the leaf values weighted by leaf share of psi."""
        tot = 0.0
        for t, (*_, values, sizes) in enumerate(self._paths):
            root = self.n_samples[t][1]
            tot += float((values * sizes).sum() / root) if root else 0.0
        return tot / max(self.n_trees, 1)

    def shapley(self, x: np.ndarray) -> np.ndarray:
        """Exact path-dependent tree Shapley values of the mean path length.

        Each leaf is a product game over its path features j with
        ``z_j`` (share of training rows kept by the splits on j) and
        ``o_j`` (1 if the row follows them). Feature i of the leaf receives
        ``v (o_i - z_i) * integral_0^1 prod_{j != i} (z_j (1 - t) + o_j t) dt``,
        evaluated exactly by Gauss-Legendre quadrature.
        """
        b = x.shape[0]
        phi = np.zeros((b, self.n_features))
        rows = np.arange(b)[:, None]
        for t, (p_node, p_dir, p_slot, slot_feat, z, values, _) in enumerate(self._paths):
            if values.size == 0 or self.feature[t][1] < 0:
                continue
            feat, thr = self.feature[t], self.threshold[t]
            inner_nodes = np.flatnonzero(feat >= 0)
            go_right = np.zeros((b, feat.shape[0]), dtype=np.int64)
            go_right[:, inner_nodes] = (x[rows, feat[inner_nodes][None, :]] > thr[inner_nodes][None, :]).astype(np.int64)
            valid = p_slot >= 0  # (L, D)
            miss = (go_right[:, p_node] != p_dir[None, :, :]) & valid[None, :, :]  # (B, L, D)
            n_slots = z.shape[1]
            # m points are exact for products of up to 2 m features
            at, weight = np.polynomial.legendre.leggauss((min(n_slots, self.n_features) + 1) // 2)
            at, weight = (at + 1) / 2, weight / 2
            onehot = (p_slot[:, :, None] == np.arange(n_slots)[None, None, :]).astype(float)  # (L, D, S)
            fails = np.einsum("bld,lds->bls", miss.astype(float), onehot)
            used = slot_feat >= 0  # (L, S)
            o = np.where(used[None], (fails == 0).astype(float), 1.0)  # (B, L, S)
            zz = np.where(used, z, 1.0)[None]  # (1, L, S)
            factor = zz[..., None] * (1.0 - at) + o[..., None] * at  # (B, L, S, G)
            prod = factor.prod(axis=2)  # (B, L, G)
            integral = (weight * prod[:, :, None, :] / factor).sum(axis=3)  # (B, L, S)
            contrib = values[None, :, None] * (o - zz) * integral * used[None]
            fmap = (slot_feat[:, :, None] == np.arange(self.n_features)[None, None, :]).astype(float)  # (L, S, F)
            phi += np.einsum("bls,lsf->bf", contrib, fmap)
        return phi / max(self.n_trees, 1)


def load_forest(nodes: DataFrame, n_features: int) -> Forest:
    """Collect the node table (bounded by trees times nodes per tree)."""
    return Forest(nodes.toPandas(), n_features)


def anomaly_scores(scaled: DataFrame, columns: Sequence[str], forest: Forest, batch_rows: int = 2048) -> DataFrame:
    """``(client_id, expected_path_length, raw_score)`` for every row."""
    columns = list(columns)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), batch_rows):
                part = pdf.iloc[start : start + batch_rows]
                x = part[columns].to_numpy(dtype=float)
                e = forest.path_lengths(x)
                yield pd.DataFrame(
                    {"client_id": part["client_id"].to_numpy(), "expected_path_length": e, "raw_score": forest.raw_scores(e)}
                )

    return scaled.select("client_id", *columns).mapInPandas(
        score, "client_id bigint, expected_path_length double, raw_score double"
    )


def feature_attributions(
    scaled: DataFrame, columns: Sequence[str], forest: Forest, batch_rows: int = 256
) -> DataFrame:
    """Long table ``(client_id, position, feature, attribution, base_value)``."""
    columns = list(columns)
    base = forest.base_value()

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), batch_rows):
                part = pdf.iloc[start : start + batch_rows]
                x = part[columns].to_numpy(dtype=float)
                phi = forest.shapley(x)
                k = len(columns)
                yield pd.DataFrame(
                    {
                        "client_id": np.repeat(part["client_id"].to_numpy(), k),
                        "position": np.tile(np.arange(k, dtype=np.int32), len(part)),
                        "feature": np.tile(np.array(columns, dtype=object), len(part)),
                        "attribution": phi.reshape(-1),
                        "base_value": np.full(len(part) * k, base),
                    }
                )

    # The kernel costs far more per row than the shuffle of 16 doubles, so
    # spread the rows over the cluster's cores before the Arrow stage.
    spread = scaled.select("client_id", *columns).repartition(
        scaled.sparkSession.sparkContext.defaultParallelism * 2, "client_id"
    )
    return spread.mapInPandas(
        explain, "client_id bigint, position int, feature string, attribution double, base_value double"
    )
