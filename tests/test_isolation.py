import itertools
import math

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.isolation import Forest, average_path_length, fit_isolation_forest, grow_tree


def _one_tree():
    # Root splits feature 0 at 0.5: a left leaf of one row, a right leaf of three.
    nodes = pd.DataFrame(
        [(0, 1, 0, 4, 0, 0.5), (0, 2, 1, 1, None, None), (0, 3, 1, 3, None, None)],
        columns=["tree_id", "node_id", "depth", "n_samples", "feature", "threshold"],
    )
    return Forest(nodes, 3)


def test_worked_single_tree():
    f = _one_tree()
    assert float(average_path_length(3)) == pytest.approx(1.207392, abs=1e-6)
    assert f.base_value() == pytest.approx(1.905544, abs=1e-6)
    x = np.array([[0.5, 9.0, -1.0], [0.6, 0.0, 0.0]])
    e = f.path_lengths(x)
    assert e == pytest.approx([1.0, 2.207392], abs=1e-6)
    assert f.raw_scores(e) == pytest.approx([-0.187744, 0.062340], abs=1e-6)
    phi = f.shapley(x)
    assert phi[:, 0] == pytest.approx([-0.905544, 0.301848], abs=1e-6)
    assert phi[:, 1:] == pytest.approx(np.zeros((2, 2)))


def _brute_shapley(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Shapley values by enumerating feature subsets of the path-dependent game."""
    k = forest.n_features

    def value(t, node, s):
        feat = forest.feature[t]
        if feat[node] < 0:
            return forest.leaf_value[t][node]
        f, thr = feat[node], forest.threshold[t][node]
        left, right = 2 * node, 2 * node + 1
        if f in s:
            return value(t, right if x[f] > thr else left, s)
        n = forest.n_samples[t]
        return (n[left] * value(t, left, s) + n[right] * value(t, right, s)) / n[node]

    def game(s):
        return np.mean([value(t, 1, s) for t in range(forest.n_trees)])

    phi = np.zeros(k)
    for i in range(k):
        others = [j for j in range(k) if j != i]
        for r in range(k):
            for sub in itertools.combinations(others, r):
                w = math.factorial(r) * math.factorial(k - r - 1) / math.factorial(k)
                phi[i] += w * (game(set(sub) | {i}) - game(set(sub)))
    return phi


def test_shapley_matches_brute_force_and_adds_up():
    rng = np.random.default_rng(0)
    data = rng.normal(size=(64, 4))
    data[:, 3] = 1.0  # a constant feature is never split on
    nodes = []
    for t in range(3):
        nodes += grow_tree(data[rng.choice(64, 16, replace=False)], t, seed=42, psi=16)
    frame = pd.DataFrame(nodes, columns=["tree_id", "node_id", "depth", "n_samples", "feature", "threshold"])
    assert not (frame["feature"] == 3).any()
    forest = Forest(frame, 4)
    x = rng.normal(size=(5, 4))
    phi = forest.shapley(x)
    for b in range(5):
        assert phi[b] == pytest.approx(_brute_shapley(forest, x[b]), abs=1e-9)
    assert forest.base_value() + phi.sum(axis=1) == pytest.approx(forest.path_lengths(x), abs=1e-9)


def test_child_sizes_add_up_and_outliers_score_lowest(spark):
    rng = np.random.default_rng(1)
    pts = rng.normal(size=(400, 3))
    pts[:4] += 12.0  # four planted outliers
    rows = [(i, *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "client_id long, a double, b double, c double").repartition(6)
    nodes = fit_isolation_forest(df, ["a", "b", "c"], n_trees=30, max_samples=64, seed=42).toPandas()
    again = fit_isolation_forest(df.repartition(3), ["a", "b", "c"], n_trees=30, max_samples=64, seed=42).toPandas()
    key = ["tree_id", "node_id"]
    pd.testing.assert_frame_equal(nodes.sort_values(key).reset_index(drop=True), again.sort_values(key).reset_index(drop=True))
    by_id = nodes.set_index(["tree_id", "node_id"])["n_samples"]
    for (t, n), size in by_id.items():
        if (t, 2 * n) in by_id.index:
            assert by_id[(t, 2 * n)] + by_id[(t, 2 * n + 1)] == size
    assert (nodes[nodes.node_id == 1].n_samples == 64).all()
    forest = Forest(nodes, 3)
    scores = forest.raw_scores(forest.path_lengths(pts))
    assert set(np.argsort(scores)[:4]) == {0, 1, 2, 3}


def test_pool_sampling_on_large_input(spark):
    # 400 made-up users and a pool of 2 trees x 8 rows: the hash cut applies.
    rng = np.random.default_rng(2)
    rows = [(i, *map(float, rng.normal(size=2))) for i in range(400)]
    df = spark.createDataFrame(rows, "client_id long, a double, b double")
    a = fit_isolation_forest(df, ["a", "b"], n_trees=2, max_samples=8, seed=42).toPandas()
    b = fit_isolation_forest(df.repartition(5), ["a", "b"], n_trees=2, max_samples=8, seed=42).toPandas()
    key = ["tree_id", "node_id"]
    pd.testing.assert_frame_equal(a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True))
    assert (a[a.node_id == 1].n_samples == 8).all() and sorted(a.tree_id.unique()) == [0, 1]
