import numpy as np
import pytest

from riskloom.llm.topk import top_k_search

SCHEMA = "vec_id long, embedding array<float>, id string, score string"


def brute(rows, query_ids, k, scale):
    usable = {}
    for i, v, *_ in rows:
        if v is not None and all(x is not None and np.isfinite(x) for x in v):
            usable[i] = [int(np.floor(np.float32(x).astype(float) * scale)) for x in v]
    out = []
    for q in query_ids:
        if q not in usable:
            continue
        found = [(-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(found)[:k])]
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r) for r in df.select("query_id", "rank", "vec_id", "score").collect())


@pytest.mark.parametrize("block_rows", [2048, 24])
def test_equals_brute_force_with_ties_and_odd_vectors(spark, block_rows):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4) / 4], "x", None) for i in range(300)]
    rows += [(i, rows[7][1], None, None) for i in range(300, 400)]  # many equal vectors
    rows += [(400, None, "", ""), (410, [1.0, None, 0.0, 0.0], "", ""), (420, [float("nan")] * 4, "", "")]
    rows += [(430, [float("inf"), 0.0, 0.0, 0.0], "", ""), (440, [1.0, 2.0], "", ""), (450, [], "", "")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = rows_of(top_k_search(df, df.where("vec_id % 10 = 0"), k=5, scale=256, block_rows=block_rows))
    assert got == brute(rows, range(0, 451, 10), 5, 256)


def test_fewer_candidates_than_k_and_empty_table(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], "", ""), (2, [0.5, 0.5], "", "")], SCHEMA)
    assert rows_of(top_k_search(df, df, k=5, scale=4)) == [(1, 1, 2, 8), (2, 1, 1, 8)]
    assert rows_of(top_k_search(df.limit(0), df.limit(0))) == []
