import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.functions.ranks import RankSettings, exact_quantiles, percent_ranks, row_positions

MANY_BUCKETS = RankSettings(rows_per_bucket=7, max_buckets=64)


def _data(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = rng.choice(["a", "b"])
        v = rng.choice([None, 0.0, 0.0, 1.0, 2.0, 2.0, 5.0, rng.uniform(-3, 3)])
        w = rng.choice([None, float(rng.randint(0, 5))])
        rows.append((i, g, v, w))
    return rows


@pytest.mark.parametrize("settings", [RankSettings(), MANY_BUCKETS])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_percent_ranks_match_pandas(spark, settings, seed):
    rows = _data(120, seed)
    df = spark.createDataFrame(rows, "id long, g string, v double, w double").repartition(5)
    got = percent_ranks(df, ["id"], ["v", "w"], by=["g"], settings=settings).toPandas().set_index("id")
    pdf = pd.DataFrame(rows, columns=["id", "g", "v", "w"]).set_index("id")
    for c in ["v", "w"]:
        expected = pdf.groupby("g")[c].rank(pct=True)
        for i in pdf.index:
            e, a = expected[i], got.loc[i, f"{c}_pct_rank"]
            if pd.isna(e):
                assert pd.isna(a)
            else:
                assert math.isclose(a, e, rel_tol=1e-12)


def test_worked_tie_example(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.0), (4, 5.0)], "id long, v double").withColumn("g", F.lit(0))
    got = {r["id"]: r["v_pct_rank"] for r in percent_ranks(df, ["id"], ["v"], by=["g"]).collect()}
    assert got == {1: 0.25, 2: 0.625, 3: 0.625, 4: 1.0}


@pytest.mark.parametrize("settings", [RankSettings(), MANY_BUCKETS])
def test_exact_quantiles_match_numpy(spark, settings):
    rows = _data(200, 7)
    df = spark.createDataFrame(rows, "id long, g string, v double, w double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    q = exact_quantiles(df, ["v", "w"], probs, by=["g"], settings=settings).collect()
    pdf = pd.DataFrame(rows, columns=["id", "g", "v", "w"])
    assert len(q) == 2 * 2 * len(probs)
    for r in q:
        vals = pdf.loc[pdf.g == r["g"], r["feature"]].dropna().to_numpy()
        assert math.isclose(r["value"], float(np.quantile(vals, r["prob"])), rel_tol=1e-12, abs_tol=1e-12)


def test_row_positions_total_order(spark):
    rows = [(i, float(i % 13), i) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, k double, tie long").repartition(7)
    got = row_positions(df, ["k", "tie"], MANY_BUCKETS).toPandas().sort_values("position")
    expected = sorted(rows, key=lambda r: (r[1], r[2]))
    assert list(got["id"]) == [r[0] for r in expected]
    assert list(got["position"]) == list(range(100))


def test_many_buckets_equal_one_bucket_on_real_users(spark, data_root):
    from riskloom.plans.inputs import load_inputs

    users = load_inputs(spark, f"{data_root}/sf0.01").prepared_users.withColumn("cohort", F.lit("all"))
    cols = ["yearly_income", "total_debt"]
    one = percent_ranks(users, ["client_id"], cols, by=["cohort"]).toPandas().set_index("client_id").sort_index()
    many = percent_ranks(users, ["client_id"], cols, by=["cohort"], settings=RankSettings(rows_per_bucket=25))
    many = many.toPandas().set_index("client_id").sort_index()
    assert (one == many).all().all()
    q_one = {(r.feature, r.prob): r.value for r in exact_quantiles(users, cols, [0.01, 0.5, 0.99], by=["cohort"]).collect()}
    q_many = exact_quantiles(users, cols, [0.01, 0.5, 0.99], by=["cohort"], settings=RankSettings(rows_per_bucket=25))
    for r in q_many.collect():
        assert math.isclose(r.value, q_one[(r.feature, r.prob)], rel_tol=1e-12)
