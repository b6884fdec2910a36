"""Property tests: generated values with ties and NULLs (made up by hypothesis)."""

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskloom.functions.ranks import RankSettings, exact_quantiles, percent_ranks

values = st.lists(st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, -3.0]), st.floats(-1e6, 1e6)), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, per_bucket=st.sampled_from([3, 1000]))
def test_ranks_and_quantiles_match_pandas(spark, vals, per_bucket):
    rows = [(i, "g", v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    cfg = RankSettings(rows_per_bucket=per_bucket, max_buckets=16)
    got = percent_ranks(df, ["id"], ["v"], by=["g"], settings=cfg).toPandas().set_index("id")["v_pct_rank"]
    expected = pd.Series(vals, dtype="float64").rank(pct=True)
    for i, e in enumerate(expected):
        assert (pd.isna(e) and pd.isna(got[i])) or math.isclose(got[i], e, rel_tol=1e-12)
    present = [v for v in vals if v is not None]
    q = {r.prob: r.value for r in exact_quantiles(df, ["v"], [0.0, 0.3, 0.75, 1.0], by=["g"], settings=cfg).collect()}
    if present:
        for p, value in q.items():
            assert math.isclose(value, float(np.quantile(present, p)), rel_tol=1e-9, abs_tol=1e-9)
    else:
        assert all(v is None for v in q.values())


def test_negative_zero_ties_with_zero_across_buckets(spark):
    vals = [None, 0.0, 0.0, -0.0, -1.0, 2.0, -0.0]
    rows = [(i, "g", v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    cfg = RankSettings(rows_per_bucket=2, max_buckets=16)
    got = percent_ranks(df, ["id"], ["v"], by=["g"], settings=cfg).toPandas().set_index("id")["v_pct_rank"]
    expected = pd.Series(vals, dtype="float64").rank(pct=True)
    for i, e in enumerate(expected):
        assert (pd.isna(e) and pd.isna(got[i])) or math.isclose(got[i], e, rel_tol=1e-12)
