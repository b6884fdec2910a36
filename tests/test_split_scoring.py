import math

import pytest
from pyspark.sql import functions as F

from riskloom.functions.ranks import RankSettings
from riskloom.operators.scoring import base_risk, decide_requests, final_risk_score, profile_summary, risk_band
from riskloom.operators.split import split_users


@pytest.mark.parametrize("n", [1, 5, 51, 488])
def test_split_is_exact_and_stable(spark, n):
    users = spark.createDataFrame([(i,) for i in range(n)], "client_id long")
    a = split_users(users, settings=RankSettings(rows_per_bucket=16))
    b = split_users(users.repartition(7), settings=RankSettings(rows_per_bucket=1000))
    ta = {r.client_id for r in a.where("cohort = 'test'").collect()}
    tb = {r.client_id for r in b.where("cohort = 'test'").collect()}
    assert len(ta) == math.ceil(0.2 * n)
    assert ta == tb
    assert a.count() == n


def test_worked_scores(spark):
    # Five made-up test users: raw scores, flags and discipline of a worked example.
    scores = spark.createDataFrame(
        [(0, -0.10), (1, 0.02), (2, 0.02), (3, 0.08), (4, 0.12)], "client_id long, raw_score double"
    ).withColumn("cohort", F.lit("test"))
    got = {r.client_id: r.base_risk for r in base_risk(scores, ["cohort"]).collect()}
    assert got == {0: 80.0, 1: 50.0, 2: 50.0, 3: 20.0, 4: 0.0}
    df = spark.createDataFrame([(80.0,), (37.5,), (12.5,), (12.0,), (0.0,), (72.5,)], "adj double")
    out = [r[0] for r in df.select(final_risk_score(F.col("adj"))).collect()]
    assert out == [80, 38, 12, 12, 5, 72]
    bands = [r[0] for r in df.select(risk_band(final_risk_score(F.col("adj")))).collect()]
    assert bands == ["high", "low", "low", "low", "low", "high"]


def test_decisions(spark):
    requests = spark.createDataFrame(
        [(1, 0, "2020-01-01 00:00:00", None), (1, 0, "2020-01-01 00:00:00", None), (2, 7, "2020-01-02 00:00:00", 80),
         (3, 9, "2020-01-03 00:00:00", 101), (4, 5, "2020-01-04 00:00:00", 40)],
        "request_id long, client_id long, requested_at string, risk_threshold int",
    )
    profiles = spark.createDataFrame([(0, 80), (7, 80), (9, 10)], "client_id long, risk_score int")
    got = {r.request_id: (r.threshold_used, r.decision) for r in decide_requests(requests, profiles).collect()}
    assert got == {1: (70, "REJECT"), 2: (80, "REJECT"), 3: (None, "INVALID_THRESHOLD"), 4: (40, "NO_SCORE")}


def test_profile_text(spark):
    users = spark.createDataFrame(
        [(1, 40, "59696.00", "-1200.00", 41.734, -87.589), (2, None, None, "0.50", float("nan"), None)],
        "client_id long, current_age int, yearly_income string, total_debt string, latitude double, longitude double",
    ).select(
        "client_id", "current_age", F.col("yearly_income").cast("decimal(18,2)").alias("yearly_income"),
        F.col("total_debt").cast("decimal(18,2)").alias("total_debt"), "latitude", "longitude",
    )
    got = {r.client_id: r for r in profile_summary(users).collect()}
    assert (got[1].income_text, got[1].debt_text, got[1].coordinates_text) == ("$59,696", "$-1,200", "41.73, -87.59")
    assert (got[2].income_text, got[2].debt_text, got[2].coordinates_text) == ("$0", "$0", "nan, nan")
