"""A worked example of the feature job on hand-made rows (all values made up
for the test): five active users, one inactive, unparseable money, a refund
that nets a user to zero, and a March nobody used."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators.activity import daily_activity
from riskloom.operators.cleaning import active_users, income_medians, prepare_users
from riskloom.operators.features import FEATURE_COLUMNS, behavioral_features, raw_user_features, with_rank_features
from riskloom.sources.raw import clean_transactions, clean_users

USERS = [
    (0, 25, "$40000", "$20000", "$0", 34.0, -118.0),
    (1, 70, "$60000", "$30000", "$30000", 40.7, -74.0),
    (2, 45, None, "n/a", "$10000", None, -87.6),
    (3, 30, "$20000", "$10000", "$1,200", 29.8, -95.4),
    (4, 60, "$80000", "$40000", "$30000", 47.6, -122.3),
    (5, 33, "$999999", "$99999", "$5", 41.9, -87.6),
]
TXNS = [
    (0, "2024-01-01 23:00:00", "$100.00", 5812),
    (0, "2024-01-02 01:00:00", "$50.00", 5411),
    (0, "2024-04-01 00:00:00", "$150.00", 7995),
    (1, "2024-01-15 12:00:00", "$4000.00", 6011),
    (1, "2024-02-15 11:00:00", "$2000.00", 5814),
    (2, "2024-02-10 00:00:00", "$200.00", 5411),
    (3, "2024-01-05 00:00:00", "$-80.00", 5812),
    (3, "2024-02-05 00:00:00", "n/a", 9999),
    (4, "2024-01-20 00:00:00", "$30.00", 7011),
    (4, "2024-04-20 06:00:00", "$-30.00", 5411),
]
EXPECTED = {
    "txn_sum": [5.707110, 8.699681, 5.303305, 0, 0],
    "txn_mean": [4.615121, 8.006701, 5.303305, 0, 0],
    "txn_count": [3, 2, 1, 2, 2],
    "txn_max": [5.017280, 8.294300, 5.303305, 0, 3.433987],
    "spending_cv": [0.623811, 0.693147, 1.005053, 0, 17.216708],
    "txn_regularity_days": [44.5, 30, 1.2, 31, 89.14],
    "days_since_last_txn": [19, 64, 70, 75, 0],
    "dti_ratio": [0, 0.405465, 0.182322, 0, 0.318454],
    "estimated_savings_rate": [0.969562, -0.217500, -200000000, 1.047129, 1],
    "distress_txn_count": [0, 1, 0, 0, 0],
    "gambling_spend_ratio": [0.5, 0, 0, 0, 0],
    "is_debt_free": [1, 0, 0, 1, 0],
    "high_savings_behavior": [1, 0, 0, 1, 1],
    "financial_discipline_score": [0.609, 0.5125, 0, 0.525, 0],
    "age_cushion_interaction": [4.545455, 16.181818, 0, 0, 0],
}


@pytest.fixture(scope="module")
def inputs(spark):
    users = clean_users(
        spark.createDataFrame(
            USERS,
            "id long, current_age int, yearly_income string, per_capita_income string, total_debt string, "
            "latitude double, longitude double",
        )
    )
    txns = clean_transactions(spark.createDataFrame(TXNS, "client_id long, date string, amount string, mcc int"))
    active = active_users(users, txns)
    prepared = prepare_users(active, income_medians(active)).withColumn("cohort", F.lit("all"))
    days = daily_activity(txns).join(prepared.select("client_id", "cohort"), "client_id")
    return days, prepared


def test_medians_fill_missing_income(spark, inputs):
    _, prepared = inputs
    row = prepared.where("client_id = 2").first()
    assert row["yearly_income"] == 50000.0 and row["per_capita_income"] == 25000.0
    assert prepared.where("client_id = 3").first()["total_debt"] == 0.0
    assert prepared.where("client_id = 5").count() == 0


def test_raw_intermediates(spark, inputs):
    days, prepared = inputs
    raw = {r["client_id"]: r for r in with_rank_features(raw_user_features(days, prepared, ["cohort"]), ["cohort"]).collect()}
    assert [round(raw[i]["spending_cv"], 6) for i in range(5)] == [0.866025, 1.0, 1.732051, -1.732051, 30000000.0]
    assert raw[2]["wants_spend_ratio"] is None
    assert [raw[i]["activity_days"] for i in range(5)] == [90, 30, 0, 31, 91]
    assert [round(raw[i]["financial_cushion"], 6) for i in range(5)] == [0.1, -0.1, 0.0, -0.1, 0.1]


def test_final_features(spark, inputs):
    days, prepared = inputs
    got = {r["client_id"]: r for r in behavioral_features(days, prepared, ["cohort"]).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    for c in FEATURE_COLUMNS:
        for i in range(5):
            assert got[i][c] == pytest.approx(EXPECTED[c][i], rel=1e-5, abs=1e-5), (c, i)


def test_same_day_transactions_have_zero_mean_gap(spark):
    # Made-up rows: three transactions of one user within one UTC day.
    users = clean_users(
        spark.createDataFrame(
            [(9, 40, "$50000", "$20000", "$100", 40.0, -80.0)],
            "id long, current_age int, yearly_income string, per_capita_income string, total_debt string, "
            "latitude double, longitude double",
        )
    )
    txns = clean_transactions(
        spark.createDataFrame(
            [(9, "2024-03-01 00:10:00", "$1.00", 5411), (9, "2024-03-01 23:50:00", "$2.00", 5411),
             (9, "2024-03-01 23:50:00", "$2.00", 5411), (9, None, "$4.00", 5411)],
            "client_id long, date string, amount string, mcc int",
        )
    )
    active = active_users(users, txns)
    prepared = prepare_users(active, income_medians(active)).withColumn("cohort", F.lit("all"))
    days = daily_activity(txns).join(prepared.select("client_id", "cohort"), "client_id")
    row = raw_user_features(days, prepared, ["cohort"]).first()
    assert row["txn_regularity_days"] == 0.0
    assert row["txn_count"] == 4 and row["timed_count"] == 3
    assert row["activity_days"] == 0


def test_gaps_expand_heavy_copies_in_chunks(spark):
    from riskloom.operators.activity import transaction_gaps

    # Made-up rows: one row repeated seven times, plus two ordinary rows.
    rows = [(5, "2024-01-01 08:00:00", "$1.00", 5411)] * 7 + [
        (5, "2024-01-03 09:00:00", "$2.00", 5411),
        (5, "2023-12-30 07:00:00", "$3.00", 5411),
    ]
    txns = clean_transactions(spark.createDataFrame(rows, "client_id long, date string, amount string, mcc int"))
    whole = sorted((str(r.transaction_time), r.gap_days) for r in transaction_gaps(txns).collect())
    chunked = sorted((str(r.transaction_time), r.gap_days) for r in transaction_gaps(txns, copy_chunk=2).collect())
    assert whole == chunked
    assert whole.count(("2024-01-01 08:00:00", 0)) == 6 and ("2024-01-01 08:00:00", 2) in whole
    assert ("2023-12-30 07:00:00", None) in whole and ("2024-01-03 09:00:00", 2) in whole
