"""Edge cases of the feature and scoring rules, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators.activity import daily_activity, transaction_gaps
from riskloom.operators.cleaning import active_users, income_medians, prepare_users
from riskloom.operators.features import FEATURE_COLUMNS, behavioral_features, raw_user_features
from riskloom.operators.scaling import fit_scaler, scale_columns
from riskloom.operators.scoring import score_cohort
from riskloom.sources.raw import clean_transactions, clean_users

USER_SCHEMA = (
    "id long, current_age int, yearly_income string, per_capita_income string, total_debt string, "
    "latitude double, longitude double"
)
TXN_SCHEMA = "client_id long, date string, amount string, mcc int"


def _build(spark, users, txns, cohorts):
    u = clean_users(spark.createDataFrame(users, USER_SCHEMA))
    t = clean_transactions(spark.createDataFrame(txns, TXN_SCHEMA))
    active = active_users(u, t)
    assignment = spark.createDataFrame(list(cohorts.items()), "client_id long, cohort string")
    prepared = prepare_users(active, income_medians(active)).join(assignment, "client_id")
    days = daily_activity(t).join(assignment, "client_id")
    return days, prepared


USERS = [(i, 30 + i, f"${40000 + 1000 * i}", "$20000", f"${500 * i}", 40.0, -80.0) for i in range(1, 7)]
TXNS = [
    (1, "2024-01-01 10:00:00", "$10.00", 5812),
    (1, "2024-02-01 10:00:00", "$30.00", 5411),
    (2, "2024-03-05 10:00:00", "$20.00", 5812),
    (2, "2024-01-20 10:00:00", "$25.00", 7995),
    (3, "2024-02-11 10:00:00", "$5.00", 5411),
    (4, "2023-06-01 10:00:00", "$50.00", 5812),
    (4, "2023-06-09 10:00:00", "$70.00", 5411),
    (5, "2023-06-03 10:00:00", "$10.00", 5411),
    (6, "2023-08-15 10:00:00", "$40.00", 4722),
    (6, "2023-07-15 10:00:00", "$-10.00", 5411),
]
COHORTS = {1: "a", 2: "a", 3: "a", 4: "b", 5: "b", 6: "b"}


def test_cohorts_use_their_own_statistics(spark):
    days, prepared = _build(spark, USERS, TXNS, COHORTS)
    together = {r.client_id: r for r in behavioral_features(days, prepared, ["cohort"]).collect()}
    for cohort in ("a", "b"):
        d = days.where(F.col("cohort") == cohort)
        p = prepared.where(F.col("cohort") == cohort)
        alone = {r.client_id: r for r in behavioral_features(d, p, ["cohort"]).collect()}
        for cid, row in alone.items():
            for c in FEATURE_COLUMNS:
                assert together[cid][c] == pytest.approx(row[c], rel=1e-12, abs=1e-12), (cid, c)


def test_one_month_cohort_has_no_spread_and_worst_discipline(spark):
    txns = [(1, "2024-05-01 10:00:00", "$10.00", 5812), (2, "2024-05-20 10:00:00", "$30.00", 5812)]
    days, prepared = _build(spark, USERS[:2], txns, {1: "x", 2: "x"})
    feats = {r.client_id: r for r in behavioral_features(days, prepared, ["cohort"]).collect()}
    assert all(feats[i].spending_cv == 0.0 and feats[i].financial_discipline_score == 0.0 for i in (1, 2))


def test_offset_time_crosses_into_next_month_and_null_time_counts_in_totals(spark):
    txns = [
        (1, "2024-01-31 23:30:00-02:00", "$10.00", 5411),
        (1, None, "$5.00", 5411),
        (2, "2024-01-15 00:00:00", "$1.00", 5411),
    ]
    t = clean_transactions(spark.createDataFrame(txns, TXN_SCHEMA))
    stamp = t.where("client_id = 1 AND transaction_time IS NOT NULL").first().transaction_time
    assert str(stamp) == "2024-02-01 01:30:00"
    days, prepared = _build(spark, USERS[:2], txns, {1: "x", 2: "x"})
    raw = {r.client_id: r for r in raw_user_features(days, prepared, ["cohort"]).collect()}
    assert raw[1].txn_count == 2 and raw[1].timed_count == 1 and raw[1].txn_sum == 15.0
    assert raw[1].txn_regularity_days is None


def test_net_total_of_minus_one_logs_to_zero(spark):
    txns = [(1, "2024-01-01 10:00:00", "$-1.00", 5411), (2, "2024-02-01 10:00:00", "$3.00", 5411)]
    days, prepared = _build(spark, USERS[:2], txns, {1: "x", 2: "x"})
    feats = {r.client_id: r for r in behavioral_features(days, prepared, ["cohort"]).collect()}
    assert feats[1].txn_sum == 0.0 and feats[1].txn_max == 0.0


def test_missing_cluster_scales_to_zero_and_constant_column_gets_scale_one(spark):
    df = spark.createDataFrame([(1, 5.0, None), (2, 5.0, None)], "client_id long, x double, geo_cluster int")
    scaler = fit_scaler(df, ["x", "geo_cluster"])
    assert [r.scale for r in scaler.orderBy("position").collect()] == [1.0, 1.0]
    scaled = scale_columns(df, scaler).collect()
    assert all(r.x == 0.0 and r.geo_cluster == 0.0 for r in scaled)


def test_scaler_uses_the_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, None)], "client_id long, x double")
    scaler = fit_scaler(df, ["x"])
    assert [(r.feature, r.mean, r.scale) for r in scaler.collect()] == [("x", 2.0, 1.0)]
    assert {r.client_id: r.x for r in scale_columns(df, scaler).collect()} == {1: -1.0, 2: 1.0, 3: 0.0}


def test_copies_of_a_row_give_one_gap_however_they_are_chunked(spark):
    rows = [(1, "2024-01-01 10:00:00", "$1.00", 5411)] * 3 + [(1, "2024-01-04 11:00:00", "$1.00", 5411)] * 7
    txns = clean_transactions(spark.createDataFrame(rows, TXN_SCHEMA))
    for chunk in (None, 1, 3, 7):
        gaps = [r.gap_days for r in transaction_gaps(txns, copy_chunk=chunk).collect()]
        assert sorted(g for g in gaps if g is not None) == [0] * 8 + [3] and len(gaps) == 10


def test_notice_keeps_the_unclipped_score(spark):
    # Eight made-up users with distinct raw scores 0.8, 0.7, ..., 0.1.
    scores = spark.createDataFrame(
        [(i, round(0.9 - 0.1 * i, 1)) for i in range(1, 9)], "client_id long, raw_score double"
    ).withColumn("cohort", F.lit("t"))
    feats = spark.createDataFrame(
        [(i, 1 if i == 2 else 0, 1 if i == 2 else 0, 0.9 if i == 2 else 0.1) for i in range(1, 9)],
        "client_id long, is_debt_free int, high_savings_behavior int, financial_discipline_score double",
    ).withColumn("cohort", F.lit("t"))
    prof = {r.client_id: r for r in score_cohort(scores, feats, ["cohort"]).collect()}
    assert prof[1].base_risk == 0.0 and prof[2].base_risk == 12.5 and prof[8].base_risk == 87.5
    assert prof[2].discount == pytest.approx(0.8) and prof[2].adjusted_risk == pytest.approx(3.125)
    assert prof[2].risk_score == 5 and prof[2].notice_base == 12 and prof[2].notice_adjusted == 3
    assert prof[8].reasons == "High Discipline" and prof[8].risk_score == 74 and prof[8].decision == "REJECT"


def test_feature_store_merge_is_idempotent_and_matches_a_rebuild(spark):
    import tempfile

    from riskloom.plans.refresh import FeatureStore

    users = clean_users(spark.createDataFrame(USERS, USER_SCHEMA))
    txns = clean_transactions(spark.createDataFrame(TXNS, TXN_SCHEMA))
    old, new = txns.where("transaction_time < '2024-01-15'"), txns.where("transaction_time >= '2024-01-15'")
    store = FeatureStore(spark, users, tempfile.mkdtemp(prefix="riskloom-store-"))
    store.merge(old, "old")
    first = {r.client_id: r for r in store.merge(new, "new").collect()}
    again = {r.client_id: r for r in store.merge(new, "new").collect()}
    rebuilt = FeatureStore(spark, users, tempfile.mkdtemp(prefix="riskloom-store-"))
    full = {r.client_id: r for r in rebuilt.merge(txns, "all").collect()}
    assert sorted(first) == sorted(full) == sorted(again)
    for cid in full:
        for c in FEATURE_COLUMNS:
            assert first[cid][c] == pytest.approx(full[cid][c], rel=1e-12, abs=1e-12)
            assert again[cid][c] == first[cid][c]


def test_compacted_store_keeps_the_same_features(spark):
    import tempfile

    from riskloom.plans.refresh import FeatureStore

    users = clean_users(spark.createDataFrame(USERS, USER_SCHEMA))
    txns = clean_transactions(spark.createDataFrame(TXNS, TXN_SCHEMA))
    parts = [
        txns.where("transaction_time < '2023-07-01'"),
        txns.where("transaction_time >= '2023-07-01' AND transaction_time < '2024-01-15'"),
        txns.where("transaction_time >= '2024-01-15'"),
    ]
    store = FeatureStore(spark, users, tempfile.mkdtemp(prefix="riskloom-store-"))
    store.merge(parts[0], "p0")
    store.merge(parts[1], "p1")
    store.compact()
    store.compact()  # nothing new: no change
    final = {r.client_id: r for r in store.merge(parts[2], "p2").collect()}
    full = {r.client_id: r for r in FeatureStore(spark, users, tempfile.mkdtemp(prefix="riskloom-store-")).merge(txns, "all").collect()}
    assert sorted(final) == sorted(full)
    for cid in full:
        for c in FEATURE_COLUMNS:
            assert final[cid][c] == pytest.approx(full[cid][c], rel=1e-12, abs=1e-12)
