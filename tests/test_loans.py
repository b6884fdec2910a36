"""Held-out scores and reports on closed loans, against plain computations."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.cross_fit import assign_folds
from riskloom.operators.outcomes import SEGMENTS, acceptance_by_group, accuracy_by_segment, default_probabilities
from riskloom.operators.scoring import  risk_band
from riskloom.plans.ingest_jobs import active_users
from riskloom.plans.model_jobs import score_test_cohort, score_text_files
from riskloom.sources.raw import read_loan_outcomes, write_text_inputs


def made_up_loans(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    scores = rng.choice([5, 12, 39, 40, 55, 69, 70, 95], n)
    rows = [(int(s), str(rng.choice(["ACCEPT", "REJECT", "INVALID_THRESHOLD"])), bool(rng.random() < s / 150), f"{rng.integers(0, 900)}.25") for s in scores]
    schema = "risk_score int, decision string, defaulted boolean, loss string"
    return rows, spark.createDataFrame(rows, schema).withColumn("loss", F.col("loss").cast("decimal(18,2)"))


def test_accuracy_equals_a_count_over_all_pairs(spark):
    rows, loans = made_up_loans(spark)
    band = lambda s: "low" if s < 40 else "medium" if s < 70 else "high"
    got = {(r.segment, r.value): r for r in accuracy_by_segment(loans).collect()}
    assert set(got) == set(SEGMENTS)
    for (segment, value), found in got.items():
        member = [r for r in rows if segment == "all" or value == (band(r[0]) if segment == "band" else r[1])]
        bad, good = [r[0] for r in member if r[2]], [r[0] for r in member if not r[2]]
        auc = np.mean([(b > g) + (b == g) / 2 for b in bad for g in good])
        assert (found.loans, found.defaults) == (len(member), len(bad))
        assert float(found.loss) == pytest.approx(sum(float(r[3]) for r in member))
        assert found.auc == pytest.approx(auc) and found.default_rate == pytest.approx(len(bad) / len(member))


def test_accuracy_without_loans_has_all_segments(spark):
    _, loans = made_up_loans(spark)
    rows = accuracy_by_segment(loans.where("risk_score > 100")).collect()
    assert len(rows) == len(SEGMENTS)
    assert all((r.loans, r.defaults, r.default_rate, float(r.loss), r.auc) == (0, 0, None, 0.0, None) for r in rows)
    assert default_probabilities(loans.where("risk_score > 100")).count() == 0


def test_default_probabilities_are_the_best_rising_curve(spark):
    _, loans = made_up_loans(spark, seed=8)
    rows = sorted(default_probabilities(loans).collect(), key=lambda r: r.risk_score)
    n, d = np.array([r.loans for r in rows]), np.array([r.defaults for r in rows])
    mean = lambda a, b: d[a : b + 1].sum() / n[a : b + 1].sum()
    k = range(len(rows))
    best = [max(min(mean(a, b) for b in k if b >= i) for a in k if a <= i) for i in k]
    assert np.allclose([r.default_probability for r in rows], best)
    assert sum(r.loans * r.default_probability for r in rows) == pytest.approx(d.sum())


def test_outcomes_are_cleaned_and_copies_collapse(spark, tmp_path):
    rows = [(1, "Repaid ", "$0.00"), (1, "Repaid ", "$0.00"), (2, "DEFAULTED", "$3120.555"), (3, None, "n/a"), (4, "open", None)]
    table = spark.createDataFrame(rows, "request_id long, outcome string, loss string").withColumn("closed_at", F.current_timestamp())
    table.write.parquet(f"{tmp_path}/loan_outcomes.parquet")
    got = {r.request_id: (r.defaulted, float(r.loss)) for r in read_loan_outcomes(spark, str(tmp_path)).collect()}
    assert got == {1: (False, 0.0), 2: (True, 3120.56), 3: (None, 0.0), 4: (None, 0.0)}


def test_folds_are_balanced_and_stable(spark):
    users = spark.range(1003).withColumnRenamed("id", "client_id")
    folds = {r.client_id: r.fold for r in assign_folds(users).collect()}
    sizes = np.bincount(list(folds.values()))
    assert len(folds) == 1003 and len(sizes) == 5 and sizes.max() - sizes.min() <= 1
    assert folds == {r.client_id: r.fold for r in assign_folds(users.repartition(7)).collect()}


def test_scores_from_text_files_equal_those_from_tables(spark, data_root, tmp_path):
    data_dir, folder = f"{data_root}/sf0.001", str(tmp_path / "in")
    tables = {t: spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("card_transactions", "card_users", "mcc_codes")}
    write_text_inputs(tables | {"card_transactions": tables["card_transactions"].select("mcc", "amount", "date", "client_id")}, folder)
    key = lambda df: {r.client_id: (round(r.raw_score, 9), round(r.base_risk, 9), r.discount, r.risk_score, r.decision) for r in df.collect()}
    got = key(score_text_files(spark, folder, str(tmp_path / "out")))
    assert got == key(score_test_cohort(spark, data_dir))
    ids = "".join(f.read_text() for f in sorted(Path(tmp_path / "out" / "test_user_ids.json").glob("part-*")))
    assert sorted(json.loads(ids)) == sorted(got)
    written = spark.read.option("header", True).csv(str(tmp_path / "out" / "test_features.csv"))
    assert written.count() == len(got)

    write_text_inputs({"mcc_codes": spark.createDataFrame([("54x1", "No number")], "code string, description string")}, folder)
    with pytest.raises(Exception, match="decimal integer"):
        score_text_files(spark, folder, str(tmp_path / "out"))


def test_acceptance_is_compared_with_the_best_known_group(spark):
    rows = [(" Female", 29, 20, "ACCEPT"), ("female", 30, 80, "REJECT"), ("MALE", 60, 30, "ACCEPT"), (None, 61, 10, "ACCEPT"), (" ", None, 90, "REJECT")]
    people = spark.createDataFrame(rows, "gender string, current_age int, risk_score int, decision string")
    got = {(r.attribute, r.group_name): tuple(r)[2:] for r in acceptance_by_group(people).collect()}
    assert got == {
        ("gender", "female"): (2, 1, 0.5, 50.0, 0.5),
        ("gender", "male"): (1, 1, 1.0, 30.0, 1.0),
        ("gender", "unknown"): (2, 1, 0.5, 50.0, 0.5),
        ("age", "under_30"): (1, 1, 1.0, 20.0, 1.0),
        ("age", "30_to_60"): (2, 1, 0.5, 55.0, 0.5),
        ("age", "over_60"): (1, 1, 1.0, 10.0, 1.0),
        ("age", "unknown"): (1, 0, 0.0, 90.0, 0.0),
    }
    assert all(r.impact_ratio is None for r in acceptance_by_group(people.where("decision = 'REJECT'")).collect())
