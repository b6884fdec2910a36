"""State kept between calls goes on where it stopped, and settings are told apart."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskloom.plans.feature_jobs import behavioral_features_one_cohort, unstable_spenders
from riskloom.plans.refresh import incremental_feature_refresh
from riskloom.streaming.jobs import read_appends
from riskloom.streaming.queries import stream_client_totals


@pytest.fixture
def landing(spark, data_root, tmp_path):
    """A copy of the smallest tables whose transactions lie in a folder."""
    for table in ("card_transactions", "card_users", "mcc_codes", "loan_requests"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def land(spark, landing, when):
    path = f"{landing}/card_transactions.parquet"
    rows = spark.read.parquet(path).where(F.col("date").isNotNull()).limit(7)
    late = rows.withColumn("ingested_at", F.to_timestamp(F.lit(when))).withColumn("txn_id", F.col("txn_id") + 10**9)
    spark.createDataFrame(late.collect(), late.schema).write.mode("append").parquet(path)


def test_second_cutoff_and_new_files_count_every_row_once(spark, landing):
    total = lambda df: df.agg(F.count(F.lit(1)), F.round(F.sum("txn_count"), 6)).first()
    first = total(incremental_feature_refresh(spark, landing))
    assert total(incremental_feature_refresh(spark, landing, "2018-01-01 00:00:00")) == first
    land(spark, landing, "2030-01-01 00:00:00")
    again = total(incremental_feature_refresh(spark, landing))
    assert again == total(incremental_feature_refresh(spark, landing, "2017-01-01 00:00:00"))
    assert again[1] > first[1]


def test_refresh_equals_a_rebuild_after_early_rows_and_changed_holders(spark, landing):
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    incremental_feature_refresh(spark, landing)
    land(spark, landing, "2015-01-01 00:00:00")  # landed before rows that were merged already
    assert rows(incremental_feature_refresh(spark, landing)) == rows(behavioral_features_one_cohort(spark, landing))
    holders = spark.read.parquet(f"{landing}/card_users.parquet")
    changed = holders.withColumn("total_debt", F.when(F.col("id") % 2 == 0, "$123456").otherwise(F.col("total_debt")))
    spark.createDataFrame(changed.collect(), holders.schema).write.mode("overwrite").parquet(f"{landing}/card_users.parquet")
    spark.catalog.refreshByPath(landing)
    assert rows(incremental_feature_refresh(spark, landing)) == rows(behavioral_features_one_cohort(spark, landing))
    file = next(Path(landing).glob("card_transactions.parquet/part-*"))
    kept = spark.read.parquet(str(file)).limit(50).toPandas()
    kept.to_parquet(file, coerce_timestamps="us")
    next(Path(landing).glob(f"card_transactions.parquet/.{file.name}.crc")).unlink()
    spark.catalog.refreshByPath(landing)
    assert rows(incremental_feature_refresh(spark, landing)) == rows(behavioral_features_one_cohort(spark, landing))


def test_stream_resumes_after_a_file_landed(spark, landing):
    before = stream_client_totals(spark, landing).agg(F.sum("txn_count")).first()[0]
    land(spark, landing, "2030-01-01 00:00:00")
    after = stream_client_totals(spark, landing)
    assert after.agg(F.sum("txn_count")).first()[0] == before + 7


def test_only_a_missing_table_reads_as_empty(spark, tmp_path):
    assert read_appends(spark, str(tmp_path), "none", "a int").count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception) as error:
        read_appends(spark, str(tmp_path), "broken", "a int").count()
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_equal_spending_spread_is_listed_by_client(spark, data_root):
    rows = unstable_spenders(spark, f"{data_root}/sf0.01").collect()
    keys = [(-round(r["spending_cv"], 9), r["client_id"]) for r in rows]
    assert keys == sorted(keys)
    top = [r["spending_cv"] for r in rows if r["txn_count"] == 1]
    assert len(set(top)) <= 1
