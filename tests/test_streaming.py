"""Streams over a landing folder of made-up transaction rows, stopped and
restarted between arrivals."""

import os
import tempfile

from pyspark.sql import functions as F

from riskloom.streaming import jobs

SCHEMA = "txn_id long, date string, client_id long, card_id long, amount string, merchant_id long, mcc int, ingested_at timestamp"


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_ingest_and_totals_survive_restart(spark):
    base = tempfile.mkdtemp(prefix="riskloom-stream-")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    os.makedirs(landing)
    first = [
        (1, "2019-01-01 10:00:00", 7, 1, "$10.00", 3, 5411, None),
        (2, "TBD", 7, 1, "$5.00", 3, 5411, None),
        (3, None, 8, 2, "n/a", 4, 6011, None),
    ]
    second = [
        (4, "2018-06-01T09:30:00-05:00", 7, 1, "$-2.50", 3, 5411, None),  # lands months late
        (4, "2018-06-01T09:30:00-05:00", 7, 1, "$-2.50", 3, 5411, None),  # re-delivered copy
    ]
    ts = F.to_timestamp(F.lit("2019-02-01 00:00:00"))
    _land(spark, landing, first, "part-1")
    schema = spark.read.parquet(os.path.join(landing, "part-1")).withColumn("ingested_at", ts).schema
    src = os.path.join(landing, "*")
    jobs.ingest(spark, src, schema, out)
    jobs.client_totals(spark, src, schema, out)
    _land(spark, landing, second, "part-2")
    clean = jobs.ingest(spark, src, schema, out)
    totals = {r.client_id: r for r in jobs.client_totals(spark, src, schema, out).collect()}
    again = jobs.ingest(spark, src, schema, out)  # a rerun with nothing new changes nothing
    assert sorted(r.txn_id for r in clean.collect()) == [1, 3, 4, 4]
    assert sorted(r.txn_id for r in again.collect()) == [1, 3, 4, 4]
    side = jobs.quarantined(spark, out, schema.fieldNames()).collect()
    assert len(side) == 1 and side[0].date == "TBD" and side[0].amount == "$5.00"
    assert side[0].quarantine_reason == "invalid_date"
    assert totals[7].txn_count == 3 and float(totals[7].txn_sum) == 5.0
    assert totals[8].txn_count == 1 and totals[8].last_time is None


def test_dedupe_passes_each_row_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="riskloom-dedupe-")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    os.makedirs(landing)
    t1 = "2019-01-01 10:00:00"
    row = (1, "2019-01-01 09:00:00", 7, 1, "$10.00", 3, 5411, None)
    other = (1, "2019-01-01 09:00:00", 7, 1, "$11.00", 3, 5411, None)  # same id, different amount: kept
    junk = (2, "unknown", 7, 1, "$1.00", 3, 5411, None)  # quarantined

    def land(rows, name, ts):
        df = spark.createDataFrame(rows, SCHEMA).withColumn("ingested_at", F.to_timestamp(F.lit(ts)))
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, name))
        return df.schema

    schema = land([row] * 50 + [junk], "part-1", t1)
    src = os.path.join(landing, "*")
    first = jobs.dedupe(spark, src, schema, out)
    land([row, row, other], "part-2", t1)  # re-delivered copies after a restart
    second = jobs.dedupe(spark, src, schema, out)
    again = jobs.dedupe(spark, src, schema, out)
    assert first.count() == 1
    amounts = sorted(float(r.amount) for r in second.collect())
    assert amounts == [10.0, 11.0]
    assert again.count() == 2


def test_streamed_decisions_equal_the_batch_decisions(spark, data_root):
    from riskloom.plans import model_jobs
    from riskloom.streaming import queries

    d = f"{data_root}/odd"
    batch = sorted(map(tuple, model_jobs.decide_loan_requests(spark, d).collect()))
    streamed = sorted(map(tuple, queries.stream_loan_decisions(spark, d).collect()))
    assert streamed == batch and len({r[0] for r in batch}) == len(batch)
