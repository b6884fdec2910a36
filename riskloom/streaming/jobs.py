"""Structured Streaming jobs over landing folders of raw rows.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch with ``foreachBatch`` into a folder named by the batch id,
replacing it. A batch replayed after a stop therefore rewrites the same
folder: restarts neither lose nor repeat rows. Readers take the union of the
batch folders (appends) or, for running aggregates, the newest version of
each key.

- ``ingest``: validate and clean rows as they land; impossible dates go to the
  quarantine partition with a reason. No row is dropped for lateness.
- ``client_totals`` / ``monthly_spend``: running aggregates in the state
  store, emitted in update mode; months long closed are updated too.
- ``dedupe``: rows equal in every column pass once. Copies collapse inside a
  batch first; earlier batches are checked only within the batch's range of
  landing times, which copies share.
- ``loan_decisions``: requests decided once each against a fixed profile table,
  with the same copy handling as ``dedupe``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from riskloom.functions.columns import month_of
from riskloom.operators.scoring import decide_requests
from riskloom.session import prepare_session
from riskloom.sources import raw as rawsrc

MONEY_SUM = "decimal(28,2)"


def read_landing(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over Parquet files landing at ``source`` (folder or glob)."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def _run(
    stream: DataFrame,
    out_dir: str,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    available_now: bool = True,
    timeout_s: float | None = None,
):
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination(timeout_s)
    return q


def _batch_writer(out_dir: str, table: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/{table}/batch_id={batch_id}")

    return write


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if no batch has written there yet.

    Any other read error is raised: taking it for an empty table would pass
    rows again or lose them.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_appends(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """Union of all micro-batch folders of an append table."""
    written = _written(spark, f"{out_dir}/{table}")
    return spark.createDataFrame([], schema) if written is None else written.drop("batch_id")


def read_latest(spark: SparkSession, out_dir: str, table: str, keys: list[str], schema: str) -> DataFrame:
    """Newest version of each key across the update batches."""
    df = _written(spark, f"{out_dir}/{table}")
    if df is None:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


# ---------------------------------------------------------------- ingest


def ingest(
    spark: SparkSession, source: str, schema: StructType, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clean rows as they land; returns the clean table written so far.

    Each micro-batch is parsed once and written to the landed table
    partitioned by ``quarantined``: clean rows and the quarantine side table
    (rows unchanged, with a reason) come from the same write.
    """
    prepare_session(spark)
    raw = read_landing(spark, source, schema, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        rawsrc.landed_transactions(batch).write.mode("overwrite").partitionBy("quarantined").parquet(
            f"{out_dir}/landed/batch_id={batch_id}"
        )

    _run(raw, out_dir, "ingest", write)
    landed = _written(spark, f"{out_dir}/landed")
    if landed is None:
        return spark.createDataFrame([], _CLEAN_SCHEMA)
    return rawsrc.clean_from_landed(landed)


def quarantined(spark: SparkSession, out_dir: str, raw_columns) -> DataFrame:
    """The quarantine side table of an ``ingest`` stream."""
    return rawsrc.quarantine_from_landed(spark.read.parquet(f"{out_dir}/landed"), raw_columns)


_CLEAN_SCHEMA = (
    "txn_id bigint, client_id bigint, card_id bigint, transaction_time timestamp, amount decimal(18,2), "
    "amount_parsed boolean, mcc int, merchant_id bigint, ingested_at timestamp"
)


# ---------------------------------------------------------------- running totals


def client_totals(
    spark: SparkSession, source: str, schema: StructType, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count, net total, largest amount and latest time per client."""
    prepare_session(spark)
    valid = rawsrc.clean_transactions(read_landing(spark, source, schema, max_files_per_trigger))
    agg = valid.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(MONEY_SUM).alias("txn_sum"),
        F.max("amount").alias("txn_max"),
        F.max("transaction_time").alias("last_time"),
    )
    _run(agg, out_dir, "client_totals", _batch_writer(out_dir, "client_totals"), output_mode="update")
    return read_latest(
        spark,
        out_dir,
        "client_totals",
        ["client_id"],
        "client_id bigint, txn_count bigint, txn_sum decimal(28,2), txn_max decimal(18,2), last_time timestamp",
    )


def monthly_spend(
    spark: SparkSession, source: str, schema: StructType, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running net spend per client and UTC month, late rows folded in."""
    prepare_session(spark)
    valid = rawsrc.clean_transactions(read_landing(spark, source, schema, max_files_per_trigger))
    timed = valid.where(F.col("transaction_time").isNotNull())
    agg = timed.groupBy("client_id", month_of(F.col("transaction_time")).alias("month")).agg(
        F.sum("amount").cast(MONEY_SUM).alias("spend"), F.count(F.lit(1)).alias("txn_count")
    )
    _run(agg, out_dir, "monthly_spend", _batch_writer(out_dir, "monthly_spend"), output_mode="update")
    return read_latest(
        spark,
        out_dir,
        "monthly_spend",
        ["client_id", "month"],
        "client_id bigint, month date, spend decimal(28,2), txn_count bigint",
    )


# ---------------------------------------------------------------- dedupe


def dedupe(
    spark: SparkSession, source: str, schema: StructType, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pass each distinct raw row once; clean the passed rows."""
    prepare_session(spark)
    raw = read_landing(spark, source, schema, max_files_per_trigger)
    cols = [f.name for f in schema.fields]
    clean_w = _batch_writer(out_dir, "deduped")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = new_distinct_rows(batch, batch_id, cols, "ingested_at", f"{out_dir}/passed")
        clean_w(rawsrc.clean_transactions(fresh), batch_id)
        fresh.unpersist()

    _run(raw, out_dir, "dedupe", write)
    return read_appends(spark, out_dir, "deduped", _CLEAN_SCHEMA).select(*rawsrc.CLEAN_TRANSACTION_COLUMNS)


def new_distinct_rows(batch: DataFrame, batch_id: int, cols: list[str], time_col: str | None, passed_dir: str) -> DataFrame:
    """Rows of a micro-batch not seen before, each once; records them as passed.

    The batch first collapses its own copies with a map-side combine, so a
    row landing many times never loads one task. Rows passed by earlier
    batches are then dropped: copies are equal in every column, ``time_col``
    included, so only passed rows whose time lies in this batch's range can
    match, and Parquet statistics prune the rest. Passed rows are written per
    batch id, so a replayed batch rewrites exactly its own rows. The result
    is persisted; the caller unpersists it.
    """
    spark = batch.sparkSession
    distinct = batch.dropDuplicates(cols)
    lo = hi = None
    if time_col and time_col in cols:
        lo, hi = distinct.agg(F.min(time_col), F.max(time_col)).first()
    earlier = _passed_before(spark, passed_dir, batch_id, time_col, lo, hi, cols)
    if earlier is not None:
        cond = [distinct[c].eqNullSafe(earlier[c]) for c in cols]
        distinct = distinct.join(earlier, cond, "left_anti")
    distinct = distinct.persist()
    distinct.write.mode("overwrite").parquet(f"{passed_dir}/batch_id={batch_id}")
    return distinct


def _passed_before(spark: SparkSession, passed_dir: str, batch_id: int, time_col, lo, hi, cols) -> DataFrame | None:
    """Rows passed by earlier batches that could equal a row of this batch."""
    passed = _written(spark, passed_dir)
    if passed is None:
        return None
    passed = passed.where(F.col("batch_id") < batch_id)
    if lo is not None:
        passed = passed.where(F.col(time_col).between(lo, hi))
    return passed.select(*cols)


# ---------------------------------------------------------------- decisions


def loan_decisions(
    spark: SparkSession,
    source: str,
    schema: StructType,
    profiles: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Decide each distinct request once against the (fixed) risk profiles."""
    prepare_session(spark)
    req = read_landing(spark, source, schema, max_files_per_trigger)
    cols = [f.name for f in schema.fields]
    scores = profiles.select("client_id", "risk_score")
    writer = _batch_writer(out_dir, "decisions")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = new_distinct_rows(batch, batch_id, cols, "requested_at", f"{out_dir}/passed")
        writer(decide_requests(fresh, scores), batch_id)
        fresh.unpersist()

    _run(req, out_dir, "loan_decisions", write)
    return read_appends(
        spark,
        out_dir,
        "decisions",
        "request_id bigint, client_id bigint, requested_at timestamp, threshold_used int, risk_score int, decision string",
    )
