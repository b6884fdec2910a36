"""Ingestion and cleaning jobs: raw tables in, clean tables written.

Writes replace earlier output (overwrite) and are deterministic, so a rerun
after a stop gives the same tables. Output folders default to the shared work
folder; pass ``out_dir`` to choose one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.operators.cleaning import prepare_users as fill_users
from riskloom.plans.inputs import load_inputs
from riskloom.sources.raw import input_fingerprint
from riskloom.session import run_folder
from riskloom.sources import raw as rawsrc
from riskloom.sources.model_store import table_done, write_table


def _out(spark: SparkSession, data_dir: str, out_dir: str | None, name: str) -> str:
    if out_dir:
        return f"{out_dir.rstrip('/')}/{name}"
    return run_folder(spark, "clean", input_fingerprint(spark, data_dir)) + f"/{name}"


def ingest_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and clean raw transactions; quarantine impossible dates.

    One pass over the raw rows writes the landed table partitioned by
    ``quarantined``: its ``false`` partition is the clean table and its
    ``true`` partition the quarantine side table (rows unchanged, with a
    reason). Returns the clean table as written.
    """
    inp = load_inputs(spark, data_dir)
    raw = inp.raw_transactions
    path = _out(spark, data_dir, out_dir, "landed_transactions")
    write_table(rawsrc.landed_transactions(raw), path, partition_by=["quarantined"])
    return rawsrc.clean_from_landed(spark.read.parquet(path))


def quarantined_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine side table written by ``ingest_transactions``."""
    inp = load_inputs(spark, data_dir)
    path = _out(spark, data_dir, out_dir, "landed_transactions")
    if not table_done(spark, path):
        ingest_transactions(spark, data_dir, out_dir)
    return rawsrc.quarantine_from_landed(spark.read.parquet(path), inp.raw_transactions.columns)


def ingest_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Key card holders by client_id, parse money, NaN coordinates to NULL."""
    inp = load_inputs(spark, data_dir)
    path = _out(spark, data_dir, out_dir, "users")
    write_table(inp.users, path)
    return spark.read.parquet(path)


def load_mcc_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric-keyed merchant category lookup."""
    return load_inputs(spark, data_dir).mcc


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions with their category description (NULL if unknown).

    The dictionary is a fixed-size lookup (tens of rows), broadcast.
    """
    inp = load_inputs(spark, data_dir)
    t = inp.transactions.select("txn_id", "client_id", "transaction_time", "amount", "mcc")
    return t.join(F.broadcast(inp.mcc), "mcc", "left").select(
        "txn_id", "client_id", "transaction_time", "amount", "mcc", "mcc_description"
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card holders with at least one valid transaction."""
    return load_inputs(spark, data_dir).active.select("client_id")


def impute_income_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact income medians over active users (before any split)."""
    return load_inputs(spark, data_dir).medians


def prepare_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users with medians for missing income and 0 for missing debt."""
    inp = load_inputs(spark, data_dir)
    return fill_users(inp.active, inp.medians)


def dedupe_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse exact copies of raw rows, clean the rest, write the table.

    Rows equal in every column (NULL equal to NULL) become one row with a
    ``copies`` count; rows sharing an id but differing are all kept.
    """
    inp = load_inputs(spark, data_dir)
    raw = inp.raw_transactions
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    cleaned = rawsrc.with_parsed_transaction(grouped).where(F.col("is_valid"))
    out = rawsrc.clean_transactions(grouped.drop("copies")).columns  # column order of the clean table
    table = cleaned.select(
        F.col("txn_id"),
        F.col("client_id").cast("bigint"),
        F.col("card_id"),
        F.col("transaction_time"),
        F.coalesce(F.col("_amount"), F.lit(0).cast("decimal(18,2)")).alias("amount"),
        F.col("_amount").isNotNull().alias("amount_parsed"),
        F.col("mcc").cast("int"),
        F.col("merchant_id"),
        F.col("ingested_at"),
        F.col("copies").cast("bigint"),
    )
    path = _out(spark, data_dir, out_dir, "transactions_deduped")
    write_table(table, path)
    return spark.read.parquet(path).select(*out, "copies")


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids in two or more raw rows, and whether copies are equal."""
    raw = load_inputs(spark, data_dir).raw_transactions
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("txn_id").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("copies") >= 2).select(
        "txn_id", F.col("copies").cast("bigint"), (F.col("versions") == 1).alias("identical")
    )
