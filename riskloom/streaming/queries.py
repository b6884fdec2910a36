"""Streaming queries over a data folder: the raw table files are the landing
area, read as file streams. State and outputs live under the shared work
folder, named from the landing folder, so a rerun resumes the same streams when new
files have landed instead of starting over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.pipeline import pipeline_for
from riskloom.session import state_folder
from riskloom.sources.raw import read_table
from riskloom.streaming import jobs


def _landing(spark: SparkSession, data_dir: str, table: str):
    source = f"{data_dir.rstrip('/')}/{table}*.parquet"
    schema = read_table(spark, data_dir, table).schema
    return source, schema


def _state(spark: SparkSession, data_dir: str, name: str) -> str:
    return state_folder(spark, "streams", data_dir) + f"/{name}"


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions ingested as a stream, quarantine on the side."""
    source, schema = _landing(spark, data_dir, "card_transactions")
    return jobs.ingest(spark, source, schema, _state(spark, data_dir, "ingest"))


def stream_client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-client totals over the transaction stream."""
    source, schema = _landing(spark, data_dir, "card_transactions")
    return jobs.client_totals(spark, source, schema, _state(spark, data_dir, "client_totals"))


def stream_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-client monthly spend, months long closed included."""
    source, schema = _landing(spark, data_dir, "card_transactions")
    return jobs.monthly_spend(spark, source, schema, _state(spark, data_dir, "monthly_spend"))


def stream_dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct transaction row passed once, cleaned."""
    source, schema = _landing(spark, data_dir, "card_transactions")
    return jobs.dedupe(spark, source, schema, _state(spark, data_dir, "dedupe"))


def stream_loan_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan requests decided as they arrive against the scored test cohort."""
    profiles = pipeline_for(spark, data_dir).score()
    source, schema = _landing(spark, data_dir, "loan_requests")
    return jobs.loan_decisions(spark, source, schema, profiles, _state(spark, data_dir, "loan_decisions"))
