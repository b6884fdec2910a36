"""Shared inputs of the jobs, derived from the raw tables in one folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.functions.ranks import DEFAULT_RANK_SETTINGS, RankSettings
from riskloom.operators.activity import daily_activity
from riskloom.operators.cleaning import active_users, income_medians, prepare_users
from riskloom.session import materialize, prepare_session
from riskloom.sources import raw as rawsrc

ONE_COHORT = "all"


@dataclass
class Inputs:
    """Lazily derived tables over one folder of raw tables."""

    spark: SparkSession
    data_dir: str
    settings: RankSettings = DEFAULT_RANK_SETTINGS
    _cache: dict = field(default_factory=dict)

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def raw_transactions(self) -> DataFrame:
        return self._memo("raw_txns", lambda: rawsrc.read_transactions(self.spark, self.data_dir))

    @property
    def raw_users(self) -> DataFrame:
        return self._memo("raw_users", lambda: rawsrc.read_users(self.spark, self.data_dir))

    @property
    def raw_mcc(self) -> DataFrame:
        return self._memo("raw_mcc", lambda: rawsrc.read_mcc_codes(self.spark, self.data_dir))

    @property
    def raw_loan_requests(self) -> DataFrame:
        return self._memo("raw_loans", lambda: rawsrc.read_loan_requests(self.spark, self.data_dir))

    @property
    def clean_wide(self) -> DataFrame:
        """Valid transactions: the cleaned columns plus the descriptive ones
        reports read (merchant place, entry mode, errors).

        Parsed while reading, so each job scans only the columns it uses and no
        copy of the table is written.
        """
        return self._memo("clean_wide", lambda: rawsrc.clean_transactions_wide(self.raw_transactions))

    @property
    def transactions(self) -> DataFrame:
        """Valid, cleaned transactions (quarantined rows left out)."""
        return self._memo("txns", lambda: self.clean_wide.select(*rawsrc.CLEAN_TRANSACTION_COLUMNS))

    @property
    def users(self) -> DataFrame:
        """All card holders, cleaned, not filled."""
        return self._memo("users", lambda: rawsrc.clean_users(self.raw_users))

    @property
    def mcc(self) -> DataFrame:
        return self._memo("mcc", lambda: rawsrc.mcc_dictionary(self.raw_mcc))

    @property
    def active(self) -> DataFrame:
        """Cleaned card holders with at least one valid transaction.

        Read off the day summary, so the transactions are not parsed again, and
        written once: medians, split, counts and ranks all reread it.
        """
        return self._memo("active", lambda: materialize(active_users(self.users, self.days), "active-users"))

    @property
    def medians(self) -> DataFrame:
        return self._memo("medians", lambda: income_medians(self.active, self.settings))

    @property
    def prepared_users(self) -> DataFrame:
        return self._memo("prepared", lambda: prepare_users(self.active, self.medians))

    @property
    def days(self) -> DataFrame:
        """Day summary of all valid transactions, per client (no cohort yet).

        Written once to the work folder: active users, medians and every
        feature stage reread it instead of rescanning the transactions.
        """
        return self._memo("days", lambda: materialize(daily_activity(self.transactions), "day-summary"))

    def cohort_days(self, assignment: DataFrame) -> DataFrame:
        """Day summary restricted to the assigned users, tagged with cohort.

        Joins the already aggregated day rows, never the raw transactions,
        so a client with a huge share of rows is one row per day here.
        """
        return self.days.join(assignment.select("client_id", "cohort"), "client_id")

    @property
    def one_cohort(self) -> DataFrame:
        """All active users as a single cohort."""
        return self._memo(
            "one_cohort", lambda: self.active.select("client_id", F.lit(ONE_COHORT).alias("cohort"))
        )


_SESSION_INPUTS: dict[tuple, Inputs] = {}


def load_inputs(spark: SparkSession, data_dir: str, settings: RankSettings = DEFAULT_RANK_SETTINGS) -> Inputs:
    """Derived inputs of ``data_dir``, shared by the queries of one session.

    Written stages (day summary, per-user features) are reused by later
    queries; the key includes a fingerprint of the input files, so changed
    inputs start afresh.
    """
    prepare_session(spark)
    key = (id(spark), data_dir, settings, rawsrc.input_fingerprint(spark, data_dir))
    if key not in _SESSION_INPUTS:
        _SESSION_INPUTS[key] = Inputs(spark, data_dir, settings)
    return _SESSION_INPUTS[key]
