"""Incremental refresh of the one-cohort feature table.

The expensive part of the features is reading transactions. The store keeps
day summaries (one row per client and UTC day, all mergeable sums, counts
and extremes) next to the feature table. A merge summarises only the newly
landed rows and appends that summary; the features are then recomputed from
all summaries, because the month axis, the latest time, ranks and clip
bounds change rows of users without new transactions. Old transactions are
never read again, and a merge writes only its own day rows.

Each merge is recorded by its batch id; merging the same batch again
changes nothing. Features are also recomputed, from the kept summaries, when the
card holder table has changed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.functions.ranks import DEFAULT_RANK_SETTINGS, RankSettings
from riskloom.operators.activity import daily_activity, merge_daily_activity
from riskloom.operators.cleaning import income_medians, prepare_users
from riskloom.operators.features import FEATURE_COLUMNS, behavioral_features
from riskloom.plans.inputs import ONE_COHORT, load_inputs
from riskloom.session import state_folder
from riskloom.sources.model_store import table_done
from riskloom.sources.raw import clean_transactions, input_fingerprint, table_files

BY = ["cohort"]
DEFAULT_CUTOFF = "2019-07-01 00:00:00"


class FeatureStore:
    """Day-summary deltas and versioned feature tables in one folder.

    ``days/batch=<key>/`` holds the day summary of one merged batch, so a
    merge writes only its own rows' summary. The current summary is the merge
    of all batches; it is hash-partitioned by client first, so folding the
    batches together, the gap window and the client totals share one shuffle.
    """

    def __init__(
        self, spark: SparkSession, users: DataFrame, folder: str, settings: RankSettings = DEFAULT_RANK_SETTINGS, users_version: str = ""
    ):
        """``users_version`` names the state of ``users``; give another one when the table has changed."""
        self.spark, self.users, self.folder, self.settings = spark, users, folder.rstrip("/"), settings
        self.users_version = users_version

    @staticmethod
    def _key(batch_id: str) -> str:
        return hashlib.sha1(batch_id.encode()).hexdigest()[:16]

    def applied(self) -> list[str]:
        path = f"{self.folder}/applied"
        if not table_done(self.spark, path):
            return []
        return [r["batch_id"] for r in self.spark.read.parquet(path).orderBy("seq").collect()]

    def _compacted(self) -> tuple[str | None, int]:
        """Path of the latest compacted base and how many batches it holds."""
        path = f"{self.folder}/compacted"
        if not table_done(self.spark, path):
            return None, 0
        row = self.spark.read.parquet(path).first()
        return row["base"], int(row["batches"])

    def _batch_path(self, batch_id: str) -> str:
        return f"{self.folder}/days/batch={self._key(batch_id)}"

    def days(self, pending: tuple[str, ...] = ()) -> DataFrame:
        """The current day summary: the compacted base plus later batches (and
        ``pending`` ones being merged), folded."""
        applied = self.applied()
        base, through = self._compacted()
        batches = [*applied[through:], *[b for b in pending if b not in applied]]
        paths = ([base] if base else []) + [self._batch_path(b) for b in batches]
        deltas = self.spark.read.parquet(*paths)
        return merge_daily_activity(deltas.repartition("client_id"))

    def compact(self) -> None:
        """Fold all merged batches into one base so later reads open fewer folders.

        Nothing is deleted: the base and a record of how many batches it holds
        are written, and readers skip the batch folders it covers.
        """
        applied = self.applied()
        _, through = self._compacted()
        if not applied or through == len(applied):
            return
        base = f"{self.folder}/base/v{len(applied)}"
        self.days().write.mode("overwrite").parquet(base)
        self.spark.createDataFrame([(base, len(applied))], "base string, batches int").write.mode("overwrite").parquet(
            f"{self.folder}/compacted"
        )

    def features(self) -> DataFrame:
        """The feature table of all merged batches, computed unless this version is there."""
        path = f"{self.folder}/features/v{len(self.applied())}" + (f"-{self.users_version}" if self.users_version else "")
        if not table_done(self.spark, path):
            # New rows can change any user's ranks, so the whole table is the next version.
            self._features_from(self.days()).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _features_from(self, days: DataFrame) -> DataFrame:
        active = self.users.join(days.select("client_id").distinct(), "client_id", "left_semi")
        users = prepare_users(active, income_medians(active, self.settings)).withColumn("cohort", F.lit(ONE_COHORT))
        tagged = days.withColumn("cohort", F.lit(ONE_COHORT)).join(users.select("client_id"), "client_id", "left_semi")
        return behavioral_features(tagged, users, BY, self.settings).select("client_id", *FEATURE_COLUMNS)

    def merge(self, txns: DataFrame, batch_id: str) -> DataFrame:
        """Fold new valid transactions in and upsert the feature table."""
        self.add(txns, batch_id)
        return self.features()

    def add(self, txns: DataFrame, batch_id: str) -> None:
        """Summarise new valid transactions; a batch id that was added before changes nothing."""
        applied = self.applied()
        if batch_id in applied:
            return
        # Rewriting this batch's own folder makes a rerun after a stop exact.
        daily_activity(txns).write.mode("overwrite").parquet(self._batch_path(batch_id))
        rows = [(b, i) for i, b in enumerate([*applied, batch_id])]
        self.spark.createDataFrame(rows, "batch_id string, seq int").write.mode("overwrite").parquet(
            f"{self.folder}/applied"
        )


def _merged_files(spark: SparkSession, folder: str, files: dict[str, str]) -> tuple[str, list[list[str]]]:
    """The store's folder and, per arrival, the input files that it holds or is about to merge.

    New files are one more arrival, whatever their rows' landing times. When a file that
    was merged has changed or gone, a new store is begun beside the old one.
    """
    number = 0
    while table_done(spark, f"{folder}/store-{number + 1}/arrival-0"):
        number += 1
    while True:
        store, arrivals, seen = f"{folder}/store-{number}", [], {}
        while table_done(spark, f"{store}/arrival-{len(arrivals)}"):
            rows = spark.read.parquet(f"{store}/arrival-{len(arrivals)}").collect()
            arrivals.append(sorted(r["path"] for r in rows))
            seen |= {r["path"]: r["version"] for r in rows}
        if all(files.get(path) == version for path, version in seen.items()):
            break
        number += 1
    new = sorted((path, version) for path, version in files.items() if path not in seen)
    if new or not arrivals:
        table = spark.createDataFrame(new, "path string, version string")
        table.write.mode("overwrite").parquet(f"{store}/arrival-{len(arrivals)}")
        arrivals.append([path for path, _ in new])
    return store, arrivals


def incremental_feature_refresh(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build the feature table from rows landed before ``cutoff``, then merge
    the rows landed at or after it; the result equals a full rebuild.

    The store stays with the input folder and the cutoff. A later call merges
    only the transaction files that weren't there before, and recomputes the features if card
    holders have changed.
    """
    inp = load_inputs(spark, data_dir)
    files = table_files(spark, data_dir, "card_transactions")
    folder, arrivals = _merged_files(spark, state_folder(spark, "feature-store", data_dir, cutoff), files)
    store = FeatureStore(spark, inp.users, folder, inp.settings, input_fingerprint(spark, data_dir, ("card_users",)))
    first = F.to_timestamp(F.lit(cutoff))
    for number, paths in enumerate(arrivals):
        rows = clean_transactions(inp.raw_transactions.where(F.col("_metadata.file_path").isin(paths)))
        if number:
            store.add(rows, f"arrival {number}")
        else:
            early = F.col("ingested_at") < first
            store.merge(rows.where(early), f"before {cutoff}")
            store.add(rows.where(~early | F.col("ingested_at").isNull()), f"from {cutoff}")
    return store.features()
