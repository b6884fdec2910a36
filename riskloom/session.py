"""Session settings the jobs rely on, and the shared work folder.

All timestamps are interpreted in UTC: calendar months and days are UTC
months and days. Intermediate tables are written under the folder named by
``spark.checkpoint.dir`` so that a lost executor never loses a stage result
that later stages reread.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCAL_WORK_DIR: str | None = None


def prepare_session(spark: SparkSession) -> SparkSession:
    """Set the session options every job assumes (UTC, adaptive execution)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # Partitioned writes here have two values (quarantine flag, cohort): two
    # open writers per task skip the sort a partitioned write otherwise needs.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and streaming checkpoints.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Only a local
    session without that setting gets a private temporary folder.
    """
    global _LOCAL_WORK_DIR
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    if _LOCAL_WORK_DIR is None:
        _LOCAL_WORK_DIR = tempfile.mkdtemp(prefix="riskloom-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_WORK_DIR, "rdd"))
    return _LOCAL_WORK_DIR


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage of a table that several later stages reread (ranks,
    quantiles, model inputs), so each is computed once and survives the loss
    of the executors that produced it. The shuffle files behind the table are
    freed once it is written, so those of a long job don't add up on disk.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)


@lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Hash of this package's source, so outputs of older code are not reused."""
    root = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as f:
                    h.update(name.encode())
                    h.update(f.read())
    return h.hexdigest()[:10]


def state_folder(spark: SparkSession, kind: str, data_dir: str, *settings: object) -> str:
    """Folder for state that must survive new input files and new code.

    Named from the input's place and the settings that shape the state, so a
    stream or a feature store goes on where it stopped.
    """
    name = hashlib.sha1(repr((data_dir.rstrip("/"), *settings)).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/{kind}-{name}"


def run_folder(spark: SparkSession, kind: str, input_key: str) -> str:
    """Folder for one kind of job output over one set of inputs and this code."""
    return f"{work_dir(spark)}/{kind}-{input_key}-{code_fingerprint()}"
