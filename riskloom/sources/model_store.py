"""Model tables and the hold-out id list: written as files, read back as tables.

Fitted models are small tables (centroids, scaler moments, tree nodes)
rather than pickles: typed, portable and safe to load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

MODEL_TABLES = ("centroids", "scaler", "forest")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write a table, replacing earlier output; Parquet, or headed CSV on request."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.parquet(path)


def table_done(spark: SparkSession, path: str) -> bool:
    """True when a completed write (its ``_SUCCESS`` marker) exists at ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return bool(p.getFileSystem(conf).exists(p))


def write_id_list(ids: DataFrame, path: str) -> None:
    """Write the ids as one JSON array file, replacing it.

    The array is spread over lines (``[3`` / ``,17`` / ... / ``]``), so one
    task streams the ids into the single file without holding them all, and
    the file can be read back split by line.
    """
    spark = ids.sparkSession
    one = ids.select(F.col("client_id").cast("bigint").alias("client_id")).coalesce(1)
    first = F.monotonically_increasing_id() == 0
    items = one.select(
        F.when(first, F.concat(F.lit("["), F.col("client_id").cast("string")))
        .otherwise(F.concat(F.lit(","), F.col("client_id").cast("string")))
        .alias("value")
    )
    if ids.limit(1).count() == 0:
        items = spark.createDataFrame([("[",)], "value string")
    closing = spark.createDataFrame([("]",)], "value string")
    items.unionByName(closing).coalesce(1).write.mode("overwrite").text(path)


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of ids (one or many lines) back as a table."""
    lines = spark.read.text(path)
    tokens = lines.select(F.explode(F.split(F.regexp_replace("value", r"[\[\]\s]", ""), ",")).alias("t"))
    return tokens.where(F.col("t") != "").select(F.col("t").cast("bigint").alias("client_id"))


def save_models(models: dict[str, DataFrame], folder: str) -> None:
    for name, df in models.items():
        write_table(df, f"{folder}/{name}")


def load_models(spark: SparkSession, folder: str, names=MODEL_TABLES) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{folder}/{name}") for name in names}
