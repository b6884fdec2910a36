"""Raw tables: reading, column checks and cleaning.

The raw inputs are card transactions, card holders, the merchant category
dictionary and loan requests. Columns are selected by name and every job fails
early when one it needs is missing, so files with extra columns still load.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.functions.columns import has_utc_offset, parse_event_time, parse_money

TRANSACTION_COLUMNS = ("client_id", "date", "amount", "mcc")
USER_COLUMNS = (
    "id",
    "current_age",
    "yearly_income",
    "per_capita_income",
    "total_debt",
    "latitude",
    "longitude",
)
MCC_COLUMNS = ("code", "description")
LOAN_REQUEST_COLUMNS = ("request_id", "client_id", "requested_at", "risk_threshold")
LOAN_OUTCOME_COLUMNS = ("request_id", "closed_at", "outcome", "loss")
INPUT_TABLES = ("card_transactions", "card_users", "mcc_codes", "loan_requests")
FORMATS = ("parquet", "csv", "json")
# Headed CSV with doubled quotes.
CSV_LAYOUT = {"header": True, "quote": '"', "escape": '"'}
# Fields may hold line breaks, so one task reads a file. An unquoted empty field is
# NULL by itself; naming a text that no file holds keeps quoted ones apart from it.
CSV_READING = {"multiLine": True, "nullValue": "\0"}

CLEAN_TRANSACTION_COLUMNS = (
    "txn_id",
    "client_id",
    "card_id",
    "transaction_time",
    "amount",
    "amount_parsed",
    "mcc",
    "merchant_id",
    "ingested_at",
)


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} is missing required column(s): {', '.join(missing)}")
    return df


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def table_format(spark: SparkSession, base_dir: str, name: str) -> str:
    """The first format in which the folder holds the table; Parquet if none."""
    for fmt in FORMATS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name, fmt))
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return fmt
    return FORMATS[0]


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one raw table, in the format that the folder holds unless one is given.

    ``csv`` is a headed CSV with every column as text (the cleaning steps cast
    by name). Its quoted fields may hold commas, line breaks and doubled quotes; an
    unquoted empty field is NULL and a quoted one empty text. ``json`` is the category dictionary kept as one object.
    """
    fmt = fmt or table_format(spark, base_dir, name)
    if fmt == "json":
        return read_mcc_json(spark, table_path(base_dir, name, "json"))
    if fmt == "csv":
        return spark.read.csv(table_path(base_dir, name, "csv"), **CSV_LAYOUT, **CSV_READING)
    return spark.read.parquet(table_path(base_dir, name))


def read_mcc_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a category dictionary kept as one JSON object ``{"5411": "...", ...}``.

    The file is small by nature (one entry per category code) and is read
    whole; each key becomes a ``code`` row beside its ``description``.
    """
    text = spark.read.text(path, wholetext=True)
    entries = text.select(F.explode(F.from_json(F.col("value"), "map<string,string>")).alias("code", "description"))
    return entries.select("code", "description")


def read_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return require_columns(read_table(spark, base_dir, "card_transactions"), TRANSACTION_COLUMNS, "card_transactions")


def read_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return require_columns(read_table(spark, base_dir, "card_users"), USER_COLUMNS, "card_users")


def read_mcc_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return require_columns(read_table(spark, base_dir, "mcc_codes"), MCC_COLUMNS, "mcc_codes")


def read_loan_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan requests; ids and thresholds are numbers also where the file holds text."""
    requests = require_columns(read_table(spark, base_dir, "loan_requests"), LOAN_REQUEST_COLUMNS, "loan_requests")
    texts = [c for c, kind in requests.dtypes if kind == "string" and c in ("request_id", "client_id", "risk_threshold")]
    return requests.withColumns({c: F.col(c).cast("bigint") for c in texts})


def read_loan_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed loans, one row each: ``request_id, closed_at, defaulted, loss``.

    Copies collapse. ``defaulted`` is NULL when the outcome is neither repaid nor
    defaulted; a loss that doesn't parse is 0.
    """
    raw = require_columns(read_table(spark, base_dir, "loan_outcomes"), LOAN_OUTCOME_COLUMNS, "loan_outcomes")
    outcome = F.lower(F.regexp_replace("outcome", r"^\s+|\s+$", ""))
    return raw.dropDuplicates(["request_id"]).select(
        F.col("request_id").cast("bigint").alias("request_id"),
        F.col("closed_at").cast("timestamp").alias("closed_at"),
        F.when(outcome.isin("repaid", "defaulted"), outcome == "defaulted").alias("defaulted"),
        F.coalesce(parse_money("loss"), F.lit(0)).cast("decimal(18,2)").alias("loss"),
    )


# ---------------------------------------------------------------- transactions


def with_parsed_transaction(raw: DataFrame) -> DataFrame:
    """Add the parsed time, parsed amount and validity flags to raw rows."""
    require_columns(raw, TRANSACTION_COLUMNS, "card_transactions")
    parsed_amount = parse_money("amount")
    return (
        raw.withColumn("transaction_time", parse_event_time("date"))
        .withColumn("_amount", parsed_amount)
        .withColumn("is_valid", F.col("date").isNull() | F.col("transaction_time").isNotNull())
    )


def _optional(raw: DataFrame, name: str, type_: str) -> F.Column:
    """A column cast to ``type_``, or NULL of that type when the input lacks it."""
    col = F.col(name) if name in raw.columns else F.lit(None)
    return col.cast(type_).alias(name)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Valid transactions, cleaned: the rows every other job reads.

    Rows whose non-NULL date is no real calendar time are quarantined (left
    out); repeated rows are all kept. ``amount`` is the parsed decimal, 0 where
    the text does not parse, with ``amount_parsed`` false.
    """
    return _valid_transactions(raw)


def _valid_transactions(raw: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    p = with_parsed_transaction(raw).where(F.col("is_valid"))
    return p.select(
        _optional(raw, "txn_id", "bigint"),
        F.col("client_id").cast("bigint").alias("client_id"),
        _optional(raw, "card_id", "bigint"),
        F.col("transaction_time"),
        F.coalesce(F.col("_amount"), F.lit(0).cast("decimal(18,2)")).alias("amount"),
        F.col("_amount").isNotNull().alias("amount_parsed"),
        F.col("mcc").cast("int").alias("mcc"),
        _optional(raw, "merchant_id", "bigint"),
        _optional(raw, "ingested_at", "timestamp"),
        *extra,
    )


def clean_transactions_wide(raw: DataFrame) -> DataFrame:
    """Valid transactions with the cleaned columns plus the raw descriptive
    columns (merchant location, card entry mode, errors) that reports read."""
    extra = [c for c in ("use_chip", "merchant_city", "merchant_state", "zip", "errors") if c in raw.columns]
    return _valid_transactions(raw, extra)


def quarantined_transactions(raw: DataFrame) -> DataFrame:
    """Raw rows whose date text is no real time, unchanged, with a reason."""
    return (
        with_parsed_transaction(raw)
        .where(~F.col("is_valid"))
        .select(*[F.col(c) for c in raw.columns], F.lit("invalid_date").alias("quarantine_reason"))
    )


def landed_transactions(raw: DataFrame) -> DataFrame:
    """Every raw row once, parsed, with a ``quarantined`` flag: one pass serves
    both the clean table and the quarantine side table.

    Raw columns keep their names and values, except that the raw amount text
    is kept as ``amount_text``; the parsed ``transaction_time``, ``amount``
    and ``amount_parsed`` sit beside them.
    """
    p = with_parsed_transaction(raw)
    raw_cols = [F.col(c).alias("amount_text") if c == "amount" else F.col(c) for c in raw.columns]
    return p.select(
        *raw_cols,
        "transaction_time",
        F.coalesce(F.col("_amount"), F.lit(0).cast("decimal(18,2)")).alias("amount"),
        F.col("_amount").isNotNull().alias("amount_parsed"),
        F.when(~F.col("is_valid"), F.lit("invalid_date")).alias("quarantine_reason"),
        (~F.col("is_valid")).alias("quarantined"),
    )


def _quarantined_flag() -> F.Column:
    # Partition values may be read back as text; compare the text form.
    return F.lower(F.col("quarantined").cast("string")) == F.lit("true")


def clean_from_landed(landed: DataFrame) -> DataFrame:
    """The clean transaction table from the landed table (pruned partition)."""
    return landed.where(~_quarantined_flag()).select(
        _optional(landed, "txn_id", "bigint"),
        F.col("client_id").cast("bigint").alias("client_id"),
        _optional(landed, "card_id", "bigint"),
        "transaction_time",
        "amount",
        "amount_parsed",
        F.col("mcc").cast("int").alias("mcc"),
        _optional(landed, "merchant_id", "bigint"),
        _optional(landed, "ingested_at", "timestamp"),
    )


def quarantine_from_landed(landed: DataFrame, raw_columns) -> DataFrame:
    """Quarantined raw rows, unchanged, with their reason (pruned partition)."""
    cols = [F.col("amount_text").alias("amount") if c == "amount" else F.col(c) for c in raw_columns]
    return landed.where(_quarantined_flag()).select(*cols, "quarantine_reason")


def transaction_defects(raw: DataFrame) -> DataFrame:
    """Per raw row: flags for each kind of defect (quality monitoring)."""
    p = with_parsed_transaction(raw)
    return p.select(
        "*",
        F.col("date").isNull().alias("null_date"),
        (F.col("date").isNotNull() & has_utc_offset("date")).alias("offset_date"),
        (~F.col("is_valid")).alias("quarantined_date"),
        F.col("_amount").isNull().alias("unparsed_amount"),
        F.coalesce(F.col("_amount") < 0, F.lit(False)).alias("refund"),
    )


# ---------------------------------------------------------------- users


def clean_users(raw: DataFrame) -> DataFrame:
    """Card holders keyed by ``client_id`` with parsed money and NaN as NULL.

    No filling happens here: unparseable money stays NULL.
    """
    require_columns(raw, USER_COLUMNS, "card_users")

    def coord(c: str):
        x = F.col(c).cast("double")
        return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x).alias(c)

    return raw.select(
        F.col("id").cast("bigint").alias("client_id"),
        F.col("current_age").cast("int").alias("current_age"),
        parse_money("yearly_income").alias("yearly_income"),
        parse_money("per_capita_income").alias("per_capita_income"),
        parse_money("total_debt").alias("total_debt"),
        coord("latitude"),
        coord("longitude"),
    )


# ---------------------------------------------------------------- dictionary


def mcc_dictionary(raw: DataFrame) -> DataFrame:
    """Numeric-keyed category lookup ``(mcc int, mcc_description)``.

    A code that is not a decimal integer fails the job instead of being
    dropped: the plain cast raises under ANSI evaluation.
    """
    require_columns(raw, MCC_COLUMNS, "mcc_codes")
    code = F.trim(F.col("code"))
    checked = F.when(
        code.rlike(r"^[+-]?[0-9]+$"), code
    ).otherwise(F.raise_error(F.concat(F.lit("mcc_codes: code is not a decimal integer: "), F.coalesce(code, F.lit("NULL")))))
    return raw.select(checked.cast("int").alias("mcc"), F.col("description").alias("mcc_description"))


def write_text_inputs(tables: dict[str, DataFrame], folder: str) -> None:
    """Write raw tables as text: the category dictionary as one JSON object, all others as headed CSV.

    ``read_table`` gives the same values back, NULL apart from empty text.
    """
    for name, df in tables.items():
        if name == "mcc_codes":
            entries = F.map_from_entries(F.array_sort(F.collect_list(F.struct("code", "description"))))
            df.agg(F.to_json(entries, {"ignoreNullFields": "false"})).coalesce(1).write.mode("overwrite").text(table_path(folder, name, "json"))
        else:
            exact = {"nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
            df.write.mode("overwrite").csv(table_path(folder, name, "csv"), **CSV_LAYOUT, **exact)


def table_files(spark: SparkSession, base_dir: str, name: str) -> dict[str, str]:
    """The files of a raw table, by path, with their size and time of change."""
    about = [F.col(f"_metadata.{c}").cast("string") for c in ("file_path", "file_size", "file_modification_time")]
    return {path: f"{size}:{changed}" for path, size, changed in read_table(spark, base_dir, name).select(*about).distinct().collect()}


def input_fingerprint(spark: SparkSession, data_dir: str, tables=INPUT_TABLES) -> str:
    """Hash of the input paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1(data_dir.encode())
    for t in tables:
        p = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, t, table_format(spark, data_dir, t)))
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            h.update(f"{t}:missing".encode())
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            h.update(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}".encode())
    return h.hexdigest()[:16]
