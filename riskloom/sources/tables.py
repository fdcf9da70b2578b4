"""Explicit schemas and typed scans of the workload's tables.

Every scan names its schema, so a drifting file fails loudly instead of
being re-inferred, and Catalyst can prune columns and push filters into the
Parquet reader.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, B, TS, BIN = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                          T.BooleanType(), T.TimestampType(), T.BinaryType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "bank_txns": _schema(
        ("txn_id", L), ("step", I), ("type", S), ("amount", D), ("nameOrig", S),
        ("oldbalanceOrg", D), ("newbalanceOrig", D), ("nameDest", S),
        ("oldbalanceDest", D), ("newbalanceDest", D), ("isFraud", I),
        ("isFlaggedFraud", I), ("ts", TS), ("received_at", TS)),
    "customer_profiles": _schema(
        ("id", S), ("customer_id", S), ("hashed_password", S),
        ("security_question_1", S), ("security_answer_1_hash", S),
        ("security_question_2", S), ("security_answer_2_hash", S),
        ("created_at", TS), ("last_login", TS), ("is_active", B)),
    "credit_assessments": _schema(
        ("id", S), ("user_id", S), ("customer_id", S), ("amount_mean", D),
        ("amount_sum", D), ("amount_count", I), ("daily_transaction_count", D),
        ("daily_amount_avg", D), ("has_fraud_history", I), ("risk_score", D),
        ("risk_category", S), ("shap_values", S), ("model_version", S),
        ("assessment_notes", S), ("recommendation", S), ("created_at", TS)),
    "score_requests": _schema(
        ("request_id", L), ("received_at", TS), ("route", S), ("body", S)),
    "access_attempts": _schema(
        ("attempt_id", L), ("customer_id", S), ("attempted_at", TS), ("method", S),
        ("password_digest", S), ("answer_1_digest", S), ("answer_2_digest", S)),
    "erasure_requests": _schema(
        ("request_id", L), ("customer_id", S), ("deletion_reason", S),
        ("requested_at", TS)),
    "service_logs": _schema(
        ("log_id", L), ("file_path", S), ("container_name", S), ("read_at", TS),
        ("message", S)),
    "api_logs": _schema(
        ("id", S), ("user_id", S), ("endpoint", S), ("method", S),
        ("status_code", I), ("response_time_ms", D), ("ip_address", S),
        ("user_agent", S), ("created_at", TS)),
    "health_probes": _schema(
        ("probe_id", L), ("scraped_at", TS), ("job", S), ("instance", S), ("up", I)),
    "chat_messages": _schema(
        ("message_id", L), ("user_id", S), ("seq", L), ("sent_at", TS), ("message", S)),
    "policy_docs": _schema(
        ("doc_id", L), ("path", S), ("content", BIN), ("modified_at", TS)),
    "statement_pdfs": _schema(
        ("doc_id", L), ("path", S), ("content", BIN), ("modified_at", TS)),
    "ledger_files": _schema(
        ("file_id", L), ("path", S), ("content", BIN), ("modified_at", TS)),
}

# The five transaction types of the mobile-money ledger, compared exactly.
TXN_TYPES = ("PAYMENT", "TRANSFER", "CASH_OUT", "DEBIT", "CASH_IN")

# Numeric ledger columns, in ledger order.
NUMERIC_LEDGER_COLUMNS = ("step", "amount", "oldbalanceOrg", "newbalanceOrig",
                          "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud")

BALANCES = ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table under ``root``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The raw payment ledger as delivered (re-deliveries included)."""
    return read_table(spark, root, "bank_txns")


# Column order of the published payment-simulation ledger CSV: one row per
# transaction, no id and no arrival times.
LEDGER_CSV_COLUMNS = ("step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
                      "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud")


def row_positions(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Add the 0-based position of each row in the scan order (partition by
    partition, then within each). Each row takes its offset inside its
    partition; the partition's start is summed over a table of
    per-partition counts, one row per partition, so no task sees more than
    its own rows. The input must scan deterministically, as a file scan
    does."""
    tagged = df.withColumn("_p", F.spark_partition_id()).withColumn(
        "_i", F.monotonically_increasing_id())
    starts = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_i").alias("_first"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("_p", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (tagged.join(starts, "_p")
            .withColumn(name, F.col("_start") + F.col("_i") - F.col("_first"))
            .drop("_p", "_i", "_first", "_start"))


def read_transactions_csv(spark: SparkSession, path: str, limit: int | None = None) -> DataFrame:
    """Scan ledger CSV files with a header into the ledger table's layout.

    Files with the ledger table's own header are read under its schema.
    Files in the simulation layout (``LEDGER_CSV_COLUMNS``) get ``txn_id``
    from the row's position in the scan (file order within a file), and null ``ts`` and
    ``received_at``. Header names are checked against the schema, so a
    drifting file fails instead of being read into the wrong columns.
    ``limit`` keeps the first n rows of the file order, as a sample run does.
    """
    header = spark.read.option("header", True).csv(path).columns
    table = SCHEMAS["bank_txns"]
    reader = spark.read.option("header", True).option("enforceSchema", False)
    if header == table.fieldNames():
        df = reader.schema(table).csv(path)
    else:
        raw = T.StructType([table[c] for c in LEDGER_CSV_COLUMNS])
        scanned = row_positions(reader.schema(raw).csv(path), "txn_id")
        df = scanned.select(*[F.col(c) if c in raw.fieldNames() or c == "txn_id"
                              else F.lit(None).cast(table[c].dataType).alias(c)
                              for c in table.fieldNames()])
        if limit is not None:
            return df.filter(F.col("txn_id") < F.lit(limit))
    return df.limit(limit) if limit is not None else df


def write_transactions(df: DataFrame, path: str, mode: str = "overwrite",
                       fmt: str = "parquet") -> None:
    """Write a ledger frame as Parquet (default) or CSV with a header."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        # keep surrounding spaces: they are part of the value (and invalid in a type)
        writer.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False).csv(path)
    else:
        writer.parquet(path)


#: CSV that gives back every value: quotes are doubled, so a backslash is text; an empty text is quoted and a null is
#: not; nothing is trimmed; times keep their microseconds and zone.
EXACT_CSV = {"header": "true", "escape": '"', "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as CSV files with a header. A file with line breaks in its
    texts can't be read in parts, so none has more than ``rows_per_file`` rows."""
    df.write.options(**EXACT_CSV).option("maxRecordsPerFile", rows_per_file).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What ``export_csv`` wrote, value by value. The reader passes a field with nothing in it on as its
    null value: one that no text can equal tells it from a quoted, empty text."""
    return spark.read.schema(schema).options(**{**EXACT_CSV, "emptyValue": "", "nullValue": uuid.uuid4().hex}).option(
        "multiLine", True).csv(path)


def amount_present(col: str = "amount"):
    """True where the amount is neither null nor NaN."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def is_valid_row():
    """The ledger validity rule: a usable amount, a known type, a 0/1 label."""
    return (amount_present()
            & F.col("type").isin(*TXN_TYPES)
            & F.col("isFraud").isin(0, 1))


def ledger_rows(raw: DataFrame, columns=None) -> DataFrame:
    """Distinct ledger rows: re-deliveries are exact copies sharing txn_id.

    With ``columns`` the frame is first narrowed to ``txn_id`` plus those
    columns and then made distinct. Because copies agree on every column
    this is one row per txn_id, and it plans as a hash aggregate with a
    map-side partial step over only the columns the job reads. Without
    ``columns`` every column is kept (deduplication on the key).
    """
    if columns is None:
        return raw.dropDuplicates(["txn_id"])
    keep = ["txn_id"] + [c for c in columns if c != "txn_id"]
    return raw.select(*keep).distinct()


def valid_ledger_rows(raw: DataFrame, columns=None) -> DataFrame:
    """Distinct valid rows. The filter runs before deduplication so the
    shuffle only carries rows that survive it (copies agree on every column,
    so the order does not change the result)."""
    return ledger_rows(raw.filter(is_valid_row()), columns)


def nan_to_null(df: DataFrame, cols) -> DataFrame:
    """Replace NaN by null in the given double columns."""
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in cols})
