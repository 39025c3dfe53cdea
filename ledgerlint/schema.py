"""Column lists and schemas of the tables the job reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns of a transaction as the clean and quarantine tables keep it.
TXN_COLUMNS = (
    "trans_id",
    "trans_timestamp",
    "acct_number",
    "customer_id",
    "trans_type",
    "amount",
    "currency",
    "sender_bank",
    "receiver_bank",
    "status",
    "load_date",
)

# The raw table adds a landing row id and batch id in front, and the flag behind.
RAW_COLUMNS = ("src_row_id", "batch_id", *TXN_COLUMNS, "processed_flag")

# Quarantine rows keep the landing row id and batch id.
HELD_COLUMNS = ("src_row_id", "batch_id", *TXN_COLUMNS)

# The six columns of a landing CSV file.
LANDING_COLUMNS = (
    "trans_id",
    "trans_timestamp",
    "acct_number",
    "customer_id",
    "trans_type",
    "amount",
)

MONEY = T.DecimalType(18, 2)

TXN_SCHEMA = T.StructType(
    [
        T.StructField("trans_id", T.StringType()),
        T.StructField("trans_timestamp", T.TimestampNTZType()),
        T.StructField("acct_number", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("trans_type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("sender_bank", T.StringType()),
        T.StructField("receiver_bank", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("load_date", T.DateType()),
    ]
)

RAW_SCHEMA = T.StructType(
    [T.StructField("src_row_id", T.LongType()), T.StructField("batch_id", T.StringType())]
    + TXN_SCHEMA.fields
    + [T.StructField("processed_flag", T.BooleanType())]
)

HELD_SCHEMA = T.StructType(
    [T.StructField("src_row_id", T.LongType()), T.StructField("batch_id", T.StringType())]
    + TXN_SCHEMA.fields
)

# Landing lines as text, one row per data line of a landing file.
LANDING_TEXT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in LANDING_COLUMNS]
)

# Landing columns once parsed.
LANDING_TYPED_SCHEMA = T.StructType([TXN_SCHEMA[c] for c in LANDING_COLUMNS])

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_timestamp", T.TimestampNTZType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("passed_records", T.LongType()),
        T.StructField("failed_records", T.LongType()),
        T.StructField("validation_status", T.StringType()),
        T.StructField("error_category", T.StringType()),
        T.StructField("execution_time_seconds", T.DoubleType()),
        T.StructField("suite_status", T.StringType()),
        T.StructField("suite_error", T.StringType()),
    ]
)

SUITE_OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("checked_at", T.TimestampNTZType()),
        T.StructField("suite_status", T.StringType()),
        T.StructField("suite_error", T.StringType()),
    ]
)

SPEC_KWARGS = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("min_value", T.StringType()),
        T.StructField("max_value", T.StringType()),
        T.StructField("value_set", T.ArrayType(T.StringType())),
    ]
)

SPEC_SCHEMA = T.StructType(
    [
        T.StructField("suite", T.StringType()),
        T.StructField("expectation_type", T.StringType()),
        T.StructField("kwargs", SPEC_KWARGS),
    ]
)

VALIDATION_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("suite", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("expectation", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("unexpected_pct", T.DoubleType()),
        T.StructField("observed_value", T.StringType()),
    ]
)

# Raw rows that a run consumed; the run's id is the partition that they are stored under.
CONSUMED_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("src_row_id", T.LongType())])
