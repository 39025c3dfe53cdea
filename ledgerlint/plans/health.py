"""Validation counts and health grades over the raw table."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import config
from ledgerlint.functions.health import failure_pct
from ledgerlint.functions.rules import transaction_rules
from ledgerlint.operators import audit, dedup, metrics, routing
from ledgerlint.plans.sql_rules import (
    FILE_CATEGORY_SQL,
    FILE_STATUS_SQL,
    LATEST_ORDER_SQL,
    OK_SQL,
    PCT_SQL,
    PENDING_SQL,
    TABLE_CATEGORY_SQL,
    TABLE_STATUS_SQL,
)
from ledgerlint.session import new_work_dir
from ledgerlint.sources.tables import RAW, read_table

HEALTH_COLUMNS = (
    "total_records",
    "passed_records",
    "failed_records",
    "failure_pct",
    "validation_status",
    "error_category",
)


def daily_load_health(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per load date: rows passing and failing the rules, and the table-flow health grade."""
    raw = read_table(spark, tables_dir, RAW)
    counts = metrics.input_metrics(raw, transaction_rules(as_of), by=["load_date"])
    return metrics.with_table_health(counts).select("load_date", *HEALTH_COLUMNS)


DAILY_LOAD_HEALTH_SQL = f"""
WITH m AS (
  SELECT load_date, CAST(count(*) AS BIGINT) AS total_records,
         CAST(count(*) FILTER (WHERE {OK_SQL} IS TRUE) AS BIGINT) AS passed_records,
         CAST(count(*) FILTER (WHERE {OK_SQL} IS FALSE) AS BIGINT) AS failed_records
  FROM raw_transactions GROUP BY load_date
), p AS (SELECT *, {PCT_SQL} AS failure_pct FROM m)
SELECT load_date, total_records, passed_records, failed_records, failure_pct,
       {TABLE_STATUS_SQL} AS validation_status, {TABLE_CATEGORY_SQL} AS error_category
FROM p
"""


def input_metrics(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Pending rows, and how many pass and fail, before dedup; zeros when nothing is pending."""
    raw = read_table(spark, tables_dir, RAW)
    return metrics.input_metrics(routing.pending(raw), transaction_rules(as_of))


INPUT_METRICS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(*) FILTER (WHERE {OK_SQL} IS TRUE) AS BIGINT) AS passed_records,
       CAST(count(*) FILTER (WHERE {OK_SQL} IS FALSE) AS BIGINT) AS failed_records
FROM raw_transactions WHERE {PENDING_SQL}
"""


def batch_table_health(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Each batch with pending rows, graded on the table-flow scale before dedup."""
    raw = read_table(spark, tables_dir, RAW)
    counts = metrics.input_metrics(routing.pending(raw), transaction_rules(as_of), by=["batch_id"])
    return metrics.with_table_health(counts).select("batch_id", *HEALTH_COLUMNS)


BATCH_TABLE_HEALTH_SQL = f"""
WITH m AS (
  SELECT batch_id, CAST(count(*) AS BIGINT) AS total_records,
         CAST(count(*) FILTER (WHERE {OK_SQL} IS TRUE) AS BIGINT) AS passed_records,
         CAST(count(*) FILTER (WHERE {OK_SQL} IS FALSE) AS BIGINT) AS failed_records
  FROM raw_transactions WHERE {PENDING_SQL} GROUP BY batch_id
), p AS (SELECT *, {PCT_SQL} AS failure_pct FROM m)
SELECT batch_id, total_records, passed_records, failed_records, failure_pct,
       {TABLE_STATUS_SQL} AS validation_status, {TABLE_CATEGORY_SQL} AS error_category
FROM p
"""


def quality_gate(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Pending batches whose failure rate is above the 25% gate (exactly 25% passes)."""
    raw = read_table(spark, tables_dir, RAW)
    counts = metrics.input_metrics(routing.pending(raw), transaction_rules(as_of), by=["batch_id"])
    return metrics.gate_breaches(counts).select("batch_id", "total_records", "failed_records", "failure_pct")


QUALITY_GATE_SQL = f"""
WITH m AS (
  SELECT batch_id, CAST(count(*) AS BIGINT) AS total_records,
         CAST(count(*) FILTER (WHERE {OK_SQL} IS FALSE) AS BIGINT) AS failed_records
  FROM raw_transactions WHERE {PENDING_SQL} GROUP BY batch_id
), p AS (SELECT *, {PCT_SQL} AS failure_pct FROM m)
SELECT batch_id, total_records, failed_records, failure_pct FROM p WHERE failure_pct > 25
"""


def build_run_record(raw: DataFrame, run_id: str, as_of: dt.datetime, started: float) -> DataFrame:
    """The table-flow audit row over the pending rows of ``raw``."""
    counts = metrics.input_metrics(routing.pending(raw), transaction_rules(as_of))
    graded = metrics.with_table_health(counts)
    return audit.run_record(graded, run_id, as_of, audit.elapsed_seconds(started))


def run_record(
    spark: SparkSession,
    tables_dir: str,
    run_id: str = "run-0001",
    as_of: dt.datetime = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Builds the audit row of one table-flow run, appends it to a run log and returns it as stored."""
    started = time.time()
    raw = read_table(spark, tables_dir, RAW)
    log_dir = f"{new_work_dir(spark, 'run-log')}/run_log"
    build_run_record(raw, run_id, as_of, started).write.mode("append").parquet(log_dir)
    return spark.read.parquet(log_dir).filter(F.col("run_id") == run_id)


def late_arrivals(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per load date: rows loaded more than five days after the transaction, and how many were valid."""
    raw = read_table(spark, tables_dir, RAW)
    rules = transaction_rules(as_of)
    lag = F.date_diff(F.col("load_date"), F.to_date("trans_timestamp"))
    late = raw.select("load_date", lag.alias("lag"), rules.valid().alias("ok")).filter(
        F.col("lag") > config.LATE_AFTER_DAYS
    )
    return late.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_if("ok").alias("late_valid_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


LATE_ARRIVALS_SQL = f"""
SELECT load_date, CAST(count(*) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE {OK_SQL} IS TRUE) AS BIGINT) AS late_valid_rows,
       CAST(max(load_date - CAST(trans_timestamp AS DATE)) AS INTEGER) AS max_lag_days
FROM raw_transactions
WHERE load_date - CAST(trans_timestamp AS DATE) > 5
GROUP BY load_date
"""


def batch_file_health(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Each batch on its own: latest row per id split by the rules, graded on the file-flow scale."""
    raw = read_table(spark, tables_dir, RAW)
    rules = transaction_rules(as_of)
    latest = dedup.latest_per_key(raw, keys=["batch_id", "trans_id"])
    counts = latest.groupBy("batch_id").agg(
        F.count_if(rules.valid()).alias("clean_records"), F.count_if(rules.invalid()).alias("failed_records")
    )
    counts = counts.withColumn("total_records", F.col("clean_records") + F.col("failed_records"))
    graded = metrics.with_file_health(counts)
    return graded.select(
        "batch_id",
        "total_records",
        "clean_records",
        "failed_records",
        "failure_pct",
        "validation_status",
        "error_category",
    )


BATCH_FILE_HEALTH_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, trans_id ORDER BY {LATEST_ORDER_SQL}) AS rn
  FROM raw_transactions
), m AS (
  SELECT batch_id,
         CAST(count(*) FILTER (WHERE {OK_SQL} IS TRUE) AS BIGINT) AS clean_records,
         CAST(count(*) FILTER (WHERE {OK_SQL} IS FALSE) AS BIGINT) AS failed_records
  FROM ranked WHERE rn = 1 GROUP BY batch_id
), t AS (SELECT *, clean_records + failed_records AS total_records FROM m),
p AS (SELECT *, {PCT_SQL} AS failure_pct FROM t)
SELECT batch_id, total_records, clean_records, failed_records, failure_pct,
       {FILE_STATUS_SQL} AS validation_status, {FILE_CATEGORY_SQL} AS error_category
FROM p
"""


def output_metrics(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Clean and quarantined counts from the latest version of every id, as the file flow logs them."""
    raw = read_table(spark, tables_dir, RAW)
    rules = transaction_rules(as_of)
    latest = dedup.latest_per_key(raw)
    counts = latest.agg(
        F.count_if(rules.valid()).alias("clean_records"), F.count_if(rules.invalid()).alias("failed_records")
    )
    total = F.col("clean_records") + F.col("failed_records")
    return counts.select(
        total.alias("total_records"),
        "clean_records",
        "failed_records",
        failure_pct("failed_records", total).alias("failure_pct"),
    )


OUTPUT_METRICS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY {LATEST_ORDER_SQL}) AS rn
  FROM raw_transactions
), m AS (
  SELECT CAST(count(*) FILTER (WHERE {OK_SQL} IS TRUE) AS BIGINT) AS clean_records,
         CAST(count(*) FILTER (WHERE {OK_SQL} IS FALSE) AS BIGINT) AS failed_records
  FROM ranked WHERE rn = 1
), t AS (SELECT *, clean_records + failed_records AS total_records FROM m)
SELECT total_records, clean_records, failed_records, {PCT_SQL} AS failure_pct FROM t
"""
