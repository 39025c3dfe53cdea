"""Reports kept by streams over the stored raw table, run until all that has landed is read."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.plans import health
from ledgerlint.plans.sql_rules import LATEST_ORDER_SQL, OK_SQL, TXN_COLUMNS_SQL
from ledgerlint.session import new_work_dir
from ledgerlint.sources.tables import HELD, RAW, SETTLED, read_table, table_path
from ledgerlint.streaming import raw_batches
from ledgerlint.streaming.common import run_to_end


def stored_files(tables_dir: str) -> str:
    """The raw table as a pattern: a stream reads a table that is one file only by a pattern."""
    return re.sub("t$", "[t]", table_path(tables_dir, RAW))


def clean_merge_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table after merging every raw batch, in batch order, into the settled one."""
    work = new_work_dir(spark, "clean-stream")
    out = f"{work}/candidates"
    run_to_end(raw_batches.start_clean_merge(spark, stored_files(tables_dir), out, f"{work}/checkpoint"))
    return raw_batches.clean_table(spark, out, read_table(spark, tables_dir, SETTLED))


CLEAN_MERGE_STREAM_SQL = f"""
WITH first_valid AS (
  SELECT * FROM raw_transactions r
  WHERE {OK_SQL} IS TRUE AND NOT EXISTS (SELECT 1 FROM settled_txn s WHERE s.trans_id = r.trans_id)
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY batch_id, {LATEST_ORDER_SQL}) = 1
)
SELECT {TXN_COLUMNS_SQL} FROM settled_txn
UNION ALL
SELECT {TXN_COLUMNS_SQL} FROM first_valid
"""


def quarantine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invalid rows of all raw batches that the quarantine does not hold yet."""
    work = new_work_dir(spark, "quarantine-stream")
    out = f"{work}/candidates"
    run_to_end(raw_batches.start_quarantine_merge(spark, stored_files(tables_dir), out, f"{work}/checkpoint"))
    return raw_batches.appended_quarantine(spark, out, read_table(spark, tables_dir, HELD))


QUARANTINE_STREAM_SQL = f"""
WITH inv AS (
  SELECT DISTINCT src_row_id, batch_id, {TXN_COLUMNS_SQL} FROM raw_transactions
  WHERE {OK_SQL} IS FALSE AND src_row_id NOT IN (SELECT src_row_id FROM held_txn)
), fresh AS (
  SELECT * FROM inv i
  WHERE i.trans_id IS NULL OR NOT EXISTS (SELECT 1 FROM held_txn h WHERE h.trans_id = i.trans_id)
), first_batch AS (SELECT trans_id, min(batch_id) AS batch_id FROM fresh WHERE trans_id IS NOT NULL GROUP BY 1)
SELECT src_row_id, batch_id, {TXN_COLUMNS_SQL} FROM fresh WHERE trans_id IS NULL
UNION ALL
SELECT f.src_row_id, f.batch_id, f.trans_id, f.trans_timestamp, f.acct_number, f.customer_id, f.trans_type,
       f.amount, f.currency, f.sender_bank, f.receiver_bank, f.status, f.load_date
FROM fresh f JOIN first_batch b ON f.trans_id = b.trans_id AND f.batch_id = b.batch_id
"""


def daily_health_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation counts and health of each load date, kept up to date as raw rows land."""
    work = new_work_dir(spark, "health-stream")
    out = f"{work}/health"
    run_to_end(raw_batches.start_daily_health(spark, stored_files(tables_dir), out, f"{work}/checkpoint"))
    return raw_batches.daily_health(spark, out)


DAILY_HEALTH_STREAM_SQL = health.DAILY_LOAD_HEALTH_SQL
