"""Row-level views of the raw table under the four transaction rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import config
from ledgerlint.functions.rules import timestamp_literal, transaction_rules
from ledgerlint.operators import routing
from ledgerlint.plans.sql_rules import AS_OF_SQL, OK_SQL, PENDING_SQL, RAW_COLUMNS_SQL
from ledgerlint.schema import RAW_COLUMNS
from ledgerlint.sources.tables import HELD, RAW, read_table


def valid_rows(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Raw rows, copies included, on which all four rules hold."""
    raw = read_table(spark, tables_dir, RAW)
    return routing.valid_rows(raw, transaction_rules(as_of)).select(*RAW_COLUMNS)


VALID_ROWS_SQL = f"SELECT {RAW_COLUMNS_SQL} FROM raw_transactions WHERE {OK_SQL} IS TRUE"


def invalid_rows(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Raw rows breaking at least one rule; a FALSE rule outweighs a NULL one."""
    raw = read_table(spark, tables_dir, RAW)
    return routing.invalid_rows(raw, transaction_rules(as_of)).select(*RAW_COLUMNS)


INVALID_ROWS_SQL = f"SELECT {RAW_COLUMNS_SQL} FROM raw_transactions WHERE {OK_SQL} IS FALSE"


def undecided_rows(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Raw rows that reach neither clean nor quarantine: a NULL operand and no broken rule."""
    raw = read_table(spark, tables_dir, RAW)
    return routing.undecided_rows(raw, transaction_rules(as_of)).select(*RAW_COLUMNS)


UNDECIDED_ROWS_SQL = f"SELECT {RAW_COLUMNS_SQL} FROM raw_transactions WHERE {OK_SQL} IS NULL"


def row_verdicts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Every raw row with each rule's three-valued result and the overall verdict."""
    raw = read_table(spark, tables_dir, RAW)
    rules = transaction_rules(as_of)
    return raw.select(
        "src_row_id",
        "batch_id",
        "trans_id",
        *[r.check.alias(r.name) for r in rules.rules],
        rules.verdict().alias("verdict"),
    )


ROW_VERDICTS_SQL = f"""
SELECT src_row_id, batch_id, trans_id,
       trans_id IS NOT NULL AS has_id,
       amount > 0 AS positive,
       trans_type IN ('DEBIT', 'CREDIT') AS known_type,
       trans_timestamp <= {AS_OF_SQL} AS not_future,
       CASE WHEN {OK_SQL} IS NULL THEN 'undecided' WHEN {OK_SQL} THEN 'valid' ELSE 'invalid' END AS verdict
FROM raw_transactions
"""


def pending_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows not yet consumed by any run (flag FALSE; NULL is not pending)."""
    raw = read_table(spark, tables_dir, RAW)
    return routing.pending(raw).select(*RAW_COLUMNS)


PENDING_ROWS_SQL = f"SELECT {RAW_COLUMNS_SQL} FROM raw_transactions WHERE {PENDING_SQL}"


def future_timestamp_rows(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Raw rows dated after the run clock, with how many whole seconds ahead they are."""
    raw = read_table(spark, tables_dir, RAW)
    clock = timestamp_literal(as_of)
    ahead_us = F.timestamp_diff("MICROSECOND", clock, F.col("trans_timestamp"))
    return raw.filter(F.col("trans_timestamp") > clock).select(
        "src_row_id",
        "batch_id",
        "trans_id",
        "trans_timestamp",
        "load_date",
        F.floor(ahead_us / F.lit(1_000_000)).cast("bigint").alias("ahead_seconds"),
    )


FUTURE_TIMESTAMP_ROWS_SQL = f"""
SELECT src_row_id, batch_id, trans_id, trans_timestamp, load_date,
       CAST(floor(date_diff('microsecond', {AS_OF_SQL}, trans_timestamp) / 1000000) AS BIGINT) AS ahead_seconds
FROM raw_transactions WHERE trans_timestamp > {AS_OF_SQL}
"""


def rule_failure_breakdown(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Per load date and rule: rows where the rule is FALSE, and where it is undecidable.

    One aggregation computes all eight counts per date; ``stack`` then turns
    them into four rows per date, so every rule is listed even with zero counts.
    """
    raw = read_table(spark, tables_dir, RAW)
    rules = transaction_rules(as_of)
    aggs = []
    for r in rules.rules:
        aggs.append(F.count_if(r.check.eqNullSafe(False)).alias(f"{r.name}__failed"))
        aggs.append(F.count_if(r.check.isNull()).alias(f"{r.name}__unknown"))
    per_day = raw.groupBy("load_date").agg(*aggs)
    stack_args = ", ".join(f"'{n}', `{n}__failed`, `{n}__unknown`" for n in rules.names)
    return per_day.selectExpr(
        "load_date", f"stack({len(rules.names)}, {stack_args}) AS (rule, failed_rows, unknown_rows)"
    )


RULE_FAILURE_BREAKDOWN_SQL = f"""
WITH flags AS (
  SELECT load_date,
         trans_id IS NOT NULL AS has_id,
         amount > 0 AS positive,
         trans_type IN ('DEBIT', 'CREDIT') AS known_type,
         trans_timestamp <= {AS_OF_SQL} AS not_future
  FROM raw_transactions
), long AS (
  SELECT load_date, 'has_id' AS rule, has_id AS ok FROM flags
  UNION ALL SELECT load_date, 'positive', positive FROM flags
  UNION ALL SELECT load_date, 'known_type', known_type FROM flags
  UNION ALL SELECT load_date, 'not_future', not_future FROM flags
)
SELECT load_date, rule,
       CAST(count(*) FILTER (WHERE ok IS FALSE) AS BIGINT) AS failed_rows,
       CAST(count(*) FILTER (WHERE ok IS NULL) AS BIGINT) AS unknown_rows
FROM long GROUP BY load_date, rule
"""


def quarantine_reasons(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Each stored quarantine row with the names of the rules it breaks under the run clock.

    The quarantine keeps no reason column, so the reasons are derived again; a
    row judged under an earlier clock may show none.
    """
    held = read_table(spark, tables_dir, HELD)
    rules = transaction_rules(as_of)
    return held.select("src_row_id", "batch_id", "trans_id", rules.broken().alias("reasons"))


QUARANTINE_REASONS_SQL = f"""
SELECT src_row_id, batch_id, trans_id,
       list_filter([
         CASE WHEN trans_id IS NULL THEN 'has_id' END,
         CASE WHEN amount <= 0 THEN 'positive' END,
         CASE WHEN NOT (trans_type IN ('DEBIT', 'CREDIT')) THEN 'known_type' END,
         CASE WHEN trans_timestamp > {AS_OF_SQL} THEN 'not_future' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM held_txn
"""
