"""Versions of a transaction: latest rows, the two flows' routing and multi-version keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint import config
from ledgerlint.functions.rules import transaction_rules
from ledgerlint.operators import dedup
from ledgerlint.plans.sql_rules import LATEST_ORDER_SQL, OK_SQL, RAW_COLUMNS_SQL
from ledgerlint.schema import RAW_COLUMNS
from ledgerlint.sources.tables import RAW, read_table


def latest_per_trans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored version of every id, whatever its validity; NULL ids form one group."""
    raw = read_table(spark, tables_dir, RAW)
    return dedup.latest_per_key(raw).select(*RAW_COLUMNS)


LATEST_PER_TRANS_SQL = f"""
SELECT {RAW_COLUMNS_SQL} FROM raw_transactions
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY {LATEST_ORDER_SQL}) = 1
"""


def latest_valid_per_trans(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Validate first, then the latest valid version of each id (the table flow's order)."""
    raw = read_table(spark, tables_dir, RAW)
    return dedup.latest_valid(raw, transaction_rules(as_of)).select(*RAW_COLUMNS)


LATEST_VALID_PER_TRANS_SQL = f"""
SELECT {RAW_COLUMNS_SQL} FROM raw_transactions WHERE {OK_SQL} IS TRUE
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY {LATEST_ORDER_SQL}) = 1
"""


def split_latest_clean(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Latest version of each id first, kept when valid (the file flow's clean side)."""
    raw = read_table(spark, tables_dir, RAW)
    clean, _ = dedup.split_latest(raw, transaction_rules(as_of))
    return clean.select(*RAW_COLUMNS)


SPLIT_LATEST_CLEAN_SQL = f"""
WITH latest AS (
  SELECT * FROM raw_transactions
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY {LATEST_ORDER_SQL}) = 1
)
SELECT {RAW_COLUMNS_SQL} FROM latest WHERE {OK_SQL} IS TRUE
"""


def split_latest_quarantine(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Latest version of each id first, kept when invalid (the file flow's quarantine side)."""
    raw = read_table(spark, tables_dir, RAW)
    _, failed = dedup.split_latest(raw, transaction_rules(as_of))
    return failed.select(*RAW_COLUMNS)


SPLIT_LATEST_QUARANTINE_SQL = f"""
WITH latest AS (
  SELECT * FROM raw_transactions
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY {LATEST_ORDER_SQL}) = 1
)
SELECT {RAW_COLUMNS_SQL} FROM latest WHERE {OK_SQL} IS FALSE
"""


def flow_divergence(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Ids that the table flow and the file flow route differently over the same raw rows.

    The table flow cleans an id that has any valid row and quarantines one that
    has any invalid row; the file flow judges only the latest row.  All three
    facts come from one aggregation per id, combined map-side before the shuffle.
    """
    raw = read_table(spark, tables_dir, RAW).filter(F.col("trans_id").isNotNull())
    rules = transaction_rules(as_of)
    order = F.struct(
        F.col("trans_timestamp").isNotNull(), F.col("trans_timestamp"), F.col("src_row_id")
    )
    per_id = raw.groupBy("trans_id").agg(
        F.bool_or(rules.valid()).alias("table_clean"),
        F.bool_or(rules.invalid()).alias("table_quarantined"),
        F.max_by(rules.verdict(), order).alias("file_outcome"),
    )
    diverges = (F.col("table_clean") != (F.col("file_outcome") == "valid")) | (
        F.col("table_quarantined") != (F.col("file_outcome") == "invalid")
    )
    return per_id.filter(diverges)


FLOW_DIVERGENCE_SQL = f"""
WITH judged AS (
  SELECT trans_id, trans_timestamp, src_row_id,
         CASE WHEN {OK_SQL} IS NULL THEN 'undecided' WHEN {OK_SQL} THEN 'valid' ELSE 'invalid' END AS verdict
  FROM raw_transactions WHERE trans_id IS NOT NULL
), per_id AS (
  SELECT trans_id,
         bool_or(verdict = 'valid') AS table_clean,
         bool_or(verdict = 'invalid') AS table_quarantined
  FROM judged GROUP BY trans_id
), latest AS (
  SELECT trans_id, verdict AS file_outcome FROM judged
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY {LATEST_ORDER_SQL}) = 1
)
SELECT p.trans_id, p.table_clean, p.table_quarantined, l.file_outcome
FROM per_id p JOIN latest l USING (trans_id)
WHERE p.table_clean <> (l.file_outcome = 'valid') OR p.table_quarantined <> (l.file_outcome = 'invalid')
"""


def flow_divergence_by_day(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Per load date of each id's latest row: ids whose routing differs between the two flows.

    ``table_clean_only`` counts ids the table flow cleans while the file flow
    does not (an older valid row behind a newer invalid or undecided one);
    ``table_quarantine_only`` counts ids the table flow quarantines while the
    file flow does not.  Watching these over time shows how far the two flows
    drift apart on live data.
    """
    raw = read_table(spark, tables_dir, RAW).filter(F.col("trans_id").isNotNull())
    rules = transaction_rules(as_of)
    order = F.struct(F.col("trans_timestamp").isNotNull(), F.col("trans_timestamp"), F.col("src_row_id"))
    per_id = raw.groupBy("trans_id").agg(
        F.bool_or(rules.valid()).alias("table_clean"),
        F.bool_or(rules.invalid()).alias("table_quarantined"),
        F.max_by(F.struct(rules.verdict().alias("verdict"), F.col("load_date")), order).alias("latest"),
    )
    clean_only = F.col("table_clean") & (F.col("latest.verdict") != "valid")
    held_only = F.col("table_quarantined") & (F.col("latest.verdict") != "invalid")
    return per_id.groupBy(F.col("latest.load_date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(clean_only | held_only).alias("diverging_ids"),
        F.count_if(clean_only).alias("table_clean_only"),
        F.count_if(held_only).alias("table_quarantine_only"),
    )


FLOW_DIVERGENCE_BY_DAY_SQL = f"""
WITH judged AS (
  SELECT trans_id, trans_timestamp, src_row_id, load_date,
         CASE WHEN {OK_SQL} IS NULL THEN 'undecided' WHEN {OK_SQL} THEN 'valid' ELSE 'invalid' END AS verdict
  FROM raw_transactions WHERE trans_id IS NOT NULL
), per_id AS (
  SELECT trans_id, bool_or(verdict = 'valid') AS table_clean, bool_or(verdict = 'invalid') AS table_quarantined
  FROM judged GROUP BY trans_id
), latest AS (
  SELECT trans_id, verdict, load_date FROM judged
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY {LATEST_ORDER_SQL}) = 1
), flags AS (
  SELECT l.load_date, p.table_clean AND l.verdict <> 'valid' AS clean_only,
         p.table_quarantined AND l.verdict <> 'invalid' AS held_only
  FROM per_id p JOIN latest l USING (trans_id)
)
SELECT load_date, CAST(count(*) AS BIGINT) AS ids,
       CAST(count(*) FILTER (WHERE clean_only OR held_only) AS BIGINT) AS diverging_ids,
       CAST(count(*) FILTER (WHERE clean_only) AS BIGINT) AS table_clean_only,
       CAST(count(*) FILTER (WHERE held_only) AS BIGINT) AS table_quarantine_only
FROM flags GROUP BY load_date
"""


def multi_version_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored in several versions: how many, over what time span, and whether amounts conflict.

    Retried copies (identical in every column) count as one version.  Rows are
    counted within an id's batch, then per id and amount, then per id, so an id
    with very many versions is spread over tasks by its batches.
    """
    raw = read_table(spark, tables_dir, RAW).filter(F.col("trans_id").isNotNull())
    in_batch = Window.partitionBy("trans_id", "batch_id").orderBy("src_row_id", "trans_timestamp", "amount")
    place, first_copy = F.row_number().over(in_batch), F.rank().over(in_batch)
    rows = raw.select(
        "trans_id",
        "trans_timestamp",
        "amount",
        (place == first_copy).cast("long").alias("versions"),
        ((place == 1) & F.col("batch_id").isNotNull()).cast("long").alias("batches"),
    )
    versions, batches = F.sum("versions").alias("versions"), F.sum("batches").alias("batches")
    per_amount = rows.groupBy("trans_id", "amount").agg(
        versions, batches, F.min("trans_timestamp").alias("first_seen"), F.max("trans_timestamp").alias("last_seen")
    )
    per_id = per_amount.groupBy("trans_id").agg(
        versions,
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("amount").alias("distinct_amounts"),
        batches,
    )
    return per_id.filter(F.col("versions") > 1)


MULTI_VERSION_KEYS_SQL = """
WITH v AS (SELECT DISTINCT src_row_id, batch_id, trans_id, trans_timestamp, amount
           FROM raw_transactions WHERE trans_id IS NOT NULL)
SELECT trans_id, CAST(count(*) AS BIGINT) AS versions, min(trans_timestamp) AS first_seen,
       max(trans_timestamp) AS last_seen, CAST(count(DISTINCT amount) AS BIGINT) AS distinct_amounts,
       CAST(count(DISTINCT batch_id) AS BIGINT) AS batches
FROM v GROUP BY trans_id HAVING count(*) > 1
"""
