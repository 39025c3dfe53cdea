"""Profiles and approximate statistics of the raw table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import config
from ledgerlint.functions.rules import transaction_rules
from ledgerlint.operators import profile, routing
from ledgerlint.schema import RAW_COLUMNS
from ledgerlint.sources.tables import RAW, read_table


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw column: rows, NULLs, distinct values, minimum and maximum (as text)."""
    raw = read_table(spark, tables_dir, RAW)
    return profile.column_profile(raw, RAW_COLUMNS)


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count({c}) AS BIGINT) AS nulls, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values,
       CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value
FROM raw_transactions"""
    for c in RAW_COLUMNS
)


def approx_distinct_ids_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date: exact rows, estimated distinct transaction ids and distinct customers."""
    raw = read_table(spark, tables_dir, RAW)
    return profile.approx_distinct_per_group(
        raw, ["load_date"], {"approx_ids": "trans_id", "approx_customers": "customer_id"}
    )


def amount_quantiles_per_day(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Per load date: exact count of valid rows and approximate median and 99th percentile of amounts."""
    raw = read_table(spark, tables_dir, RAW)
    valid = routing.valid_rows(raw, transaction_rules(as_of))
    q = profile.approx_quantiles_per_group(valid, ["load_date"], "amount", {"p50": 0.5, "p99": 0.99})
    return q.select("load_date", F.col("n").alias("valid_rows"), "p50", "p99")
