"""Reports for analysts on the money in the clean table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint import config
from ledgerlint.functions.rules import transaction_rules
from ledgerlint.operators import dedup
from ledgerlint.plans.sql_rules import LATEST_ORDER_SQL, OK_SQL
from ledgerlint.sources.tables import RAW, SETTLED, read_table

# Exact sums of amounts, for any number of rows that a table can hold.
TOTAL = "decimal(28,2)"


def daily_ledger(clean: DataFrame) -> DataFrame:
    """Per account, currency and day: payments, credits, debits and the balance after the day.

    Only successful payments move money.  Payments are summed per day before balances run
    over the days, so a busy account costs one row a day there.
    """
    moved = clean.where(F.col("status") == "SUCCESS")
    sides = [
        F.coalesce(F.sum(F.when(F.col("trans_type") == kind, F.col("amount"))), F.lit(0)).cast(TOTAL).alias(name)
        for name, kind in (("credits", "CREDIT"), ("debits", "DEBIT"))
    ]
    days = moved.groupBy("acct_number", "currency", F.to_date("trans_timestamp").alias("trans_date")).agg(
        F.count("*").alias("payments"), *sides
    )
    so_far = Window.partitionBy("acct_number", "currency").orderBy("trans_date")
    balance = F.sum(F.col("credits") - F.col("debits")).over(so_far).cast(TOTAL)
    return days.withColumn("balance", balance)


def account_daily_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's daily money movement and running balance."""
    return daily_ledger(read_table(spark, tables_dir, SETTLED))


ACCOUNT_DAILY_LEDGER_SQL = """
WITH days AS (
  SELECT acct_number, currency, CAST(trans_timestamp AS DATE) AS trans_date, count(*) AS payments,
         coalesce(sum(amount) FILTER (trans_type = 'CREDIT'), 0)::DECIMAL(28,2) AS credits,
         coalesce(sum(amount) FILTER (trans_type = 'DEBIT'), 0)::DECIMAL(28,2) AS debits
  FROM settled_txn WHERE status = 'SUCCESS' GROUP BY ALL
)
SELECT *, (SELECT sum(p.credits - p.debits) FROM days p
           WHERE p.acct_number IS NOT DISTINCT FROM d.acct_number AND p.currency IS NOT DISTINCT FROM d.currency
             AND p.trans_date <= d.trans_date)::DECIMAL(28,2) AS balance
FROM days d
"""


def payment_id(trans_id: str = "trans_id") -> F.Column:
    """An id without spaces around it and with A-Z in lower case; all other characters stay."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(F.col(trans_id), F.lit(" ")), upper, upper.lower())


def double_bookings(rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Payments that valid rows spell in several ways, so that the clean table books each spelling.

    Versions and copies of one spelling are booked once and do not count.
    """
    booked = dedup.latest_valid(rows, transaction_rules(as_of)).select("trans_id", "amount", payment_id().alias("payment_id"))
    return (
        booked.groupBy("payment_id")
        .agg(F.array_sort(F.collect_list("trans_id")).alias("spellings"), F.sum("amount").cast(TOTAL).alias("booked_amount"))
        .where(F.size("spellings") > 1)
    )


def double_booked_ids(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Raw payments that the clean table books more than once because their id came in several spellings."""
    return double_bookings(read_table(spark, tables_dir, RAW), as_of)


DOUBLE_BOOKED_IDS_SQL = f"""
WITH booked AS (
  SELECT trans_id, amount,
         translate(trim(trans_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS payment_id
  FROM raw_transactions WHERE {OK_SQL} IS TRUE
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY {LATEST_ORDER_SQL}) = 1
)
SELECT payment_id, list_sort(list(trans_id)) AS spellings, sum(amount)::DECIMAL(28,2) AS booked_amount
FROM booked GROUP BY payment_id HAVING count(*) > 1
"""
