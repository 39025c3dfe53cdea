"""Generated transaction batches, as distributed sources of any size.

Two shapes:

* ``table``: the eleven transaction columns of a well-formed daily batch:
  UUID ids, times 0 to 5 whole days before the clock (time of day kept),
  DEBIT/CREDIT, whole amounts from -500 to 10000, INR, two sender and two
  receiver banks, SUCCESS 70% / FAILED 30%, loaded on the clock's date.
* ``file``: the six landing columns of a dirty landing file: integer ids from
  a small range (so they collide), DEBIT/CREDIT/INVALID a third each, and
  amounts from -500 to 10000 with two decimals.

Rows come from ``spark.range``; every draw is a seeded hash of the row id, so
the rows do not depend on the partition count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import config
from ledgerlint.functions import random as R
from ledgerlint.functions.rules import timestamp_literal
from ledgerlint.schema import MONEY

# Values the generated batches draw from.
TABLE_TYPES = ("DEBIT", "CREDIT")
FILE_TYPES = ("DEBIT", "CREDIT", "INVALID")
SENDER_BANKS = ("HDFC", "ICICI")
RECEIVER_BANKS = ("SBI", "AXIS")
STATUS_WEIGHTS = (("SUCCESS", 70), ("FAILED", 30))


def generate_transactions(
    spark: SparkSession,
    n: int,
    seed: int = 0,
    as_of: dt.datetime = config.DEFAULT_AS_OF,
    shape: str = "table",
    id_range: tuple[int, int] = (1000, 9999),
    partitions: int | None = None,
    first_row: int = 0,
    keep_row_id: bool = False,
) -> DataFrame:
    """``n`` generated rows (row ids ``first_row`` .. ``first_row + n - 1``, kept as ``row_id`` on request)."""
    rows = spark.range(first_row, first_row + n, numPartitions=partitions)
    rid = F.col("id")
    clock = timestamp_literal(as_of)
    when = clock - F.make_dt_interval(R.uniform_int(seed, "days", rid, 0, 5))
    acct = F.concat(F.lit("ACCT"), R.uniform_int(seed, "acct", rid, 100000, 999999).cast("string"))
    cust = F.concat(F.lit("CUST"), R.uniform_int(seed, "cust", rid, 1000, 9999).cast("string"))
    head = [rid.alias("row_id")] if keep_row_id else []
    if shape == "table":
        return rows.select(
            *head,
            R.uuid_text(seed, "trans_id", rid).alias("trans_id"),
            when.alias("trans_timestamp"),
            acct.alias("acct_number"),
            cust.alias("customer_id"),
            R.choice(seed, "type", rid, TABLE_TYPES).alias("trans_type"),
            R.uniform_int(seed, "amount", rid, -500, 10000).cast(MONEY).alias("amount"),
            F.lit("INR").alias("currency"),
            R.choice(seed, "sender", rid, SENDER_BANKS).alias("sender_bank"),
            R.choice(seed, "receiver", rid, RECEIVER_BANKS).alias("receiver_bank"),
            R.weighted_choice(seed, "status", rid, STATUS_WEIGHTS).alias("status"),
            F.to_date(clock).alias("load_date"),
        )
    if shape == "file":
        lo, hi = id_range
        return rows.select(
            *head,
            R.uniform_int(seed, "trans_id", rid, lo, hi).cast("string").alias("trans_id"),
            when.alias("trans_timestamp"),
            acct.alias("acct_number"),
            cust.alias("customer_id"),
            R.choice(seed, "type", rid, FILE_TYPES).alias("trans_type"),
            F.round(R.uniform_real(seed, "amount", rid, -500, 10000), 2).cast(MONEY).alias("amount"),
        )
    raise ValueError(f"unknown shape {shape!r}; use 'table' or 'file'")


def generate_raw_batch(
    spark: SparkSession,
    n: int,
    batch_id: str,
    seed: int = 0,
    as_of: dt.datetime = config.DEFAULT_AS_OF,
    first_row: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """A generated table-shape batch as raw rows: the row id as ``src_row_id``, the batch id, a FALSE flag."""
    txns = generate_transactions(spark, n, seed, as_of, "table", partitions=partitions, first_row=first_row, keep_row_id=True)
    cols = [c for c in txns.columns if c != "row_id"]
    return txns.select(
        F.col("row_id").alias("src_row_id"), F.lit(batch_id).alias("batch_id"), *cols, F.lit(False).alias("processed_flag")
    )
