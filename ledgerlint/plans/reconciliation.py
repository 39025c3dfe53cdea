"""Accounting for loaded rows: where each consumed row went, and where each clean row came from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint import config
from ledgerlint.functions.rules import INVALID, UNDECIDED, VALID, transaction_rules
from ledgerlint.operators import merge
from ledgerlint.plans.sql_rules import OK_SQL
from ledgerlint.schema import RAW_COLUMNS, TXN_COLUMNS
from ledgerlint.session import new_work_dir
from ledgerlint.sources.tables import CONSUMED, HELD, RAW, SETTLED, read_table

CLEAN, QUARANTINE = "clean", "quarantine"


def missing_rows(raw: DataFrame, clean: DataFrame, held: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Raw rows that belong in the clean table or the quarantine but are in neither, with their ``destination``.

    A valid row is missing if the clean table lacks its id in any version; an invalid
    one if the quarantine holds neither the row nor its id.  Each row comes once with
    all its raw columns, whatever the number of stored copies.  Only ids are shuffled
    for the search; the few rows found are then read in full.
    """
    rules = transaction_rules(as_of)
    keys = ["src_row_id", "trans_id"]
    not_clean = merge.new_rows(raw.where(rules.valid()).select(*keys), clean)
    not_held = merge.new_rows_spread_nulls(raw.where(rules.invalid()).select(*keys), held)
    not_held = not_held.join(held.select("src_row_id"), "src_row_id", "left_anti")
    found = not_clean.withColumn("destination", F.lit(CLEAN)).unionByName(
        not_held.withColumn("destination", F.lit(QUARANTINE))
    )
    found = found.select("src_row_id", "destination").distinct()
    return raw.join(found, "src_row_id").dropDuplicates(["src_row_id"]).select(*RAW_COLUMNS, "destination")


def reconcile(raw: DataFrame, missing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per batch: its rows, those that arrived where they belong, those ``missing``, and undecided ones."""
    verdict = transaction_rules(as_of).verdict()
    rows = raw.select("batch_id", "src_row_id", verdict.alias("verdict")).distinct()
    counts = rows.groupBy("batch_id").agg(
        F.count("*").alias("consumed_rows"),
        *[F.count_if(F.col("verdict") == v).alias(v) for v in (VALID, INVALID, UNDECIDED)],
    )
    lost = missing.groupBy(F.col("batch_id").alias("_batch")).agg(
        F.count_if(F.col("destination") == CLEAN).alias("clean"),
        F.count_if(F.col("destination") == QUARANTINE).alias("held"),
    )
    clean, held = (F.coalesce(c, F.lit(0)) for c in ("clean", "held"))
    return counts.join(lost, F.col("batch_id").eqNullSafe(F.col("_batch")), "left").select(
        "batch_id",
        "consumed_rows",
        (F.col(VALID) - clean).alias("settled_rows"),
        clean.alias("missing_clean"),
        (F.col(INVALID) - held).alias("held_rows"),
        held.alias("missing_quarantine"),
        F.col(UNDECIDED).alias("undecided_rows"),
    )


def load_reconciliation(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per batch, where its consumed rows are now.

    Rows that never arrived are stored in a repair table, in the layout of the raw table, so
    that a table-flow run can load them again.
    """
    consumed = read_table(spark, tables_dir, RAW).where("processed_flag")
    settled, held = read_table(spark, tables_dir, SETTLED), read_table(spark, tables_dir, HELD)
    repair = f"{new_work_dir(spark, 'reconciliation')}/missing_rows"
    missing_rows(consumed, settled, held, as_of).write.parquet(repair)
    return reconcile(consumed, spark.read.parquet(repair), as_of)


LOAD_RECONCILIATION_SQL = f"""
WITH rows AS (
  SELECT *, {OK_SQL} AS ok, trans_id IN (SELECT trans_id FROM settled_txn) IS TRUE AS clean,
         src_row_id IN (SELECT src_row_id FROM held_txn)
           OR (trans_id IN (SELECT trans_id FROM held_txn WHERE trans_id IS NOT NULL)) IS TRUE AS held
  FROM raw_transactions WHERE processed_flag
  QUALIFY row_number() OVER (PARTITION BY src_row_id) = 1
)
SELECT batch_id, count(*) AS consumed_rows,
       count(*) FILTER (ok AND clean) AS settled_rows, count(*) FILTER (ok AND NOT clean) AS missing_clean,
       count(*) FILTER (NOT ok AND held) AS held_rows, count(*) FILTER (NOT ok AND NOT held) AS missing_quarantine,
       count(*) FILTER (ok IS NULL) AS undecided_rows
FROM rows GROUP BY batch_id
"""


def provenance(clean: DataFrame, raw: DataFrame, recorded: DataFrame) -> DataFrame:
    """The raw row, batch and run that supplied each clean row.

    The source of a clean row equals it in every column; of several, the one of the first
    batch counts, then the least row id.  Without a source, ``origin`` tells whether
    the id is in the raw table with other values (``changed``) or not at all (``unknown``).
    Equal rows of both tables meet in one aggregation, which spreads the versions of an id.
    """
    sources = raw.where("trans_id IS NOT NULL").withColumn("source", F.struct("batch_id", "src_row_id"))
    rows = sources.select(*TXN_COLUMNS, "source", F.lit(0).alias("clean_rows")).unionByName(
        clean.select(*TXN_COLUMNS, F.lit(None).alias("source"), F.lit(1).alias("clean_rows"))
    )
    alike = rows.groupBy(*TXN_COLUMNS).agg(F.min("source").alias("source"), F.sum("clean_rows").alias("clean_rows"))
    each = F.explode(F.sequence(F.lit(1), "clean_rows"))
    traced = alike.where("clean_rows > 0").select("trans_id", "source", each)
    ids = raw.select(F.col("trans_id").alias("_id")).distinct()
    traced = traced.join(ids, F.col("source").isNull() & (F.col("trans_id") == F.col("_id")), "left")
    origin = F.when(F.col("source").isNotNull(), "found").when(F.col("_id").isNotNull(), "changed").otherwise("unknown")
    runs = recorded.groupBy(F.col("batch_id").alias("_batch")).agg(F.min(F.struct("recorded_at", "run_id")).alias("run"))
    return traced.withColumn("origin", origin).join(runs, F.col("source.batch_id") == F.col("_batch"), "left").select(
        "trans_id", "origin", "source.src_row_id", "source.batch_id", "run.run_id", "run.recorded_at"
    )


def clean_row_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every settled clean row came from."""
    return provenance(*[read_table(spark, tables_dir, t) for t in (SETTLED, RAW, CONSUMED)])


CLEAN_ROW_PROVENANCE_SQL = f"""
WITH sources AS (
  SELECT s.trans_id, r.src_row_id, r.batch_id
  FROM settled_txn s JOIN raw_transactions r ON s.trans_id = r.trans_id
   AND {" AND ".join(f"s.{c} IS NOT DISTINCT FROM r.{c}" for c in TXN_COLUMNS if c != "trans_id")}
  QUALIFY row_number() OVER (PARTITION BY s.trans_id ORDER BY r.batch_id, r.src_row_id) = 1
),
runs AS (
  SELECT * FROM consumed_batches QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY recorded_at, run_id) = 1
)
SELECT s.trans_id,
       CASE WHEN x.trans_id IS NOT NULL THEN 'found'
            WHEN s.trans_id IN (SELECT trans_id FROM raw_transactions WHERE trans_id IS NOT NULL) THEN 'changed'
            ELSE 'unknown' END AS origin,
       x.src_row_id, x.batch_id, c.run_id, c.recorded_at
FROM settled_txn s LEFT JOIN sources x ON x.trans_id = s.trans_id LEFT JOIN runs c ON c.batch_id = x.batch_id
"""
