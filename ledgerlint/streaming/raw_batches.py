"""Streams over raw rows: clean merge, quarantine merge and per-date health.

The merge streams store each micro-batch's candidate rows with their
``batch_id``.  Which of them count is decided on reading: for each id the
earliest batch that has a row for it.  So the result does not depend on how
files are grouped into micro-batches or in which order they arrive, and a batch
may be spread over several files.

:func:`compact_clean` and :func:`compact_quarantine` store that choice for all
micro-batches so far.  Later reads then decide anew only for ids that occur again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlint import config
from ledgerlint.functions.rules import transaction_rules
from ledgerlint.operators import dedup, merge, metrics, routing
from ledgerlint.schema import HELD_COLUMNS, HELD_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, TXN_COLUMNS
from ledgerlint.streaming.common import EPOCH, read_epochs, read_merged, with_trigger, write_epoch, write_generation


# Files read per micro-batch by default, so a first start over a large backlog
# proceeds in bounded steps.
MAX_FILES_PER_TRIGGER = 1000


def raw_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The raw table as a stream of newly landed files (``None``: no limit per micro-batch)."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).select(*RAW_COLUMNS)


def start_candidates(
    rows: DataFrame, pick: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint: str, trigger: str | None
) -> StreamingQuery:
    """Stores what ``pick`` chooses from each micro-batch."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(pick(batch).select(*HELD_COLUMNS), out_dir, epoch_id)

    return with_trigger(rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), trigger).start()


def start_clean_merge(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    as_of: dt.datetime = config.DEFAULT_AS_OF,
    trigger: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Stores the latest valid row of each id and batch, for :func:`clean_table` to read."""
    rules = transaction_rules(as_of)
    rows = raw_stream(spark, source_dir, max_files_per_trigger)
    return start_candidates(
        rows, lambda batch: dedup.latest_valid(batch, rules, ["batch_id", "trans_id"]), out_dir, checkpoint, trigger
    )


def added_to_clean(spark: SparkSession, out_dir: str, base_clean: DataFrame | None) -> tuple[DataFrame, int | None]:
    """Per id new to the base table, the latest valid row of the first batch that has one.

    Also gives the last micro-batch not yet compacted.
    """
    known, later, last = read_merged(spark, out_dir, HELD_SCHEMA)
    if later is None:
        return (spark.createDataFrame([], HELD_SCHEMA) if known is None else known), None
    later = dedup.first_step_latest(later, "batch_id")
    later = later if base_clean is None else merge.new_rows(later, base_clean)
    if known is None:
        return later, last
    ids = later.select("trans_id")
    again = known.join(ids, "trans_id", "left_semi").unionByName(later)
    return known.join(ids, "trans_id", "left_anti").unionByName(dedup.first_step_latest(again, "batch_id")), last


def clean_table(spark: SparkSession, out_dir: str, base_clean: DataFrame | None) -> DataFrame:
    """The base table plus, per id new to it, the latest valid row of the first batch that has one."""
    added = added_to_clean(spark, out_dir, base_clean)[0].select(*TXN_COLUMNS)
    return added if base_clean is None else base_clean.select(*TXN_COLUMNS).unionByName(added)


def compact_clean(spark: SparkSession, out_dir: str, base_clean: DataFrame | None) -> None:
    """Stores the rows added so far as one generation; readers must use the same base table."""
    added, last = added_to_clean(spark, out_dir, base_clean)
    if last is not None:
        write_generation(added.select(*HELD_COLUMNS), out_dir, last)


def start_quarantine_merge(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    as_of: dt.datetime = config.DEFAULT_AS_OF,
    trigger: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Stores each batch's invalid rows, for :func:`appended_quarantine` to read."""
    rules = transaction_rules(as_of)
    rows = raw_stream(spark, source_dir, max_files_per_trigger)
    return start_candidates(rows, lambda batch: routing.invalid_rows(batch, rules), out_dir, checkpoint, trigger)


def added_to_quarantine(
    spark: SparkSession, out_dir: str, base_held: DataFrame | None = None
) -> tuple[DataFrame, int | None]:
    """Rows that insert-only merges, batch by batch, append to ``base_held``, and the last micro-batch not yet compacted."""
    known, later, last = read_merged(spark, out_dir, HELD_SCHEMA)
    if later is None:
        return (spark.createDataFrame([], HELD_SCHEMA) if known is None else known), None
    held = spark.createDataFrame([], HELD_SCHEMA) if base_held is None else base_held
    if known is None:
        return merge.first_step_new_rows(later.select(*HELD_COLUMNS).distinct(), held, "batch_id"), last
    # Copies of rows without an id that are known already are dropped; ids that occur again are decided anew.
    nameless = known.where("trans_id IS NULL").select("src_row_id")
    later = later.join(nameless, "src_row_id", "left_anti")
    ids = later.select("trans_id").distinct()
    again = known.join(ids, "trans_id", "left_semi").unionByName(later).select(*HELD_COLUMNS).distinct()
    decided = merge.first_step_new_rows(again, held, "batch_id")
    return known.join(ids, "trans_id", "left_anti").unionByName(decided), last


def appended_quarantine(spark: SparkSession, out_dir: str, base_held: DataFrame | None = None) -> DataFrame:
    """Rows that insert-only merges, batch by batch, append to the quarantine ``base_held``."""
    return added_to_quarantine(spark, out_dir, base_held)[0].select(*HELD_COLUMNS)


def compact_quarantine(spark: SparkSession, out_dir: str, base_held: DataFrame | None = None) -> None:
    """Stores the rows appended so far as one generation; readers must use the same base table."""
    added, last = added_to_quarantine(spark, out_dir, base_held)
    if last is not None:
        write_generation(added.select(*HELD_COLUMNS), out_dir, last)


HEALTH_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("passed_records", T.LongType()),
        T.StructField("failed_records", T.LongType()),
    ]
)


def start_daily_health(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    as_of: dt.datetime = config.DEFAULT_AS_OF,
    trigger: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Running per-load-date counts of raw rows, kept in the checkpointed state store.

    There is no watermark: rows arriving late for an old date still count,
    and the state holds one row per load date.  Each micro-batch writes the
    complete table of counts as a new snapshot.
    """
    rows = raw_stream(spark, source_dir, max_files_per_trigger)
    counts = metrics.input_metrics(rows, transaction_rules(as_of), ["load_date"])

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.coalesce(1), out_dir, epoch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(handle)
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def daily_health(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest snapshot of the per-date counts, graded on the table-flow scale."""
    snaps = read_epochs(spark, out_dir, HEALTH_COUNT_SCHEMA)
    latest = snaps.agg(F.max(EPOCH)).first()[0]
    current = snaps.filter(F.col(EPOCH) == latest).drop(EPOCH) if latest is not None else snaps.drop(EPOCH)
    graded = metrics.with_table_health(current)
    return graded.select(
        "load_date",
        "total_records",
        "passed_records",
        "failed_records",
        "failure_pct",
        "validation_status",
        "error_category",
    )
