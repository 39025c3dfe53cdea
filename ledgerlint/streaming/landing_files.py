"""Consuming landing CSV files, each file exactly once, and archiving what was consumed.

A file stream notices new files by name and hands each micro-batch's files to a loader,
which reads them with the CSV source and writes their rows to the micro-batch's own
output partition.  The checkpoint records which files were seen, so a restart neither
rereads nor skips a file, and a repeated micro-batch replaces its own output.

Files move to the archive only once their micro-batch is committed: when the next one
starts, and after the stream has ended (:func:`archive_consumed`).  A stop at any point
leaves a file in the landing folder or in the archive, never lost, and the next run
finishes the moves.

Two loaders are given: :func:`start_landing_load` keeps every line as a typed row, and
:func:`start_landing_ingest` judges each file on its own: per file and id the latest
line is kept and routed to clean or quarantine, and the file gets a log row graded on
the file-flow scale.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlint import config
from ledgerlint.functions import health
from ledgerlint.functions.rules import transaction_rules
from ledgerlint.operators import dedup
from ledgerlint.schema import LANDING_COLUMNS, LANDING_TYPED_SCHEMA
from ledgerlint.sources import landing
from ledgerlint.sources.files import move_files
from ledgerlint.streaming.common import EPOCH, read_epoch, read_epochs, with_trigger, write_epoch

LOADED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), *LANDING_TYPED_SCHEMA.fields])

OUTPUT_SCHEMA = T.StructType([*LOADED_SCHEMA.fields, T.StructField("outcome", T.StringType())])

FILE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("clean_records", T.LongType()),
        T.StructField("failed_records", T.LongType()),
        T.StructField("failure_pct", T.DoubleType()),
        T.StructField("validation_status", T.StringType()),
        T.StructField("error_category", T.StringType()),
    ]
)

# Where each consumed file lay, and its name in the archive.
CONSUMED_FILES_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("file_name", T.StringType())])

# What the stream needs of a file; contents are left to the CSV source.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Files per micro-batch by default: the list of them passes through the driver.
MAX_FILES_PER_TRIGGER = 1000

# A file is noticed even if its time stamp is this much older than the newest one's.
MAX_FILE_AGE = "365d"


def _literal(path: str) -> str:
    """A path whose pattern characters stand for themselves."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def start_consuming(
    spark: SparkSession,
    landing_glob: str,
    out_dir: str,
    checkpoint: str,
    load: Callable[[DataFrame, int], None],
    archive_dir: str | None = None,
    trigger: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    name_components: int = 3,
    numbered: bool = True,
) -> StreamingQuery:
    """Passes the lines of newly landed files to ``load``, micro-batch by micro-batch.

    The archive names a file by the last ``name_components`` parts of its path.
    A loader that needs no line numbers reads each file once with ``numbered=False``.
    Call :func:`archive_consumed` once the stream has ended.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if archive_dir and epoch_id > 0:
            _archive_epoch(spark, out_dir, archive_dir, epoch_id - 1)
        paths = [r.path for r in batch.collect()]
        names = ["/".join(path.split("/")[-name_components:]) for path in paths]
        if paths:
            load(landing.read_lines(spark, [_literal(p) for p in paths], name_components, numbered), epoch_id)
        consumed = spark.createDataFrame(list(zip(paths, names)), CONSUMED_FILES_SCHEMA)
        write_epoch(consumed.coalesce(1), f"{out_dir}/consumed_files", epoch_id)

    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.load(landing_glob).select("path").writeStream.foreachBatch(handle)
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def _archive_epoch(spark: SparkSession, out_dir: str, archive_dir: str, epoch_id: int) -> None:
    consumed = read_epoch(spark, f"{out_dir}/consumed_files", CONSUMED_FILES_SCHEMA, epoch_id)
    move_files(spark, [(r.path, f"{archive_dir.rstrip('/')}/{r.file_name}") for r in consumed.collect()])


def archive_consumed(spark: SparkSession, out_dir: str, archive_dir: str) -> None:
    """Archives the files of the last micro-batch.

    For a stream that ended without failure: its last micro-batch is committed, and the files of
    earlier ones are in the archive already.  Calling it again changes nothing.
    """
    last = read_epochs(spark, f"{out_dir}/consumed_files", CONSUMED_FILES_SCHEMA).agg(F.max(EPOCH)).first()[0]
    if last is not None:
        _archive_epoch(spark, out_dir, archive_dir, last)


def start_landing_load(
    spark: SparkSession,
    landing_glob: str,
    out_dir: str,
    checkpoint: str,
    archive_dir: str | None = None,
    trigger: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    name_components: int = 3,
) -> StreamingQuery:
    """Loads every data line of the landing files as a typed row (see :func:`loaded`).

    Text stays as it is, with an empty field as NULL; a timestamp or amount that does not
    parse is NULL.  Equal lines all stay.
    """

    def load(lines: DataFrame, epoch_id: int) -> None:
        rows = landing.parse_lines(lines).select(*LOADED_SCHEMA.fieldNames())
        write_epoch(rows, f"{out_dir}/rows", epoch_id)

    return start_consuming(
        spark,
        landing_glob,
        out_dir,
        checkpoint,
        load,
        archive_dir,
        trigger,
        max_files_per_trigger,
        name_components,
        numbered=False,
    )


def loaded(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows loaded so far by :func:`start_landing_load`, with the file that each came from."""
    return read_epochs(spark, f"{out_dir}/rows", LOADED_SCHEMA).select(*LOADED_SCHEMA.fieldNames())


def judge_files(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per file and id the latest line (greatest time with NULLs last, then line number), with its outcome."""
    rules = transaction_rules(as_of)
    parsed = landing.parse_lines(lines)
    order = [F.col("trans_timestamp").desc_nulls_last(), F.col("line_no").desc()]
    latest = dedup.latest_per_key(parsed, ["file_name", "trans_id"], order)
    outcome = F.when(rules.valid(), F.lit("clean")).when(rules.invalid(), F.lit("quarantine"))
    return latest.select("file_name", *LANDING_COLUMNS, outcome.alias("outcome"))


def file_health(judged: DataFrame) -> DataFrame:
    """One log row per file: clean and quarantined latest lines, graded on the file-flow scale."""
    counts = judged.groupBy("file_name").agg(
        F.count_if(F.col("outcome") == "clean").alias("clean_records"),
        F.count_if(F.col("outcome") == "quarantine").alias("failed_records"),
    )
    counts = counts.withColumn("total_records", F.col("clean_records") + F.col("failed_records"))
    pct = health.failure_pct("failed_records", "total_records")
    return counts.select(
        "file_name",
        "total_records",
        "clean_records",
        "failed_records",
        pct.alias("failure_pct"),
        health.file_status("failed_records", pct).alias("validation_status"),
        health.file_error_category("failed_records", pct).alias("error_category"),
    )


def start_landing_ingest(
    spark: SparkSession,
    landing_glob: str,
    out_dir: str,
    checkpoint: str,
    archive_dir: str | None = None,
    as_of: dt.datetime = config.DEFAULT_AS_OF,
    trigger: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    name_components: int = 3,
) -> StreamingQuery:
    """Consumes landing files; writes per-file clean and quarantine rows and per-file log rows."""

    def load(lines: DataFrame, epoch_id: int) -> None:
        judged = judge_files(lines, as_of).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            routed = judged.filter(F.col("outcome").isNotNull())
            write_epoch(routed, f"{out_dir}/outputs", epoch_id, extra_partitions=("outcome",))
            write_epoch(file_health(judged).coalesce(1), f"{out_dir}/file_log", epoch_id)
        finally:
            judged.unpersist()

    return start_consuming(
        spark, landing_glob, out_dir, checkpoint, load, archive_dir, trigger, max_files_per_trigger, name_components
    )


def ingested(spark: SparkSession, out_dir: str, outcome: str = "clean") -> DataFrame:
    """Per-file rows written so far for one outcome (``clean`` or ``quarantine``)."""
    rows = read_epochs(spark, f"{out_dir}/outputs", OUTPUT_SCHEMA)
    return rows.filter(F.col("outcome") == outcome).select("file_name", *LANDING_COLUMNS)


def file_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-file log rows written so far."""
    return read_epochs(spark, f"{out_dir}/file_log", FILE_LOG_SCHEMA).drop("epoch")
