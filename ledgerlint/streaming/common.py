"""Helpers shared by the streaming jobs.

Output of each micro-batch goes to a partition named by its batch id and
replaces that partition as a whole.  Spark replays an unfinished micro-batch
with the same id and the same input after a restart, so a replay rewrites its
own output instead of adding to it: together with the checkpoint this gives
exactly-once results.  Reads of earlier output leave the current micro-batch's
partition out.

Many small outputs can be merged into a generation: one table that stands for all
micro-batches up to a certain one.  Readers take the newest complete generation and the
micro-batches after it, so they switch to a new one at once, and a stop while
one is written changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlint.sources.files import finished_outputs
from ledgerlint.sources.tables import path_exists, read_or_empty

EPOCH = "epoch"


def write_epoch(df: DataFrame, path: str, epoch_id: int, extra_partitions: tuple[str, ...] = ()) -> None:
    """Replaces the output partition of one micro-batch."""
    (
        df.withColumn(EPOCH, F.lit(int(epoch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH, *extra_partitions)
        .parquet(path)
    )


def read_epochs(
    spark: SparkSession, path: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """All micro-batch output written so far (optionally only of batches before ``before``)."""
    with_epoch = T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], with_epoch)
    df = spark.read.schema(with_epoch).parquet(path)
    return df if before is None else df.filter(F.col(EPOCH) < before)


def read_epoch(spark: SparkSession, path: str, schema: T.StructType, epoch_id: int) -> DataFrame:
    """The output of one micro-batch; no other output is listed, however many there are."""
    folder = f"{path}/{EPOCH}={int(epoch_id)}"
    return read_or_empty(spark, folder, schema)


def read_merged(
    spark: SparkSession, path: str, schema: T.StructType
) -> tuple[DataFrame | None, DataFrame | None, int | None]:
    """The newest generation, the output of all micro-batches after it, and the last of these.

    Each is None if there is none.
    """
    generations = finished_outputs(spark, f"{path}-generations")
    merged, done = None, -1
    if generations:
        merged, done = spark.read.schema(schema).parquet(f"{path}-generations/{generations[-1]}"), int(generations[-1])
    later = read_epochs(spark, path, schema).filter(F.col(EPOCH) > done)
    last = later.agg(F.max(EPOCH)).first()[0]
    return merged, None if last is None else later.drop(EPOCH), last


def write_generation(df: DataFrame, path: str, last_epoch: int) -> None:
    """Stores ``df`` as what all micro-batches up to ``last_epoch`` come to.

    Outputs that it stands for stay on disk; readers no longer use them.
    """
    df.write.mode("overwrite").parquet(f"{path}-generations/{last_epoch:012d}")


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``availableNow`` (default: process what is there, then stop), ``once``, or a processing interval."""
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Waits for an ``availableNow`` query to finish and re-raises its failure, if any."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
