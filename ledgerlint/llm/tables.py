"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.session import new_work_dir
from ledgerlint.sources.tables import read_table


# Texts can be long: so many rows at most go to a Python process at once.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Makes the session pass texts to Python in batches that fit beside the executor's own memory."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source and n_chars of each document."""
    small_batches(spark)
    return read_table(spark, tables_dir, "documents")


def written(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to the session's shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a read, not the steps before.
    """
    spark = frame.sparkSession
    small_batches(spark)
    path = f"{new_work_dir(spark, label)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def written_last(frame: DataFrame, label: str) -> DataFrame:
    """As :func:`written`, for large steps: packed tighter, and shuffle files go before the next step starts.

    Spark deletes the files of a finished shuffle once the driver's garbage collector has
    met what is left of its plan, which can otherwise take until long after.
    """
    spark = frame.sparkSession
    small_batches(spark)
    path = f"{new_work_dir(spark, label)}/rows"
    frame.write.option("compression", "zstd").parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(frame.schema).parquet(path)


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def row_keys(id_col: str, text_col: str) -> list[Column]:
    """Two hashes (96 bits) that name a row by its id and text, NULLs included.

    Rows alike in both share them, and whatever is found for one holds for all.
    """
    ident, text = F.col(id_col), F.col(text_col)
    return [F.xxhash64(ident, text).alias("_key"), F.hash(text, ident).alias("_check")]


def joined_words(text: Column) -> Column:
    """The words of a text, joined by one space each."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D\x20]+", " "))
