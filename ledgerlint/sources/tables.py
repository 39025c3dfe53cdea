"""Reading the job's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW = "raw_transactions"
LANDING = "landing_rows"
SETTLED = "settled_txn"
HELD = "held_txn"
RUN_LOG = "run_log"
SUITE_OUTCOMES = "suite_outcomes"
VALIDATION_HISTORY = "validation_history"
SPECS = "expectation_specs"
CONSUMED = "consumed_batches"


def table_path(tables_dir: str, name: str) -> str:
    """Where a named table is stored in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the job's tables, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table or folder."""
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or an empty frame of ``schema`` when nothing was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


TABLE_NAMES = (RAW, LANDING, SETTLED, HELD, RUN_LOG, SUITE_OUTCOMES, VALIDATION_HISTORY, SPECS, CONSUMED)


def register_tables(spark: SparkSession, tables_dir: str, names=TABLE_NAMES) -> list[str]:
    """Registers each table found in ``tables_dir`` as a temporary view under its name."""
    done = []
    for name in names:
        path = table_path(tables_dir, name)
        if path_exists(spark, path):
            spark.read.parquet(path).createOrReplaceTempView(name)
            done.append(name)
    return done


def read_query(spark: SparkSession, sql: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """A batch defined by a SQL query.

    Without ``url`` the query runs in Spark over registered tables or views;
    with a JDBC ``url`` it is sent to that database and read back in parallel
    partitions only if ``properties`` name a partition column and bounds.
    """
    if url is None:
        return spark.sql(sql)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({sql}) AS batch")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
