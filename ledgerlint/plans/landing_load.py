"""Landing files into the clean table, with quarantine, log, suite and consumed files.

The day of a landing file decides when its lines count: days load in ascending order, of
each day only the latest line of an id, and an id that the clean table has is never
updated.  All days of a run are loaded by the same few Spark jobs, whatever their number:
an id's first day with a valid latest line wins, which is what one load after another
would keep.

A run writes, in this order: the files that it takes, with their counts; the latest lines,
judged; the clean table's new rows; a log row per day; and the files as loaded.  Each write
replaces the run's own partition.  A run that is repeated after a stop keeps to the files
that it took first, so no line is lost or added twice, and files that landed since wait for
the next run.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint import config
from ledgerlint.functions.rules import timestamp_literal, transaction_rules
from ledgerlint.operators import audit, dedup, merge, metrics
from ledgerlint.operators import expectations as ex
from ledgerlint.plans.landing import LANDING_TYPED_READ_SQL
from ledgerlint.plans.landing_history import landing_day
from ledgerlint.plans.sql_rules import OK_SQL, TXN_COLUMNS_SQL
from ledgerlint.plans.table_flow import TableFlowState, clean_table, read_runs, run_clean_suite, write_run, write_runs
from ledgerlint.schema import LANDING_TYPED_SCHEMA, RUN_LOG_SCHEMA, TXN_SCHEMA
from ledgerlint.session import new_work_dir
from ledgerlint.sources import landing
from ledgerlint.sources.tables import LANDING, SETTLED, SPECS, read_table

RUN = T.StructField("run_id", T.StringType())
DAY = T.StructField("landing_day", T.StringType())
COUNTS = ("total_records", "passed_records", "failed_records")
FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), DAY, *[RUN_LOG_SCHEMA[c] for c in COUNTS], RUN])
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        DAY,
        *LANDING_TYPED_SCHEMA.fields,
        T.StructField("verdict", T.StringType()),
        RUN,
    ]
)
LOADED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), RUN])


def latest_of_each_day(parsed: DataFrame) -> DataFrame:
    """The latest line of each id and landing day: greatest time (NULLs last), file name, line number."""
    order = dedup.latest_order(tie_cols=("file_name", "line_no"))
    return dedup.latest_per_key(parsed.withColumn("landing_day", landing_day()), ["landing_day", "trans_id"], order)


def as_clean_rows(lines: DataFrame) -> DataFrame:
    """Typed landing lines with the clean table's columns; what the files lack is NULL."""
    values = {"load_date": F.try_to_date("landing_day", "yyyyMMdd")}
    values |= {c: F.col(c) for c in LANDING_TYPED_SCHEMA.names}
    return lines.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TXN_SCHEMA])


def loaded_files(spark: SparkSession, state: TableFlowState) -> DataFrame:
    """The files that runs have loaded, each with its run."""
    return read_runs(spark, state.path("loaded_files"), LOADED_SCHEMA)


def held_lines(spark: SparkSession, state: TableFlowState) -> DataFrame:
    """The landing files' quarantine: the latest invalid lines of each day, from finished runs."""
    lines = read_runs(spark, state.path("landing_lines"), LINES_SCHEMA).where("verdict = 'invalid'")
    return lines.join(loaded_files(spark, state), ["file_name", "run_id"], "left_semi").drop("verdict")


def _of_run(spark: SparkSession, path: str, schema: T.StructType, run_id: str) -> DataFrame:
    return read_runs(spark, path, schema).where(F.col("run_id") == run_id).drop("run_id")


def load_landing_files(
    spark: SparkSession,
    lines: DataFrame,
    state: TableFlowState,
    run_id: str,
    as_of: dt.datetime = config.DEFAULT_AS_OF,
    base_clean: DataFrame | None = None,
    suite: Sequence[ex.Expectation] | None = None,
) -> int:
    """Loads all files of ``lines`` that no run has loaded yet; returns the number of their lines.

    ``lines`` holds landing lines as text.  The clean table, run log and suite results are those of
    the table flow with the same ``state``.  The log has a row per landing day, named by run and day,
    with counts of all lines before only the latest are kept; the suite's outcome belongs to the last day.
    After a stop, call it again with the same ``run_id`` and ``as_of`` before any other run.
    """
    started = time.time()
    rules = transaction_rules(as_of)
    taken_path, lines_path = state.path("landing_files"), state.path("landing_lines")

    taken = _of_run(spark, taken_path, FILES_SCHEMA, run_id)
    if taken.isEmpty():
        fresh = lines.join(loaded_files(spark, state), "file_name", "left_anti")
        files = landing.parse_lines(fresh).withColumn("landing_day", landing_day())
        write_run(metrics.input_metrics(files, rules, by=["file_name", "landing_day"]), taken_path, run_id)
        taken = _of_run(spark, taken_path, FILES_SCHEMA, run_id)
    days = taken.groupBy("landing_day").agg(*[F.sum(c).alias(c) for c in COUNTS])
    last_day, total = days.agg(F.max("landing_day"), F.sum("total_records")).first()
    if not total:
        return 0

    mine = landing.parse_lines(lines.join(taken, "file_name", "left_semi"))
    judged = latest_of_each_day(mine).withColumn("verdict", rules.verdict())
    write_run(judged.select(*LINES_SCHEMA.names[:-1]), lines_path, run_id)

    valid = _of_run(spark, lines_path, LINES_SCHEMA, run_id).where("verdict = 'valid'")
    first = dedup.latest_per_key(valid, ["trans_id"], [F.col("landing_day").asc()])
    clean = clean_table(spark, state, base_clean, exclude_run=run_id)
    known = merge.matching_keys(clean, valid, ["trans_id"], total)
    write_run(as_clean_rows(merge.new_rows(first, known)), state.clean, run_id)

    values = {
        "run_id": F.concat(F.lit(f"{run_id}-"), "landing_day"),
        "run_timestamp": timestamp_literal(as_of),
        "execution_time_seconds": audit.elapsed_seconds(started),
    }
    log = metrics.with_table_health(days).withColumns(values)
    log = log.withColumns({c: F.lit(None).cast("string") for c in ("suite_status", "suite_error")})
    write_runs(log.select(*RUN_LOG_SCHEMA.names), state.run_log)
    if suite is not None:
        run_clean_suite(spark, state, f"{run_id}-{last_day}", as_of, base_clean, suite)
    write_run(taken.select("file_name"), state.path("loaded_files"), run_id)
    return total


def landing_to_clean_table(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Loads all landing files on top of the settled clean table and returns the clean table after the last day."""
    state = TableFlowState(new_work_dir(spark, "landing-load"))
    settled = read_table(spark, tables_dir, SETTLED)
    suite = ex.specs_from_frame(read_table(spark, tables_dir, SPECS), config.CLEAN_SUITE)
    load_landing_files(spark, read_table(spark, tables_dir, LANDING), state, "landing-load", as_of, settled, suite)
    return clean_table(spark, state, settled)


LANDING_TO_CLEAN_TABLE_SQL = f"""
WITH latest AS (
  SELECT *, substr(file_name, 9, 8) AS landing_day FROM ({LANDING_TYPED_READ_SQL})
  QUALIFY row_number() OVER (PARTITION BY landing_day, trans_id
                             ORDER BY trans_timestamp DESC NULLS LAST, file_name DESC, line_no DESC) = 1
),
first_day AS (
  SELECT * FROM latest WHERE {OK_SQL} IS TRUE
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY landing_day) = 1
)
SELECT {TXN_COLUMNS_SQL} FROM settled_txn
UNION ALL
SELECT trans_id, trans_timestamp, acct_number, customer_id, trans_type, amount, NULL, NULL, NULL, NULL,
       CAST(try_strptime(landing_day, '%Y%m%d') AS DATE)
FROM first_day WHERE trans_id NOT IN (SELECT trans_id FROM settled_txn)
"""
