"""The file flow: landing lines to clean and quarantine snapshots.

Steps: parse every landing line (unparsable fields become NULL; such lines are
also kept, with their raw text, in a malformed-lines snapshot); keep the latest
line per id (greatest time with NULL times last, then file name, then line
number; NULL ids form one group); split the latest lines by the rules and
replace the clean and quarantine snapshots; count both sides, grade the run on
the file-flow scale and append a headerless CSV log row; run the landing suite
on the clean snapshot, store its results, and fail the job if it fails.

The latest lines are computed once and written in a single job partitioned by
outcome, so the snapshots never disagree and the shuffle runs once.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint import config
from ledgerlint.functions.rules import transaction_rules
from ledgerlint.operators import dedup
from ledgerlint.operators import expectations as ex
from ledgerlint.plans.concurrent import run_together
from ledgerlint.plans.expectations import record_results, run_name
from ledgerlint.plans.landing import LANDING_TYPED_READ_SQL
from ledgerlint.plans.sql_rules import OK_SQL
from ledgerlint.schema import LANDING_COLUMNS, LANDING_TYPED_SCHEMA
from ledgerlint.session import new_work_dir
from ledgerlint.sources import landing, sinks
from ledgerlint.sources.tables import LANDING, SPECS, read_table

# The file flow's log row, stored as headerless CSV.
FILE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_timestamp", T.TimestampNTZType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("passed_records", T.LongType()),
        T.StructField("failed_records", T.LongType()),
        T.StructField("validation_status", T.StringType()),
        T.StructField("error_category", T.StringType()),
        T.StructField("execution_time_seconds", T.DoubleType()),
    ]
)


# Both snapshots in one table, partitioned by outcome.
SNAPSHOT_SCHEMA = T.StructType([*LANDING_TYPED_SCHEMA.fields, T.StructField("outcome", T.StringType())])


class SuiteFailedError(RuntimeError):
    """The suite failed on the job's output; the results are stored."""

    def __init__(self, suite: str, failed: list[str]):
        super().__init__(f"{suite} failed: {';'.join(failed)}")
        self.suite = suite
        self.failed = failed


@dataclass(frozen=True)
class FileFlowState:
    """Folders of the file flow's snapshots, log and validation history under one root."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def snapshots(self) -> str:
        return self.path("snapshots")

    @property
    def clean(self) -> str:
        return self.path("snapshots/outcome=clean")

    @property
    def quarantine(self) -> str:
        return self.path("snapshots/outcome=quarantine")

    @property
    def malformed(self) -> str:
        return self.path("malformed_lines")

    @property
    def log(self) -> str:
        return self.path("run_log_csv")

    @property
    def history(self) -> str:
        return self.path("validation_history")


def latest_lines(parsed: DataFrame) -> DataFrame:
    """The latest landing line per id: greatest time (NULLs last), then file name, then line number."""
    order = [
        F.col("trans_timestamp").desc_nulls_last(),
        F.col("file_name").desc_nulls_last(),
        F.col("line_no").desc_nulls_last(),
    ]
    return dedup.latest_per_key(parsed, ["trans_id"], order)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A clean or quarantine snapshot, typed as landing columns; empty when a run had no such line."""
    folder, outcome = path.rsplit("/outcome=", 1)
    rows = spark.read.schema(SNAPSHOT_SCHEMA).parquet(folder)
    return rows.where(F.col("outcome") == outcome).select(*LANDING_COLUMNS)


def read_log(spark: SparkSession, state: FileFlowState) -> DataFrame:
    """The file flow's headerless CSV log, read with its schema."""
    return (
        spark.read.schema(FILE_LOG_SCHEMA)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(state.log)
    )


@dataclass
class FileFlowResult:
    """Counts and grades of one file-flow run."""

    run_id: str
    total_records: int
    clean_records: int
    failed_records: int
    failure_pct: float
    validation_status: str
    suite_status: str | None = None


def run_file_flow(
    spark: SparkSession,
    lines: DataFrame,
    state: FileFlowState,
    run_id: str,
    as_of: dt.datetime = config.DEFAULT_AS_OF,
    suite: list[ex.Expectation] | None = None,
    started: float | None = None,
) -> FileFlowResult:
    """One file-flow run over landing lines (``file_name``, ``line_no`` and the six text fields)."""
    started = time.time() if started is None else started
    rules = transaction_rules(as_of)

    latest = latest_lines(landing.parse_lines(lines))
    outcome = F.when(rules.valid(), F.lit("clean")).when(rules.invalid(), F.lit("quarantine"))
    judged = latest.select(*LANDING_COLUMNS, outcome.alias("outcome")).filter(F.col("outcome").isNotNull())
    run_together(
        lambda: sinks.write_snapshot(landing.parse_errors(lines), state.malformed),
        lambda: judged.write.mode("overwrite").partitionBy("outcome").parquet(state.snapshots),
    )

    counts = (
        spark.read.schema(SNAPSHOT_SCHEMA)
        .parquet(state.snapshots)
        .agg(
            F.count_if(F.col("outcome") == "clean").alias("clean"),
            F.count_if(F.col("outcome") == "quarantine").alias("failed"),
        )
        .first()
    )
    clean_n, failed_n = int(counts["clean"]), int(counts["failed"])
    total = clean_n + failed_n
    pct = 100.0 * failed_n / total if total else 0.0
    if failed_n == 0:
        status, category = "SUCCESS", "NONE"
    elif pct < config.FILE_WARNING_BELOW:
        status, category = "WARNING", "MINOR_DATA_ISSUES"
    else:
        status, category = "FAILED", "MAJOR_DATA_FAILURE"
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    row = (run_id, now, total, clean_n, failed_n, status, category, round(time.time() - started, 2))
    result = FileFlowResult(run_id, total, clean_n, failed_n, pct, status)

    def run_suite() -> list[str]:
        if suite is None:
            return []
        results = ex.evaluate(read_snapshot(spark, state.clean), suite).collect()
        stored = spark.createDataFrame(results, ex.RESULT_ROW_SCHEMA)
        record_results(stored, config.LANDING_SUITE, run_name(run_id, as_of), as_of.date(), state.history)
        return ex.failed_names(results)

    # The log row and the suite run are independent: submit them together.
    _, failed = run_together(
        lambda: sinks.append_csv(spark.createDataFrame([row], FILE_LOG_SCHEMA).coalesce(1), state.log),
        run_suite,
    )
    if suite is not None:
        result.suite_status = "FAILED" if failed else "SUCCESS"
        if failed:
            raise SuiteFailedError(config.LANDING_SUITE, failed)
    return result


def file_flow_snapshot(
    spark: SparkSession, tables_dir: str, run_id: str = "file-flow", as_of: dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Runs the file flow over every landing line and returns the clean snapshot.

    The landing suite is expected to fail on real landing data (NULL fields,
    off-range amounts); the job then stops with :class:`SuiteFailedError`
    after storing the results, and the snapshot it wrote is returned.
    """
    state = FileFlowState(new_work_dir(spark, "file-flow"))
    lines = read_table(spark, tables_dir, LANDING)
    suite = ex.specs_from_frame(read_table(spark, tables_dir, SPECS), config.LANDING_SUITE)
    try:
        run_file_flow(spark, lines, state, run_id, as_of, suite)
    except SuiteFailedError:
        pass
    return read_snapshot(spark, state.clean)


FILE_FLOW_SNAPSHOT_SQL = f"""
WITH parsed AS ({LANDING_TYPED_READ_SQL}),
latest AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY trans_id
                             ORDER BY trans_timestamp DESC NULLS LAST, file_name DESC, line_no DESC) = 1
)
SELECT trans_id, trans_timestamp, acct_number, customer_id, trans_type, amount FROM latest WHERE {OK_SQL} IS TRUE
"""
