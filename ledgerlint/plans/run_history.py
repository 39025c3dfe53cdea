"""Reports over the run log, the suite outcomes and the validation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint import config
from ledgerlint.operators import runlog
from ledgerlint.sources.tables import RUN_LOG, SUITE_OUTCOMES, VALIDATION_HISTORY, read_table

RUN_LOG_COLUMNS_SQL = (
    "run_id, run_timestamp, total_records, passed_records, failed_records, validation_status, "
    "error_category, execution_time_seconds, suite_status, suite_error"
)


def latest_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log as its latest row per run id."""
    return runlog.latest_log_rows(read_table(spark, tables_dir, RUN_LOG))


LATEST_RUN_LOG_SQL = f"""
SELECT {RUN_LOG_COLUMNS_SQL} FROM run_log
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_timestamp DESC) = 1
"""


def attach_suite_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with the suite status and error of its run's latest reported outcome."""
    log = read_table(spark, tables_dir, RUN_LOG)
    outcomes = read_table(spark, tables_dir, SUITE_OUTCOMES)
    return runlog.attach_outcomes(log, outcomes)


ATTACH_SUITE_OUTCOME_SQL = """
WITH latest AS (
  SELECT run_id, suite_status, suite_error FROM suite_outcomes
  QUALIFY row_number() OVER (PARTITION BY run_id
                             ORDER BY checked_at DESC, suite_status DESC NULLS LAST, suite_error DESC NULLS LAST) = 1
)
SELECT l.run_id, l.run_timestamp, l.total_records, l.passed_records, l.failed_records, l.validation_status,
       l.error_category, l.execution_time_seconds,
       CASE WHEN o.run_id IS NOT NULL THEN o.suite_status ELSE l.suite_status END AS suite_status,
       CASE WHEN o.run_id IS NOT NULL THEN o.suite_error ELSE l.suite_error END AS suite_error
FROM run_log l LEFT JOIN latest o ON l.run_id = o.run_id
"""


def health_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged runs per day and health status, each run read by its latest log row."""
    latest = runlog.latest_log_rows(read_table(spark, tables_dir, RUN_LOG))
    return latest.groupBy(F.to_date("run_timestamp").alias("run_date"), "validation_status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("failed_records").alias("failed_records"),
        F.sum("total_records").alias("total_records"),
    )


HEALTH_HISTORY_SQL = f"""
WITH latest AS ({LATEST_RUN_LOG_SQL})
SELECT CAST(run_timestamp AS DATE) AS run_date, validation_status, CAST(count(*) AS BIGINT) AS runs,
       CAST(sum(failed_records) AS BIGINT) AS failed_records, CAST(sum(total_records) AS BIGINT) AS total_records
FROM latest GROUP BY 1, 2
"""


def gate_breach_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose latest log row tripped the 25% gate, with how many rows the run logged."""
    log = read_table(spark, tables_dir, RUN_LOG)
    w = Window.partitionBy("run_id")
    counted = log.withColumn("log_rows", F.count(F.lit(1)).over(w))
    latest = runlog.with_failure_pct(runlog.latest_log_rows(counted))
    return latest.filter(F.col("failure_pct") > config.GATE_MAX_PCT).select(
        "run_id", "run_timestamp", "failure_pct", "log_rows"
    )


GATE_BREACH_HISTORY_SQL = """
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY run_id) AS log_rows FROM run_log),
latest AS (
  SELECT *, COALESCE(100.0::DOUBLE * failed_records / NULLIF(total_records, 0), 0.0) AS failure_pct FROM counted
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_timestamp DESC) = 1
)
SELECT run_id, run_timestamp, failure_pct, CAST(log_rows AS BIGINT) AS log_rows FROM latest WHERE failure_pct > 25
"""


def execution_time_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p95 run duration per day and status, each run read by its latest row."""
    latest = runlog.latest_log_rows(read_table(spark, tables_dir, RUN_LOG))
    q = F.percentile_approx("execution_time_seconds", [0.5, 0.95], accuracy)
    per = latest.groupBy(F.to_date("run_timestamp").alias("run_date"), "validation_status").agg(
        F.count(F.lit(1)).alias("runs"), q.alias("q")
    )
    return per.select(
        "run_date", "validation_status", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored validation run: expectations evaluated, passed and failed, and the run's verdict."""
    history = runlog.distinct_results(read_table(spark, tables_dir, VALIDATION_HISTORY))
    per = history.groupBy("suite", "run_name").agg(
        F.max("run_date").alias("run_date"),
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(F.col("success").eqNullSafe(True)).alias("passed"),
    )
    failed = F.col("evaluated") - F.col("passed")
    return per.select(
        "suite",
        "run_name",
        "run_date",
        "evaluated",
        "passed",
        failed.alias("failed"),
        F.when(failed == 0, F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("verdict"),
    )


QUALITY_REPORT_SQL = """
WITH h AS (SELECT DISTINCT * FROM validation_history)
SELECT suite, run_name, max(run_date) AS run_date, CAST(count(*) AS BIGINT) AS evaluated,
       CAST(count(*) FILTER (WHERE success IS TRUE) AS BIGINT) AS passed,
       CAST(count(*) - count(*) FILTER (WHERE success IS TRUE) AS BIGINT) AS failed,
       CASE WHEN count(*) = count(*) FILTER (WHERE success IS TRUE) THEN 'SUCCESS' ELSE 'FAILED' END AS verdict
FROM h GROUP BY suite, run_name
"""


def expectation_failure_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per expectation and day: stored runs that checked it, runs that failed it, unexpected rows."""
    history = runlog.distinct_results(read_table(spark, tables_dir, VALIDATION_HISTORY))
    return history.groupBy("suite", "expectation", "column_name", "run_date").agg(
        F.count_distinct("run_name").alias("runs"),
        F.count_distinct(F.when(F.col("success").eqNullSafe(False), F.col("run_name"))).alias("failed_runs"),
        F.sum("unexpected_count").alias("unexpected_total"),
    )


EXPECTATION_FAILURE_TREND_SQL = """
WITH h AS (SELECT DISTINCT * FROM validation_history)
SELECT suite, expectation, column_name, run_date, CAST(count(DISTINCT run_name) AS BIGINT) AS runs,
       CAST(count(DISTINCT run_name) FILTER (WHERE success IS FALSE) AS BIGINT) AS failed_runs,
       CAST(sum(unexpected_count) AS BIGINT) AS unexpected_total
FROM h GROUP BY suite, expectation, column_name, run_date
"""


def expectation_flapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each expectation switched between pass and fail across consecutive stored runs."""
    history = runlog.distinct_results(read_table(spark, tables_dir, VALIDATION_HISTORY))
    keys = ["suite", "expectation", "column_name"]
    w = Window.partitionBy(*keys).orderBy("run_name")
    marked = history.select(
        *keys,
        "run_name",
        "success",
        (F.lag("success").over(w) != F.col("success")).alias("switched"),
    )
    return marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("switched").eqNullSafe(True)).alias("switches"),
        F.max_by("success", "run_name").alias("last_success"),
    )


EXPECTATION_FLAPPING_SQL = """
WITH h AS (SELECT DISTINCT suite, expectation, column_name, run_name, success FROM validation_history),
m AS (
  SELECT *, lag(success) OVER (PARTITION BY suite, expectation, column_name ORDER BY run_name) <> success AS switched
  FROM h
)
SELECT suite, expectation, column_name, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE switched IS TRUE) AS BIGINT) AS switches,
       arg_max(success, run_name) AS last_success
FROM m GROUP BY suite, expectation, column_name
"""


def suite_result_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per expectation: its latest stored run against the run before it, and the change in unexpected rows.

    Runs are ordered by name (names start with the run time); rows stored
    twice count once.  An expectation with a single run has NULL previous
    columns; the change is NULL when either count is NULL (the column-maximum
    check has no count).
    """
    history = runlog.distinct_results(read_table(spark, tables_dir, VALIDATION_HISTORY))
    keys = ["suite", "expectation", "column_name"]
    w = Window.partitionBy(*keys).orderBy(F.col("run_name").desc())
    top = history.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") <= 2)

    def pick(col: str, rank: int):
        return F.max(F.when(F.col("__rank") == rank, F.col(col)))

    per = top.groupBy(*keys).agg(
        pick("run_name", 1).alias("latest_run"),
        pick("success", 1).alias("latest_success"),
        pick("unexpected_count", 1).alias("latest_unexpected"),
        pick("run_name", 2).alias("previous_run"),
        pick("success", 2).alias("previous_success"),
        pick("unexpected_count", 2).alias("previous_unexpected"),
    )
    return per.withColumn("unexpected_change", F.col("latest_unexpected") - F.col("previous_unexpected"))


SUITE_RESULT_DIFF_SQL = """
WITH h AS (SELECT DISTINCT suite, expectation, column_name, run_name, success, unexpected_count
           FROM validation_history),
top AS (
  SELECT *, row_number() OVER (PARTITION BY suite, expectation, column_name ORDER BY run_name DESC) AS rk FROM h
  QUALIFY rk <= 2
)
SELECT suite, expectation, column_name,
       max(run_name) FILTER (WHERE rk = 1) AS latest_run,
       bool_or(success) FILTER (WHERE rk = 1) AS latest_success,
       max(unexpected_count) FILTER (WHERE rk = 1) AS latest_unexpected,
       max(run_name) FILTER (WHERE rk = 2) AS previous_run,
       bool_or(success) FILTER (WHERE rk = 2) AS previous_success,
       max(unexpected_count) FILTER (WHERE rk = 2) AS previous_unexpected,
       max(unexpected_count) FILTER (WHERE rk = 1) - max(unexpected_count) FILTER (WHERE rk = 2) AS unexpected_change
FROM top GROUP BY suite, expectation, column_name
"""
