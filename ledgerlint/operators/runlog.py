"""Operators over the run log, suite outcomes and validation history.

These tables hold one row per run (or per run and expectation), so their
groups are bounded by the number of runs, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.functions import health

_RN = "__rn"


def latest_log_rows(log: DataFrame) -> DataFrame:
    """The run log read as its latest row per run: a retried run logs again under the same id."""
    w = Window.partitionBy("run_id").orderBy(F.col("run_timestamp").desc_nulls_last())
    return log.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """The latest reported suite outcome per run: greatest time, then status, then error (NULL lowest)."""
    w = Window.partitionBy("run_id").orderBy(
        F.col("checked_at").desc_nulls_last(),
        F.col("suite_status").desc_nulls_last(),
        F.col("suite_error").desc_nulls_last(),
    )
    return outcomes.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def attach_outcomes(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every log row with its run's latest suite outcome, where one was reported."""
    latest = latest_outcomes(outcomes).select(
        "run_id",
        F.lit(True).alias("__has"),
        F.col("suite_status").alias("__status"),
        F.col("suite_error").alias("__error"),
    )
    joined = log.join(latest, "run_id", "left")
    has = F.col("__has").eqNullSafe(True)
    return joined.select(
        *[c for c in log.columns if c not in ("suite_status", "suite_error")],
        F.when(has, F.col("__status")).otherwise(F.col("suite_status")).alias("suite_status"),
        F.when(has, F.col("__error")).otherwise(F.col("suite_error")).alias("suite_error"),
    ).select(*log.columns)


def with_failure_pct(log: DataFrame) -> DataFrame:
    """Adds each log row's failure percentage (0 when nothing was examined)."""
    return log.withColumn("failure_pct", health.failure_pct("failed_records", "total_records"))


def distinct_results(history: DataFrame) -> DataFrame:
    """Validation history with rows stored twice counted once."""
    return history.distinct()
