"""Failure percentages and the two health scales a run is graded on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlint import config


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def failure_pct(failed: str | Column, total: str | Column) -> Column:
    """100 * failed / total as a double, unrounded; 0 when total is 0 or NULL."""
    f, t = _c(failed), _c(total)
    return F.coalesce(F.try_divide(F.lit(100.0) * f, t.cast("double")), F.lit(0.0))


def table_status(pct: str | Column) -> Column:
    """Table-flow status: CRITICAL above 25%, FAILED above 5%, else SUCCESS."""
    p = _c(pct)
    return (
        F.when(p > config.TABLE_CRITICAL_ABOVE, F.lit("CRITICAL"))
        .when(p > config.TABLE_FAILED_ABOVE, F.lit("FAILED"))
        .otherwise(F.lit("SUCCESS"))
    )


def table_error_category(pct: str | Column) -> Column:
    """DATA_QUALITY whenever the table-flow status is not SUCCESS, else NULL."""
    p = _c(pct)
    return F.when(p > config.TABLE_FAILED_ABOVE, F.lit("DATA_QUALITY")).otherwise(F.lit(None).cast("string"))


def file_status(failed: str | Column, pct: str | Column) -> Column:
    """File-flow status: SUCCESS with no failures, WARNING below 5%, else FAILED."""
    f, p = _c(failed), _c(pct)
    return (
        F.when(f == 0, F.lit("SUCCESS"))
        .when(p < config.FILE_WARNING_BELOW, F.lit("WARNING"))
        .otherwise(F.lit("FAILED"))
    )


def file_error_category(failed: str | Column, pct: str | Column) -> Column:
    """NONE with no failures, MINOR_DATA_ISSUES below 5%, else MAJOR_DATA_FAILURE."""
    f, p = _c(failed), _c(pct)
    return (
        F.when(f == 0, F.lit("NONE"))
        .when(p < config.FILE_WARNING_BELOW, F.lit("MINOR_DATA_ISSUES"))
        .otherwise(F.lit("MAJOR_DATA_FAILURE"))
    )


def gate_tripped(pct: str | Column, max_pct: float = config.GATE_MAX_PCT) -> Column:
    """The quality gate trips strictly above ``max_pct``."""
    return _c(pct) > max_pct
