"""Health grades at the threshold boundaries, on both scales, and the gate."""

import pytest
from pyspark.sql import functions as F

from ledgerlint.functions import health

# total, failed, table status, table category, gate trips, file status, file category
CASES = [
    (0, 0, "SUCCESS", None, False, "SUCCESS", "NONE"),
    (100, 0, "SUCCESS", None, False, "SUCCESS", "NONE"),
    (100, 4, "SUCCESS", None, False, "WARNING", "MINOR_DATA_ISSUES"),
    (100, 5, "SUCCESS", None, False, "FAILED", "MAJOR_DATA_FAILURE"),
    (100, 6, "FAILED", "DATA_QUALITY", False, "FAILED", "MAJOR_DATA_FAILURE"),
    (100, 25, "FAILED", "DATA_QUALITY", False, "FAILED", "MAJOR_DATA_FAILURE"),
    (100, 26, "CRITICAL", "DATA_QUALITY", True, "FAILED", "MAJOR_DATA_FAILURE"),
]


@pytest.fixture(scope="module")
def graded(spark):
    df = spark.createDataFrame([(t, f) for t, f, *_ in CASES], "total long, failed long")
    pct = health.failure_pct("failed", "total")
    out = df.select(
        "total",
        "failed",
        pct.alias("pct"),
        health.table_status(pct).alias("table_status"),
        health.table_error_category(pct).alias("table_category"),
        health.gate_tripped(pct).alias("gate"),
        health.file_status("failed", pct).alias("file_status"),
        health.file_error_category("failed", pct).alias("file_category"),
    )
    return {(r.total, r.failed): r for r in out.collect()}


@pytest.mark.parametrize("case", CASES, ids=lambda c: f"{c[1]}of{c[0]}")
def test_boundaries(graded, case):
    total, failed, t_status, t_cat, gate, f_status, f_cat = case
    r = graded[(total, failed)]
    assert r.pct == (100.0 * failed / total if total else 0.0)
    assert (r.table_status, r.table_category, r.gate) == (t_status, t_cat, gate)
    assert (r.file_status, r.file_category) == (f_status, f_cat)


def test_pct_is_unrounded(spark):
    r = spark.range(1).select(health.failure_pct(F.lit(1), F.lit(3)).alias("p")).first()
    assert r.p == pytest.approx(100.0 / 3, rel=1e-15)
