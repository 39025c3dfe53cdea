"""Ids stored in several versions, with copies and missing values among them."""

import datetime as dt

from ledgerlint.plans.versions import multi_version_keys
from ledgerlint.schema import RAW_SCHEMA
from tests.edge_rows import raw_row

EARLY, LATE = "2024-01-23 08:00:00", "2024-01-24 10:00:00"


def stored(spark, tmp_path):
    rows = [
        raw_row(1, "many", LATE, "DEBIT", "5.00", "B1"),
        raw_row(1, "many", LATE, "DEBIT", "5.00", "B1"),
        raw_row(2, "many", EARLY, "DEBIT", "5.00", "B1"),
        raw_row(3, "many", EARLY, "DEBIT", "6.00", "B2"),
        raw_row(4, "many", None, "DEBIT", None, "B3"),
        raw_row(5, "no amounts", None, "DEBIT", None, "B1"),
        raw_row(6, "no amounts", None, "DEBIT", None, "B1"),
        raw_row(7, "copied", LATE, "DEBIT", "5.00", "B1"),
        raw_row(7, "copied", LATE, "DEBIT", "5.00", "B1"),
        raw_row(8, None, LATE, "DEBIT", "5.00", "B1"),
        raw_row(9, None, LATE, "DEBIT", "6.00", "B1"),
    ]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{tmp_path}/raw_transactions.parquet")
    return multi_version_keys(spark, str(tmp_path))


def test_versions_amounts_and_batches_are_counted_once(spark, tmp_path):
    early, late = (dt.datetime.fromisoformat(t) for t in (EARLY, LATE))
    assert sorted(tuple(r) for r in stored(spark, tmp_path).collect()) == [
        ("many", 4, early, late, 2, 3),
        ("no amounts", 2, None, None, 0, 1),
    ]


def test_rows_are_not_multiplied_to_count_distinct_values(spark, tmp_path):
    plan = stored(spark, tmp_path)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
