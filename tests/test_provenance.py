"""Where clean rows came from, also for repeated, changed and unknown ones."""

import datetime as dt

from ledgerlint.plans.reconciliation import provenance
from ledgerlint.schema import RAW_SCHEMA, TXN_COLUMNS
from tests.edge_rows import raw_row

RUN_AT = dt.datetime(2024, 1, 26)


def tables(spark):
    """A clean table, the raw rows behind it and the record of runs."""
    seen = "2024-01-24 10:00:00"
    rows = [
        raw_row(3, "twice", seen, "DEBIT", "5.00", "B2"),
        raw_row(4, "twice", seen, "DEBIT", "5.00", "B1"),
        raw_row(4, "twice", seen, "DEBIT", "5.00", "B1"),
        raw_row(1, "twice", seen, "DEBIT", "6.00", "B1"),
        raw_row(5, "no amount", seen, "DEBIT", None, "B2"),
        raw_row(6, "changed", seen, "DEBIT", "7.00", "B1"),
        raw_row(7, None, seen, "DEBIT", "8.00", "B1"),
    ]
    others = [raw_row(0, "changed", seen, "DEBIT", None), raw_row(0, "new", seen, "DEBIT", "1.00")]
    kept = [rows[0], rows[4], rows[4], rows[6], *others]
    clean = spark.createDataFrame(kept, RAW_SCHEMA).select(*TXN_COLUMNS)
    runs = [("B1", "second", RUN_AT), ("B1", "first", RUN_AT)]
    return clean, spark.createDataFrame(rows, RAW_SCHEMA), spark.createDataFrame(
        runs, "batch_id string, run_id string, recorded_at timestamp_ntz"
    )


def test_each_clean_row_is_traced_to_its_first_equal_raw_row(spark):
    got = sorted((tuple(r) for r in provenance(*tables(spark)).collect()), key=repr)
    assert got == sorted(
        [
            ("twice", "found", 4, "B1", "first", RUN_AT),
            ("no amount", "found", 5, "B2", None, None),
            ("no amount", "found", 5, "B2", None, None),
            ("changed", "changed", None, None, None, None),
            ("new", "unknown", None, None, None, None),
            (None, "unknown", None, None, None, None),
        ],
        key=repr,
    )


def test_whole_rows_are_shuffled_once(spark):
    plan = provenance(*tables(spark))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("acct_number" in line for line in shuffles) == 1
