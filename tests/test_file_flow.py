"""The file flow: snapshots, log row, suite failure and malformed lines."""

import datetime as dt
import tempfile

import pytest
from ledgerlint.plans import file_flow
from ledgerlint.schema import LANDING_TEXT_SCHEMA
from tests.helpers import assert_same_rows

AS_OF = dt.datetime(2024, 1, 31)


def test_snapshot_matches_sql(spark, sf_mid, duck_mid):
    assert_same_rows(file_flow.file_flow_snapshot(spark, sf_mid), duck_mid, file_flow.FILE_FLOW_SNAPSHOT_SQL)


def test_snapshot_matches_sql_odd(spark, odd_dir, duck_odd):
    assert_same_rows(file_flow.file_flow_snapshot(spark, odd_dir), duck_odd, file_flow.FILE_FLOW_SNAPSHOT_SQL)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LANDING_TEXT_SCHEMA)


def test_malformed_lines_keep_their_raw_text(spark):
    from ledgerlint.plans.landing import keep_malformed_text

    # landing lines made up for the test: an impossible date and a thousands separator
    lines = _lines(
        spark,
        [
            ("landing/20240101/txn_000000.csv", 2, "1", "2024-13-45 25:61:00", "A", "C", "DEBIT", "5.00"),
            ("landing/20240101/txn_000000.csv", 3, "2", "2024-01-01 10:00:00", "A", "C", "DEBIT", "1,250.00"),
            ("landing/20240101/txn_000000.csv", 4, "3", "2024-01-01 10:00:00", "A", "C", "DEBIT", "7"),
            ("landing/20240101/txn_000000.csv", 5, "4", "", "A", "C", "", ""),
        ],
    )
    path = tempfile.mkdtemp(prefix="malformed-") + "/lines"
    keep_malformed_text(lines, path)
    got = sorted((r.line_no, r.trans_timestamp_text, r.amount_text) for r in spark.read.parquet(path).collect())
    assert got == [(2, "2024-13-45 25:61:00", "5.00"), (3, "2024-01-01 10:00:00", "1,250.00")]


def test_runs_without_valid_or_without_invalid_lines(spark):
    # Made-up lines, one valid and one not.
    good = ("landing/20240101/txn_000000.csv", 2, "1", "2024-01-01 10:00:00", "ACCT1", "CUST1", "DEBIT", "10.00")
    poor = ("landing/20240101/txn_000000.csv", 3, "2", "2024-01-01 10:00:00", "ACCT1", "CUST1", "DEBIT", "-1.00")
    for rows, counts in (([good], (1, 0)), ([poor], (0, 1)), ([], (0, 0))):
        state = file_flow.FileFlowState(tempfile.mkdtemp(prefix="ff-test-"))
        file_flow.run_file_flow(spark, _lines(spark, rows), state, "r", AS_OF)
        found = [file_flow.read_snapshot(spark, path).count() for path in (state.clean, state.quarantine)]
        assert tuple(found) == counts
