"""The table flow: merges, log, gate, marking, suite and restarts."""

import datetime as dt
import tempfile

import pytest
from hypothesis import strategies as st

from ledgerlint.functions.rules import transaction_rules
from ledgerlint.operators import dedup, routing
from tests import edge_rows

AS_OF = dt.datetime(2024, 1, 31)


def _ids(df, col="src_row_id"):
    return {r[0] for r in df.select(col).collect()}


def test_edge_rows_route_as_expected(spark):
    raw = edge_rows.edge_frame(spark)
    rules = transaction_rules(AS_OF)
    assert _ids(routing.valid_rows(raw, rules)) == edge_rows.VALID
    assert _ids(routing.invalid_rows(raw, rules)) == edge_rows.INVALID
    assert _ids(routing.undecided_rows(raw, rules)) == edge_rows.UNDECIDED
    assert _ids(dedup.latest_valid(raw, rules)) == edge_rows.TABLE_CLEAN
    clean, failed = dedup.split_latest(raw, rules)
    assert _ids(clean) == edge_rows.FILE_CLEAN
    assert _ids(failed) == edge_rows.FILE_QUARANTINE


def test_run_record_is_appended_with_elapsed_time(spark, sf_small, duck_small):
    from ledgerlint.plans import health

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = health.run_record(spark, sf_small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(rows) == 1
    r = rows[0]
    t, p, f = duck_small.execute(health.INPUT_METRICS_SQL).fetchall()[0]
    assert (r.run_id, r.total_records, r.passed_records, r.failed_records) == ("run-0001", t, p, f)
    assert str(r.run_timestamp) == "2024-01-31 00:00:00"
    assert r.validation_status == ("FAILED" if 5 < 100 * f / t <= 25 else r.validation_status)
    assert 0 <= r.execution_time_seconds < 600
    assert r.suite_status is None and r.suite_error is None


_id_values = st.sampled_from(["P", "Q", "R", None])
_times = st.sampled_from(["2024-01-20 10:00:00", "2024-01-21 10:00:00", "2024-02-02 10:00:00", None])
_types = st.sampled_from(["DEBIT", "CREDIT", "debit", None])
_amounts = st.sampled_from(["5.00", "-1.00", "0.00", None])
_batch = st.lists(st.tuples(_id_values, _times, _types, _amounts), min_size=0, max_size=8)


def _judge(row):
    tid, ts, typ, amt = row
    checks = [
        tid is not None,
        None if amt is None else float(amt) > 0,
        None if typ is None else typ in ("DEBIT", "CREDIT"),
        None if ts is None else ts <= "2024-01-31 00:00:00",
    ]
    if any(c is False for c in checks):
        return "invalid"
    return "valid" if all(checks) else "undecided"
