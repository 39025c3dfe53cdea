"""Physical plans: filters reach the scan, scans read only needed columns, top-1 is limited map-side,
and nothing runs as a Python UDF."""

import contextlib
import io

import pytest

from ledgerlint.plans import health, row_checks, versions


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_future_filter_is_pushed_to_the_scan(spark, sf_small):
    text = plan_text(row_checks.future_timestamp_rows(spark, sf_small))
    assert "GreaterThan(trans_timestamp,2024-01-31T00:00)" in text


def test_pending_filter_is_pushed_to_the_scan(spark, sf_small):
    text = plan_text(row_checks.pending_rows(spark, sf_small))
    assert "EqualNullSafe(processed_flag,false)" in text


def test_top_one_per_key_is_limited_before_the_shuffle(spark, sf_small):
    text = plan_text(versions.latest_per_trans(spark, sf_small))
    assert "WindowGroupLimit" in text
    assert "Partial" in text


def test_daily_health_is_one_aggregation_with_partial_step(spark, sf_small):
    tree = plan_text(health.daily_load_health(spark, sf_small)).split("\n\n")[0]
    assert tree.count("HashAggregate") == 2
    assert tree.count("Exchange") == 1


def test_file_flow_latest_line_is_limited_before_the_shuffle(spark, sf_small):
    from ledgerlint.plans.file_flow import latest_lines
    from ledgerlint.sources import landing
    from ledgerlint.sources.tables import LANDING, read_table

    text = plan_text(latest_lines(landing.parse_lines(read_table(spark, sf_small, LANDING))))
    assert "WindowGroupLimit" in text and "Partial" in text
    for marker in ("BatchEvalPython", "ArrowEvalPython"):
        assert marker not in text
