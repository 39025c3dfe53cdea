"""Approximate reports stay within their stated error of the exact answers."""

import pytest

from ledgerlint.plans import profiling, run_history
from ledgerlint.plans.sql_rules import OK_SQL


def _key(v):
    return (v is None, v)


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_distinct_estimates_within_five_percent(spark, which, sf_mid, odd_dir, duck_mid, duck_odd):
    folder, con = (sf_mid, duck_mid) if which == "mid" else (odd_dir, duck_odd)
    got = {r["load_date"]: r for r in profiling.approx_distinct_ids_per_day(spark, folder).collect()}
    exact = con.execute(
        "SELECT load_date, count(*), count(DISTINCT trans_id), count(DISTINCT customer_id) "
        "FROM raw_transactions GROUP BY load_date"
    ).fetchall()
    assert set(got) == {r[0] for r in exact}
    for day, rows, ids, customers in exact:
        g = got[day]
        assert g["rows"] == rows
        assert abs(g["approx_ids"] - ids) <= 0.05 * ids
        assert abs(g["approx_customers"] - customers) <= 0.05 * customers


def _rank_ok(values, picked, q):
    """``picked`` is a value whose rank lies within 1% of n of the exact q-rank."""
    n = len(values)
    target = q * n
    lo = sum(1 for v in values if v < picked)
    hi = sum(1 for v in values if v <= picked)
    slack = max(0.01 * n, 1)
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_amount_quantiles_rank_error(spark, which, sf_mid, odd_dir, duck_mid, duck_odd):
    folder, con = (sf_mid, duck_mid) if which == "mid" else (odd_dir, duck_odd)
    rows = con.execute(f"SELECT load_date, amount FROM raw_transactions WHERE {OK_SQL} IS TRUE").fetchall()
    by_day = {}
    for d, a in rows:
        by_day.setdefault(d, []).append(a)
    got = profiling.amount_quantiles_per_day(spark, folder).collect()
    assert {r["load_date"] for r in got} == set(by_day)
    for r in got:
        vals = by_day[r["load_date"]]
        assert r["valid_rows"] == len(vals)
        assert r["p50"] in vals and r["p99"] in vals
        assert _rank_ok(vals, r["p50"], 0.5)
        assert _rank_ok(vals, r["p99"], 0.99)


def test_execution_time_percentiles_rank_error(spark, sf_mid, duck_mid):
    latest = duck_mid.execute(
        "SELECT CAST(run_timestamp AS DATE), validation_status, execution_time_seconds FROM run_log "
        "QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_timestamp DESC) = 1"
    ).fetchall()
    groups = {}
    for d, s, t in latest:
        groups.setdefault((d, s), []).append(t)
    got = run_history.execution_time_percentiles(spark, sf_mid).collect()
    assert {(r["run_date"], r["validation_status"]) for r in got} == set(groups)
    for r in got:
        vals = groups[(r["run_date"], r["validation_status"])]
        assert r["runs"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5)
        assert _rank_ok(vals, r["p95"], 0.95)
