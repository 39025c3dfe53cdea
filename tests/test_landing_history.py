"""The change feed of the landing snapshot gives back every day's snapshot."""

import datetime as dt

from ledgerlint.plans import file_flow, landing_history
from ledgerlint.schema import LANDING_TEXT_SCHEMA
from ledgerlint.sources import landing
from tests.helpers import assert_same_rows, normalized_rows

AS_OF = dt.datetime(2024, 1, 31)


def test_all_changes_give_the_snapshot(spark, sf_mid, duck_mid):
    changes = landing_history.landing_snapshot_changes(spark, sf_mid)
    assert_same_rows(landing_history.snapshot_at(changes), duck_mid, file_flow.FILE_FLOW_SNAPSHOT_SQL)


def test_an_id_may_leave_and_return(spark):
    # landing lines made up for the test
    days = [("01", "DEBIT", "1"), ("02", "DEBIT", "-1"), ("03", "DEBIT", "-2"), ("04", "CREDIT", "3"), ("05", "CREDIT", "3")]
    rows = [(f"landing/202401{d}/a.csv", 2, "7", f"2024-01-{d} 00:00:00", "A", None, kind, n) for d, kind, n in days]
    rows += [("landing/20240105/a.csv", 3, "7", "2024-01-01 00:00:00", "old", None, "DEBIT", "9")]
    rows += [("landing/20240106/a.csv", 2, "7", "2024-01-05 00:00:00", "A", None, "CREDIT", "3")]
    lines = landing.parse_lines(spark.createDataFrame(rows, LANDING_TEXT_SCHEMA))
    changes = landing_history.snapshot_changes(lines, AS_OF)
    steps = {r.landing_day[-2:]: (r.change, r.amount and int(r.amount)) for r in changes.collect()}
    assert steps == {"01": ("added", 1), "02": ("removed", None), "04": ("added", 3), "05": ("updated", 3)}
    for day in ("20240102", "20240104"):
        want = file_flow.latest_lines(lines.where(landing_history.landing_day() <= day)).where("amount > 0")
        got = landing_history.snapshot_at(changes, day)
        assert normalized_rows(got.collect()) == normalized_rows(want.select(*got.columns).collect())
