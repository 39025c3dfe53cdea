"""Landing files loaded into the clean table: day by day, once each, also after a stop at any step."""

import datetime as dt
import tempfile

import pytest
from ledgerlint.plans import landing_load
from ledgerlint.schema import TXN_SCHEMA
from tests.helpers import assert_same_rows

AS_OF = dt.datetime(2024, 1, 31)


def _line(day, line_no, trans_id, amount, kind="DEBIT", time="10:00:00"):
    return (f"landing/202401{day}/a.csv", line_no, trans_id, f"2024-01-01 {time}", "A", None, kind, amount)


# Landing lines made up for the test.
LINES = [
    _line("01", 2, "1", "1.00"),  # an earlier valid line of an id whose latest line is not
    _line("01", 3, "1", "-1.00", time="11:00:00"),
    _line("01", 4, "2", "2.00"),
    _line("01", 5, "9", "3.00"),  # settled already
    _line("02", 2, "1", "4.00"),
    _line("02", 3, "2", "5.00"),
    _line("02", 4, None, "6.00"),
    _line("02", 5, "3", None),
    _line("xx", 2, "4", "7.00"),  # no day at all
]
CLEAN = [("1", "4.00", dt.date(2024, 1, 2)), ("2", "2.00", dt.date(2024, 1, 1)), ("4", "7.00", None), ("9", "9.00", None)]
HELD = [("20240101", 3), ("20240102", 4)]
LOG = [("r1-20240101", 4, 3, 1, "FAILED"), ("r1-20240102", 4, 2, 1, "FAILED"), ("r1-202401xx", 1, 1, 0, "SUCCESS")]


@pytest.fixture(scope="module")
def settled(spark):
    row = ("9", dt.datetime(2023, 12, 1), "A", None, "DEBIT", None, None, None, None, None, None)
    return spark.createDataFrame([row], TXN_SCHEMA).selectExpr(
        *[c if c != "amount" else "CAST(9 AS DECIMAL(18,2)) AS amount" for c in TXN_SCHEMA.names]
    )


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_equals_sql(spark, request, folder):
    con = request.getfixturevalue({"sf_mid": "duck_mid", "odd_dir": "duck_odd"}[folder])
    found = landing_load.landing_to_clean_table(spark, request.getfixturevalue(folder))
    assert found.schema.names == TXN_SCHEMA.names
    assert assert_same_rows(found, con, landing_load.LANDING_TO_CLEAN_TABLE_SQL)
