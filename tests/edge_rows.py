"""Hand-built transaction rows on the rule boundaries, with the routing each flow gives them.

Run clock 2024-01-31 00:00:00.  Rows 2-4 sit on rule boundaries, row 12 shows
a FALSE rule outweighing a NULL one, rows 15-16 separate the two flows, rows
19-20 tie on time, and row 21 is clean yet breaks the amount range of the
suite.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlint.schema import RAW_SCHEMA


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


# src_row_id, trans_id, trans_timestamp, trans_type, amount
EDGE = [
    (1, "T01", "2024-01-20 10:00:00", "DEBIT", "100.00"),
    (2, "T02", "2024-01-31 00:00:00", "CREDIT", "0.01"),
    (3, "T03", "2024-01-31 00:00:00.000001", "DEBIT", "10.00"),
    (4, "T04", "2024-01-20 10:00:00", "DEBIT", "0.00"),
    (5, "T05", "2024-01-20 10:00:00", "INVALID", "-5.00"),
    (6, "T06", "2024-01-20 10:00:00", "debit", "10.00"),
    (7, None, "2024-01-20 10:00:00", "DEBIT", "10.00"),
    (8, None, "2024-01-21 10:00:00", "CREDIT", "20.00"),
    (9, "T07", "2024-01-20 10:00:00", "DEBIT", None),
    (10, "T08", "2024-01-20 10:00:00", None, "10.00"),
    (11, "T09", None, "DEBIT", "10.00"),
    (12, "T10", "2024-01-20 10:00:00", "INVALID", None),
    (13, "T11", "2024-01-20 10:00:00", "DEBIT", "10.00"),
    (14, "T11", "2024-01-21 10:00:00", "DEBIT", "20.00"),
    (15, "T12", "2024-01-20 10:00:00", "CREDIT", "30.00"),
    (16, "T12", "2024-01-21 10:00:00", "CREDIT", "-30.00"),
    (17, "T13", "2024-01-20 10:00:00", "DEBIT", "-1.00"),
    (18, "T13", "2024-01-21 10:00:00", "DEBIT", "-2.00"),
    (19, "T14", "2024-01-20 10:00:00", "DEBIT", "40.00"),
    (20, "T14", "2024-01-20 10:00:00", "CREDIT", "50.00"),
    (21, "T15", "2024-01-20 10:00:00", "DEBIT", "1000000.01"),
    (22, "T16", None, "DEBIT", "60.00"),
    (23, "T16", "2024-01-20 10:00:00", "DEBIT", "70.00"),
]

VALID = {1, 2, 13, 14, 15, 19, 20, 21, 23}
INVALID = {3, 4, 5, 6, 7, 8, 12, 16, 17, 18}
UNDECIDED = {9, 10, 11, 22}
TABLE_CLEAN = {1, 2, 14, 15, 20, 21, 23}
FILE_CLEAN = {1, 2, 14, 20, 21, 23}
FILE_QUARANTINE = {3, 4, 5, 6, 8, 12, 16, 18}


def raw_row(src_row_id, trans_id, ts, trans_type, amount, batch_id="B20240125-01", flag=False, load_date="2024-01-25"):
    return (
        src_row_id,
        batch_id,
        trans_id,
        _ts(ts),
        "ACCT100001",
        "CUST1001",
        trans_type,
        None if amount is None else Decimal(amount),
        "INR",
        "HDFC",
        "SBI",
        "SUCCESS",
        dt.date.fromisoformat(load_date),
        flag,
    )


def edge_frame(spark, batch_id="B20240125-01", flag=False):
    return spark.createDataFrame([raw_row(*r, batch_id=batch_id, flag=flag) for r in EDGE], RAW_SCHEMA)
