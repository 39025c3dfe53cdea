"""The command line runs reports and the table flow against a session."""

import tempfile

from ledgerlint.__main__ import main
from tests.helpers import assert_same_rows


def test_report_command_writes_parquet(spark, sf_small, duck_small):
    from ledgerlint.plans import health

    out = tempfile.mkdtemp(prefix="cli-") + "/health"
    assert main(["report", "daily_load_health", "--tables", sf_small, "--out", out], spark) == 0
    assert_same_rows(spark.read.parquet(out), duck_small, health.DAILY_LOAD_HEALTH_SQL)


def test_file_flow_from_landing_csv_files(spark):
    import os

    from ledgerlint.schema import LANDING_TEXT_SCHEMA
    from ledgerlint.sources import landing

    root = tempfile.mkdtemp(prefix="cli-landing-")
    # landing files made up for the test
    files = {
        "landing/20240101/txn_000000.csv": ["1001,2024-01-01 10:00:00,ACCT1,CUST1,DEBIT,10.00",
                                            "1002,,ACCT2,, CREDIT,\"1,250.00\""],
        "landing/20240102/txn_000001.csv": ["1001,2024-01-02 10:00:00.5,ACCT1,CUST1,CREDIT,4.00"],
    }
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w") as fh:
            fh.write("trans_id,trans_timestamp,acct_number,customer_id,trans_type,amount\n" + "\n".join(lines) + "\n")
    got = sorted(tuple(r) for r in landing.read_lines(spark, f"{root}/landing/*/*.csv").collect())
    want = [
        ("landing/20240101/txn_000000.csv", 2, "1001", "2024-01-01 10:00:00", "ACCT1", "CUST1", "DEBIT", "10.00"),
        ("landing/20240101/txn_000000.csv", 3, "1002", None, "ACCT2", None, " CREDIT", "1,250.00"),
        ("landing/20240102/txn_000001.csv", 2, "1001", "2024-01-02 10:00:00.5", "ACCT1", "CUST1", "CREDIT", "4.00"),
    ]
    assert got == want
    assert [f.name for f in landing.read_lines(spark, f"{root}/landing/*/*.csv").schema] == LANDING_TEXT_SCHEMA.names
    state = tempfile.mkdtemp(prefix="cli-ff-")
    assert main(["file-flow", "--landing-csv", f"{root}/landing/*/*.csv", "--state", state, "--run-id", "r1"], spark) == 0
    from ledgerlint.plans import file_flow

    clean = file_flow.read_snapshot(spark, file_flow.FileFlowState(state).clean).collect()
    assert [(r.trans_id, str(r.amount)) for r in clean] == [("1001", "4.00")]


def test_landing_load_takes_each_file_once(spark, sf_small, capsys):
    args = ["landing-load", "--lines", f"{sf_small}/landing_rows.parquet", "--state", tempfile.mkdtemp(prefix="cli-load-")]
    assert main([*args, "--run-id", "r1"], spark) == 0
    assert main([*args, "--run-id", "r2"], spark) == 0
    lines = spark.read.parquet(f"{sf_small}/landing_rows.parquet").count()
    assert capsys.readouterr().out.split("\n")[:2] == [f"r1: {lines} lines loaded", "r2: 0 lines loaded"]
