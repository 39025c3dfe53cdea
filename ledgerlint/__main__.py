"""Command line for scheduled runs (``python -m ledgerlint ...`` or ``spark-submit``).

Subcommands:

* ``table-flow``: one incremental run over pending raw rows.
* ``file-flow``: landing lines to clean and quarantine snapshots.
* ``landing-load``: landing files that no run has loaded yet into the clean table.
* ``backfill``: replay the table flow day by day; resumes after a stop.
* ``report NAME``: run one report over a tables folder and write it as Parquet.
* ``append``: append landed raw rows to the batch-partitioned raw table, idempotently.
* ``generate``: append a generated batch of well-formed transactions (for test environments).

State folders are given explicitly; a rerun with the same ``--state`` and
``--run-id`` rewrites that run's output instead of adding to it.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerlint import config


def _as_of(text: str | None) -> dt.datetime:
    return config.DEFAULT_AS_OF if not text else dt.datetime.fromisoformat(text)


def _reports() -> dict:
    from ledgerlint.plans import (
        expectations,
        health,
        landing,
        landing_history,
        merges,
        payments,
        profiling,
        quarantine,
        reconciliation,
        row_checks,
        run_history,
        versions,
    )

    out = {}
    modules = (expectations, health, landing, landing_history, merges, payments, profiling)
    for mod in (*modules, quarantine, reconciliation, row_checks, run_history, versions):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                out[name] = fn
    return out


def build_parser() -> argparse.ArgumentParser:
    """The argument parser of the command line."""
    p = argparse.ArgumentParser(prog="ledgerlint", description="Transaction cleaning and quality jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    t = sub.add_parser("table-flow", help="one incremental table-flow run")
    t.add_argument("--raw", required=True, help="raw transactions (Parquet path)")
    t.add_argument("--state", required=True, help="folder of the job's state")
    t.add_argument("--run-id", required=True)
    t.add_argument("--as-of", help="run clock, ISO format (default: the bundled clock)")
    t.add_argument("--settled", help="existing clean table to merge into (Parquet path)")
    t.add_argument("--held", help="existing quarantine (Parquet path)")
    t.add_argument("--specs", help="expectation specs (Parquet path); runs the clean suite")
    t.add_argument("--no-gate", action="store_true", help="log the gate but do not stop")

    f = sub.add_parser("file-flow", help="landing lines to clean and quarantine snapshots")
    src = f.add_mutually_exclusive_group(required=True)
    src.add_argument("--lines", help="landing lines (Parquet path)")
    src.add_argument("--landing-csv", help="landing CSV files, as a glob such as /landing/*/*.csv")
    f.add_argument("--state", required=True)
    f.add_argument("--run-id", required=True)
    f.add_argument("--as-of")
    f.add_argument("--specs", help="expectation specs; runs the landing suite")

    n = sub.add_parser("landing-load", help="new landing files into the clean table")
    src = n.add_mutually_exclusive_group(required=True)
    src.add_argument("--lines", help="landing lines (Parquet path)")
    src.add_argument("--landing-csv", help="landing CSV files, as a glob such as /landing/*/*.csv")
    n.add_argument("--state", required=True, help="folder of the table flow's state")
    n.add_argument("--run-id", required=True)
    n.add_argument("--as-of")
    n.add_argument("--settled", help="existing clean table to merge into (Parquet path)")
    n.add_argument("--specs", help="expectation specs; runs the clean suite")

    b = sub.add_parser("backfill", help="replay the table flow day by day")
    b.add_argument("--raw", required=True)
    b.add_argument("--state", required=True)
    b.add_argument("--as-of")
    b.add_argument("--settled")
    b.add_argument("--held")
    b.add_argument("--batch-partitioned", action="store_true", help="raw is stored partitioned by batch_id")

    a = sub.add_parser("append", help="append landed raw rows to the raw table, partitioned by batch")
    a.add_argument("--source", required=True, help="landed raw rows (Parquet path)")
    a.add_argument("--raw", required=True, help="raw table root, partitioned by batch_id")

    g = sub.add_parser("generate", help="append a generated batch to the raw table")
    g.add_argument("--raw", required=True)
    g.add_argument("--batch-id", required=True)
    g.add_argument("--rows", type=int, default=100)
    g.add_argument("--seed", type=int, default=0)
    g.add_argument("--first-row", type=int, default=0, help="first landing row id")
    g.add_argument("--as-of")

    r = sub.add_parser("report", help="run one report and write it as Parquet")
    r.add_argument("name")
    r.add_argument("--tables", required=True, help="folder with one Parquet table per name")
    r.add_argument("--out", required=True, help="output Parquet path (replaced)")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Runs one subcommand; returns the exit status.  ``spark`` defaults to the active session."""
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"ledgerlint-{args.command}").getOrCreate()
    read = spark.read.parquet

    if args.command == "table-flow":
        from ledgerlint.operators import expectations as ex
        from ledgerlint.plans import table_flow

        suite = ex.specs_from_frame(read(args.specs), config.CLEAN_SUITE) if args.specs else None
        res = table_flow.run_table_flow(
            spark,
            read(args.raw),
            table_flow.TableFlowState(args.state),
            args.run_id,
            _as_of(args.as_of),
            read(args.settled) if args.settled else None,
            read(args.held) if args.held else None,
            suite,
            enforce_gate=not args.no_gate,
        )
        print(f"{res.run_id}: {res.total_records} pending, {res.failed_records} failed, {res.validation_status}")
    elif args.command == "file-flow":
        from ledgerlint.operators import expectations as ex
        from ledgerlint.plans import file_flow

        from ledgerlint.sources import landing

        suite = ex.specs_from_frame(read(args.specs), config.LANDING_SUITE) if args.specs else None
        lines = read(args.lines) if args.lines else landing.read_lines(spark, args.landing_csv)
        res = file_flow.run_file_flow(
            spark, lines, file_flow.FileFlowState(args.state), args.run_id, _as_of(args.as_of), suite
        )
        print(f"{res.run_id}: {res.total_records} latest lines, {res.failed_records} failed, {res.validation_status}")
    elif args.command == "landing-load":
        from ledgerlint.operators import expectations as ex
        from ledgerlint.plans import landing_load, table_flow
        from ledgerlint.sources import landing

        count = landing_load.load_landing_files(
            spark,
            read(args.lines) if args.lines else landing.read_lines(spark, args.landing_csv),
            table_flow.TableFlowState(args.state),
            args.run_id,
            _as_of(args.as_of),
            read(args.settled) if args.settled else None,
            ex.specs_from_frame(read(args.specs), config.CLEAN_SUITE) if args.specs else None,
        )
        print(f"{args.run_id}: {count} lines loaded")
    elif args.command == "backfill":
        from ledgerlint.plans import backfill, table_flow

        results = backfill.replay_days(
            spark,
            read(args.raw),
            table_flow.TableFlowState(args.state),
            _as_of(args.as_of),
            read(args.settled) if args.settled else None,
            read(args.held) if args.held else None,
            stage=not args.batch_partitioned,
        )
        print(f"replayed {len(results)} days")
    elif args.command in ("append", "generate"):
        from ledgerlint.sources import sinks
        from ledgerlint.sources.generate import generate_raw_batch

        if args.command == "append":
            rows = read(args.source)
        else:
            rows = generate_raw_batch(spark, args.rows, args.batch_id, args.seed, _as_of(args.as_of), args.first_row)
        touched = sinks.append_raw_batches(spark, rows, args.raw)
        print(f"appended to {touched} batch(es) of {args.raw}")
    else:
        reports = _reports()
        if args.name not in reports:
            print(f"unknown report {args.name!r}; known: {', '.join(sorted(reports))}", file=sys.stderr)
            return 2
        reports[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.name} to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
