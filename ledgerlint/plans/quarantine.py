"""Judging the quarantine again and releasing what is valid by now.

A row can turn valid while it is held, most often because its time was in the future
when it was loaded.  A replay moves such rows to the clean table in three writes: it
records a plan with the outcome of every held row, adds the released rows to the clean
table, and then records them as released, which takes them out of the quarantine.

The plan is what makes the move safe to repeat.  After a stop at any step the same run
follows the plan it recorded, whatever its clock or the tables say by then, and each
write replaces the run's own partition, so no row is lost or added twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint import config
from ledgerlint.functions.rules import transaction_rules
from ledgerlint.operators import dedup, merge
from ledgerlint.plans.sql_rules import LATEST_ORDER_SQL, OK_SQL
from ledgerlint.plans.table_flow import (
    TableFlowState,
    clean_table,
    quarantine_table,
    read_runs,
    write_run,
)
from ledgerlint.schema import HELD_COLUMNS, HELD_SCHEMA, TXN_COLUMNS
from ledgerlint.session import new_work_dir
from ledgerlint.sources.tables import HELD, SETTLED, read_table

KEPT, RELEASED, IGNORED = "kept", "released", "ignored"

PLAN_SCHEMA = T.StructType([*HELD_SCHEMA.fields, T.StructField("outcome", T.StringType())])


def replay_outcomes(held: DataFrame, clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Held rows, one per ``src_row_id``, with what a replay at ``as_of`` does with them.

    ``released``: the latest valid held row of an id that the clean table lacks.
    ``ignored``: any other valid row, since the clean table keeps one row per id and never
    updates it.  ``kept``: rows still invalid or undecided.
    """
    rules = transaction_rules(as_of)
    rows = held.select(*HELD_COLUMNS).dropDuplicates(["src_row_id"])
    released = merge.new_rows(dedup.latest_valid(rows, rules), clean).select("src_row_id", F.lit(True).alias("_released"))
    outcome = F.when(F.col("_released"), RELEASED).when(rules.valid(), IGNORED).otherwise(KEPT)
    return rows.join(released, "src_row_id", "left").select(*HELD_COLUMNS, outcome.alias("outcome"))


def replay_quarantine(
    spark: SparkSession,
    state: TableFlowState,
    run_id: str,
    as_of: dt.datetime = config.DEFAULT_AS_OF,
    base_clean: DataFrame | None = None,
    base_held: DataFrame | None = None,
) -> DataFrame:
    """Moves held rows that are valid at ``as_of`` to the clean table and returns the run's plan.

    Call it again with the same ``run_id`` after a stop, before any other run that writes the clean table.
    """
    plans = state.path("replay_plans")
    plan = _plan_of(spark, plans, run_id)
    if plan.isEmpty():
        held, clean = quarantine_table(spark, state, base_held), clean_table(spark, state, base_clean)
        write_run(replay_outcomes(held, clean, as_of), plans, run_id)
        plan = _plan_of(spark, plans, run_id)
    released = plan.where(F.col("outcome") == RELEASED)
    write_run(released.select(*TXN_COLUMNS), state.clean, run_id)
    write_run(released.select("src_row_id"), state.released, run_id)
    return plan


def _plan_of(spark: SparkSession, plans: str, run_id: str) -> DataFrame:
    with_run = T.StructType([*PLAN_SCHEMA.fields, T.StructField("run_id", T.StringType())])
    return read_runs(spark, plans, with_run).where(F.col("run_id") == run_id).drop("run_id")


def quarantine_replay(spark: SparkSession, tables_dir: str, as_of: dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Replays the held quarantine against the settled clean table; what happened to each held row."""
    state = TableFlowState(new_work_dir(spark, "quarantine-replay"))
    settled, held = read_table(spark, tables_dir, SETTLED), read_table(spark, tables_dir, HELD)
    plan = replay_quarantine(spark, state, "quarantine-replay", as_of, settled, held)
    return plan.select("src_row_id", "batch_id", "trans_id", "outcome")


QUARANTINE_REPLAY_SQL = f"""
WITH rows AS (
  SELECT *, {OK_SQL} AS ok FROM held_txn QUALIFY row_number() OVER (PARTITION BY src_row_id) = 1
),
latest AS (
  SELECT src_row_id FROM rows r WHERE ok
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY {LATEST_ORDER_SQL}) = 1
)
SELECT src_row_id, batch_id, trans_id,
       CASE WHEN ok IS NOT TRUE THEN 'kept'
            WHEN src_row_id IN (FROM latest) AND trans_id NOT IN (SELECT trans_id FROM settled_txn) THEN 'released'
            ELSE 'ignored' END AS outcome
FROM rows
"""
