"""Latest version per key.

The top row per key is picked with ``row_number`` over a window and a filter on
1.  Catalyst turns that into a ``WindowGroupLimit`` on each side of the
shuffle, so every map task forwards at most one row per key: a key holding a
large share of all rows costs no more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.functions.rules import RuleSet

_RN = "__latest_rank"


def latest_order(time_col: str = "trans_timestamp", tie_cols: Sequence[str] = ("src_row_id",)) -> list[Column]:
    """Newest first with NULL times last, then the greatest tie-break columns."""
    return [F.col(time_col).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in tie_cols]]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("trans_id",),
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per key (NULL keys form one group): the first row in ``order``."""
    order = list(order) if order is not None else latest_order()
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def latest_valid(df: DataFrame, rules: RuleSet, keys: Sequence[str] = ("trans_id",), order=None) -> DataFrame:
    """Validate, then keep the latest valid row per key (the table flow's order)."""
    return latest_per_key(df.filter(rules.valid()), keys, order)


def split_latest(df: DataFrame, rules: RuleSet, keys: Sequence[str] = ("trans_id",), order=None):
    """Keep the latest row per key, then split it into (clean, quarantine) (the file flow's order).

    A key whose latest row is undecided reaches neither side.
    """
    latest = latest_per_key(df, keys, order)
    return latest.filter(rules.valid()), latest.filter(rules.invalid())


def first_step_latest(df: DataFrame, step_col: str, keys: Sequence[str] = ("trans_id",), order=None) -> DataFrame:
    """Per key, the latest row of the earliest step (batch, day) that has a row for it.

    This is what processing the steps one at a time, in ascending order, with
    an insert-only merge of the latest row per key would keep.
    """
    order = list(order) if order is not None else latest_order()
    return latest_per_key(df, keys, [F.col(step_col).asc(), *order])
