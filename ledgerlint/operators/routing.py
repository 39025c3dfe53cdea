"""Routing rows by rules: valid, invalid, undecided, verdicts and reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.functions.rules import RuleSet


def valid_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows on which every rule holds."""
    return df.filter(rules.valid())


def invalid_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows that break at least one rule, even when another operand is NULL."""
    return df.filter(rules.invalid())


def undecided_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows that reach neither set: some rule is NULL and none is FALSE."""
    return df.filter(rules.undecided())


def with_rule_results(df: DataFrame, rules: RuleSet, verdict_col: str = "verdict") -> DataFrame:
    """Adds one boolean column per rule (three-valued) and the overall verdict."""
    cols: list[Column] = [r.check.alias(r.name) for r in rules.rules]
    return df.select("*", *cols, rules.verdict().alias(verdict_col))


def pending(df: DataFrame, flag_col: str = "processed_flag") -> DataFrame:
    """Rows not yet consumed: the flag is FALSE.  A NULL flag is not pending."""
    return df.filter(F.col(flag_col).eqNullSafe(False))
