"""Row rules with three-valued results.

A rule is a boolean ``Column``.  SQL's three-valued logic carries the meaning:
a rule is TRUE when it holds, FALSE when it is broken and NULL when its operand
is missing.  A row is *valid* when every rule is TRUE, *invalid* when any rule
is FALSE (even if another is NULL) and *undecided* otherwise.  Invalid is
therefore not the complement of valid, and neither set may be computed as the
input minus the other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlint import config

VALID = "valid"
INVALID = "invalid"
UNDECIDED = "undecided"


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, read as wall-clock time."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def not_null(col: str | Column) -> Column:
    """The value is present.  Never NULL itself."""
    return F.col(col).isNotNull() if isinstance(col, str) else col.isNotNull()


def positive(col: str | Column) -> Column:
    """Strictly above zero; zero fails, NULL stays undecided."""
    c = F.col(col) if isinstance(col, str) else col
    return c > 0


def one_of(col: str | Column, values: Iterable[str]) -> Column:
    """Exact membership: no trimming, no case folding."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(list(values))


def not_after(col: str | Column, as_of: dt.datetime | str) -> Column:
    """Not later than the run clock; equality passes."""
    c = F.col(col) if isinstance(col, str) else col
    return c <= timestamp_literal(as_of)


@dataclass(frozen=True)
class Rule:
    """A named row rule."""

    name: str
    check: Column


@dataclass(frozen=True)
class RuleSet:
    """An ordered set of named row rules."""

    rules: tuple[Rule, ...]

    @property
    def names(self) -> list[str]:
        return [r.name for r in self.rules]

    def ok(self) -> Column:
        """TRUE when all rules hold, FALSE when any is broken, else NULL."""
        return reduce(lambda a, b: a & b, (r.check for r in self.rules))

    def valid(self) -> Column:
        return self.ok().eqNullSafe(True)

    def invalid(self) -> Column:
        return self.ok().eqNullSafe(False)

    def undecided(self) -> Column:
        return self.ok().isNull()

    def verdict(self) -> Column:
        ok = self.ok()
        return F.when(ok.isNull(), F.lit(UNDECIDED)).when(ok, F.lit(VALID)).otherwise(F.lit(INVALID))

    def broken(self) -> Column:
        """Names of the rules that are FALSE, in rule order; a NULL rule is not listed."""
        parts = [F.when(r.check.eqNullSafe(False), F.lit(r.name)) for r in self.rules]
        return F.filter(F.array(*parts), lambda x: x.isNotNull())


def transaction_rules(
    as_of: dt.datetime | str = config.DEFAULT_AS_OF,
    id_col: str = "trans_id",
    amount_col: str = "amount",
    type_col: str = "trans_type",
    time_col: str = "trans_timestamp",
    known_types: Sequence[str] = config.KNOWN_TRANS_TYPES,
) -> RuleSet:
    """The four transaction rules: id present, amount positive, known type, not in the future."""
    return RuleSet(
        (
            Rule("has_id", not_null(id_col)),
            Rule("positive", positive(amount_col)),
            Rule("known_type", one_of(type_col, known_types)),
            Rule("not_future", not_after(time_col, as_of)),
        )
    )
