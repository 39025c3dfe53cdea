"""Parsers for landing-file text.

Landing files carry every field as text.  Text fields are kept as they are
(an empty field becomes NULL); timestamps and amounts must match a strict
layout, and anything else becomes NULL and marks the line malformed instead of
failing the read or making a type guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlint.schema import MONEY

# yyyy-MM-dd HH:mm:ss with an optional fraction of 1 to 6 digits.
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"

# Optional minus, digits, optional point followed by 1 or 2 digits.
AMOUNT_PATTERN = r"\A-?[0-9]+([.][0-9]{1,2})?\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col: str | Column) -> Column:
    """An empty field is NULL; no trimming."""
    c = _c(col)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def parse_timestamp(col: str | Column) -> Column:
    """TIMESTAMP_NTZ from the strict layout; impossible dates and other layouts give NULL."""
    c = _c(col)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_amount(col: str | Column) -> Column:
    """DECIMAL(18,2) from a signed decimal with up to 2 places; NaN, letters, separators give NULL."""
    c = _c(col)
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast(MONEY))


def unparsable(text: Column, parsed: Column) -> Column:
    """A non-empty field whose parse gave NULL."""
    return text.isNotNull() & (text != "") & parsed.isNull()
