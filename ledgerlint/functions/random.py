"""Seeded, partition-independent draws for generated transactions.

``F.rand(seed)`` depends on how rows are split into partitions.  Here every
draw is a hash of (seed, column name, row id): the first 8 hex digits of an
MD5 digest read as an unsigned integer ``h`` in [0, 2**32).  The same seed gives
the same rows at any partition count, and any engine with MD5 can recompute
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(2**32)


def row_hash(seed: int, name: str, row_id: Column) -> Column:
    """``h`` in [0, 2**32) for one column of one row."""
    text = F.concat(F.lit(f"{seed}:{name}:"), row_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform_int(seed: int, name: str, row_id: Column, lo: int, hi: int) -> Column:
    """An integer in [lo, hi], both ends included."""
    return F.lit(lo) + F.pmod(row_hash(seed, name, row_id), F.lit(hi - lo + 1))


def uniform_real(seed: int, name: str, row_id: Column, lo: float, hi: float) -> Column:
    """A real number in [lo, hi)."""
    return F.lit(float(lo)) + F.lit(float(hi - lo)) * (row_hash(seed, name, row_id) / F.lit(TWO_32))


def choice(seed: int, name: str, row_id: Column, values: Sequence[str]) -> Column:
    """One of ``values`` with equal chances."""
    idx = F.pmod(row_hash(seed, name, row_id), F.lit(len(values))) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx.cast("int"))


def weighted_choice(seed: int, name: str, row_id: Column, weighted: Sequence[tuple[str, int]]) -> Column:
    """One of the values with chances proportional to integer weights."""
    total = sum(w for _, w in weighted)
    h = F.pmod(row_hash(seed, name, row_id), F.lit(total))
    out, upper = None, 0
    for value, w in weighted:
        upper += w
        out = F.when(h < upper, F.lit(value)) if out is None else out.when(h < upper, F.lit(value))
    return out


def uuid_text(seed: int, name: str, row_id: Column) -> Column:
    """A lower-case UUID-shaped text from the row's MD5 digest."""
    d = F.md5(F.concat(F.lit(f"{seed}:{name}:"), row_id.cast("string")))
    parts = [F.substring(d, 1, 8), F.substring(d, 9, 4), F.substring(d, 13, 4), F.substring(d, 17, 4), F.substring(d, 21, 12)]
    return F.concat_ws("-", *parts)
