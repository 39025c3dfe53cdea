"""Column profiles and approximate per-group statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: rows, NULLs, distinct non-NULL values, least and greatest value as text.

    Each column gets its own aggregation reading only that column, and the
    results are unioned.  Counting distinct values of many columns in one
    aggregation would make Spark copy every full row once per column
    (``Expand``) before the shuffle; one narrow pass per column keeps the
    shuffle to that column's distinct values.  Minimum and maximum follow the
    column's own type order and are cast to text afterwards.
    """
    columns = list(columns or df.columns)
    parts = []
    for c in columns:
        col = F.col(c)
        parts.append(
            df.select(c).agg(
                F.lit(c).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                (F.count(F.lit(1)) - F.count(col)).alias("nulls"),
                F.count_distinct(col).alias("distinct_values"),
                F.min(col).cast("string").alias("min_value"),
                F.max(col).cast("string").alias("max_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_per_group(df: DataFrame, by: Sequence[str], columns: dict[str, str], rsd: float = 0.01):
    """Exact row counts and HyperLogLog++ distinct estimates of ``columns`` (output name -> column)."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.approx_count_distinct(src, rsd).alias(name) for name, src in columns.items()],
    )


def approx_quantiles_per_group(df: DataFrame, by: Sequence[str], column: str, probs: dict[str, float], accuracy=10_000):
    """Exact row counts and approximate quantiles (each an actual value of the column) per group."""
    q = F.percentile_approx(column, list(probs.values()), accuracy)
    per = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return per.select(*by, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(probs)])
