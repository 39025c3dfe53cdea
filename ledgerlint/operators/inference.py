"""Column types inferred from text, over all rows in one aggregation.

Each value has one type, the first of ``VALUE_TYPES`` that fits its whole text.  A column
gets the narrowest type that holds all its values, and the result names where
each value type first occurs, since a single odd value decides a column's type.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.functions.parsing import blank_to_null, parse_timestamp

VALUE_TYPES = ("empty", "bigint", "double", "timestamp", "string")

WHOLE_NUMBER = r"\A-?[0-9]+\z"
NUMBER = r"\A(-?[0-9]+([.][0-9]+)?|NaN)\z"


def value_type(text: Column) -> Column:
    """The first type that fits a value's whole text; NULL and empty text are ``empty``."""
    return (
        F.when(text.isNull() | (text == ""), "empty")
        .when(text.rlike(WHOLE_NUMBER) & text.try_cast("bigint").isNotNull(), "bigint")
        .when(text.rlike(NUMBER), "double")
        .when(parse_timestamp(text).isNotNull(), "timestamp")
        .otherwise("string")
    )


def infer_types(rows: DataFrame, columns: Sequence[str], place: Sequence[str]) -> DataFrame:
    """Per column and value type: how many values have it, and the first place where one occurs.

    ``column_type`` is the narrowest type for all values of the column: whole numbers also fit
    ``double``; any other mixture, and a column without values, is a ``string``.
    """
    fields = [F.struct(F.lit(c).alias("column_name"), value_type(F.col(c)).alias("value_type")) for c in columns]
    found = rows.select(F.struct(*place).alias("_at"), F.inline(F.array(*fields))).groupBy("column_name", "value_type")
    found = found.agg(F.count("*").alias("value_count"), F.min("_at").alias("_at"))
    kinds = F.array_remove(F.collect_set("value_type").over(Window.partitionBy("column_name")), "empty")
    numbers = F.size(F.array_except(kinds, F.array(F.lit("bigint"), F.lit("double")))) == 0
    one = F.when(F.size(kinds) == 1, F.element_at(kinds, 1)).when((F.size(kinds) == 2) & numbers, "double")
    column_type = F.coalesce(one, F.lit("string"))
    return found.select("column_name", "value_type", "value_count", "_at.*", column_type.alias("column_type"))


def column_types(inferred: DataFrame) -> dict[str, str]:
    """The type of each column, from the result of :func:`infer_types`."""
    return {r.column_name: r.column_type for r in inferred.select("column_name", "column_type").distinct().collect()}


def with_types(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Text columns cast to their inferred types, with empty fields as NULL; other columns stay."""

    def typed(name: str) -> Column:
        text = blank_to_null(name)
        kind = types.get(name)
        if kind is None:
            return F.col(name)
        value = parse_timestamp(text) if kind == "timestamp" else text if kind == "string" else text.try_cast(kind)
        return value.alias(name)

    return rows.select(*[typed(c) for c in rows.columns])
