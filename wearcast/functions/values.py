"""Expressions for missing values, indicators and ratios."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    nanvl,
    split,
    struct,
    try_divide,
)
from pyspark.sql.types import ArrayType, StructType

# Round scores to this many decimals before comparing them with a threshold, so that
# floating-point summation order cannot change the outcome.
COMPARISON_DECIMALS = 9


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def nan_to_null(name: str) -> Column:
    """Convert NaN to null in a numeric column so that aggregates ignore both."""
    return nanvl(column(name), lit(None))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column of ``df``."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: nan_to_null(name) for name in float_cols})


def all_not_null(columns: Iterable[Column | str]) -> Column:
    """Check whether all ``columns`` are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def one_hot_columns(
    category_col: str, categories: Sequence[str], dtype: str = "int", prefix: str = ""
) -> dict[str, Column]:
    """Build one 0/1 indicator per category. Null and unlisted values encode as all zeros."""
    return {
        prefix + category: column(category_col).eqNullSafe(category).cast(dtype)
        for category in categories
    }


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_for_comparison(score: Column | str) -> Column:
    """Round ``score`` to the precision used for threshold comparisons."""
    return F.round(score, COMPARISON_DECIMALS)


def make_struct(**fields: Column | str | int | float | None) -> Column:
    """Build a struct from the given fields, converting Python values to literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def make_struct_array(
    schema: str, rows: Iterable[Sequence[Column | str | int | float | None]]
) -> Column:
    """Build an array of structs matching a DDL ``schema``, typed even when it is empty."""
    struct_type = StructType.fromDDL(schema)
    structs = (
        make_struct(**dict(zip(struct_type.names, row, strict=True))) for row in rows
    )
    return array(*structs).cast(ArrayType(struct_type))


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a constant double array that is one literal in the query plan, regardless of length."""
    return split(lit(",".join(map(repr, values))), ",").cast("array<double>")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``expr`` in a generator so Spark cannot inline it into later filters."""
    return explode(array(expr))
