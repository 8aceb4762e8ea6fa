"""Encode labels and categorical features consistently for training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit, when

from wearcast.functions import values
from wearcast.operators.joins import join_lookup_table
from wearcast.operators.ranking import number_rows
from wearcast.schema import LABEL
from wearcast.session import collect_bounded

# Cardinality limit for categorical columns, since each level becomes a column or a class.
MAX_LEVELS = 10_000


def build_label_dictionary(rows: DataFrame, column: str = LABEL) -> DataFrame:
    """Map each distinct non-null value of ``column`` to a 0-based ``label`` in code-point order."""
    indexed = number_rows(
        rows.select(column).dropna().distinct(), [column], "label", start=0
    )
    return indexed.select(column, col("label").cast("int"))


def encode_labels(
    rows: DataFrame, dictionary: DataFrame, column: str = LABEL
) -> DataFrame:
    """Add the encoded ``label`` column, which is null for values missing from the dictionary."""
    return join_lookup_table(rows, dictionary, column)


def decode_labels(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the original value for each row's encoded ``label``."""
    return join_lookup_table(rows, dictionary, "label")


def collect_levels(
    rows: DataFrame, column: str, max_levels: int = MAX_LEVELS
) -> list[str]:
    """Collect distinct non-null values in code-point order; raise if there are over ``max_levels``."""
    levels_df = rows.select(values.column(column).alias("level")).dropna().distinct()
    return sorted(
        row[0] for row in collect_bounded(levels_df, max_levels, f"values of {column}")
    )


def one_hot(rows: DataFrame, column: str, levels: Sequence[str]) -> DataFrame:
    """Replace ``column`` with a 0/1 indicator ``{column}_{level}`` per level, keeping all levels."""
    return rows.withColumns(
        values.one_hot_columns(column, levels, prefix=f"{column}_")
    ).drop(column)


def one_hot_array(rows: DataFrame, column: str, levels: Sequence[str]) -> DataFrame:
    """Add an array of one-hot flags and ``hot_column``, the name of the active flag."""
    hot_column = when(col(column).isin(list(levels)), concat(lit(f"{column}_"), column))
    flags = array(*values.one_hot_columns(column, levels).values()).cast("array<int>")
    return rows.withColumns({"hot_column": hot_column, f"{column}_flags": flags})


def align_columns(*dfs: DataFrame) -> list[DataFrame]:
    """Align separately encoded DataFrames to the same sorted columns, filling missing ones with 0."""
    all_columns = sorted({name for df in dfs for name in df.columns})

    def align(df: DataFrame) -> DataFrame:
        filled = df.withColumns(
            {name: lit(0) for name in all_columns if name not in df.columns}
        )
        return filled.select(*map(values.column, all_columns))

    return [align(df) for df in dfs]
