"""Incremental sums and counts in a stored table. New rows can be merged in any order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from wearcast.functions.values import nan_to_null
from wearcast.session import materialize
from wearcast.sources.stored_table import StoredTable


def sum_and_count_aggregates(fields: Sequence[str]) -> list[Column]:
    """Build ``{field}_sum`` and ``{field}_count`` aggregates that ignore null and NaN values."""
    return [
        aggregate(nan_to_null(field)).alias(f"{field}_{name}")
        for field in fields
        for name, aggregate in (("sum", F.sum), ("count", count))
    ]


def means_from_totals(fields: Sequence[str], suffix: str = "") -> list[Column]:
    """Derive each field's mean from the :func:`sum_and_count_aggregates` columns."""
    return [
        try_divide(f"{name}_sum", f"{name}_count").alias(name + suffix)
        for name in fields
    ]


def union_with_stored_rows(table: StoredTable, batch_df: DataFrame) -> DataFrame:
    """Union ``batch_df`` with the stored rows that have matching keys."""
    batch_df = materialize(batch_df, "arrived")
    return batch_df.unionByName(
        table.read_for(batch_df).join(batch_df, table.keys, "left_semi")
    )


def add_stored_totals(
    table: StoredTable, batch_df: DataFrame, **agg_overrides: Column
) -> DataFrame:
    """Add the stored totals for matching keys to ``batch_df`` and return the rows to upsert.

    Every non-key column is summed unless ``agg_overrides`` provides another aggregate for it.
    """
    if not table.exists():
        return batch_df
    value_cols = (name for name in batch_df.columns if name not in table.keys)
    aggregates = [
        agg_overrides.get(name, F.sum(name)).alias(name) for name in value_cols
    ]
    return union_with_stored_rows(table, batch_df).groupBy(*table.keys).agg(*aggregates)
