"""Reshape DataFrames: pivot, unpivot and union."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    get,
    inline_outer,
    lit,
    posexplode,
    when,
)

from wearcast.functions.values import nan_to_null
from wearcast.operators.joins import join_lookup_table
from wearcast.operators.resample import mean_per_timestamp
from wearcast.schema import EVENT_COLUMNS, KEYS, MACHINE, MACHINE_MODELS, TIME, Fleet


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_source(
    tables: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Union ``tables``, prepending a column with the name of each row's source table."""
    return union_all(
        table.select(lit(key).alias(source_col), "*") for key, table in tables.items()
    )


def union_events(fleet: Fleet) -> DataFrame:
    """Union errors, replacements and failures, with ``table_name`` and ``category`` columns."""
    return union_with_source(
        {
            table_name: getattr(fleet, table_name).withColumnRenamed(column, "category")
            for table_name, column in EVENT_COLUMNS.items()
        }
    )


def to_long(
    df: DataFrame,
    fields: Sequence[str],
    id_cols: Sequence[str] = (),
    variable_col: str = "column_name",
    value_col: str = "value",
) -> DataFrame:
    """Unpivot numeric fields to long format, keeping missing values as null."""
    cleaned_df = df.withColumns({field: nan_to_null(field) for field in fields})
    return cleaned_df.unpivot(list(id_cols), list(fields), variable_col, value_col)


def aggregate_to_rows(
    df: DataFrame, agg_structs: Iterable[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and struct of aggregate expressions.

    The input is aggregated once in wide format, and only the small result is exploded into rows.
    """
    wide_df = df.groupBy(*by).agg(array(*agg_structs).alias("records"))
    return wide_df.select(*by, inline_outer("records"))


def count_values(
    df: DataFrame, columns: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null ``value`` per group and ``column_name`` in a single pass."""
    exploded = posexplode(array(*columns.values())).alias("position", "value")
    # Grouping by a column's position is much cheaper than by its name.
    non_null_df = df.select(*by, exploded).dropna(subset="value")
    counts = non_null_df.groupBy(*by, "position", "value").count()
    column_name = get(lit(list(columns)), "position").alias("column_name")
    return counts.select(*by, column_name, "value", "count")


def pivot_by_machine(
    readings: DataFrame, field: str, machine_ids: Sequence[int]
) -> DataFrame:
    """Pivot to one row per timestamp, with a column per selected machine and one for all others.

    Each value is the mean of the matching readings.
    """
    value = nan_to_null(field)
    machine = col(MACHINE)
    machine_means = [
        avg(when(machine == machine_id, value)).alias(f"machine_{machine_id}")
        for machine_id in machine_ids
    ]
    others_mean = avg(when(~machine.isin(list(machine_ids)), value)).alias(
        "other_machines"
    )
    return readings.groupBy(TIME).agg(*machine_means, others_mean)


def wide_by_model(
    readings: DataFrame,
    machines: DataFrame,
    field: str,
    models: Sequence[str] = MACHINE_MODELS,
) -> DataFrame:
    """Pivot to one row per timestamp with a mean per machine model, weighting machines equally."""
    means = [
        avg(when(col("model") == model, col(field))).alias(model) for model in models
    ]
    machine_means = mean_per_timestamp(readings, [field]).select(*KEYS, field)
    return (
        join_lookup_table(machine_means, machines.select(MACHINE, "model"), MACHINE)
        .groupBy(TIME)
        .agg(*means)
    )
