"""Exploratory analysis of a fleet: table sizes, previews and data for the standard charts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, isnotnull, lit, pmod

from wearcast.functions.time import timestamp_ntz_literal
from wearcast.functions.values import nan_to_null, replace_nan_with_null
from wearcast.operators.reshape import union_events, union_with_source
from wearcast.schema import MACHINE, MACHINE_MODELS, TIME, Fleet


def table_sizes(fleet: Fleet) -> DataFrame:
    """Return the row count, distinct machine count and time range of each input table."""

    def summarize_table(table: DataFrame) -> DataFrame:
        time = col(TIME) if TIME in table.columns else lit(None).cast("timestamp_ntz")
        return table.agg(
            count("*").alias("row_count"),
            count_distinct(MACHINE).alias("machine_count"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
        )

    return union_with_source(
        {name: summarize_table(table) for name, table in fleet.tables().items()}
    )


def preview(table: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first rows, sorted by all columns so that the preview is deterministic."""
    return replace_nan_with_null(table).orderBy(*table.columns).limit(rows)


def top_machines_by_reading_count(readings: DataFrame, limit: int) -> list[int]:
    """Return the IDs of the machines with the most readings, in descending order of count."""
    ranked = readings.groupBy(MACHINE).count().orderBy(desc("count"), MACHINE)
    return [row[MACHINE] for row in ranked.take(limit)]


def sensor_series(
    readings: DataFrame,
    machine: int = 1,
    sensor: str = "volt",
    after: datetime = datetime(2015, 1, 1),
    before: datetime = datetime(2015, 2, 1),
) -> DataFrame:
    """Return one machine's time series for a sensor between two timestamps, both exclusive."""
    predicate = (
        (col(MACHINE) == machine)
        & (col(TIME) > timestamp_ntz_literal(after))
        & (col(TIME) < timestamp_ntz_literal(before))
    )
    return readings.filter(predicate).select(TIME, nan_to_null(sensor).alias(sensor))


def event_counts(fleet: Fleet) -> DataFrame:
    """Count events by error code, replaced component and failed component."""
    return (
        union_events(fleet)
        .groupBy("table_name", "category")
        .agg(count("*").alias("row_count"))
    )


def age_histogram(
    machines: DataFrame, years_per_bin: int = 2, models: Sequence[str] = MACHINE_MODELS
) -> DataFrame:
    """Count machines per model and age bin ``[age_from, age_to)``."""
    age_from = col("age") - pmod("age", lit(years_per_bin))
    return (
        machines.filter(col("model").isin(*models) & isnotnull("age"))
        .groupBy(
            "model",
            age_from.alias("age_from"),
            (age_from + years_per_bin).alias("age_to"),
        )
        .agg(count("*").alias("machine_count"))
    )
