"""Component ages from the maintenance log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from wearcast.functions.time import (
    BUCKET_WIDTH,
    SECONDS_PER_DAY,
    elapsed_days,
    epoch_seconds,
    timestamp_ntz_literal,
    ceil_to_bucket_boundary,
)
from wearcast.operators import slices
from wearcast.operators.resample import machine_time_window
from wearcast.schema import COMPONENTS, KEYS, LABEL, MACHINE, TIME

# Ages are reported after this timestamp; earlier maintenance only serves as history.
AGES_START = datetime(2015, 1, 1)

SERVICED_AT = "serviced_at"


def _replacement_times(components: Sequence[str]) -> dict[str, Column]:
    """Build a column per component: epoch seconds on rows that replace it, otherwise null."""
    seconds = epoch_seconds()
    return {name: when(col("comp") == name, seconds) for name in components}


def replacement_times_to_ages(
    df: DataFrame, condition: Column, components: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Convert replacement times to ages in days where ``condition`` holds, otherwise null."""
    ages = {name: (col("_now") - col(name)) / SECONDS_PER_DAY for name in components}
    return (
        df.withColumn("_now", when(condition, epoch_seconds()))
        .withColumns(ages)
        .drop("_now")
    )


def component_ages(
    readings: DataFrame,
    maintenance: DataFrame,
    components: Sequence[str] = COMPONENTS,
    start: datetime = AGES_START,
    slice_width: timedelta = slices.SLICE_WIDTH,
) -> DataFrame:
    """Compute days since each component's last replacement at each reading and maintenance time."""
    after_start = col(TIME) > timestamp_ntz_literal(start)
    replacements = maintenance.withColumns(_replacement_times(components)).select(
        *KEYS, *components
    )
    timeline = (
        readings.filter(after_start)
        .select(*KEYS)
        .unionByName(replacements, allowMissingColumns=True)
        .groupBy(*KEYS)
        .agg(*(F.max(name).alias(name) for name in components))
    )
    filled_df = slices.forward_fill(timeline, components, slice_width=slice_width)
    return replacement_times_to_ages(filled_df, after_start, components).filter(
        after_start
    )


def with_latest_replacements(
    buckets: DataFrame,
    maintenance: DataFrame,
    components: Sequence[str] = COMPONENTS,
    width: timedelta = BUCKET_WIDTH,
) -> DataFrame:
    """Add the latest component replacement times and ``serviced_at`` as of each bucket end.

    The maintenance log is aggregated to one row per machine and bucket and then unioned with the
    buckets, so this as-of join shares its window and shuffle with the rolling features.
    """
    times = {**_replacement_times(components), SERVICED_AT: col(TIME)}
    bucketed_log = (
        maintenance.groupBy(MACHINE, ceil_to_bucket_boundary(width).alias("mark"))
        .agg(*(F.max(time).alias(name) for name, time in times.items()))
        .withColumnRenamed("mark", TIME)
    )
    running_window = machine_time_window().rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        buckets.unionByName(
            bucketed_log.withColumn("_logged", lit(True)), allowMissingColumns=True
        )
        .withColumns({name: F.max(name).over(running_window) for name in times})
        .filter(isnull("_logged"))
        .drop("_logged")
    )


def age_at_failure(failures: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Return the component's previous replacement time and age in days for each distinct failure.

    A replacement at the same timestamp as the failure is the resulting repair, so it is ignored.
    """
    failure_events = failures.select(*KEYS, LABEL, lit(True).alias("failed"))
    replacements = maintenance.select(
        *KEYS, col("comp").alias(LABEL), col(TIME).alias("replaced_at")
    )
    history = (
        failure_events.unionByName(replacements, allowMissingColumns=True)
        .filter(isnotnull(LABEL))
        .groupBy(*KEYS, LABEL)
        .agg(F.max("failed").alias("failed"), F.max("replaced_at").alias("replaced_at"))
    )
    return (
        slices.forward_fill(
            history, ["replaced_at"], series=[MACHINE, LABEL], own_value=False
        )
        .filter("failed")
        .withColumn("days_in_service", elapsed_days(col("replaced_at"), col(TIME)))
        .drop("failed")
    )
