"""Resample raw readings into fixed-width time buckets, keyed by their end timestamp (``mark``).

Every operator here first aggregates by machine and bucket, which spreads a skewed machine across
all tasks. That leaves at most one row per machine and bucket: 2,920 a year on the 3-hour grid,
regardless of the number of readings. Windows partitioned by machine alone only ever run on these
aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    sequence,
    when,
)

from wearcast.functions.time import BUCKET_WIDTH, bucket_end, buckets_between
from wearcast.functions.values import all_not_null, column, nan_to_null, make_struct
from wearcast.schema import KEYS, MACHINE, SENSORS, TIME

READING_COUNT = "readings"
FIRST_READING = "first_reading"


def machine_time_window() -> WindowSpec:
    """Return a window partitioned by machine and ordered by time."""
    return Window.partitionBy(MACHINE).orderBy(TIME)


def repartition_by_bucket(
    readings: DataFrame, width: timedelta, bucket_col: str = "mark"
) -> DataFrame:
    """Add each reading's bucket end as ``bucket_col`` and repartition by machine and bucket.

    Aggregates and windows whose keys include machine and ``bucket_col`` need no further shuffle.
    Few readings share a timestamp, so partial aggregates would be larger than the raw rows.
    """
    return readings.withColumn(bucket_col, bucket_end(width)).repartition(
        MACHINE, bucket_col
    )


def mean_per_timestamp(
    readings: DataFrame,
    fields: Sequence[str] = SENSORS,
    extra_keys: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute the mean of each field and the ``readings`` count per machine and timestamp.

    ``extra_keys`` lists additional grouping columns, which must be determined by machine and
    timestamp. ``extra_aggs`` lists additional aggregate expressions.
    """
    means = [avg(nan_to_null(field)).alias(field) for field in fields]
    # Order the keys from coarse to fine so that later, coarser steps can reuse this sort.
    grouped = readings.groupBy(MACHINE, *extra_keys, TIME)
    averaged = grouped.agg(*means, *extra_aggs, count("*").alias(READING_COUNT))
    return averaged.select(*KEYS, *map(column, averaged.drop(*KEYS).columns))


def first_per_bucket(
    readings: DataFrame,
    fields: Sequence[str] = SENSORS,
    width: timedelta = BUCKET_WIDTH,
) -> DataFrame:
    """Return each field's earliest value per machine and non-empty bucket.

    Readings with the same timestamp are averaged first, and missing values are skipped per field.
    ``readings`` is the bucket's row count and ``first_reading`` is its earliest timestamp.
    """
    return first_per_assigned_bucket(repartition_by_bucket(readings, width), fields)


def first_per_assigned_bucket(
    bucketed_df: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`first_per_bucket` for readings that already have a ``mark`` column.

    ``by`` adds grouping keys. ``passthrough_cols`` must be non-null in at most one row per bucket.
    """
    first_values = [
        min_by(field, when(isnotnull(field), col(TIME))).alias(field)
        for field in fields
    ]
    passthrough_aggs = [
        first(name, ignorenulls=True).alias(name) for name in passthrough_cols
    ]
    return (
        mean_per_timestamp(bucketed_df, fields, [*by, "mark"], passthrough_aggs)
        .groupBy(MACHINE, *by, "mark")
        .agg(
            *first_values,
            *passthrough_aggs,
            F.sum(READING_COUNT).alias(READING_COUNT),
            F.min(TIME).alias(FIRST_READING),
        )
        .withColumnRenamed("mark", TIME)
    )


def mean_per_bucket(
    readings: DataFrame,
    fields: Sequence[str] = SENSORS,
    width: timedelta = BUCKET_WIDTH,
    suffix: str = "mean_3h",
) -> DataFrame:
    """Compute the mean of all values of each field per machine and non-empty bucket."""
    means = [avg(nan_to_null(field)).alias(field + suffix) for field in fields]
    return readings.groupBy(MACHINE, bucket_end(width).alias(TIME)).agg(
        *means, count("*").alias(READING_COUNT)
    )


def bucket_coverage(
    readings: DataFrame,
    fields: Sequence[str] = SENSORS,
    width: timedelta = BUCKET_WIDTH,
) -> DataFrame:
    """Flag which fields have a value, per machine and non-empty bucket.

    Each flag is true or null. With no values to average, this shuffles far less data than
    :func:`first_per_bucket` and returns the same ``first_reading``.
    """
    coverage_flags = [
        F.max(when(nan_to_null(field).isNotNull(), True)).alias(field)
        for field in fields
    ]
    return (
        readings.groupBy(MACHINE, bucket_end(width).alias("mark"))
        .agg(*coverage_flags, F.min(TIME).alias(FIRST_READING))
        .withColumnRenamed("mark", TIME)
    )


def densify(buckets: DataFrame, width: timedelta = BUCKET_WIDTH) -> DataFrame:
    """Add a row of nulls for every missing bucket between a machine's first and last."""
    buckets_to_next = buckets_between(
        col(TIME), lead(TIME).over(machine_time_window()), width
    )
    exploded_df = buckets.withColumn(
        "_steps", coalesce(buckets_to_next, lit(1))
    ).withColumn("_step", explode(sequence(lit(0), col("_steps") - 1)))
    value_cols = [name for name in buckets.columns if name not in KEYS]
    return exploded_df.select(
        MACHINE,
        (col(TIME) + col("_step") * lit(width)).alias(TIME),
        *(when(col("_step") == 0, col(name)).alias(name) for name in value_cols),
    )


def find_gaps(
    readings: DataFrame,
    fields: Sequence[str] = SENSORS,
    width: timedelta = BUCKET_WIDTH,
) -> DataFrame:
    """Find runs of consecutive buckets with no value for a sensor in each machine's time range.

    Each gap is detected at the bucket that ends it, so empty buckets are never generated.
    """
    bucket_time, step = col(TIME), lit(width)
    preceding_window = machine_time_window().rowsBetween(Window.unboundedPreceding, -1)
    last_seen = {
        f"{field}_at": F.max(when(col(field), bucket_time)).over(preceding_window)
        for field in fields
    }
    buckets = bucket_coverage(readings, fields, width).withColumns(
        {
            **last_seen,
            "range_start": coalesce(F.min(TIME).over(preceding_window), bucket_time),
            "ends_range": lead(TIME).over(machine_time_window()).isNull(),
        }
    )
    gaps = [
        make_struct(
            sensor=field,
            first_mark=coalesce(col(f"{field}_at") + step, "range_start"),
            last_mark=when(col(field), bucket_time - step).when(
                col("ends_range"), bucket_time
            ),
        )
        for field in fields
    ]
    follows_full_bucket = all_not_null(last_seen) & (
        least(bucket_time, *last_seen) + step == bucket_time
    )
    gap_length = buckets_between(col("first_mark"), col("last_mark"), width) + 1
    return (
        buckets.filter(~follows_full_bucket | col("ends_range"))
        .select(MACHINE, inline(array(*gaps)))
        .filter(col("first_mark") <= col("last_mark"))
        .withColumn("buckets", gap_length)
    )
