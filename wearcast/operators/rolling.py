"""Rolling statistics of sensor readings."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from wearcast.functions.time import (
    BUCKET_WIDTH,
    bucket_end,
    epoch_seconds,
    is_bucket_boundary,
)
from wearcast.functions.values import column
from wearcast.operators import resample, slices
from wearcast.operators.trailing import AGGREGATIONS, Statistic, trailing_statistics
from wearcast.schema import KEYS, MACHINE, SENSORS, TIME

# Each time slice spans this many lookbacks, plus one of overlap copied from the previous slice.
_LOOKBACKS_PER_SLICE = 32


@dataclass(frozen=True)
class Lookback:
    """A trailing window of ``buckets`` consecutive buckets. The default covers three days."""

    width: timedelta = BUCKET_WIDTH
    buckets: int = 24

    def __post_init__(self) -> None:
        if self.width <= timedelta(0) or self.buckets < 1:
            raise ValueError(
                "a look-back needs a positive width and at least one bucket"
            )

    @property
    def span(self) -> timedelta:
        """The total duration of the window."""
        return self.width * self.buckets

    @property
    def reach(self) -> timedelta:
        """The interval between the window's first and last bucket timestamps."""
        return self.span - self.width

    @property
    def days(self) -> int:
        """The number of calendar days after a reading in which it can still affect a window."""
        return -(-self.span // timedelta(days=1))


def with_rolling_statistics(
    buckets: DataFrame,
    lookback: Lookback,
    statistics: Mapping[str, Statistic] | None = None,
    extra_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add rolling ``statistics``, keeping only rows whose lookback has no missing buckets.

    ``extra_cols`` adds expressions over ``machine_time_window()``, evaluated before the filter.
    """
    window = resample.machine_time_window()
    window_cols = {
        **(extra_cols or {}),
        "_oldest": lag(TIME, lookback.buckets - 1).over(window),
    }
    rolling_df = trailing_statistics(
        buckets, window, lookback.buckets, statistics or {}, window_cols
    )
    return rolling_df.filter(col("_oldest") + lit(lookback.reach) == col(TIME)).drop(
        "_oldest"
    )


def sensor_statistics(
    fields: Sequence[str] = SENSORS, suffix: str = "_24h"
) -> dict[str, Statistic]:
    """Define the mean and sample standard deviation of each field, keyed by output column name.

    The established suffix counts buckets, not hours: ``voltmean_24h`` covers 72 hours.
    """
    return {
        f"{field}{measure}{suffix}": Statistic(field, measure)
        for measure in ("mean", "sd")
        for field in fields
    }


def sensor_features_from_buckets(
    buckets: DataFrame,
    fields: Sequence[str] = SENSORS,
    lookback: Lookback = Lookback(),
    suffix: str = "_24h",
) -> DataFrame:
    """Compute :func:`sensor_features` from readings that are already resampled."""
    statistics = sensor_statistics(fields, suffix)
    return with_rolling_statistics(
        buckets.dropna(subset=fields), lookback, statistics
    ).select(*KEYS, *statistics)


def sensor_features(
    readings: DataFrame,
    fields: Sequence[str] = SENSORS,
    lookback: Lookback = Lookback(),
    suffix: str = "_24h",
) -> DataFrame:
    """Compute rolling means and standard deviations where all fields have a complete lookback."""
    buckets = resample.first_per_bucket(readings, fields, lookback.width)
    return sensor_features_from_buckets(buckets, fields, lookback, suffix)


def sensor_feature_keys(
    readings: DataFrame,
    fields: Sequence[str] = SENSORS,
    lookback: Lookback = Lookback(),
) -> DataFrame:
    """Return the keys of :func:`sensor_features` without computing the feature values."""
    coverage = resample.bucket_coverage(readings, fields, lookback.width)
    return with_rolling_statistics(
        coverage.dropna(subset=fields).select(*KEYS), lookback
    )


def rolling_aggregate(
    readings: DataFrame,
    fields: Sequence[str],
    aggregate: str | Callable[[Column], Column],
    suffix: str,
    lookback: Lookback = Lookback(),
    join_df: DataFrame | None = None,
) -> DataFrame:
    """Compute a rolling aggregate of each field's bucket values, named ``{field}{suffix}``.

    ``aggregate`` is ``"mean"``, ``"sd"``, ``"sum"`` or any Spark aggregate function. A value is
    null if its field's lookback is incomplete; the row is dropped if that is the first field.

    ``join_df`` must have at most one row per machine and bucket. If given, it is full outer joined
    with the aggregates, in the same shuffle used for bucketing and windowing.
    """
    output_cols = {field + suffix: field for field in fields}
    window = Window.partitionBy(MACHINE, "_slice").orderBy(TIME)
    statistics, window_cols = {}, {}
    if callable(aggregate):
        frame = window.rowsBetween(1 - lookback.buckets, 0)
        window_cols = {
            name: when(
                count(field).over(frame) == lookback.buckets,
                aggregate(col(field)).over(frame),
            )
            for name, field in output_cols.items()
        }
    elif aggregate in AGGREGATIONS:
        statistics = {
            name: Statistic(field, aggregate) for name, field in output_cols.items()
        }
    else:
        raise ValueError(
            f"expected a function or one of {AGGREGATIONS}, got {aggregate!r}"
        )

    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_cols["_hole"] = F.max(when(isnull(fields[0]), col(TIME))).over(
        running_window
    )
    window_cols["_oldest"] = lag(TIME, lookback.buckets - 1).over(window)
    is_complete = (
        (col("_oldest") + lit(lookback.reach) == col(TIME))
        & (isnull("_hole") | (col("_hole") < col("_oldest")))
        & (col("_slice") == _time_slice_id(epoch_seconds(), lookback))
    )
    buckets = _buckets_by_time_slice(readings, fields, lookback, join_df)
    rolling_df = trailing_statistics(
        buckets, window, lookback.buckets, statistics, window_cols
    )
    if join_df is None:
        return rolling_df.filter(is_complete).select(*KEYS, *output_cols)
    values = [when(col("_complete"), col(name)).alias(name) for name in output_cols]
    result_df = rolling_df.withColumn("_complete", is_complete).filter(
        "_complete OR _beside IS NOT NULL"
    )
    return result_df.select(*KEYS, "_beside.*", *values)


def _time_slice_id(seconds: Column, lookback: Lookback) -> Column:
    return floor(
        seconds / math.ceil(_LOOKBACKS_PER_SLICE * lookback.span.total_seconds())
    )


def _buckets_by_time_slice(
    readings: DataFrame,
    fields: Sequence[str],
    lookback: Lookback,
    join_df: DataFrame | None,
) -> DataFrame:
    """Resample readings per time ``_slice``, including the overlap that its first windows need."""
    seconds = col("_seconds")
    overlap = math.ceil(lookback.reach.total_seconds())
    slice_ids = sequence(
        _time_slice_id(seconds, lookback), _time_slice_id(seconds + overlap, lookback)
    )
    df = (
        readings.withColumn("mark", bucket_end(lookback.width))
        .withColumn("_seconds", epoch_seconds("mark"))
        .select(*KEYS, *fields, "mark", explode(slice_ids).alias("_slice"))
    )
    passthrough_cols = []
    if join_df is not None:
        # Rows with a null machine or an unaligned timestamp cannot match, so they get no slice.
        is_joinable = isnotnull(MACHINE) & is_bucket_boundary(lookback.width, "mark")
        slice_id = when(is_joinable, _time_slice_id(epoch_seconds("mark"), lookback))
        # Spark sort-aggregates structs, sharing the window sort; hash aggregation could spill.
        payload = struct(*map(column, join_df.drop(*KEYS).columns)).alias("_beside")
        payload_df = join_df.select(
            MACHINE, col(TIME).alias("mark"), payload
        ).withColumn("_slice", slice_id)
        df = df.unionByName(payload_df, allowMissingColumns=True)
        passthrough_cols = ["_beside"]
    return resample.first_per_assigned_bucket(
        df.repartition(MACHINE, "_slice"), fields, ["_slice"], passthrough_cols
    )


def rolling_over_instants(
    readings: DataFrame,
    fields: Sequence[str] = SENSORS,
    measures: Sequence[str] = AGGREGATIONS,
    length: int = 24,
    slice_width: timedelta = slices.SLICE_WIDTH,
) -> DataFrame:
    """Compute ``{field}_{measure}`` over each machine's last ``length`` distinct timestamps.

    Readings are not resampled. A result is null unless the field has a value at every timestamp.
    """
    statistics = {
        f"{field}_{measure}": Statistic(field, measure)
        for measure in measures
        for field in fields
    }
    transform = partial(trailing_statistics, length=length, statistics=statistics)
    sliced_df = resample.repartition_by_bucket(readings, slice_width, "_slice")
    timestamp_means = resample.mean_per_timestamp(sliced_df, fields, ["_slice"])
    rolling_df = slices.apply_sliced_window(
        timestamp_means, transform, length - 1, slice_width=slice_width
    )
    return rolling_df.select(*KEYS, *statistics)
