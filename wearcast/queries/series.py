"""Per-machine time series queries: sorting, resampling, gap filling and rolling aggregates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wearcast.functions.values import replace_nan_with_null
from wearcast.operators import ranking, resample, rolling, slices
from wearcast.schema import KEYS, SENSORS
from wearcast.session import new_shared_path
from wearcast.sources.stored_table import overwrite_table
from wearcast.sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry")


def sort_entity_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all readings sorted by machine and time, and return them with row numbers."""
    readings = _readings(spark, data_dir).select(*KEYS, *SENSORS, "_metadata.row_index")
    # The source row index is a tiebreaker that lets the sort split duplicate keys across partitions.
    sorted_df = ranking.sort_with_ids(
        replace_nan_with_null(readings), [*KEYS, "row_index"]
    ).drop("row_index")
    stored_df = overwrite_table(
        sorted_df, output_dir or new_shared_path(spark, "sorted-readings")
    )
    return ranking.number_sorted(stored_df, "row_no").select("row_no", *KEYS, *SENSORS)


def duplicate_key_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by machine and timestamp, averaging their sensor values."""
    return resample.mean_per_timestamp(_readings(spark, data_dir))


def resample_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's first value per machine and 3-hour bucket."""
    return resample.first_per_bucket(_readings(spark, data_dir)).select(*KEYS, *SENSORS)


def telemetry_mean_3h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's mean per machine and 3-hour bucket (the short-horizon feature)."""
    return resample.mean_per_bucket(_readings(spark, data_dir))


def densify_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings onto a dense time grid, with null sensor values for empty buckets."""
    buckets = resample.first_per_bucket(_readings(spark, data_dir)).drop(
        resample.FIRST_READING
    )
    return resample.densify(buckets).fillna(0, [resample.READING_COUNT])


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where a sensor has no value; each invalidates the features that span it."""
    return resample.find_gaps(_readings(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing sensor values with each machine's last known value."""
    deduplicated_df = duplicate_key_mean(spark, data_dir).drop(resample.READING_COUNT)
    return slices.forward_fill(deduplicated_df, SENSORS)


def backward_fill_limit(
    spark: SparkSession, data_dir: str, limit: int = 7
) -> DataFrame:
    """Backward-fill missing sensor values from the next known value, up to ``limit`` rows back."""
    deduplicated_df = duplicate_key_mean(spark, data_dir).drop(resample.READING_COUNT)
    return slices.backward_fill(deduplicated_df, SENSORS, limit)


def rolling_reading_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's rolling mean, stddev and sum over a machine's last 24 timestamps."""
    return rolling.rolling_over_instants(_readings(spark, data_dir))


def _compute_one_day_means(
    readings: DataFrame, beside: DataFrame | None = None
) -> DataFrame:
    lookback = rolling.Lookback(width=timedelta(hours=1), buckets=24)
    return rolling.rolling_aggregate(
        readings, SENSORS, "mean", "mean_1d", lookback, beside
    )


def rolling_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's one-day rolling mean on an hourly grid."""
    return _compute_one_day_means(_readings(spark, data_dir))


def telemetry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's three-day rolling mean and stddev at every 3-hour bucket boundary."""
    return rolling.sensor_features(_readings(spark, data_dir))


def dual_resolution_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine 3-hour and one-day means to capture both sudden anomalies and slow drift."""
    means_3h = telemetry_mean_3h(spark, data_dir).drop(resample.READING_COUNT)
    return _compute_one_day_means(_readings(spark, data_dir), beside=means_3h)
