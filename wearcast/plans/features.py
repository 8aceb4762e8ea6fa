"""Build the feature and label tables used to train and score the failure model.

Each table is a single lazy plan that scans every input once. Readings are aggregated by timestamp,
then by time bucket. Event logs are resampled to the same grid and joined while the rows are still
partitioned by machine and bucket end. A final shuffle by machine is reused by all window functions
and by the join with the machine registry.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lead, lit, when

from wearcast.functions.time import timestamp_ntz_literal
from wearcast.operators import errors, events, labels, replacements, resample
from wearcast.operators.rolling import (
    Lookback,
    with_rolling_statistics,
    sensor_statistics,
)
from wearcast.schema import (
    COMPONENTS,
    ERROR_CODES,
    KEYS,
    LABEL,
    MACHINE,
    SENSORS,
    TIME,
    Fleet,
)

SENSOR_FEATURES = list(sensor_statistics())
ERROR_FEATURES = list(errors.error_sums())
NUMERIC_FEATURES = [*SENSOR_FEATURES, *ERROR_FEATURES, *COMPONENTS, "age"]
FEATURE_COLUMNS = [
    *KEYS,
    *SENSOR_FEATURES,
    *ERROR_FEATURES,
    *COMPONENTS,
    "model",
    "age",
]
LABELLED_SCHEMA = (
    f"{MACHINE} bigint, {TIME} timestamp_ntz, "
    + "".join(
        f"{name} double, " for name in (*SENSOR_FEATURES, *ERROR_FEATURES, *COMPONENTS)
    )
    + f"model string, age bigint, {LABEL} string"
)


def build_feature_table(
    fleet: Fleet,
    lookback: Lookback = Lookback(),
    ages_start: datetime = replacements.AGES_START,
) -> DataFrame:
    """Build one feature row per machine and time bucket that has a full sensor lookback window.

    Features are rolling sensor statistics, sampled error counts, component ages, and machine model
    and age. Component ages require a reading or maintenance record exactly at the bucket end.
    """
    buckets = resample.first_per_bucket(fleet.telemetry, SENSORS, lookback.width)
    return _with_features(buckets, fleet, lookback, ages_start).select(*FEATURE_COLUMNS)


def build_labelled_table(
    fleet: Fleet,
    lookback: Lookback = Lookback(),
    ages_start: datetime = replacements.AGES_START,
    warning_rows: int = labels.WARNING_ROWS,
    per_bucket: DataFrame | None = None,
) -> DataFrame:
    """Build the feature table, labelled with the component that is about to fail, or ``none``.

    ``per_bucket`` supplies extra columns, with one row per machine and non-empty bucket. It is
    joined while the buckets are still partitioned by these keys, to avoid shuffling feature rows.
    """
    buckets = resample.first_per_bucket(fleet.telemetry, SENSORS, lookback.width)
    columns = [*FEATURE_COLUMNS, LABEL]
    if per_bucket is not None:
        buckets = buckets.join(per_bucket, KEYS)
        columns = list(dict.fromkeys([*per_bucket.columns, *columns]))
    buckets = labels.with_failures(buckets, fleet.failures)
    features = _with_features(buckets, fleet, lookback, ages_start)
    return labels.backfill_labels(features, warning_rows).select(*columns)


def build_dual_resolution_table(
    fleet: Fleet, lookback: Lookback = Lookback()
) -> DataFrame:
    """Build the labelled table with per-bucket sensor means added to capture sudden anomalies."""
    bucket_means = resample.mean_per_bucket(fleet.telemetry, SENSORS, lookback.width)
    return build_labelled_table(
        fleet, lookback, per_bucket=bucket_means.drop(resample.READING_COUNT)
    )


def build_labelled_flag_table(
    fleet: Fleet,
    lookback: Lookback = Lookback(),
    warning_rows: int = labels.WARNING_ROWS,
) -> DataFrame:
    """Build the labelled table with event flags instead of error counts and component ages.

    Flags describe events at the bucket end. Error flags require a reading at that timestamp;
    replacement flags require a reading or a maintenance record.
    """
    error_flags = events.flags_per_instant(
        fleet.machine_errors, "errorid", ERROR_CODES, "double"
    )
    buckets = (
        resample.first_per_bucket(fleet.telemetry, SENSORS, lookback.width)
        .join(error_flags, KEYS, "left")
        .join(events.flags_per_instant(fleet.maint, "comp", COMPONENTS), KEYS, "left")
        .transform(labels.with_failures, fleet.failures)
    )
    has_reading = col("read_at_mark")
    features = (
        with_rolling_statistics(
            _filter_complete_buckets(buckets), lookback, sensor_statistics()
        )
        .withColumns(
            {code: when(has_reading, coalesce(code, lit(0.0))) for code in ERROR_CODES}
        )
        .withColumns(
            {name: coalesce(name, when(has_reading, 0)) for name in COMPONENTS}
        )
        .transform(with_machine_attributes, fleet.machines)
    )
    return labels.backfill_labels(features, warning_rows).select(
        *KEYS, *SENSOR_FEATURES, *ERROR_CODES, *COMPONENTS, "model", "age", LABEL
    )


def build_labels(
    readings: DataFrame,
    failures: DataFrame,
    lookback: Lookback = Lookback(),
    warning_rows: int = labels.WARNING_ROWS,
) -> DataFrame:
    """Build only the keys and labels of :func:`build_labelled_table`, at a fraction of the cost."""
    coverage = resample.bucket_coverage(readings, SENSORS, lookback.width)
    complete_buckets = labels.with_failures(
        coverage.dropna(subset=SENSORS).select(*KEYS), failures
    )
    return labels.backfill_labels(
        with_rolling_statistics(complete_buckets, lookback), warning_rows
    )


def with_machine_attributes(marks: DataFrame, machines: DataFrame) -> DataFrame:
    """Add ``model`` and ``age``, which are null for unregistered machines.

    The rolling window leaves ``marks`` partitioned by machine, so it is not shuffled again even
    if the registry is too large to broadcast.
    """
    return marks.join(machines.select(MACHINE, "model", "age"), MACHINE, "left")


def _filter_complete_buckets(buckets: DataFrame) -> DataFrame:
    """Keep buckets with a value for every sensor and flag those with a reading at the bucket end.

    That reading is the first of the next bucket, which may itself be incomplete.
    """
    next_reading = lead(resample.FIRST_READING).over(resample.machine_time_window())
    return buckets.withColumn("read_at_mark", next_reading == col(TIME)).dropna(
        subset=SENSORS
    )


def _with_features(
    buckets: DataFrame, fleet: Fleet, lookback: Lookback, ages_start: datetime
) -> DataFrame:
    buckets = errors.with_sampled_errors(
        buckets, fleet.machine_errors, ERROR_CODES, lookback
    )
    buckets = replacements.with_latest_replacements(
        buckets, fleet.maint, width=lookback.width
    )
    rolling_df = with_rolling_statistics(
        _filter_complete_buckets(buckets),
        lookback,
        sensor_statistics() | errors.error_sums(),
    )
    has_maintenance = col(replacements.SERVICED_AT) == col(TIME)
    has_ages = (col("read_at_mark") | has_maintenance) & (
        col(TIME) > timestamp_ntz_literal(ages_start)
    )
    return with_machine_attributes(
        replacements.replacement_times_to_ages(rolling_df, has_ages), fleet.machines
    )
