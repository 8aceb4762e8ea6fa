"""Exploratory analysis of the input data and of failure precursors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wearcast.operators import (
    events,
    overview,
    replacements,
    reshape,
    rolling,
    statistics,
)
from wearcast.operators.joins import join_lookup_table
from wearcast.plans import features
from wearcast.plans.exploration import write_exploration_report
from wearcast.schema import KEYS, LABEL, MACHINE, SENSORS
from wearcast.session import materialize, new_shared_path
from wearcast.sources.tables import read_fleet, read_table


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write previews, summaries and chart data; return the size of each input."""
    output_dir = output_dir or new_shared_path(spark, "exploration")
    return write_exploration_report(read_fleet(spark, data_dir), output_dir)[
        "table_sizes"
    ]


def preview_head(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Union the earliest rows of each input; columns missing from a source table are null."""
    tables = read_fleet(spark, data_dir).tables().items()
    return reshape.union_with_source(
        {feed: overview.preview(df, rows) for feed, df in tables}
    )


def entity_time_slice(
    spark: SparkSession,
    data_dir: str,
    machine: int = 1,
    sensor: str = "volt",
    after: datetime = datetime(2015, 1, 1),
    before: datetime = datetime(2015, 2, 1),
) -> DataFrame:
    """Return the time series for one machine and sensor in a time range, for a line chart."""
    readings = read_table(spark, data_dir, "telemetry")
    return overview.sensor_series(readings, machine, sensor, after, before)


def describe_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles per sensor."""
    return statistics.summarize(read_table(spark, data_dir, "telemetry"), SENSORS)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles per rolling sensor feature."""
    features_df = rolling.sensor_features(
        read_table(spark, data_dir, "telemetry")
    ).drop(*KEYS)
    materialized_df = materialize(features_df, "sensor-features")
    return statistics.summarize(
        materialized_df, materialized_df.columns, coarse_step=1 / 64
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each error code, replaced component and failed component."""
    return overview.event_counts(read_fleet(spark, data_dir))


def age_histogram_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of machine age per machine model, in two-year bins."""
    return overview.age_histogram(read_table(spark, data_dir, "machines"))


def pivot_wide(
    spark: SparkSession,
    data_dir: str,
    sensor: str = "volt",
    machines: Sequence[int] = (),
    busiest: int = 10,
) -> DataFrame:
    """Pivot a sensor to one row per timestamp, a column per selected machine and one for the rest.

    If ``machines`` is empty, select the top ``busiest`` machines by reading count.
    """
    readings = read_table(spark, data_dir, "telemetry")
    machine_ids = machines or overview.top_machines_by_reading_count(readings, busiest)
    return reshape.pivot_by_machine(readings, sensor, machine_ids)


def pivot_by_model(
    spark: SparkSession, data_dir: str, sensor: str = "volt"
) -> DataFrame:
    """Pivot a sensor to one row per timestamp and one column per machine model."""
    fleet = read_fleet(spark, data_dir)
    return reshape.wide_by_model(fleet.telemetry, fleet.machines, sensor)


def unpivot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot telemetry to one row per reading and sensor, keeping missing values."""
    readings = read_table(spark, data_dir, "telemetry")
    return reshape.to_long(readings, SENSORS, KEYS, "sensor", "reading")


def component_age_at_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed component's time in service, along with the machine model."""
    fleet = read_fleet(spark, data_dir)
    ages = replacements.age_at_failure(fleet.failures, fleet.maint)
    ages_with_model = join_lookup_table(
        ages, fleet.machines.select(MACHINE, "model"), MACHINE
    )
    return ages_with_model.select(
        *KEYS, LABEL, "model", "replaced_at", "days_in_service"
    )


def errors_before_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each error code in the three days before a failure."""
    fleet = read_fleet(spark, data_dir)
    return events.error_signatures(fleet.failures, fleet.machine_errors)


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's mean and stddev per class, to identify failure predictors."""
    labelled_df = features.build_labelled_table(read_fleet(spark, data_dir))
    stat_names = ("row_count", "missing", "mean", "sd")
    profile = statistics.summarize(
        labelled_df, features.NUMERIC_FEATURES, stat_names, by=[LABEL]
    )
    return profile.withColumnRenamed("column_name", "feature")
