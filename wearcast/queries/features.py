"""Event features, labels and the assembled feature tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearcast.operators import errors, events, replacements
from wearcast.operators.reshape import union_with_source
from wearcast.plans import features
from wearcast.plans.refresh import LabelledStore, union_arrival_keys
from wearcast.schema import COMPONENTS, DELIVERED, ERROR_CODES, KEYS, LABEL
from wearcast.session import new_shared_path
from wearcast.sources.stored_table import overwrite_table
from wearcast.sources.tables import read_fleet


def event_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode every error and replacement, including those with no matching reading."""
    fleet = read_fleet(spark, data_dir)
    flags = {
        "machine_errors": events.one_hot_events(
            fleet.machine_errors, "errorid", ERROR_CODES
        ),
        "maint": events.one_hot_events(fleet.maint, "comp", COMPONENTS),
    }
    return union_with_source(flags).fillna(0, [*ERROR_CODES, *COMPONENTS])


def error_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one indicator per error code on the telemetry timeline, zero where none occurred."""
    fleet = read_fleet(spark, data_dir)
    return events.flags_on_timeline(
        fleet.telemetry, fleet.machine_errors, "errorid", ERROR_CODES, dtype="double"
    )


def replacement_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one replacement indicator per component at every reading and maintenance record."""
    fleet = read_fleet(spark, data_dir)
    return events.flags_on_timeline(
        fleet.telemetry, fleet.maint, "comp", COMPONENTS, keep_unmatched=True
    )


def rolling_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's error feature: three-day rolling counts, sampled per 3-hour bucket."""
    fleet = read_fleet(spark, data_dir)
    return errors.sampled_error_counts(fleet.telemetry, fleet.machine_errors)


def rolling_error_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact error counts per code for the three days before each bucket boundary."""
    fleet = read_fleet(spark, data_dir)
    return errors.error_totals(fleet.telemetry, fleet.machine_errors)


def days_since_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each component at every reading and maintenance timestamp."""
    fleet = read_fleet(spark, data_dir)
    return replacements.component_ages(fleet.telemetry, fleet.maint)


def unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors and failures excluded from the feature table, with the reason for each."""
    fleet = read_fleet(spark, data_dir)
    return union_with_source(
        {
            "machine_errors": events.unsampled_errors(
                fleet.telemetry, fleet.machine_errors
            ),
            "failures": events.unlabelled_failures(fleet.telemetry, fleet.failures),
        }
    )


def failure_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each feature row with the component that fails within seven rows, or ``none``."""
    fleet = read_fleet(spark, data_dir)
    return features.build_labels(fleet.telemetry, fleet.failures)


def merge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unlabelled feature table used for scoring."""
    return features.build_feature_table(read_fleet(spark, data_dir))


def labeled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the labelled feature table from the five raw inputs."""
    labelled_df = features.build_labelled_table(read_fleet(spark, data_dir))
    return overwrite_table(
        labelled_df, output_dir or new_shared_path(spark, "labelled")
    )


def labeled_features_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the labelled table with event flags in place of counts and ages."""
    labelled_df = features.build_labelled_flag_table(read_fleet(spark, data_dir))
    return overwrite_table(
        labelled_df, output_dir or new_shared_path(spark, "labelled-flags")
    )


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals_from: date = date(2015, 10, 1),
) -> DataFrame:
    """Refresh the stored labelled table with data delivered on or after ``arrivals_from``.

    If the table does not exist, it is first built from the earlier deliveries. Returns the
    refreshed rows with ``old_failure``, each row's label before these arrivals were first
    applied, so a repeated or resumed call returns the same rows.
    """
    fleet = read_fleet(spark, data_dir)
    is_new = col(DELIVERED) >= arrivals_from
    store = LabelledStore(spark, output_dir or new_shared_path(spark, "labelled"))
    store.start_from(fleet.map_histories(lambda df: df.filter(~is_new)))

    tag = f"since_{arrivals_from:%Y%m%d}"
    arrival_keys = union_arrival_keys(fleet.map_histories(lambda df: df.filter(is_new)))
    store.refresh(fleet, arrival_keys, None if tag in store.rows.tags() else tag)
    old_labels = store.rows.read(before=tag).select(
        *KEYS, col(LABEL).alias("old_failure")
    )
    return store.rows.read().join(old_labels, KEYS, "left")
