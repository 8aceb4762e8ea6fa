"""Tests for feature table invariants and incremental refresh."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    crash_before_writing,
    make_events,
    feed,
    make_readings,
    run_sql,
    unreadable,
)
from wearcast.functions.time import timestamp_ntz_literal
from wearcast.operators import errors, labels, replacements, rolling
from wearcast.plans import features
from wearcast.plans.refresh import LabelledStore, union_arrival_keys
from wearcast.queries.definitions import load_sql_definition
from wearcast.queries.features import incremental_feature_refresh
from wearcast.schema import KEYS, Fleet
from wearcast.session import materialize
from wearcast.sources.tables import read_fleet


@pytest.fixture(scope="module")
def labelled(awkward):
    df = materialize(features.build_labelled_table(awkward), "labelled")
    assert (
        df.filter("failure <> 'none' AND comp1 IS NOT NULL AND error1count > 0").count()
        > 10
    )
    return df


def test_fused_plan_matches_composed_operators_with_custom_lookback(awkward):
    lookback = rolling.Lookback(timedelta(hours=2), 5)
    telemetry_df = awkward.telemetry
    error_counts_df = errors.sampled_error_counts(
        telemetry_df, awkward.machine_errors, lookback=lookback
    )
    expected_df = (
        rolling.sensor_features(telemetry_df, lookback=lookback)
        .join(error_counts_df, KEYS)
        .join(replacements.component_ages(telemetry_df, awkward.maint), KEYS, "left")
        .transform(features.with_machine_attributes, awkward.machines)
        .transform(labels.label_failures, awkward.failures, 2)
    )
    assert_same_rows(
        features.build_labelled_table(awkward, lookback, warning_rows=2), expected_df
    )


def test_features_are_independent_of_other_machines_and_input_order(awkward, labelled):
    single_machine_fleet = awkward.map_histories(
        lambda df: df.filter("machineid = 1").repartition(5)
    )
    assert_same_rows(
        features.build_labelled_table(single_machine_fleet),
        labelled.filter("machineid = 1"),
    )


def test_features_do_not_leak_future_data(awkward, labelled):
    up_to_cutoff = col("datetime") <= timestamp_ntz_literal(datetime(2015, 2, 2, 6))
    as_of_df = features.build_feature_table(
        awkward.map_histories(lambda df: df.filter(up_to_cutoff))
    )
    assert_same_rows(
        as_of_df.filter(up_to_cutoff), labelled.filter(up_to_cutoff).drop("failure")
    )


def filter_by_delivery_time(fleet, start, end):
    in_range = (col("delivered") >= start) & (col("delivered") < end)
    return fleet.map_histories(lambda df: df.filter(in_range))


def test_incremental_refresh_matches_full_rebuild(spark, awkward, labelled, tmp_path):
    cutoffs = [date(2015, 2, 2), date(2015, 2, 5), date(2015, 10, 2), date(2017, 1, 1)]
    store = LabelledStore(spark, str(tmp_path))
    table = store.start_from(
        filter_by_delivery_time(awkward, date(2000, 1, 1), cutoffs[0])
    ).rows

    def refresh(start, end):
        snapshot = filter_by_delivery_time(awkward, date(2000, 1, 1), end)
        store.refresh(
            snapshot, union_arrival_keys(filter_by_delivery_time(awkward, start, end))
        )
        return snapshot

    with crash_before_writing("rows"):
        refresh(cutoffs[0], cutoffs[1])
    snapshot = refresh(cutoffs[0], cutoffs[1])
    assert_same_rows(table.read(), features.build_labelled_table(snapshot))
    refresh(cutoffs[1], cutoffs[2])
    refresh(cutoffs[2], cutoffs[3])
    assert_same_rows(table.read(), labelled)

    refresh(cutoffs[2], cutoffs[3])
    assert table.read_tag(table.tags()[-1]).isEmpty()


def test_resumed_or_repeated_refresh_reports_same_previous_labels(
    spark, awkward_dir, tmp_path
):
    expected = run_sql(awkward_dir, load_sql_definition("incremental_feature_refresh"))
    initial_fleet = filter_by_delivery_time(
        read_fleet(spark, awkward_dir), date(2000, 1, 1), date(2015, 10, 1)
    )
    LabelledStore(spark, str(tmp_path)).start_from(initial_fleet)
    with crash_before_writing("calendar"):
        incremental_feature_refresh(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            incremental_feature_refresh(spark, awkward_dir, str(tmp_path)), expected
        )


def test_late_arriving_failure_relabels_across_outage_without_reading_unaffected_partitions(
    spark, tmp_path
):
    def make_fleet(*failures):
        hours = [*range(0, 40 * 24, 3), *range(200 * 24, 204 * 24, 3)]
        event_logs = [
            make_events(spark, name, []) for name in ("machine_errors", "maint")
        ]
        telemetry_df = make_readings(spark, [(h, 1.0) for h in hours])
        machines_df = feed(spark, "machines", [])
        return Fleet(
            telemetry_df,
            *event_logs,
            make_events(spark, "failures", failures),
            machines_df,
        )

    store = LabelledStore(spark, str(tmp_path)).start_from(make_fleet())
    updated_fleet = make_fleet((203 * 24 + 3, "comp1"))
    with unreadable(tmp_path.glob("rows/*/day=2015-03-*/*.parquet")):
        store.refresh(
            updated_fleet,
            union_arrival_keys(updated_fleet).filter("feed = 'failures'"),
            "late",
        )
    assert_same_rows(store.rows.read(), features.build_labelled_table(updated_fleet))
    assert store.rows.read_tag("late").count() == 8
