from __future__ import annotations

from datetime import datetime, timedelta

from tests.support import NAN, feed, at_hour, make_readings, collect_sorted_rows
from wearcast.operators import resample


def collect_first_volts(df, **options):
    return collect_sorted_rows(
        resample.first_per_bucket(df, **options), "datetime", "volt"
    )


def test_buckets_are_left_closed_and_right_labeled(spark):
    df = make_readings(spark, [(6, 1.0), (8, 2.0), (9, 3.0)])
    assert collect_first_volts(df) == [(at_hour(9), 1.0), (at_hour(12), 3.0)]


def test_skips_missing_values_and_averages_duplicate_timestamps(spark):
    df = make_readings(
        spark, [(6, None), (6.5, NAN), (7, 10.0), (7, 10.0), (7, 40.0), (8, 5.0)]
    )
    assert collect_first_volts(df) == [(at_hour(9), 20.0)]


def test_supports_custom_bucket_width_before_epoch(spark):
    df = feed(
        spark, "telemetry", [(datetime(1969, 12, 31, 23, 50), 1, 1.0, 1.0, 1.0, 1.0)]
    )
    assert collect_first_volts(df, width=timedelta(minutes=15)) == [
        (datetime(1970, 1, 1), 1.0)
    ]


def test_densify_keeps_regular_intervals_across_dst_transition(spark):
    buckets_df = resample.first_per_bucket(
        make_readings(spark, [(163, 1.0), (175, 2.0)])
    )
    assert collect_sorted_rows(resample.densify(buckets_df), "datetime", "volt") == [
        (at_hour(165), 1.0),
        (at_hour(168), None),
        (at_hour(171), None),
        (at_hour(174), None),
        (at_hour(177), 2.0),
    ]


def test_finds_leading_interior_and_trailing_gaps(spark):
    df = make_readings(
        spark, [(0, None), (3, 1.0), (6, NAN), (15, 1.0), (18, 1.0), (24, None)]
    )
    assert collect_sorted_rows(
        resample.find_gaps(df, ["volt"]), "first_mark", "last_mark", "buckets"
    ) == [
        (at_hour(3), at_hour(3), 1),
        (at_hour(9), at_hour(15), 3),
        (at_hour(24), at_hour(27), 2),
    ]
