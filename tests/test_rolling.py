from __future__ import annotations

import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import at_hour, make_readings, collect_sorted_rows
from wearcast.operators import rolling
from wearcast.operators.rolling import Lookback


def buckets(spark, values, machine=1):
    """Create one reading per consecutive 3-hour bucket, skipping values given as ``...``."""
    return make_readings(
        spark, [(3 * i, v) for i, v in enumerate(values) if v is not ...], machine
    )


def test_computes_mean_and_sample_stddev_over_24_buckets(spark):
    result = rolling.sensor_features(buckets(spark, map(float, range(1, 26))))
    assert collect_sorted_rows(result, "datetime", "voltmean_24h", "voltsd_24h") == [
        (at_hour(72), 12.5, pytest.approx(7.0710678)),
        (at_hour(75), 13.5, pytest.approx(7.0710678)),
    ]


@pytest.mark.parametrize("hole", [..., None])
def test_drops_all_windows_containing_an_empty_bucket(spark, hole):
    df = buckets(spark, [1.0] * 29 + [hole] + [1.0] * 30)
    expected = [(at_hour(3 * bucket),) for bucket in [*range(24, 30), *range(54, 61)]]
    assert collect_sorted_rows(rolling.sensor_features(df), "datetime") == expected
    assert collect_sorted_rows(rolling.sensor_feature_keys(df), "datetime") == expected


def test_windows_are_partitioned_by_machine(spark):
    df = buckets(spark, [1.0] * 24).union(buckets(spark, [2.0] * 24, machine=2))
    result = rolling.sensor_features(df)
    assert collect_sorted_rows(result, "machineid", "voltmean_24h") == [
        (1, 1.0),
        (2, 2.0),
    ]


def test_constant_readings_have_zero_stddev_after_a_spike(spark):
    result = rolling.sensor_features(buckets(spark, [1e15] + [230.1] * 24))
    assert collect_sorted_rows(result, "datetime", "voltmean_24h", "voltsd_24h")[
        -1
    ] == (at_hour(75), 230.1, 0.0)


def test_stddev_is_numerically_stable_with_large_offset(spark):
    values = [1e9 + (i % 5) / 8 for i in range(24)]
    [(stddev,)] = collect_sorted_rows(
        rolling.sensor_features(buckets(spark, values)), "voltsd_24h"
    )
    assert stddev == pytest.approx(statistics.stdev(values), rel=1e-6)


@pytest.mark.parametrize(
    ("aggregate", "expected"), [("sum", [7.0, 8.0]), (F.max, [4.0, 4.0])]
)
def test_supports_custom_aggregate_and_bucket_width(spark, aggregate, expected):
    df = make_readings(spark, enumerate([1.0, 4.0, 2.0, 2.0, None, 9.0]))
    lookback = Lookback(timedelta(hours=1), 3)
    result = rolling.rolling_aggregate(
        df, ["rotate", "volt"], aggregate, "_3", lookback
    )
    assert result.columns == ["machineid", "datetime", "rotate_3", "volt_3"]
    assert collect_sorted_rows(result, "datetime", "volt_3") == list(
        zip([at_hour(3), at_hour(4)], expected)
    )


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="at least one bucket"):
        Lookback(buckets=0)
    with pytest.raises(ValueError, match="median"):
        rolling.rolling_aggregate(make_readings(spark, []), ["volt"], "median", "_m")


@pytest.mark.parametrize("aggregate", ["sum", F.sum])
@pytest.mark.parametrize("length", [1, 3])
def test_rolling_aggregate_full_joins_other_table_in_one_shuffle(
    spark, many_partitions, capsys, aggregate, length
):
    values = {h: None if h % 37 == 0 else float(h) for h in range(400) if h % 53}
    df = make_readings(spark, values.items()).union(
        make_readings(spark, values.items(), machine=None)
    )
    sums = [
        (end_hour, sum(map(values.get, range(end_hour - length, end_hour))))
        for end_hour in range(410)
        if None not in map(values.get, range(end_hour - length, end_hour))
    ]
    other_points = [(h / 2, None if h % 4 else -1.0) for h in range(-50, 900, 5)]

    def make_two_machine_df(points, name):
        readings_df = make_readings(spark, points).union(
            make_readings(spark, points, machine=None)
        )
        return readings_df.select("machineid", "datetime", col("volt").alias(name))

    expected_df = make_two_machine_df(sums, "volt_sum")
    other_df = make_two_machine_df(other_points, "other")
    args = df, ["volt"], aggregate, "_sum", Lookback(timedelta(hours=1), length)
    assert collect_sorted_rows(rolling.rolling_aggregate(*args)) == collect_sorted_rows(
        expected_df
    )
    joined_df = rolling.rolling_aggregate(*args, other_df)
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        other_df.join(expected_df, ["machineid", "datetime"], "full")
    )
