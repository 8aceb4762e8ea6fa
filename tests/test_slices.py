"""Test that windows computed per time slice match a single pass over each machine's series."""

from __future__ import annotations

import statistics
from datetime import timedelta
from functools import partial

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import make_readings, collect_sorted_rows
from wearcast.operators import rolling, slices

values = st.none() | st.integers(-999, 999).map(lambda number: number / 10)
series = st.dictionaries(st.integers(0, 400), values, min_size=8, max_size=60)
slice_widths = st.sampled_from([1, 20, 168, 10_000]).map(
    lambda hours: timedelta(hours=hours)
)
quick_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def run_volt_operator(spark, points, operator, *columns):
    """Return machine 1's results in time order. Machine 2 is added to catch cross-machine leaks."""
    other_df = make_readings(
        spark, [(hour, 7777.0) for hour in range(0, 400, 9)], machine=2
    )
    result = operator(make_readings(spark, points.items()).union(other_df)).filter(
        "machineid = 1"
    )
    return [
        row[1:]
        for row in collect_sorted_rows(result, "datetime", *(columns or ["volt"]))
    ]


def sort_values_by_time(points):
    return [points[hour] for hour in sorted(points)]


def first_non_null(candidates):
    return next((value for value in candidates if value is not None), None)


@quick_settings
@given(series, slice_widths, st.booleans())
@example({0: 1.0} | dict.fromkeys(range(1, 400, 30)), timedelta(hours=20), True)
def test_forward_fill(spark, points, width, include_current):
    ordered_values = sort_values_by_time(points)
    expected = [
        (first_non_null(reversed(ordered_values[: i + include_current])),)
        for i in range(len(ordered_values))
    ]

    def fill(df):
        return slices.forward_fill(
            df, ["volt"], own_value=include_current, slice_width=width
        )

    assert run_volt_operator(spark, points, fill) == expected


@quick_settings
@given(series, slice_widths, st.integers(0, 7))
@example(dict.fromkeys(range(0, 100, 10)) | {100: 1.0}, timedelta(hours=20), 7)
def test_backward_fill(spark, points, width, limit):
    ordered_values = sort_values_by_time(points)
    expected = [
        (first_non_null(ordered_values[i : i + limit + 1]),)
        for i in range(len(ordered_values))
    ]
    filled = run_volt_operator(
        spark, points, lambda df: slices.backward_fill(df, ["volt"], limit, width)
    )
    assert filled == expected


@pytest.mark.parametrize(
    ("length", "hours"), [(1, 20), (2, 1), (7, 20), (24, 20), (24, 168), (29, 90)]
)
def test_rolling_over_instants(spark, length, hours):
    points = {
        h: None if h in (3, 250) else (h * 37 % 101) / 7
        for h in range(400)
        if h % 60 < 45
    }
    ordered_values = sort_values_by_time(points)

    def compute_expected_stats(frame):
        if len(frame) < length or None in frame:
            return (None, None, None)
        approx = partial(pytest.approx, rel=1e-12)
        stddev = approx(statistics.stdev(frame)) if length > 1 else None
        return (approx(statistics.fmean(frame)), stddev, approx(sum(frame)))

    def apply_rolling_window(df):
        width = timedelta(hours=hours)
        return rolling.rolling_over_instants(
            df, ["volt"], length=length, slice_width=width
        )

    expected = [
        compute_expected_stats(ordered_values[max(0, i + 1 - length) : i + 1])
        for i in range(len(ordered_values))
    ]
    assert (
        run_volt_operator(
            spark, points, apply_rolling_window, "volt_mean", "volt_sd", "volt_sum"
        )
        == expected
    )
