from __future__ import annotations

import pytest

from tests.support import make_events, at_hour, make_readings, collect_sorted_rows
from wearcast.operators import errors, labels, replacements
from wearcast.operators.rolling import Lookback
from wearcast.schema import COMPONENTS, ERROR_CODES

ONE_BUCKET = Lookback(buckets=1)


@pytest.fixture
def morning(spark):
    return make_readings(spark, [(6, 1.0), (7, 1.0), (8, 1.0)])


@pytest.mark.parametrize(
    ("logged", "sampled", "total"),
    [
        ([(7, "error1")], (0.0, 0.0), (1, 0)),
        ([(6, "error1"), (6, "error2")], (0.5, 0.5), (1, 1)),
        ([(6, "error1"), (6, "error1"), (6, None), (6, "Error2")], (0.5, 0.0), (2, 0)),
    ],
)
def test_sampled_counts_use_first_reading_and_totals_include_all_errors(
    spark, morning, logged, sampled, total
):
    errors_df = make_events(spark, "machine_errors", logged)
    codes = ERROR_CODES[:2]
    counts_df = errors.sampled_error_counts(morning, errors_df, codes, ONE_BUCKET)
    assert collect_sorted_rows(counts_df) == [(1, at_hour(9), *sampled)]
    assert collect_sorted_rows(
        errors.error_totals(morning, errors_df, codes, ONE_BUCKET)
    ) == [(1, at_hour(9), *total)]


def test_component_ages_use_only_prior_maintenance_of_same_machine(spark):
    readings_df = make_readings(spark, [(0, 1.0), (18, 1.0)]).union(
        make_readings(spark, [(18, 1.0)], machine=2)
    )
    maint_df = make_events(
        spark, "maint", [(-18, "comp1"), (20, "comp1"), (20, "comp2"), (20, "comp2")]
    )
    assert collect_sorted_rows(
        replacements.component_ages(
            readings_df, maint_df, COMPONENTS[:2], start=at_hour(0)
        )
    ) == [
        (1, at_hour(18), 1.5, None),
        (1, at_hour(20), 0.0, 0.0),
        (2, at_hour(18), None, None),
    ]


def test_age_at_failure_ignores_replacement_at_same_timestamp(spark):
    failures_df = make_events(
        spark, "failures", [(4800, "comp1"), (4800, "comp1"), (4800, "comp2")]
    )
    maint_df = make_events(
        spark, "maint", [(0, "comp1"), (4800, "comp1"), (4800, "comp2")]
    )
    ages_df = replacements.age_at_failure(failures_df, maint_df)
    assert collect_sorted_rows(ages_df, "failure", "days_in_service") == [
        ("comp1", 200.0),
        ("comp2", None),
    ]


@pytest.mark.parametrize(
    ("logged", "expected"),
    [
        ([(27, "b")], "..bbbbbbbb.."),
        ([(28, "b")], "............"),
        ([(27, "b"), (27, "a"), (27, None), (12, "c")], "cccccaaaaa.."),
    ],
)
def test_failure_labels_matching_row_and_seven_preceding_rows(spark, logged, expected):
    readings_df = make_readings(spark, [(3 * i, None) for i in range(12)])
    labelled_df = labels.label_failures(
        readings_df, make_events(spark, "failures", logged), default="."
    )
    result = collect_sorted_rows(labelled_df, "datetime", "failure", "volt")
    assert "".join(label for _, label, _ in result) == expected
    assert {volt for *_, volt in result} == {None}
