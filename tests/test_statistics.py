from __future__ import annotations

import bisect
import random
from dataclasses import replace

import numpy as np
import pytest

from tests.support import NAN, assert_same_rows, feed, collect_sorted_rows, run_sql
from wearcast.operators import statistics
from wearcast.plans.exploration import write_exploration_report
from wearcast.queries import exploration, quality, series
from wearcast.queries.definitions import load_sql_definition
from wearcast.schema import FEED_COLUMNS
from wearcast.session import create_small_dataframe
from wearcast.sources.stored_table import StoredTable

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed_values():
    rng = random.Random(3)
    return sorted([5.0] * 4000 + [rng.lognormvariate(0, 3) - 1 for _ in range(8001)])


def column(spark, values):
    return create_small_dataframe(
        spark, [(value,) for value in values], "x double"
    ).repartition(4)


def test_quartiles_are_interpolated(spark):
    summary_df = statistics.summarize(
        column(spark, [4.0, 1.0, None, 3.0, NAN, 2.0]), ["x"]
    )
    assert collect_sorted_rows(summary_df, "value_count", "q25", "q50", "q75") == [
        (4, 1.75, 2.5, 3.25)
    ]


@pytest.mark.parametrize("step", [None, 0.1, 1e6])
def test_quartiles_are_exact_on_skewed_data(spark, skewed_values, step):
    summary_df = statistics.summarize(
        column(spark, skewed_values), ["x"], coarse_step=step
    )
    expected = np.quantile(skewed_values, [0.25, 0.5, 0.75])
    assert collect_sorted_rows(summary_df, "q25", "q50", "q75") == [
        pytest.approx(expected, rel=1e-14)
    ]


def test_approximate_deciles_are_input_values_within_rank_tolerance(
    spark, skewed_values
):
    deciles_df = statistics.approximate_deciles(
        column(spark, [*skewed_values, None, NAN]), ["x"]
    )
    actual = collect_sorted_rows(deciles_df, "decile", "value_count", "estimate")
    size = len(skewed_values)
    assert [row[:2] for row in actual] == [(decile, size) for decile in range(1, 10)]
    for decile, _, estimate in actual:
        min_rank = bisect.bisect_left(skewed_values, estimate) + 1
        max_rank = bisect.bisect_right(skewed_values, estimate)
        assert min_rank <= max_rank
        assert min_rank - 0.001 * size <= decile * size / 10 <= max_rank + 0.001 * size


def test_sensor_deciles_cover_every_non_empty_split(spark, awkward_dir, empty_dir):
    assert quality.approx_sensor_quantiles(spark, awkward_dir).count() == 2 * 4 * 9
    assert quality.approx_sensor_quantiles(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_approximate_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cells = (
        run_sql(data_dir, load_sql_definition("_cells"))
        .to_pandas()
        .dropna(subset="content")
    )
    estimates = quality.approx_distinct_counts(spark, data_dir).collect()
    assert len(estimates) == 18
    for feed_name, column_name, value_count, estimate in estimates:
        values = cells[
            (cells.feed == feed_name) & (cells.column_name == column_name)
        ].content
        assert value_count == len(values)
        assert estimate == pytest.approx(values.nunique(), rel=0.03)


def test_approximate_distinct_counts_handle_high_cardinality(spark):
    estimate = (
        statistics.approximate_distinct_counts(spark.range(10**6))
        .first()
        .distinct_estimate
    )
    assert estimate == pytest.approx(10**6, rel=0.03)


def test_sort_entity_time_orders_and_preserves_input_rows(spark, awkward_dir, tmp_path):
    result = series.sort_entity_time(spark, awkward_dir, str(tmp_path))
    numbered_rows = collect_sorted_rows(result, "row_no", "machineid", "datetime")
    assert [row[0] for row in numbered_rows] == list(range(1, len(numbered_rows) + 1))
    assert [row[1:] for row in numbered_rows] == sorted(
        row[1:] for row in numbered_rows
    )
    expected = run_sql(awkward_dir, load_sql_definition("_readings")).drop(
        ["delivered", "mark"]
    )
    assert_same_rows(result.drop("row_no"), expected)

    on_disk = run_sql(
        tmp_path, f"SELECT machineid, datetime FROM '{tmp_path}/*/*.parquet'"
    )
    assert [tuple(row.values()) for row in on_disk.to_pylist()] == [
        row[1:] for row in numbered_rows
    ]


def test_pivot_wide_preserves_all_timestamps_and_machines(spark, awkward_dir):
    expected = run_sql(
        awkward_dir,
        """
        SELECT datetime, avg(volt) FILTER (machineid = 1 AND NOT isnan(volt)) AS machine_1,
               avg(volt) FILTER (machineid = -5 AND NOT isnan(volt)) AS "machine_-5",
               avg(volt) FILTER (machineid NOT IN (1, -5) AND NOT isnan(volt)) AS other_machines
        FROM telemetry GROUP BY datetime
        """,
    )
    assert_same_rows(
        exploration.pivot_wide(spark, awkward_dir, machines=[1, -5]), expected
    )
    assert exploration.pivot_wide(spark, awkward_dir).columns[:2] == [
        "datetime",
        "machine_1",
    ]


def test_exploration_report_writes_all_tables(spark, awkward, awkward_dir, tmp_path):
    write_exploration_report(awkward, str(tmp_path))

    def read_report_table(name):
        return StoredTable(spark, str(tmp_path / name)).read()

    charts = ["entity_time_slice", "category_counts", "age_histogram_by_model"]
    for name in ["describe_telemetry", *charts]:
        assert_same_rows(
            read_report_table(name), run_sql(awkward_dir, load_sql_definition(name))
        )
    assert [read_report_table(f"preview_{name}").count() for name in FEED_COLUMNS] == [
        5
    ] * 5
