"""Exploratory data analysis job that writes its results as tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from wearcast.operators import overview
from wearcast.operators.statistics import summarize
from wearcast.schema import SENSORS, Fleet
from wearcast.session import run_concurrently
from wearcast.sources.stored_table import overwrite_table


def write_exploration_report(fleet: Fleet, output_dir: str) -> dict[str, DataFrame]:
    """Write each report section to its own table in ``output_dir``; return the tables by name."""
    builders: dict[str, Callable[[], DataFrame]] = {
        "describe_telemetry": partial(summarize, fleet.telemetry, SENSORS),
        "table_sizes": partial(overview.table_sizes, fleet),
        "entity_time_slice": partial(overview.sensor_series, fleet.telemetry),
        "category_counts": partial(overview.event_counts, fleet),
        "age_histogram_by_model": partial(overview.age_histogram, fleet.machines),
    }
    for feed, table in fleet.tables().items():
        builders[f"preview_{feed}"] = partial(overview.preview, table)

    def write_section(name: str) -> DataFrame:
        return overwrite_table(builders[name](), f"{output_dir}/{name}")

    write_tasks = [partial(write_section, name) for name in builders]
    report_dfs = run_concurrently(fleet.telemetry.sparkSession, write_tasks)
    return dict(zip(builders, report_dfs))
