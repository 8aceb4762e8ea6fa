"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wearcast.operators import metrics
from wearcast.schema import get_feed_schema
from wearcast.session import create_small_dataframe
from wearcast.sources.stored_table import StoredTable
from wearcast.sources.tables import TABLE_SCHEMAS

NAN = float("nan")
START = datetime(2015, 3, 1)


def at_hour(hours: float) -> datetime:
    """Add ``hours`` to ``START``, midnight a week before a DST change in the session time zone."""
    return START + timedelta(hours=hours)


def feed(spark: SparkSession, feed_name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(spark, rows, get_feed_schema(feed_name))


def make_readings(
    spark: SparkSession, readings: Iterable[tuple], machine: int = 1
) -> DataFrame:
    """Build telemetry from (hour, value) pairs, using the same value for all four sensors."""
    return feed(
        spark, "telemetry", [(at_hour(h), machine, v, v, v, v) for h, v in readings]
    )


def make_events(
    spark: SparkSession, feed_name: str, events: Iterable[tuple], machine: int = 1
) -> DataFrame:
    """Build an event log from (hour, category) pairs."""
    return feed(
        spark, feed_name, [(at_hour(h), machine, category) for h, category in events]
    )


def csv_files(spark: SparkSession, *files: tuple[int, str, str]) -> DataFrame:
    """Build a ``csv_files`` table from (file_id, feed, body) tuples; higher IDs arrive later."""
    rows = [
        (file_id, feed_name, f"{file_id}.csv", at_hour(file_id), body)
        for file_id, feed_name, body in files
    ]
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS["csv_files"])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order, with a 1e-9 tolerance for floats."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    float_cols = [
        column.name for column in actual.schema if pa.types.is_floating(column.type)
    ]
    scalar_cols = [
        column.name for column in actual.schema if not pa.types.is_nested(column.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(scalar_cols, key=lambda name: name in float_cols)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert (
            left.is_null().to_pylist() == right.is_null().to_pylist()
        ), f"nulls of {name} differ"
        if name in float_cols:
            np.testing.assert_allclose(
                left, right.cast("double"), 1e-9, 1e-9, err_msg=name
            )
        else:
            assert left.to_pylist() == right.to_pylist(), f"values of {name} differ"


def f1_gain_over_baseline(scored_df: DataFrame, label_col: str = "actual") -> float:
    """Return the macro F1 gain of ``predicted`` over a baseline that always predicts ``none``."""
    predictions_df = scored_df.selectExpr(
        "'v' AS model_version", f"{label_col} AS actual", "predicted"
    )
    model_f1, baseline_f1 = (
        metrics.model_metrics(metrics.class_metrics(df)).first().f1_macro
        for df in (predictions_df, predictions_df.withColumn("predicted", lit("none")))
    )
    return model_f1 - baseline_f1


@contextmanager
def crash_before_writing(table_name: str):
    """Make every write to the named stored table raise, and assert that the block fails."""
    original_write = StoredTable._write

    def failing_write(table: StoredTable, *args):
        if Path(table.path).name.startswith(table_name):
            raise RuntimeError("simulated crash")
        return original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(StoredTable, "_write", failing_write)
        yield


@contextmanager
def unreadable(paths: Iterable[Path]):
    """Temporarily corrupt the given files so that any job that reads one fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
