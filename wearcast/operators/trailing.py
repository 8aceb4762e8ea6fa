"""Rolling mean, sample standard deviation and sum over a trailing window frame.

Spark re-aggregates the entire sliding frame for every row. This module instead computes partial
aggregates for a short block ending at each row, then merges a few lagged blocks to cover the
frame. A 24-row frame takes 8 lags plus some compiled arithmetic and is about ten times faster.

Blocks are merged with the pairwise update of Chan, Golub and LeVeque, using offsets from the latest
block's mean. This avoids catastrophic cancellation, and constant values have exactly zero variance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import call_function, expr, lit

# Partial aggregates per block; "squares" is the sum of squared deviations from the block mean.
_PARTIAL_AGGREGATES = {"mean": ["mean"], "sd": ["mean", "squares"], "sum": ["sum"]}
AGGREGATIONS = tuple(_PARTIAL_AGGREGATES)

# Missing values are encoded as NaN, which propagates like null but needs no null check after
# each operation. This keeps the generated code small enough for the JVM to compile.
_NAN_SQL = "double('NaN')"


class Statistic(NamedTuple):
    """An aggregation from ``AGGREGATIONS`` applied to the column ``field``."""

    field: str
    measure: str


class _WindowSegment(NamedTuple):
    """A struct column holding partial aggregates of ``rows`` consecutive rows, or one raw row."""

    column: str
    rows: int

    def total(self, field: str, aggregate: str) -> str:
        if self.rows > 1:
            return f"{self.column}.`{field}_{aggregate}`"
        return "0" if aggregate == "squares" else f"{self.column}.`{field}`"


def _merge(segments: Sequence[_WindowSegment], field: str, aggregate: str) -> str:
    """Return the SQL expression that computes ``aggregate`` of ``field`` across ``segments``."""
    row_count = sum(segment.rows for segment in segments)
    if aggregate == "sum":
        return " + ".join(segment.total(field, "sum") for segment in segments)
    if aggregate == "sd":
        return (
            f"sqrt(({_merge(segments, field, 'squares')}) / {row_count - 1})"
            if row_count > 1
            else _NAN_SQL
        )

    latest_mean = segments[0].total(field, "mean")
    offsets = [
        (segment.rows, f"({segment.total(field, 'mean')} - {latest_mean})")
        for segment in segments[1:]
    ]
    offset_sum = " + ".join(f"{size} * {offset}" for size, offset in offsets) or "0"
    if aggregate == "mean":
        return f"{latest_mean} + ({offset_sum}) / {row_count}"
    ss_within = [segment.total(field, "squares") for segment in segments]
    ss_between = [f"{size} * pow({offset}, 2)" for size, offset in offsets]
    return f"{' + '.join(ss_within + ss_between)} - pow({offset_sum}, 2) / {row_count}"


def _build_struct(field_exprs: Mapping[str, str]) -> Column:
    aliased_exprs = (
        f"coalesce(double({sql}), {_NAN_SQL}) AS `{name}`"
        for name, sql in field_exprs.items()
    )
    return expr(f"struct({', '.join(aliased_exprs)})")


def _lag_segment(
    segment: _WindowSegment, fields: Iterable[str], lags: range, window: WindowSpec
) -> dict[_WindowSegment, Column]:
    """Return ``segment`` at each lag, defaulting to all NaN before the start of the partition."""
    nan_struct = _build_struct(dict.fromkeys(fields, _NAN_SQL))
    return {
        segment._replace(column=f"{segment.column}{lag}"): call_function(
            "lag", segment.column, lit(lag), nan_struct
        ).over(window)
        for lag in lags
    }


def trailing_statistics(
    rows: DataFrame,
    window: WindowSpec,
    length: int,
    statistics: Mapping[str, Statistic],
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``statistics`` over the current row and the ``length - 1`` preceding rows in ``window``.

    Each statistic is a double, and is null if the frame is incomplete or has a missing value.
    ``also`` specifies extra columns over the same window to compute in the same pass.
    """
    also = dict(also or {})
    if not statistics:
        return rows.withColumns(also)
    passthrough_cols = [
        f"`{name}`" for name in [*rows.columns, *also] if name not in statistics
    ]
    value_exprs = {field: f"`{field}`" for field, _ in statistics.values()}
    row = _WindowSegment("_row", 1)
    block = _WindowSegment("_block", length // math.isqrt(length))

    def with_segments(
        rows: DataFrame, segments: dict[_WindowSegment, Column], **extra_cols: Column
    ) -> DataFrame:
        return rows.withColumns(
            {segment.column: lag for segment, lag in segments.items()} | extra_cols
        )

    intra_block_lags = _lag_segment(row, value_exprs, range(1, block.rows), window)
    partial_aggs = {
        f"{field}_{name}": _merge([row, *intra_block_lags], field, name)
        for field, measure in statistics.values()
        for name in _PARTIAL_AGGREGATES[measure]
    }
    rows = with_segments(
        rows.withColumn(row.column, _build_struct(value_exprs)), intra_block_lags
    )
    rows = rows.withColumn(
        block.column, _build_struct(partial_aggs if intra_block_lags else value_exprs)
    )

    rows_in_blocks = length - length % block.rows
    lagged_segments = _lag_segment(
        block, partial_aggs, range(block.rows, rows_in_blocks, block.rows), window
    )
    lagged_segments |= _lag_segment(
        row, value_exprs, range(rows_in_blocks, length), window
    )
    result_exprs = [
        f"nanvl({_merge([block, *lagged_segments], *statistic)}, NULL) AS `{name}`"
        for name, statistic in statistics.items()
    ]
    return with_segments(rows, lagged_segments, **also).selectExpr(
        *passthrough_cols, *result_exprs
    )
