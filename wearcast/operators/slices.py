"""Exact window operations on time series that are too large for a single task.

Before resampling, the data can be heavily skewed toward one machine, so a window partitioned by
machine would not scale. These operators partition by machine and time slice, then correct the
slice boundaries using a few rows per slice. The result does not depend on the slice width.

The input must have one row per series and timestamp.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, isnotnull, last, lead, max_by, row_number, when

from wearcast.functions.time import bucket_end
from wearcast.schema import MACHINE, TIME

# A week holds at most 604,800 per-second rows, and enough hourly rows to keep boundaries rare.
SLICE_WIDTH = timedelta(days=7)


def forward_fill(
    rows: DataFrame,
    fields: Sequence[str],
    series: Sequence[str] = (MACHINE,),
    own_value: bool = True,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Forward fill each field with the last non-null value in its series, however old.

    With ``own_value=False`` only strictly earlier rows are used. Each slice starts with a seed row
    that has a null timestamp and holds the last non-null values from the preceding slices.
    """
    sliced_df = rows.withColumn("_slice", bucket_end(slice_width))
    last_per_slice = sliced_df.groupBy(*series, "_slice").agg(
        *(max_by(name, when(isnotnull(name), col(TIME))).alias(name) for name in fields)
    )

    def build_fill_cols(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: last(name, ignorenulls=True).over(frame) for name in fields}

    seed_df = last_per_slice.withColumns(
        build_fill_cols(Window.partitionBy(*series).orderBy("_slice"), -1)
    )
    slice_window = Window.partitionBy(*series, "_slice").orderBy(
        col(TIME).asc_nulls_first()
    )
    return (
        sliced_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            build_fill_cols(slice_window, Window.currentRow if own_value else -1)
        )
        .filter(isnotnull(TIME))
        .drop("_slice")
    )


def apply_sliced_window(
    rows: DataFrame,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    max_lag: int,
    ahead: bool = False,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Apply ``transform(rows, window)``, which may read at most ``max_lag`` preceding rows.

    The window orders each machine's rows by time, descending if ``ahead`` is set.

    Only the first ``max_lag`` rows of a slice depend on other slices, and only on their last
    ``max_lag`` rows. Just these boundary rows are recomputed, in a window partitioned by machine.
    Input already partitioned by machine and slice should provide the slice end as ``_slice``.
    """
    if "_slice" not in rows.columns:
        rows = rows.withColumn("_slice", bucket_end(slice_width))
    order = col(TIME).desc() if ahead else col(TIME).asc()
    slice_window = Window.partitionBy(MACHINE, "_slice").orderBy(order)
    machine_window = Window.partitionBy(MACHINE).orderBy(order)
    flagged_df = rows.withColumns(
        {
            "_opens": row_number().over(slice_window) <= max_lag,
            "_closes": lead(TIME, max_lag).over(slice_window).isNull(),
        }
    )
    interior_df = transform(flagged_df, slice_window).filter("NOT _opens")
    boundary_df = transform(
        flagged_df.filter("_opens OR _closes"), machine_window
    ).filter("_opens")
    return interior_df.unionByName(boundary_df).drop("_slice", "_opens", "_closes")


def backward_fill(
    rows: DataFrame,
    fields: Sequence[str],
    limit: int = 7,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Backfill nulls with the first non-null value in the machine's next ``limit`` rows."""

    def fill_nulls(rows: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(-limit, Window.currentRow)
        return rows.withColumns({name: last(name, True).over(frame) for name in fields})

    return apply_sliced_window(
        rows, fill_nulls, limit, ahead=True, slice_width=slice_width
    )
