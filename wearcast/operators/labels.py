"""Label the time buckets that precede a failure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, first, isnotnull, lit

from wearcast.operators.resample import machine_time_window
from wearcast.schema import KEYS, LABEL, NO_FAILURE

# Rows before a failure that share its label: 21 hours of warning on a 3-hour grid with no gaps.
WARNING_ROWS = 7


def with_failures(marks: DataFrame, failures: DataFrame) -> DataFrame:
    """Left join failures on machine and exact timestamp, breaking ties by the lowest label."""
    deduplicated = (
        failures.filter(isnotnull(LABEL)).groupBy(*KEYS).agg(F.min(LABEL).alias(LABEL))
    )
    return marks.join(deduplicated, KEYS, "left")


def backfill_labels(
    marks: DataFrame, rows: int = WARNING_ROWS, default: str = NO_FAILURE
) -> DataFrame:
    """Backfill null labels from each machine's next ``rows`` rows, falling back to ``default``."""
    lookahead_window = machine_time_window().rowsBetween(Window.currentRow, rows)
    next_label = first(LABEL, ignorenulls=True).over(lookahead_window)
    return marks.withColumn(LABEL, coalesce(next_label, lit(default)))


def label_failures(
    marks: DataFrame,
    failures: DataFrame,
    rows: int = WARNING_ROWS,
    default: str = NO_FAILURE,
) -> DataFrame:
    """Label a DataFrame with one row per machine and bucket. Only the label is backfilled."""
    return backfill_labels(with_failures(marks, failures), rows, default)
