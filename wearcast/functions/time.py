"""Column expressions for TIMESTAMP_NTZ values, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when, window

from wearcast.schema import TIME

BUCKET_WIDTH = timedelta(hours=3)
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``lit`` would read ``timestamp`` in the local time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def _bucket_window(width: timedelta, time_col: str) -> Column:
    return window(time_col, f"{width // timedelta(microseconds=1)} microseconds")


def bucket_start(width: timedelta = BUCKET_WIDTH, time_col: str = TIME) -> Column:
    """Return the latest bucket boundary at or before ``time_col``."""
    return _bucket_window(width, time_col)["start"]


def bucket_end(width: timedelta = BUCKET_WIDTH, time_col: str = TIME) -> Column:
    """Return the exclusive end of the bucket containing ``time_col``, e.g. 12:00 for 09:00."""
    return _bucket_window(width, time_col)["end"]


def is_bucket_boundary(width: timedelta = BUCKET_WIDTH, time_col: str = TIME) -> Column:
    """Check whether ``time_col`` falls exactly on a bucket boundary."""
    return bucket_start(width, time_col) == col(time_col)


def ceil_to_bucket_boundary(
    width: timedelta = BUCKET_WIDTH, time_col: str = TIME
) -> Column:
    """Round ``time_col`` up to the nearest bucket boundary."""
    return when(is_bucket_boundary(width, time_col), col(time_col)).otherwise(
        bucket_end(width, time_col)
    )


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def buckets_between(
    start: Column, end: Column, width: timedelta = BUCKET_WIDTH
) -> Column:
    """Return the number of buckets between two bucket boundaries."""
    return ((end - start) / width.total_seconds()).cast("long")


def epoch_seconds(time_col: str = TIME) -> Column:
    """Convert ``time_col`` to epoch seconds to avoid repeated, expensive timestamp subtraction."""
    return elapsed_seconds(timestamp_ntz_literal(datetime(1970, 1, 1)), col(time_col))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return elapsed_seconds(start, end) / SECONDS_PER_DAY
