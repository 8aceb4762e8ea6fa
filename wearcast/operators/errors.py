"""Build features from the log of non-fatal machine errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if

from wearcast.functions.time import bucket_end
from wearcast.functions.values import one_hot_columns
from wearcast.operators.resample import FIRST_READING, bucket_coverage
from wearcast.operators.rolling import Lookback, with_rolling_statistics
from wearcast.operators.trailing import Statistic
from wearcast.schema import ERROR_CODES, KEYS, MACHINE, TIME


def with_sampled_errors(
    buckets: DataFrame,
    errors: DataFrame,
    codes: Sequence[str] = ERROR_CODES,
    lookback: Lookback = Lookback(),
) -> DataFrame:
    """Add each code's fraction of the errors at the bucket's first reading, or 0 if there are none.

    Two different errors at that timestamp get 0.5 each; errors at other timestamps are ignored.
    """
    flags = one_hot_columns("errorid", codes)
    error_fractions = errors.groupBy(
        col(MACHINE).alias("_machine"), col(TIME).alias("_time")
    ).agg(*(avg(flag).alias(code) for code, flag in flags.items()))
    # A range predicate keeps the timestamp out of the equi-join keys, so the join reuses the
    # partitioning from the bucket aggregation and avoids reshuffling the buckets.
    at_first_reading = [
        col(MACHINE) == col("_machine"),
        col(TIME) == col("_mark"),
        col("_time").between(col(FIRST_READING), col(FIRST_READING)),
    ]
    bucketed_errors = error_fractions.withColumn(
        "_mark", bucket_end(lookback.width, "_time")
    )
    joined = buckets.join(bucketed_errors, at_first_reading, "left")
    return joined.drop("_machine", "_time", "_mark").fillna(0, codes)


def error_sums(
    codes: Sequence[str] = ERROR_CODES, suffix: str = "count"
) -> dict[str, Statistic]:
    """Return a sum statistic over each code's bucket values, keyed by output column name."""
    return {code + suffix: Statistic(code, "sum") for code in codes}


def sampled_error_counts(
    readings: DataFrame,
    errors: DataFrame,
    codes: Sequence[str] = ERROR_CODES,
    lookback: Lookback = Lookback(),
) -> DataFrame:
    """Compute the model's ``{code}count`` features: rolling sums of one error sample per bucket."""
    buckets = bucket_coverage(readings, (), lookback.width)
    statistics = error_sums(codes)
    sampled = with_sampled_errors(buckets, errors, codes, lookback)
    return with_rolling_statistics(sampled, lookback, statistics).select(
        *KEYS, *statistics
    )


def error_totals(
    readings: DataFrame,
    errors: DataFrame,
    codes: Sequence[str] = ERROR_CODES,
    lookback: Lookback = Lookback(),
) -> DataFrame:
    """Count all errors in the lookback window as ``{code}total``, even without a matching reading."""
    bucket_counts = errors.groupBy(MACHINE, bucket_end(lookback.width).alias(TIME)).agg(
        *(count_if(col("errorid") == code).alias(code) for code in codes)
    )
    buckets = bucket_coverage(readings, (), lookback.width).join(
        bucket_counts, KEYS, "left"
    )
    statistics = error_sums(codes, "total")
    rolling_totals = with_rolling_statistics(
        buckets.fillna(0, codes), lookback, statistics
    )
    return rolling_totals.select(
        *KEYS, *(col(name).cast("long") for name in statistics)
    )
