"""Column statistics: exact summaries, and approximate sketches for profiling very large inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    least,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    stddev_samp,
    when,
    xxhash64,
)

from wearcast.functions.values import nan_to_null, make_struct, replace_nan_with_null
from wearcast.operators.ranking import exact_quantiles
from wearcast.operators.reshape import aggregate_to_rows, count_values
from wearcast.session import broadcast_if_small

AGGREGATIONS: dict[str, Callable[[Column], Column]] = {
    "row_count": lambda value: count("*"),
    "value_count": count,
    "missing": lambda value: count_if(value.isNull()),
    "zeros": lambda value: count_if(value == 0),
    "mean": avg,
    "sd": stddev_samp,
    "min_value": F.min,
    "max_value": F.max,
}
QUANTILES = {"q25": 0.25, "q50": 0.5, "median": 0.5, "q75": 0.75}

DESCRIBE_STATS = (
    "value_count",
    "mean",
    "sd",
    "min_value",
    "q25",
    "q50",
    "q75",
    "max_value",
)
PROFILE_STATS = (
    "row_count",
    "missing",
    "zeros",
    "mean",
    "sd",
    "min_value",
    "median",
    "max_value",
)


def summarize(
    rows: DataFrame,
    fields: Sequence[str],
    measures: Sequence[str] = DESCRIBE_STATS,
    by: Sequence[str] = (),
    coarse_step: float | None = None,
) -> DataFrame:
    """Compute the requested ``AGGREGATIONS`` and ``QUANTILES`` per group and numeric field.

    NaN counts as missing. Quantiles are exact and require another scan of ``rows``; see
    ``exact_quantiles`` for ``coarse_step``.
    """

    def build_stats_struct(field: str) -> Column:
        value = nan_to_null(field)
        aggregates = {
            name: AGGREGATIONS[name](value)
            for name in measures
            if name not in QUANTILES
        }
        return make_struct(column_name=field, **aggregates)

    group_keys = [*by, "column_name"]
    summary = aggregate_to_rows(rows, map(build_stats_struct, fields), by)
    probabilities = {name: QUANTILES[name] for name in measures if name in QUANTILES}
    if probabilities:
        quantiles = exact_quantiles(rows, fields, probabilities, by, coarse_step)
        summary = summary.join(quantiles, group_keys, "left")
    return summary.select(*group_keys, *measures)


def summarize_text(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute a string column's null count, distinct count, mean length and mode per group.

    Ties for the mode go to the first value in code-point order.
    """
    frequency = when(isnotnull(column), col("count"))
    mode = F.min(
        when(isnotnull(column), make_struct(rarity=-col("count"), value=col(column)))
    )
    return (
        rows.groupBy(*by, column)
        .count()
        .groupBy(*by)
        .agg(
            F.sum("count").alias("row_count"),
            (F.sum("count") - coalesce(F.sum(frequency), lit(0))).alias("missing"),
            count(column).alias("distinct_values"),
            (F.sum(frequency * length(column)) / F.sum(frequency)).alias("mean_length"),
            mode["value"].alias("top_value"),
            coalesce(F.max(frequency), lit(0)).alias("top_count"),
        )
    )


def histograms(
    rows: DataFrame, fields: Sequence[str], by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute equal-width histograms over each group's range ``[lo, hi]``, including empty bins."""
    values = {field: nan_to_null(field) for field in fields}
    ranges = [
        make_struct(column_name=field, lo=F.min(value), hi=F.max(value)).alias(
            f"{field}_range"
        )
        for field, value in values.items()
    ]
    bounds = broadcast_if_small(rows.groupBy(*by).agg(*ranges))

    def assign_bin(field: str) -> Column:
        lo = col(f"{field}_range.lo")
        hi = col(f"{field}_range.hi")
        range_width = when(hi > lo, hi - lo).otherwise(1.0)
        bin_index = least(
            floor(bins * (values[field] - lo) / range_width), lit(bins - 1)
        )
        return when(values[field].isNotNull(), bin_index.cast("int"))

    counts = count_values(
        rows.join(bounds, by), {field: assign_bin(field) for field in fields}, by
    )
    return (
        bounds.select(*by, inline(array(*(f"{field}_range" for field in fields))))
        .dropna(subset="lo")
        .withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
        .join(
            counts.withColumnRenamed("value", "bin_no"),
            [*by, "column_name", "bin_no"],
            "left",
        )
        .withColumn("value_count", coalesce("count", lit(0)))
        .drop("count")
    )


def approximate_deciles(
    rows: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
    relative_error: float = 0.0005,
) -> DataFrame:
    """Estimate nine deciles per group and field in one pass, within ``relative_error`` in rank."""
    probabilities = [decile / 10 for decile in range(1, 10)]
    sketches = [
        make_struct(
            column_name=field,
            value_count=count(nan_to_null(field)),
            deciles=percentile_approx(
                nan_to_null(field), probabilities, round(1 / relative_error)
            ),
        )
        for field in fields
    ]
    return (
        aggregate_to_rows(rows, sketches, by)
        .select("*", posexplode("deciles").alias("index", "estimate"))
        .select(
            *by,
            "column_name",
            (col("index") + 1).alias("decile"),
            "value_count",
            "estimate",
        )
    )


def approximate_distinct_counts(rows: DataFrame, precision: int = 15) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column.

    The HyperLogLog sketches have ``2 ** precision`` registers; 15 gives a standard error of 0.6%.
    """

    def build_counts_struct(name: str) -> Column:
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), precision)
        return make_struct(
            column_name=name,
            value_count=count(name),
            distinct_estimate=hll_sketch_estimate(sketch),
        )

    return aggregate_to_rows(
        replace_nan_with_null(rows), map(build_counts_struct, rows.columns)
    )
