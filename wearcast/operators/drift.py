"""Detect data drift by comparing monthly batches with a historical baseline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    map_from_entries,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
)

from wearcast.functions.values import round_for_comparison, nan_to_null
from wearcast.operators.ranking import values_at_ranks
from wearcast.operators.reshape import count_values
from wearcast.schema import DELIVERED, SENSORS
from wearcast.session import collect_bounded

BASELINE_END = date(2015, 8, 1)
DRIFT_THRESHOLD = 0.1


def _with_batch_month(df: DataFrame, baseline_end: date) -> DataFrame:
    """Add the delivery month as ``batch_month``, which is null for baseline rows."""
    month = when(col(DELIVERED) >= baseline_end, trunc(DELIVERED, "month"))
    return df.withColumn("batch_month", month)


def _build_drift_report(
    counts: DataFrame, series_col: str, threshold: float
) -> DataFrame:
    """Build the drift report from a ``count`` per series, batch month and category.

    Intermediate arrays and maps hold only one entry per month.
    """

    def build_count_aggs(baseline_alias: str, monthly_alias: str) -> list[Column]:
        in_baseline = isnull("batch_month")
        entries = collect_list(when(~in_baseline, struct("batch_month", "count")))
        return [
            F.sum(when(in_baseline, col("count")).otherwise(0)).alias(baseline_alias),
            map_from_entries(entries).alias(monthly_alias),
        ]

    series_totals = (
        counts.groupBy(series_col, "batch_month")
        .agg(F.sum("count").alias("count"))
        .groupBy(series_col)
        .agg(*build_count_aggs("baseline_values", "batches"))
    )
    batch_count = coalesce(try_element_at("per_month", "batch_month"), lit(0))
    frequency_diff = batch_count / col("batch_values") - try_divide(
        "in_baseline", "baseline_values"
    )
    return (
        counts.groupBy(series_col, "category")
        .agg(*build_count_aggs("in_baseline", "per_month"))
        .join(series_totals, series_col)
        .select("*", explode("batches").alias("batch_month", "batch_values"))
        .groupBy(series_col, "batch_month", "baseline_values", "batch_values")
        .agg(F.max(F.abs(frequency_diff)).alias("distance"))
        .withColumn(
            "drifted",
            coalesce(round_for_comparison("distance") > threshold, lit(False)),
        )
    )


def category_drift(
    df: DataFrame,
    series_col: str,
    baseline_end: date = BASELINE_END,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Measure drift in the ``category`` distribution per ``series_col`` and delivery month.

    Drift is the L-infinity distance (largest change in relative frequency) from the baseline of
    rows delivered before ``baseline_end``. A category missing from one side has frequency 0 there.
    """
    batches = _with_batch_month(df.dropna(subset="category"), baseline_end)
    counts = batches.groupBy(series_col, "batch_month", "category").count()
    return _build_drift_report(counts, series_col, threshold)


def sensor_drift(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    baseline_end: date = BASELINE_END,
    threshold: float = DRIFT_THRESHOLD,
    bins: int = 10,
) -> DataFrame:
    """Compute :func:`category_drift` for each sensor, binned by its exact baseline quantiles."""
    values = {sensor: nan_to_null(sensor) for sensor in sensors}
    baseline = count_values(readings.filter(col(DELIVERED) < baseline_end), values)
    ranks = {
        f"edge{k}": lambda size, k=k: ceil(size * k / bins) for k in range(1, bins)
    }
    quantiles = values_at_ranks(baseline, ["column_name"], ranks).select(
        "column_name", array(*ranks)
    )
    bin_edges = dict(collect_bounded(quantiles, len(sensors), "sensors"))

    def assign_bin(sensor: str) -> Column:
        bin_expr = when(values[sensor].isNull(), None)
        for bin_index, edge in enumerate(bin_edges.get(sensor, ())):
            bin_expr = bin_expr.when(col(sensor) <= edge, bin_index)
        return bin_expr.otherwise(bins - 1)

    batches = _with_batch_month(readings, baseline_end)
    counts = count_values(
        batches, {sensor: assign_bin(sensor) for sensor in sensors}, ["batch_month"]
    )
    counts = counts.withColumnsRenamed({"column_name": "sensor", "value": "category"})
    return _build_drift_report(counts, "sensor", threshold)
