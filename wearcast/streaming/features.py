"""Incrementally update feature tables as readings and maintenance records arrive.

Data can arrive arbitrarily late, so no watermark could evict entries from Spark's state store, and
it would grow as large as the result. State is kept in stored tables instead: each micro-batch reads
only the affected days and writes only the changed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from wearcast.functions.time import BUCKET_WIDTH, bucket_end
from wearcast.operators import running_totals
from wearcast.operators.resample import READING_COUNT, repartition_by_bucket
from wearcast.operators.rolling import Lookback, sensor_features_from_buckets
from wearcast.schema import COMPONENTS, KEYS, MACHINE, SENSORS, TIME
from wearcast.session import materialize, run_concurrently
from wearcast.sources.daily_table import (
    DAY,
    MACHINE_DAY,
    DailyTable,
    collect_days,
    expand_machine_days,
    with_day,
)
from wearcast.sources.stored_table import StoredTable
from wearcast.streaming.batches import process_available


def update_bucket_means(
    readings: DataFrame,
    state_dir: str,
    fields: Sequence[str] = SENSORS,
    width: timedelta = BUCKET_WIDTH,
    suffix: str = "mean_3h",
) -> DataFrame:
    """Update the stored means per machine and bucket from a stream and return the full table."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(MACHINE, bucket_end(width).alias(TIME)).agg(
            *running_totals.sum_and_count_aggregates(fields),
            F.count("*").alias(READING_COUNT),
        )

    table = DailyTable(
        readings.sparkSession,
        f"{state_dir}/buckets",
        KEYS,
        aggregate_totals(readings).schema,
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        table.upsert(
            running_totals.add_stored_totals(table, aggregate_totals(batch_df)), tag
        )

    process_available(readings, state_dir, process_batch)
    return table.read().select(
        *KEYS, *running_totals.means_from_totals(fields, suffix), READING_COUNT
    )


def _aggregate_earliest(
    readings: DataFrame, fields: Sequence[str], width: timedelta
) -> DataFrame:
    """Return the timestamp, sum and count of the earliest non-null readings per bucket and field."""
    aggregates = []
    for field in fields:
        observed_at = when(col(f"{field}_count") > 0, col(TIME))
        aggregates.append(F.min(observed_at).alias(f"{field}_at"))
        for name in (f"{field}_sum", f"{field}_count"):
            aggregates.append(min_by(name, observed_at).alias(name))
    return (
        repartition_by_bucket(readings, width)
        .groupBy(*KEYS, "mark")
        .agg(*running_totals.sum_and_count_aggregates(fields))
        .groupBy(MACHINE, "mark")
        .agg(*aggregates)
        .withColumnRenamed("mark", TIME)
    )


def _merge_earliest(buckets: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Merge stored and incoming rows per bucket, keeping the earliest values and summing ties."""
    bucket_window = Window.partitionBy(*KEYS)
    earliest_values, aggregates = {}, []
    for field in fields:
        is_earliest = col(f"{field}_at") == F.min(f"{field}_at").over(bucket_window)
        aggregates.append(F.min(f"{field}_at").alias(f"{field}_at"))
        for name in (f"{field}_sum", f"{field}_count"):
            earliest_values[name] = when(is_earliest, col(name))
            aggregates.append(F.sum(name).alias(name))
    return buckets.withColumns(earliest_values).groupBy(*KEYS).agg(*aggregates)


def _compute_sensor_features(
    buckets: DataFrame, fields: Sequence[str], lookback: Lookback
) -> DataFrame:
    return sensor_features_from_buckets(
        buckets.select(*KEYS, *running_totals.means_from_totals(fields)),
        fields,
        lookback,
    )


def update_sensor_features(
    readings: DataFrame,
    state_dir: str,
    fields: Sequence[str] = SENSORS,
    lookback: Lookback = Lookback(),
) -> DataFrame:
    """Update the stored rolling sensor features from a stream and return the full table.

    A late reading can populate a bucket or change its value, but never empty it, so feature rows
    are only ever inserted or updated.
    """
    spark = readings.sparkSession
    state = _aggregate_earliest(readings, fields, lookback.width)
    buckets = DailyTable(spark, f"{state_dir}/buckets", KEYS, state.schema)
    features = DailyTable(
        spark,
        f"{state_dir}/features",
        KEYS,
        _compute_sensor_features(state, fields, lookback).schema,
    )

    def compute_feature_updates(changed_buckets: DataFrame) -> DataFrame:
        """Recompute features around ``changed_buckets`` and return the new or changed rows."""
        affected_machine_days = materialize(
            expand_machine_days(
                with_day(changed_buckets), lookback.days, lookback.days
            ),
            "nearby",
        )
        days = collect_days(affected_machine_days)

        def read_affected_rows(table: DailyTable) -> DataFrame:
            return (
                with_day(table.read(days=days))
                .join(affected_machine_days, MACHINE_DAY, "left_semi")
                .drop(DAY)
            )

        current_buckets = changed_buckets.unionByName(
            read_affected_rows(buckets).join(changed_buckets, KEYS, "left_anti")
        )
        return _compute_sensor_features(current_buckets, fields, lookback).subtract(
            read_affected_rows(features)
        )

    def get_changed_buckets(batch_df: DataFrame, tag: str) -> DataFrame:
        """Merge the batch's buckets with the stored ones, reusing the committed result on replay."""
        committed_tags = buckets.tags()
        if tag in committed_tags:
            return buckets.read_tag(tag)
        batch_buckets = _aggregate_earliest(batch_df, fields, lookback.width)
        if committed_tags:
            batch_buckets = _merge_earliest(
                running_totals.union_with_stored_rows(buckets, batch_buckets), fields
            )
        return materialize(batch_buckets, "buckets")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        has_state = buckets.exists()
        changed_buckets = get_changed_buckets(batch_df, tag)

        def write_features() -> None:
            updates_df = (
                compute_feature_updates(changed_buckets)
                if has_state
                else _compute_sensor_features(changed_buckets, fields, lookback)
            )
            features.upsert(updates_df, tag)

        # Changed buckets take precedence over stored ones, so the writes can finish in any order.
        run_concurrently(
            batch_df.sparkSession,
            [write_features, partial(buckets.upsert, changed_buckets, tag)],
        )

    process_available(readings, state_dir, process_batch)
    return features.read()


def update_latest_replacements(
    maint: DataFrame, state_dir: str, components: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Update and return the latest replacement time and replacement count for each component.

    Records are deduplicated against the ``seen`` table, however late a duplicate arrives.
    """
    keys = [MACHINE, "comp"]
    records = maint.filter(col("comp").isin(*components)).select(*keys, TIME)

    def aggregate_replacements(df: DataFrame) -> DataFrame:
        latest = F.max(TIME).alias("replaced_at")
        count = F.count("*").alias("replacements")
        return df.groupBy(*keys).agg(latest, count)

    spark = maint.sparkSession
    seen = DailyTable(spark, f"{state_dir}/seen", records.columns, records.schema)
    table = StoredTable(
        spark,
        f"{state_dir}/replacements",
        keys,
        schema=aggregate_replacements(records).schema,
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_records = batch_df.distinct()
        if seen.exists():
            new_records = new_records.join(
                seen.read_for(batch_df), batch_df.columns, "left_anti"
            )
        batch_totals = aggregate_replacements(
            seen.upsert(new_records, tag).read_tag(tag)
        )
        table.upsert(
            running_totals.add_stored_totals(
                table, batch_totals, replaced_at=F.max("replaced_at")
            ),
            tag,
        )

    process_available(records, state_dir, process_batch)
    return table.read()
