"""Incrementally ingest and validate data as it arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and

from wearcast.operators.running_totals import add_stored_totals
from wearcast.operators.validation import count_violations
from wearcast.schema import DELIVERED, SENSORS
from wearcast.session import ensure_parallelism
from wearcast.sources.landing import Staging
from wearcast.sources.settings import Rule
from wearcast.sources.stored_table import StoredTable
from wearcast.streaming.batches import process_available


def ingest_files(files: DataFrame, state_dir: str) -> DataFrame:
    """Load each streamed CSV file into ``state_dir/staging`` exactly once and return the ledger."""
    spark = files.sparkSession
    staging = Staging(spark, f"{state_dir}/staging")
    ledger = StoredTable(spark, f"{state_dir}/ledger", schema=staging.ledger().schema)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        staging.load(ensure_parallelism(batch_df, "file_id"), tag)
        ledger.append(staging.ledger(tag), tag)

    process_available(files, state_dir, process_batch)
    return ledger.read()


def update_quality_report(
    readings: DataFrame,
    rules: Sequence[Rule],
    state_dir: str,
    sensors: Sequence[str] = SENSORS,
) -> DataFrame:
    """Count missing and out-of-range values per delivery day and sensor, and return the report."""
    rules_by_column = {
        rule.column_name: rule for rule in rules if rule.feed == "telemetry"
    }
    sensor_rules = [
        rules_by_column.get(name, Rule("telemetry", name, "float")) for name in sensors
    ]

    def count_sensor_violations(df: DataFrame) -> DataFrame:
        counts = count_violations(df, sensor_rules, [DELIVERED]).drop(
            "missing_required"
        )
        return counts.withColumnsRenamed(
            {"column_name": "sensor", "out_of_domain": "out_of_range"}
        )

    path = f"{state_dir}/report"
    keys = [DELIVERED, "sensor"]
    report = StoredTable(
        readings.sparkSession,
        path,
        keys,
        schema=count_sensor_violations(readings).schema,
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        report.upsert(
            add_stored_totals(
                report, count_sensor_violations(batch_df), passed=bool_and("passed")
            ),
            tag,
        )

    process_available(readings, state_dir, process_batch)
    return report.read()
