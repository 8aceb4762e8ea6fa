"""Profile and validate the stored inputs, and monitor them for drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearcast.operators import drift, statistics, validation
from wearcast.operators.reshape import union_events, union_with_source
from wearcast.operators.splits import split_by_time
from wearcast.schema import SENSORS
from wearcast.session import new_shared_path
from wearcast.sources.settings import read_rules
from wearcast.sources.stored_table import overwrite_table
from wearcast.sources.tables import read_fleet, read_table


def _read_readings_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry").withColumn("split", split_by_time())


def column_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each sensor's counts, mean, stddev, min, max and exact median per split."""
    readings = _read_readings_with_split(spark, data_dir)
    profile = statistics.summarize(
        readings, SENSORS, statistics.PROFILE_STATS, by=["split"]
    )
    return overwrite_table(profile, output_dir or new_shared_path(spark, "statistics"))


def string_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the profile of each event log's category column per split."""
    events = union_events(read_fleet(spark, data_dir)).withColumn(
        "split", split_by_time()
    )
    profile = statistics.summarize_text(events, "category", by=["table_name", "split"])
    return overwrite_table(
        profile, output_dir or new_shared_path(spark, "text-statistics")
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram with ten equal-width bins per sensor and split."""
    return statistics.histograms(
        _read_readings_with_split(spark, data_dir), SENSORS, by=["split"]
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's deciles per split in a single pass."""
    deciles = statistics.approximate_deciles(
        _read_readings_with_split(spark, data_dir), SENSORS, ["split"]
    )
    return deciles.withColumnRenamed("column_name", "sensor")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every input column in a single pass."""
    tables = read_fleet(spark, data_dir).tables().items()
    return union_with_source(
        {feed: statistics.approximate_distinct_counts(df) for feed, df in tables}
    )


def infer_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer and write each input column's type, required flag and string domain."""
    schema = validation.infer_schema(read_fleet(spark, data_dir).tables())
    return overwrite_table(schema, output_dir or new_shared_path(spark, "schema"))


def validate_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that violate the stored schema and write a per-rule anomaly report."""
    output_dir = output_dir or new_shared_path(spark, "validation")
    fleet = read_fleet(spark, data_dir)
    rules = read_rules(spark, data_dir)
    quarantine = overwrite_table(
        validation.invalid_rows(fleet, rules), f"{output_dir}/quarantine"
    )
    return overwrite_table(
        validation.anomaly_report(fleet, rules, quarantine), f"{output_dir}/anomalies"
    )


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the distribution of error codes, replacements and failures."""
    return drift.category_drift(union_events(read_fleet(spark, data_dir)), "table_name")


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in each sensor's distribution, using the baseline's deciles."""
    return drift.sensor_drift(read_table(spark, data_dir, "telemetry"))
