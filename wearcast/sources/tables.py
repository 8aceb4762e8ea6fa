"""Read Parquet tables from a data directory, where table ``name`` is stored as ``name.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from wearcast.schema import (
    CLASSES,
    DELIVERED,
    FEED_COLUMNS,
    TIME,
    Fleet,
    get_feed_schema,
)
from wearcast.sources import files


def _get_stored_feed_schema(feed: str) -> StructType:
    schema = get_feed_schema(feed)
    return schema.add(DELIVERED, DateType()) if TIME in schema.names else schema


TABLE_SCHEMAS: dict[str, StructType | str] = {
    **{feed: _get_stored_feed_schema(feed) for feed in FEED_COLUMNS},
    "csv_files": (
        "file_id bigint, feed string, file_name string, arrived_at timestamp_ntz, body string"
    ),
    "score_log": (
        "model_version string, machineid bigint, datetime timestamp_ntz, actual string, "
        "predicted string, " + ", ".join(f"p_{name} double" for name in CLASSES)
    ),
    "model_versions": (
        "model_version string, run_name string, trained_at timestamp_ntz, "
        "baseline_version string, model_path string"
    ),
    "quality_gates": "gate_name string, metric string, class_name string, lower_bound double",
    "business_gates": (
        "gate_name string, metric string, upper_bound double, visit_cost double, "
        "breakdown_cost double"
    ),
    "stored_schema": (
        "feed string, column_name string, data_type string, required boolean, "
        "allowed array<string>, min_value double, max_value double"
    ),
    "cv_folds": (
        "fold bigint, train_end timestamp_ntz, test_start timestamp_ntz, test_end timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a file or directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_fleet(spark: SparkSession, data_dir: str) -> Fleet:
    """Read the five input tables."""
    return Fleet(**{feed: read_table(spark, data_dir, feed) for feed in FEED_COLUMNS})


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 2**40
) -> DataFrame:
    """Read a table as a file stream, splitting any backlog into size-limited micro-batches."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    pattern = f"{files.escape_glob(data_dir)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(pattern)


def stream_fleet(spark: SparkSession, data_dir: str) -> Fleet:
    """Read the four event feeds as streams and ``machines`` as a static table."""
    event_feeds = (feed for feed, columns in FEED_COLUMNS.items() if TIME in columns)
    streams = {feed: stream_table(spark, data_dir, feed) for feed in event_feeds}
    return Fleet(**streams, machines=read_table(spark, data_dir, "machines"))
