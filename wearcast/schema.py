"""Column names and schemas for the machine fleet tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MACHINE = "machineid"
TIME = "datetime"
KEYS = [MACHINE, TIME]
DELIVERED = "delivered"
LABEL = "failure"
VERSION = "model_version"

# Known sensors, error codes, replaceable components and machine models.
SENSORS = ("volt", "rotate", "pressure", "vibration")
ERROR_CODES = ("error1", "error2", "error3", "error4", "error5")
COMPONENTS = ("comp1", "comp2", "comp3", "comp4")
MACHINE_MODELS = ("model1", "model2", "model3", "model4")
NO_FAILURE = "none"
CLASSES = (*COMPONENTS, NO_FAILURE)

SPARK_TYPES: dict[str, DataType] = {
    "timestamp": TimestampNTZType(),
    "int": LongType(),
    "float": DoubleType(),
    "string": StringType(),
}

FEED_COLUMNS: dict[str, dict[str, str]] = {
    "telemetry": {TIME: "timestamp", MACHINE: "int", **dict.fromkeys(SENSORS, "float")},
    "machine_errors": {TIME: "timestamp", MACHINE: "int", "errorid": "string"},
    "maint": {TIME: "timestamp", MACHINE: "int", "comp": "string"},
    "failures": {TIME: "timestamp", MACHINE: "int", LABEL: "string"},
    "machines": {MACHINE: "int", "model": "string", "age": "int"},
}

COLUMN_TYPES = {
    name: dtype for columns in FEED_COLUMNS.values() for name, dtype in columns.items()
}

# The category column of each of the three event feeds.
EVENT_COLUMNS = {"machine_errors": "errorid", "maint": "comp", "failures": LABEL}


def get_feed_schema(feed: str) -> StructType:
    """Return the source schema for ``feed``."""
    return StructType(
        [
            StructField(name, SPARK_TYPES[dtype])
            for name, dtype in FEED_COLUMNS[feed].items()
        ]
    )


@dataclass(frozen=True)
class Fleet:
    """The five input tables. Duplicate rows are possible; only ``machines`` has a unique key."""

    telemetry: DataFrame
    machine_errors: DataFrame
    maint: DataFrame
    failures: DataFrame
    machines: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by feed name, selecting only each feed's source columns."""
        return {
            feed: getattr(self, feed).select(*columns)
            for feed, columns in FEED_COLUMNS.items()
        }

    def map_histories(self, transform: Callable[[DataFrame], DataFrame]) -> Fleet:
        """Apply ``transform`` to the four timestamped tables, leaving ``machines`` unchanged."""
        return Fleet(
            transform(self.telemetry),
            transform(self.machine_errors),
            transform(self.maint),
            transform(self.failures),
            self.machines,
        )
