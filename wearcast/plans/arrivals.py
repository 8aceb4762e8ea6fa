"""Upsert rows from incoming CSV files into the stored readings and the machine registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from wearcast.operators import running_totals
from wearcast.operators.reshape import union_all
from wearcast.schema import KEYS, MACHINE, SENSORS, get_feed_schema
from wearcast.session import create_small_dataframe
from wearcast.sources.daily_table import DailyTable
from wearcast.sources.landing import LINE_ORIGIN, Staging, accepted_rows
from wearcast.sources.stored_table import StoredTable

_ATTRIBUTES = ["model", "age"]


class ReadingStore:
    """Mean readings per machine and timestamp, updated incrementally from incoming files.

    The table stores sums and counts, so readings are weighted equally regardless of arrival order
    or batching. Each ``file_id`` is staged once, and each staged load is merged under its own tag,
    so rerunning a completed or interrupted merge never double-counts a file.
    """

    _ORIGINS = ["stored_readings", "arrived_readings"]

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = self._sum_up(
            create_small_dataframe(spark, [], get_feed_schema("telemetry")), ""
        ).schema
        self._totals = DailyTable(spark, f"{path}/totals", KEYS, schema)
        self._staging = Staging(spark, f"{path}/staging")

    def start_from(self, readings: DataFrame) -> ReadingStore:
        """Initialise the store from ``readings``; do nothing if it already exists."""
        if not self._totals.exists():
            self._totals.replace_by_totals(
                readings, self._aggregates("stored_readings")
            )
        return self

    def merge(self, files: DataFrame) -> ReadingStore:
        """Merge the readings from the telemetry files in ``files``."""
        self._staging.load(files.filter(col("feed") == "telemetry"))
        merged_tags = set(self._totals.tags())
        for load_id in self._staging.loads():
            if f"staged_{load_id}" not in merged_tags:
                batch_totals = self._sum_up(
                    self._staging.feed("telemetry", load_id), "arrived_readings"
                )
                updated_totals = running_totals.add_stored_totals(
                    self._totals, batch_totals
                )
                self._totals.upsert(updated_totals, f"staged_{load_id}")
        return self

    def read(self) -> DataFrame:
        """Return sensor means and reading counts by source for each machine and timestamp."""
        return self._totals.read().select(
            *KEYS, *running_totals.means_from_totals(SENSORS), *self._ORIGINS
        )

    def _sum_up(self, readings: DataFrame, source: str) -> DataFrame:
        return readings.groupBy(*KEYS).agg(*self._aggregates(source))

    def _aggregates(self, source: str) -> list[Column]:
        source_counts = [
            count_if(lit(name == source)).alias(name) for name in self._ORIGINS
        ]
        return [*running_totals.sum_and_count_aggregates(SENSORS), *source_counts]


def get_latest_per_machine(*registry_dfs: DataFrame) -> DataFrame:
    """Return each machine's latest record by arrival; rows without a source file rank oldest."""
    latest = F.max(struct(*LINE_ORIGIN, *_ATTRIBUTES)).alias("latest")
    return (
        union_all(registry_dfs).groupBy(MACHINE).agg(latest).select(MACHINE, "latest.*")
    )


class MachineRegistry:
    """Machine dimension table with one row per machine, upserted from incoming files.

    Each row records its source file and line and is only overwritten by a later record, so
    applying files is idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, [MACHINE])

    def start_from(self, machines: DataFrame) -> MachineRegistry:
        """Initialise the registry from ``machines``; do nothing if it already exists."""
        lineage_types = {
            "arrived_at": "timestamp_ntz",
            "file_id": "long",
            "line_no": "long",
        }
        null_lineage = [
            lit(None).cast(dtype).alias(name) for name, dtype in lineage_types.items()
        ]
        self._table.read_or_build(
            lambda: machines.select(MACHINE, *null_lineage, *_ATTRIBUTES)
        )
        return self

    def apply(self, files: DataFrame) -> MachineRegistry:
        """Upsert the records from the machine registry files in ``files``."""
        lineage = struct(*LINE_ORIGIN)
        existing_df = self._table.read().select(MACHINE, lineage.alias("known"))
        latest_df = get_latest_per_machine(accepted_rows(files, "machines")).join(
            existing_df, MACHINE, "left"
        )
        is_newer = isnull("known") | (lineage > col("known"))
        self._table.upsert(latest_df.filter(is_newer).drop("known"))
        return self

    def read(self) -> DataFrame:
        """Return each machine's attributes and the ID of the file that last set them."""
        return self._table.read().select(MACHINE, *_ATTRIBUTES, "file_id")

    def compare_with(self, machines: DataFrame) -> DataFrame:
        """Flag each registry row as ``inserted``, ``updated`` or ``kept`` versus ``machines``."""
        attributes = struct(*_ATTRIBUTES)
        outcome = (
            when(isnull("before"), "inserted")
            .when(attributes == col("before"), "kept")
            .otherwise("updated")
        )
        baseline_df = machines.select(MACHINE, attributes.alias("before"))
        joined_df = self.read().join(baseline_df, MACHINE, "left")
        return joined_df.withColumn("outcome", outcome).drop("before")
