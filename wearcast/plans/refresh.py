"""Incrementally refresh a stored labelled table, at a cost that scales with the incoming data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from wearcast.functions.time import timestamp_ntz_literal
from wearcast.operators import labels
from wearcast.operators.reshape import union_with_source
from wearcast.operators.rolling import Lookback
from wearcast.plans.features import (
    LABELLED_SCHEMA,
    build_feature_table,
    build_labelled_table,
)
from wearcast.schema import KEYS, LABEL, MACHINE, TIME, Fleet
from wearcast.session import materialize
from wearcast.sources.daily_table import (
    DAY,
    MACHINE_DAY,
    DailyTable,
    collect_days,
    split_by_day_overlap,
    expand_machine_days,
    with_day,
)
from wearcast.sources.stored_table import StoredTable

_CALENDAR_SCHEMA = (
    f"{MACHINE} bigint, days array<date>, attributes struct<model: string, age: bigint>"
)


def union_arrival_keys(incoming: Fleet) -> DataFrame:
    """Union ``feed``, machine and timestamp from the four time-series feeds, batch or streaming."""
    timestamped_feeds = {
        feed: df for feed, df in incoming.tables().items() if TIME in df.columns
    }
    return union_with_source(
        {feed: df.select(*KEYS) for feed, df in timestamped_feeds.items()}, "feed"
    )


class LabelledStore:
    """The labelled table, partitioned by day, plus a calendar indexing each machine's days.

    Label windows are row-based, so they can span gaps of any length. The calendar locates a row's
    neighbours across a gap without scanning the partitions in between.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookback: Lookback = Lookback(),
        warning_rows: int = labels.WARNING_ROWS,
    ) -> None:
        self.rows = DailyTable(
            spark, f"{path}/rows", KEYS, StructType.fromDDL(LABELLED_SCHEMA)
        )
        self._calendar = StoredTable(
            spark,
            f"{path}/calendar",
            [MACHINE],
            schema=StructType.fromDDL(_CALENDAR_SCHEMA),
        )
        self._lookback = lookback
        self._warning_rows = warning_rows

    def start_from(self, fleet: Fleet) -> LabelledStore:
        """Initialise the store with a full load of ``fleet``; do nothing if it already exists."""
        if not self.rows.exists():
            labelled_df = build_labelled_table(
                fleet, self._lookback, warning_rows=self._warning_rows
            )
            self.rows.replace(labelled_df)
        if not self._calendar.exists():
            self._calendar.replace(_to_calendar(_get_machine_days(self.rows.read())))
        return self

    def refresh(
        self, fleet: Fleet, arrivals: DataFrame, tag: str | None = None
    ) -> LabelledStore:
        """Upsert rows affected by ``arrivals`` or registry changes, which ``fleet`` must include.

        Only affected machine-days are rebuilt and only changed rows are written. The refresh is
        idempotent, so it is safe to rerun after a completed or interrupted attempt.
        """
        if not self.rows.exists():
            return self.start_from(fleet)
        calendar = self.start_from(fleet)._calendar.read()
        affected_days = materialize(
            self._touched(arrivals, calendar, fleet.machines), "touched"
        )
        if affected_days.isEmpty():
            return self
        rebuilt_df = materialize(self._rebuild(fleet, affected_days), "rebuilt")

        affected_calendar = calendar.join(affected_days, MACHINE, "left_semi")
        stored_days = affected_calendar.select(MACHINE, explode("days").alias(DAY))
        days = _get_machine_days(rebuilt_df).join(stored_days, MACHINE_DAY, "full")
        days = materialize(self._with_roles(days), "days")
        self.rows.upsert(
            self._relabel(rebuilt_df, days.filter("needed"), fleet.failures), tag
        )
        self._calendar.upsert(_to_calendar(days).filter(isnotnull("attributes")), tag)
        return self

    def _touched(
        self, arrivals: DataFrame, calendar: DataFrame, machines: DataFrame
    ) -> DataFrame:
        """Return the machine-days whose features may change."""
        incoming_days = with_day(arrivals).select("feed", *MACHINE_DAY).distinct()
        # A replacement affects the ages in a machine's later rows; a registry update affects all.
        replacement_days = incoming_days.filter(col("feed") == "maint").select(
            *MACHINE_DAY
        )
        registry_df = machines.select(MACHINE, "model", "age")
        changed_machines = (
            calendar.join(registry_df, MACHINE, "left")
            .filter(col("attributes") != struct("model", "age"))
            .select(MACHINE, array_min("days"))
        )
        invalidated_days = (
            replacement_days.union(changed_machines)
            .groupBy(MACHINE)
            .agg(F.min(DAY).alias("since"))
            .join(calendar, MACHINE)
            .select(MACHINE, explode(F.filter("days", lambda day: day >= col("since"))))
        )
        return (
            expand_machine_days(incoming_days, after=self._lookback.days)
            .union(invalidated_days)
            .distinct()
        )

    def _rebuild(self, fleet: Fleet, affected_days: DataFrame) -> DataFrame:
        required_days = expand_machine_days(affected_days, before=self._lookback.days)
        day_filter = _build_day_filter(collect_days(required_days))

        def filter_to_required_days(df: DataFrame) -> DataFrame:
            # Including a few extra days does not change the features of the affected days.
            return split_by_day_overlap(df.filter(day_filter), required_days)[0]

        inputs = replace(
            fleet,
            telemetry=filter_to_required_days(fleet.telemetry),
            machine_errors=filter_to_required_days(fleet.machine_errors),
            maint=fleet.maint.join(
                affected_days.select(MACHINE).distinct(), MACHINE, "left_semi"
            ),
        )
        features = with_day(build_feature_table(inputs, self._lookback))
        return features.join(affected_days, MACHINE_DAY, "left_semi").drop(DAY)

    def _with_roles(self, days: DataFrame) -> DataFrame:
        """Flag the days whose labels may change and the days required to recompute them.

        Each day has at least one row, so a label propagates across at most ``warning_rows`` days.
        """
        window = Window.partitionBy(MACHINE).orderBy(DAY)
        horizon = self._warning_rows
        any_rebuilt = F.max(isnotnull("attributes"))
        return days.withColumns(
            {
                "relabelled": any_rebuilt.over(window.rowsBetween(0, horizon)),
                "needed": any_rebuilt.over(window.rowsBetween(-horizon, horizon)),
            }
        )

    def _relabel(
        self, rebuilt_df: DataFrame, required_days: DataFrame, failures: DataFrame
    ) -> DataFrame:
        """Relabel the rebuilt rows and their neighbours; return only new or changed rows."""
        days = collect_days(required_days)
        stored_df = with_day(self.rows.read(days=days)).join(required_days, MACHINE_DAY)
        # Compute labels on the keys alone, then join the features back.
        keys_df = rebuilt_df.select(*KEYS, lit(True).alias("relabelled"))
        keys_df = keys_df.union(stored_df.select(*keys_df.columns)).groupBy(*KEYS)
        keys_df = keys_df.agg(F.max("relabelled").alias("relabelled"))
        new_labels = labels.label_failures(
            keys_df, failures.filter(_build_day_filter(days)), self._warning_rows
        )
        features = struct(*(name for name in rebuilt_df.columns if name not in KEYS))
        old_df = stored_df.select(
            *KEYS, features.alias("old"), col(LABEL).alias("old_label")
        )
        return (
            new_labels.filter("relabelled")
            .join(rebuilt_df.select(*KEYS, features.alias("new")), KEYS, "left")
            .join(old_df, KEYS, "left")
            .withColumn("new", coalesce("new", "old"))
            .filter(f"NOT (new <=> old AND {LABEL} <=> old_label)")
            .select(*KEYS, "new.*", LABEL)
        )


def _get_machine_days(df: DataFrame) -> DataFrame:
    attributes = struct("model", "age").alias("attributes")
    return with_day(df).select(*MACHINE_DAY, attributes).distinct()


def _to_calendar(machine_days: DataFrame) -> DataFrame:
    days = sort_array(collect_set(DAY)).alias("days")
    return machine_days.groupBy(MACHINE).agg(
        days, F.max("attributes").alias("attributes")
    )


def _build_day_filter(days: Sequence[date]) -> Column:
    """Build a filter for the sorted ``days``, using timestamp ranges for predicate pushdown."""
    ranges = []
    for _, consecutive_days in groupby(
        enumerate(days), lambda pair: pair[1].toordinal() - pair[0]
    ):
        day_starts = [datetime.combine(day, time()) for _, day in consecutive_days]
        start = timestamp_ntz_literal(day_starts[0])
        end = timestamp_ntz_literal(day_starts[-1] + timedelta(days=1))
        ranges.append((col(TIME) >= start) & (col(TIME) < end))
    return _any_of(ranges)


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine ``conditions`` with OR, as a balanced tree to keep the expression shallow."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return _any_of(conditions[:mid]) | _any_of(conditions[mid:])
