"""A keyed table partitioned by day, for state that grows over time."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    col,
    date_add,
    date_sub,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from wearcast.schema import MACHINE, TIME
from wearcast.session import create_small_dataframe
from wearcast.sources import files
from wearcast.sources.stored_table import MAX_COMMITS, StoredTable

DAY = "day"
MACHINE_DAY = [MACHINE, DAY]

# Number of 64-bit words in the (series, day) bitmap used by ``split_by_day_overlap``.
_BITMAP_WORDS = 2**18
# A day with more rows than this is salted so that multiple tasks aggregate it.
_ROWS_PER_SHARE = 500_000


def with_day(df: DataFrame) -> DataFrame:
    """Add a ``day`` column with the date of each row's timestamp."""
    return df.withColumn(DAY, col(TIME).cast("date"))


def collect_days(df: DataFrame) -> list[date]:
    """Collect the sorted distinct days in ``df``; the date range bounds the result size."""
    dated_df = df if DAY in df.columns else with_day(df)
    return sorted(day for [day] in dated_df.select(DAY).distinct().collect())


def expand_machine_days(
    machine_days: DataFrame, before: int = 0, after: int = 0
) -> DataFrame:
    """Expand (machine, day) pairs ``before`` days back and ``after`` days ahead, and deduplicate."""
    expanded_day = explode(sequence(date_sub(DAY, before), date_add(DAY, after))).alias(
        DAY
    )
    return (
        machine_days.select(*MACHINE_DAY)
        .distinct()
        .select(MACHINE, expanded_day)
        .distinct()
    )


def split_by_day_overlap(
    df: DataFrame, other_df: DataFrame, series: Sequence[str] = (MACHINE,)
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``other_df`` on series and day, and rows that cannot.

    Only a fixed-size bitmap (a single-hash Bloom filter) is broadcast, and ``df`` is not shuffled.
    False positives in the first result increase as the bitmap fills; there are no false negatives.
    """

    def get_bit_position(input_df: DataFrame) -> tuple[Column, Column]:
        day = col(TIME if TIME in input_df.columns else DAY).cast("date")
        key_hash = xxhash64(
            day, *(col(name).cast(df.schema[name].dataType) for name in series)
        )
        return pmod(key_hash, lit(_BITMAP_WORDS)), shiftrightunsigned(
            key_hash, 58
        ).cast("int")

    word, bit = get_bit_position(other_df)
    set_bits = other_df.select(word.alias("_word"), bit.alias("_bit"))
    bitmap = broadcast(
        set_bits.groupBy("_word").agg(expr("bit_or(shiftleft(1L, _bit)) _bits"))
    )
    word, bit = get_bit_position(df)
    is_bit_set = (word == col("_word")) & (bit_get("_bits", bit) == 1)
    return df.join(bitmap, is_bit_set, "left_semi"), df.join(
        bitmap, is_bit_set, "left_anti"
    )


class DailyTable(StoredTable):
    """A stored table partitioned by day, whose ``keys`` include the timestamp.

    Reading specific days opens only their partitions. A partition that spans more than
    ``max_commits`` commits is compacted into one, without rewriting other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        max_commits: int = MAX_COMMITS,
    ) -> None:
        super().__init__(spark, path, keys, [DAY], schema, max_commits)
        self._listed: dict[str, list[date]] = {}

    def read(
        self, before: str | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read ``days`` (default: all) from the latest snapshot, or from ``before`` a tagged commit."""
        partition_dirs = self._layers(before, days).values()
        if not partition_dirs:
            return create_small_dataframe(self.spark, [], self.schema)
        delta_dirs = [directory for dirs in partition_dirs for directory in dirs[1:]]
        return self._merge([dirs[0] for dirs in partition_dirs], delta_dirs).drop(DAY)

    def read_until(self, end_date: date) -> DataFrame:
        """Read all partitions up to and including ``end_date``."""
        return self.read(
            days=[day for day in self._layers(None, None) if day <= end_date]
        )

    def read_for(self, df: DataFrame) -> DataFrame:
        """Read the rows that match ``df`` on series and day, possibly with false positives."""
        return self._split(self.read(days=collect_days(df)), df)[0]

    def replace_by_totals(
        self, df: DataFrame, agg_exprs: Sequence[Column]
    ) -> DailyTable:
        """Overwrite the table with ``df`` aggregated by key, using a single shuffle."""
        dated_df = with_day(df)
        max_daily_rows = (
            dated_df.groupBy(DAY).count().agg(F.max("count")).first()[0] or 0
        )
        salt = pmod(xxhash64(*self.keys), lit(max_daily_rows // _ROWS_PER_SHARE + 1))
        salted_df = dated_df.withColumn("_share", salt).repartition(DAY, "_share")
        aggregated_df = (
            salted_df.groupBy(DAY, "_share", *self.keys)
            .agg(*agg_exprs)
            .drop(DAY, "_share")
        )

        def sort_within_partitions(output_df: DataFrame) -> DataFrame:
            return with_day(output_df).sortWithinPartitions(DAY, *self.keys)

        return self._write(aggregated_df, "replace", None, sort_within_partitions)

    def read_tag(self, *tags: str, since: date | None = None) -> DataFrame:
        """Read only the rows committed with ``tags``, optionally for days on or after ``since``."""
        df = super().read_tag(*tags)
        # Empty commits have no partition directories, so the partition column may be missing.
        if since is not None and DAY in df.columns:
            df = df.filter(col(DAY) >= since)
        return df.drop(DAY)

    def _fold(self) -> None:
        if len(self._commits()) > self.max_commits:
            dirs_by_day = self._layers(None, None)
            if days_to_compact := [
                day for day in dirs_by_day if len(dirs_by_day[day]) > self.max_commits
            ]:
                self._write(self.read(days=days_to_compact), "fold", None)

    def _split(self, df: DataFrame, other_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return split_by_day_overlap(
            df, other_df, [name for name in self.keys if name != TIME]
        )

    def _without(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        candidates_df, unaffected_df = self._split(df, changes_df)
        return super()._without(candidates_df, changes_df).unionByName(unaffected_df)

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        return with_day(df).hint("rebalance", DAY)

    def _layers(
        self, before: str | None, days: Collection[date] | None
    ) -> dict[date, list[str]]:
        """Map each day to the partition directories that hold its rows, oldest first."""
        dirs_by_day = defaultdict(list)
        for commit in self._current(before):
            for day in self._days_in(commit.folder):
                if commit.kind == "fold":
                    dirs_by_day[day].clear()
                dirs_by_day[day].append(f"{commit.folder}/{DAY}={day}")
        return (
            dirs_by_day
            if days is None
            else {day: dirs_by_day[day] for day in days if day in dirs_by_day}
        )

    def _days_in(self, commit_dir: str) -> list[date]:
        """List the days in a completed commit. Commits are immutable, so the listing is cached."""
        if commit_dir not in self._listed:
            paths = files.glob(self.spark, f"{self.path}/{commit_dir}", f"{DAY}=*")
            self._listed[commit_dir] = [
                date.fromisoformat(path.rpartition("=")[2]) for path in paths
            ]
        return self._listed[commit_dir]
