"""Restartable writes to a Parquet table.

Every write goes to a new ``commit=...`` directory and becomes visible only once Spark has written
its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so an interrupted job leaves the table
unchanged, and a job can safely read the table it is writing to. Concurrent writers to the same
table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number
from pyspark.sql.types import StructType

from wearcast.session import create_small_dataframe
from wearcast.sources import files

# A keyed table is compacted once a read would have to merge more commits than this.
MAX_COMMITS = 8

_COMMIT = "commit"


class _Commit(NamedTuple):
    number: str
    kind: str
    tag: str
    attempt: str

    @property
    def folder(self) -> str:
        return f"{_COMMIT}={'-'.join(self)}"


class StoredTable:
    """A Parquet table that supports replace, append and, given ``keys``, upsert.

    A write may have a ``tag``, such as a micro-batch ID, that acts as an idempotency key. Writing
    the same tag again is a no-op, so jobs can be safely retried or resumed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
        max_commits: int = MAX_COMMITS,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.schema = schema
        self.max_commits = max_commits

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self._commits())

    def tags(self) -> list[str]:
        """Return commit tags, oldest first, skipping ``fold`` compactions, which change no data."""
        return [commit.tag for commit in self._commits() if commit.kind != "fold"]

    def replace(self, df: DataFrame, tag: str | None = None) -> StoredTable:
        """Replace the contents of the table with ``df``."""
        return self._write(df, "replace", tag)

    def append(self, df: DataFrame, tag: str | None = None) -> StoredTable:
        """Append ``df`` to a table without keys."""
        if self.keys:
            raise ValueError(f"{self.path} has keys; upsert into it instead")
        return self._write(df, "append", tag)

    def upsert(self, df: DataFrame, tag: str | None = None) -> StoredTable:
        """Upsert ``df``, which must have unique keys. The commit contains only these rows."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        self._write(df, "upsert", tag)._fold()
        return self

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first populating it from ``build`` if it does not exist yet."""
        if not self.exists():
            self.replace(build())
        return self.read()

    def read(self, before: str | None = None) -> DataFrame:
        """Read a snapshot of the table, as of now or just prior to the commit tagged ``before``."""
        commits = self._current(before)
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been stored in {self.path}")
            return create_small_dataframe(self.spark, [], self.schema)
        commit_dirs = [commit.folder for commit in commits]
        if not any(commit.kind == "upsert" for commit in commits[1:]):
            return self._merge(commit_dirs, [])
        if not self.keys:
            raise ValueError(f"{self.path} holds upserts; name its keys to read it")
        return self._merge(commit_dirs[:1], commit_dirs[1:])

    def read_for(self, df: DataFrame) -> DataFrame:
        """Read the part of the table that may contain the keys in ``df`` (by default, all of it)."""
        return self.read()

    def read_tag(self, *tags: str) -> DataFrame:
        """Read only the rows written by the commits with the given tags."""
        dirs_by_tag = {commit.tag: commit.folder for commit in self._commits()}
        if unknown_tags := [tag for tag in tags if tag not in dirs_by_tag]:
            raise FileNotFoundError(f"no write tagged {unknown_tags[0]} in {self.path}")
        if not tags:
            return create_small_dataframe(self.spark, [], self.schema)
        return self._merge([dirs_by_tag[tag] for tag in tags], [])

    def compact(self) -> StoredTable:
        """Compact all appends and upserts into one commit, so reads become a plain scan."""
        return self.replace(self.read())

    def _fold(self) -> None:
        if len(self._current()) > self.max_commits:
            self.compact()

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df

    def _current(self, before: str | None = None) -> list[_Commit]:
        """Return the active commits: the latest replace and every commit after it."""
        commits = list(takewhile(lambda commit: commit.tag != before, self._commits()))
        start = max(
            (i for i, commit in enumerate(commits) if commit.kind == "replace"),
            default=0,
        )
        return commits[start:]

    def _merge(self, base_dirs: Sequence[str], update_dirs: Sequence[str]) -> DataFrame:
        """Read ``base_dirs`` and upsert the latest row per key from ``update_dirs``."""
        df = self._scan(base_dirs)
        if update_dirs:
            newest_first = Window.partitionBy(*self.keys).orderBy(col(_COMMIT).desc())
            updates_df = self._scan(update_dirs)
            latest_df = updates_df.withColumn(
                "_age", row_number().over(newest_first)
            ).filter("_age = 1")
            df = latest_df.drop("_age").unionByName(self._without(df, updates_df))
        return df.drop(_COMMIT)

    def _without(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return df.join(updates_df, self.keys, "left_anti")

    def _commits(self) -> list[_Commit]:
        names = files.list_completed_dirs(self.spark, self.path, f"{_COMMIT}=*")
        return [_Commit(*name.removeprefix(f"{_COMMIT}=").split("-")) for name in names]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str | None,
        apply_layout: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StoredTable:
        commits = self._commits()
        tag = tag or f"write{len(commits)}"
        if not re.fullmatch(r"\w+", tag, re.ASCII):
            raise ValueError(
                f"a tag may hold only letters, digits and underscores: {tag!r}"
            )
        if all(commit.tag != tag for commit in commits):
            commit = _Commit(f"{len(commits):08d}", kind, tag, uuid.uuid4().hex[:8])
            writer = (apply_layout or self._arranged)(df).write
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            writer.parquet(
                f"{self.path}/{commit.folder}", partitionBy=self.partition_by or None
            )
            self.schema = df.schema
        return self

    def _scan(self, commit_dirs: Sequence[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        root = files.escape_glob(self.path)
        return reader.parquet(*(f"{root}/{commit_dir}" for commit_dir in commit_dirs))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    return StoredTable(df.sparkSession, path).replace(df).read()
