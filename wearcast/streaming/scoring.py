"""Score feature rows with a saved model as they are inserted or updated."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import IntegerType, StructType

from wearcast.functions.time import timestamp_ntz_literal
from wearcast.ml.stages import SCORE_TYPES
from wearcast.ml.training import predict
from wearcast.plans.refresh import LabelledStore, union_arrival_keys
from wearcast.schema import KEYS, LABEL, TIME, VERSION, Fleet
from wearcast.sources import files
from wearcast.sources.daily_table import DailyTable
from wearcast.sources.stored_table import StoredTable
from wearcast.streaming.batches import process_available

REVISION = "revision"


def refresh_on_arrival(
    labelled_store: LabelledStore,
    fleet_streams: Fleet,
    load_fleet: Callable[[], Fleet],
    state_dir: str,
) -> None:
    """Refresh ``labelled_store`` for each micro-batch of the event feeds in ``fleet_streams``.

    ``load_fleet`` must reload the full tables so that they include the current batch.
    """
    refresh_results = []

    def refresh(arrival_keys: DataFrame, tag: str | None = None) -> None:
        refresh_results.append(labelled_store.refresh(load_fleet(), arrival_keys))

    process_available(union_arrival_keys(fleet_streams), state_dir, refresh)
    if not refresh_results:
        # The machines table may have changed even if no new events arrived.
        refresh(union_arrival_keys(load_fleet()).limit(0))


def stream_feature_changes(
    features: DailyTable, start: datetime, changelog_dir: str
) -> DataFrame:
    """Stream the rows at or after ``start`` from each new commit to ``features``.

    A row's ``revision`` is the index of its commit, so an updated row supersedes the original.
    """
    changelog = StoredTable(features.spark, changelog_dir)
    published_tags = set(changelog.tags())
    for revision, tag in enumerate(features.tags()):
        if tag not in published_tags:
            recent_df = features.read_tag(tag, since=start.date())
            changes_df = recent_df.filter(
                col(TIME) >= timestamp_ntz_literal(start)
            ).drop(LABEL)
            changelog.append(changes_df.withColumn(REVISION, lit(revision)), tag)
    schema = StructType([field for field in features.schema if field.name != LABEL])
    reader = features.spark.readStream.schema(schema.add(REVISION, IntegerType()))
    return reader.parquet(f"{files.escape_glob(changelog_dir)}/*")


def score_stream(
    features: DataFrame, model: PipelineModel | None, version: str, state_dir: str
) -> DataFrame:
    """Score a feature stream, append to a stored table and return the latest score per key."""
    scores = predict(model, features, [*KEYS, REVISION]).withColumn(
        VERSION, lit(version)
    )
    table = StoredTable(
        features.sparkSession, f"{state_dir}/predictions", schema=scores.schema
    )
    process_available(scores, state_dir, table.append)
    latest_score = max_by(struct(VERSION, *SCORE_TYPES), REVISION).alias("newest")
    return table.read().groupBy(*KEYS).agg(latest_score).select(*KEYS, "newest.*")
