"""The continuous-training job: ingest, profile, validate, train, evaluate, publish if blessed.

Each step caches its output in a directory named after a fingerprint of its dependencies, and is
skipped if that output exists. An interrupted run therefore resumes, a rerun neither recomputes nor
republishes anything, and any change to the data or settings starts a new run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, xxhash64

from wearcast.ml.store import ModelStore
from wearcast.ml.training import Learner, outcomes
from wearcast.operators import metrics, validation
from wearcast.operators.gates import judge
from wearcast.operators.reshape import union_events
from wearcast.operators.splits import split_by_time
from wearcast.operators.statistics import (
    PROFILE_STATS,
    histograms,
    summarize,
    summarize_text,
)
from wearcast.plans.features import build_labelled_table
from wearcast.plans.trainer import load_or_fit
from wearcast.schema import FEED_COLUMNS, SENSORS, Fleet
from wearcast.session import run_concurrently, create_small_dataframe
from wearcast.sources.csv_folders import locate_feed, read_csv_feed
from wearcast.sources.examples import ExampleStore
from wearcast.sources.settings import MONTHLY_FOLDS, Fold, Gate, Rule
from wearcast.sources.stored_table import StoredTable

_SUMMARY_SCHEMA = (
    "input_rows bigint, quarantined_rows bigint, feature_rows bigint, train_rows bigint, "
    "test_rows bigint, accuracy double, f1_macro double, blessed boolean"
)


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def _checksum(rows: DataFrame) -> DataFrame:
    """Return the row count and an order-independent checksum of ``rows``."""
    null_flags = [isnull(name) for name in rows.columns]
    row_hash = xxhash64(*rows.columns, *null_flags).cast("decimal(38, 0)")
    return rows.agg(count("*").alias("row_count"), F.sum(row_hash).alias("checksum"))


class _IngestedFeed(NamedTuple):
    rows: DataFrame
    row_count: int
    checksum: Decimal | None


def _ingest(
    spark: SparkSession, input_dir: str, run_dir: str, multi_line: bool, feed: str
) -> _IngestedFeed:
    """Convert a CSV feed to Parquet, cached by file paths, sizes and modification times."""
    file_listing = spark.read.format("binaryFile").load(
        locate_feed(spark, input_dir, feed)
    )
    cache_dir = f"{run_dir}/inputs/{feed}-{_digest(_checksum(file_listing.drop('content')).first())}"
    read_feed = partial(read_csv_feed, spark, input_dir, feed, multi_line)
    feed_df = StoredTable(spark, f"{cache_dir}/rows").read_or_build(read_feed)
    checksum = StoredTable(spark, f"{cache_dir}/checksum").read_or_build(
        partial(_checksum, feed_df)
    )
    return _IngestedFeed(feed_df, *checksum.first())


class _PipelineRun:
    """Post-ingestion pipeline steps for one snapshot of the data and settings."""

    def __init__(
        self,
        inputs: Mapping[str, _IngestedFeed],
        run_dir: str,
        rules: Sequence[Rule],
        fold: Fold,
        learner: Learner,
    ) -> None:
        self.fleet = Fleet(**{name: feed.rows for name, feed in inputs.items()})
        self.spark = self.fleet.telemetry.sparkSession
        self.input_rows = sum(feed.row_count for feed in inputs.values())
        self.rules = rules
        self.fold = fold
        self.learner = learner

        input_checksums = [(feed.row_count, feed.checksum) for feed in inputs.values()]
        fingerprint = _digest(input_checksums, list(rules), fold, learner.describe())
        self.folder = f"{run_dir}/runs/{fingerprint}"
        self.version = f"{fold.version}_{fingerprint}"
        self.models = ModelStore(self.spark, f"{self.folder}/models")

    def profile(self) -> None:
        """Write statistics for data before and after the training cutoff, and the inferred schema."""
        split_col = split_by_time(self.fold.train_end)
        readings = self.fleet.telemetry.withColumn("split", split_col)
        events = union_events(self.fleet).withColumn("split", split_col)
        self._step("statistics", summarize, readings, SENSORS, PROFILE_STATS, ["split"])
        self._step("histograms", histograms, readings, SENSORS, ["split"])
        self._step(
            "text_statistics",
            summarize_text,
            events,
            "category",
            ["table_name", "split"],
        )
        self._step("schema", validation.infer_schema, self.fleet.tables())

    def bless(self, gates: Sequence[Gate]) -> DataFrame:
        """Validate, train and evaluate; return a one-row summary with the ``blessed`` flag."""
        return self._step(f"blessing-{_digest(*gates)}", self._summary, gates)

    def _step(
        self, name: str, build_fn: Callable[..., DataFrame], *args: object
    ) -> DataFrame:
        table = StoredTable(self.spark, f"{self.folder}/{name}")
        return table.read_or_build(partial(build_fn, *args))

    def _quarantine(self) -> DataFrame:
        invalid_df = self._step(
            "quarantine", validation.invalid_rows, self.fleet, self.rules
        )
        self._step(
            "anomalies", validation.anomaly_report, self.fleet, self.rules, invalid_df
        )
        return invalid_df

    def _examples(self) -> ExampleStore:
        labelled_df = build_labelled_table(
            validation.valid_rows(self.fleet, self.rules)
        )
        labelled_df = labelled_df.withColumn(
            "split", self.fold.side().otherwise("unused")
        )
        examples = ExampleStore(
            self.spark, f"{self.folder}/examples", labelled_df.schema
        )
        examples.read_or_build(lambda: labelled_df)
        return examples

    def _train_and_test(self, examples: ExampleStore) -> DataFrame:
        model = load_or_fit(
            examples.read_split("train"), self.models, self.version, self.learner
        )
        return metrics.class_metrics(
            outcomes(model, examples.read_split("test"), self.version)
        )

    def _summary(self, gates: Sequence[Gate]) -> DataFrame:
        quarantined_df = self._quarantine()
        examples = self._examples()
        class_metrics = self._step("class_metrics", self._train_and_test, examples)
        model_metrics = self._step("metrics", metrics.model_metrics, class_metrics)
        gate_results = self._step(
            f"gates-{_digest(*gates)}", judge, model_metrics, class_metrics, gates
        )

        split_counts = [count_if(col("split") == name) for name in ("train", "test")]
        row_counts = examples.read().agg(count("*"), *split_counts).first()
        scores = model_metrics.select("accuracy", "f1_macro").first()
        blessed = scores is not None and gate_results.filter(~col("passed")).isEmpty()
        summary = (
            self.input_rows,
            quarantined_df.count(),
            *row_counts,
            *(scores or (None, None)),
            blessed,
        )
        return create_small_dataframe(self.spark, [summary], _SUMMARY_SCHEMA)


def validate_train_publish(
    spark: SparkSession,
    input_dir: str,
    run_dir: str,
    serving_dir: str,
    rules: Sequence[Rule],
    gates: Sequence[Gate],
    fold: Fold = MONTHLY_FOLDS[-1],
    learner: Learner = Learner(),
    multi_line: bool = False,
) -> DataFrame:
    """Run the job on the CSV feeds in ``input_dir`` and return a one-row summary.

    Rows that violate ``rules`` are quarantined before the features are built. The learner's
    optional transform applies to both training and scoring. The model is published to
    ``serving_dir`` only if it was evaluated and passed all ``gates``.
    """
    ingest = partial(_ingest, spark, input_dir, run_dir, multi_line)
    ingest_tasks = [partial(ingest, feed) for feed in FEED_COLUMNS]
    inputs = dict(zip(FEED_COLUMNS, run_concurrently(spark, ingest_tasks)))
    run = _PipelineRun(inputs, run_dir, rules, fold, learner)
    summary, _ = run_concurrently(spark, [partial(run.bless, gates), run.profile])

    serving_store = ModelStore(spark, serving_dir)
    if summary.first()["blessed"] and run.version not in serving_store:
        serving_store.save(run.models.load(run.version), run.version)
    return summary.withColumn(
        "published", col("blessed") & lit(run.version in serving_store)
    )
