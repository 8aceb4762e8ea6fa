"""Streaming queries. Rerunning with the same ``output_dir`` processes only new files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearcast.ml.store import ModelStore
from wearcast.ml.training import Learner
from wearcast.plans.refresh import LabelledStore
from wearcast.plans.trainer import fit_and_save
from wearcast.schema import KEYS, VERSION
from wearcast.session import new_shared_path
from wearcast.sources.settings import get_latest_fold, read_folds, read_rules
from wearcast.sources.tables import read_fleet, stream_fleet, stream_table
from wearcast.streaming import features, ingest, monitoring, scoring
from wearcast.streaming.retraining import Retrainer


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming CSV files into staging tables exactly once; return the ledger."""
    files = stream_table(spark, data_dir, "csv_files")
    return ingest.ingest_files(files, output_dir or new_shared_path(spark, "ingest"))


def stream_batch_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update a data quality report per delivery day and sensor as readings arrive."""
    readings = stream_table(spark, data_dir, "telemetry")
    rules = read_rules(spark, data_dir)
    return ingest.update_quality_report(
        readings, rules, output_dir or new_shared_path(spark, "quality")
    )


def stream_mean_3h(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the 3-hour sensor means from new and late-arriving readings."""
    readings = stream_table(spark, data_dir, "telemetry")
    return features.update_bucket_means(
        readings, output_dir or new_shared_path(spark, "means")
    )


def stream_telemetry_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the rolling sensor features, correcting for late-arriving readings."""
    readings = stream_table(spark, data_dir, "telemetry")
    return features.update_sensor_features(
        readings, output_dir or new_shared_path(spark, "features")
    )


def stream_latest_replacement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each component's latest replacement as maintenance records arrive."""
    maint = stream_table(spark, data_dir, "maint")
    return features.update_latest_replacements(
        maint, output_dir or new_shared_path(spark, "replaced")
    )


def stream_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = Learner(),
) -> DataFrame:
    """Score a stream of feature rows, beginning at the start of the latest fold's test period.

    The fold's model is trained and saved on the first call. Later calls refresh and rescore only
    the feature rows affected by new or late-arriving data.
    """
    output_dir = output_dir or new_shared_path(spark, "scoring")
    fold = get_latest_fold(read_folds(spark, data_dir))
    labelled_store = LabelledStore(spark, f"{output_dir}/labelled")
    load_fleet = partial(read_fleet, spark, data_dir)
    state_dir = f"{output_dir}/arrivals"
    scoring.refresh_on_arrival(
        labelled_store, stream_fleet(spark, data_dir), load_fleet, state_dir
    )

    model_store = ModelStore(spark, f"{output_dir}/models")
    if fold.version not in model_store:
        train_df = labelled_store.rows.read_until(fold.train_end.date()).filter(
            fold.in_train()
        )
        fit_and_save(train_df, model_store, fold.version, learner)
    model = model_store.load(fold.version) if fold.version in model_store else None

    feature_stream = scoring.stream_feature_changes(
        labelled_store.rows, fold.test_start, f"{output_dir}/inbox"
    )
    # Use separate state until a model exists, so that earlier rows are scored once one is trained.
    state_dir = output_dir if model is not None else f"{output_dir}/untrained"
    scores = scoring.score_stream(feature_stream, model, fold.version, state_dir)
    return scores.select(*KEYS, VERSION, "predicted")


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline_days: int = monitoring.BASELINE_DAYS,
    max_drop: float = monitoring.MAX_F1_DROP,
) -> DataFrame:
    """Update daily metrics per model version as predictions are logged, and flag degradation."""
    scores = stream_table(spark, data_dir, "score_log")
    state_dir = output_dir or new_shared_path(spark, "monitor")
    return monitoring.monitor_scores(scores, state_dir, baseline_days, max_drop)


def retrain_on_arrival(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = Learner(),
) -> DataFrame:
    """Validate incoming CSV files, ingest the valid ones and retrain; return the ledger."""
    fleet = read_fleet(spark, data_dir)
    rules = read_rules(spark, data_dir)
    retrainer = Retrainer(
        fleet, rules, output_dir or new_shared_path(spark, "retraining"), learner
    )
    return retrainer.run(stream_table(spark, data_dir, "csv_files"))
