"""Encode and split the labelled table for model training."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearcast.operators import encoding, splits
from wearcast.operators.reshape import union_with_source
from wearcast.operators.rolling import sensor_feature_keys
from wearcast.plans import features
from wearcast.schema import KEYS, LABEL, MACHINE_MODELS
from wearcast.session import materialize, new_shared_path
from wearcast.sources.examples import ExampleStore
from wearcast.sources.settings import MONTHLY_FOLDS, Fold, read_folds
from wearcast.sources.stored_table import overwrite_table
from wearcast.sources.tables import read_fleet

_DATE_PAIRS = tuple((fold.train_end, fold.test_start) for fold in MONTHLY_FOLDS)
_ENCODED_COLUMNS = [
    *KEYS,
    *features.NUMERIC_FEATURES,
    *(f"model_{name}" for name in MACHINE_MODELS),
]


def _load_labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_labelled_table(read_fleet(spark, data_dir))


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    fleet = read_fleet(spark, data_dir)
    return features.build_labels(fleet.telemetry, fleet.failures)


def _load_keys_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    fleet = read_fleet(spark, data_dir)
    keys_df = sensor_feature_keys(fleet.telemetry)
    return features.with_machine_attributes(keys_df, fleet.machines).select(
        *KEYS, "model"
    )


def label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode labels as class indices and save the mapping for decoding predictions."""
    labels_df = materialize(_load_labels(spark, data_dir), "labels")
    label_mapping = overwrite_table(
        encoding.build_label_dictionary(labels_df),
        output_dir or new_shared_path(spark, "classes"),
    )
    return encoding.encode_labels(labels_df, label_mapping)


def feature_one_hot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fold: Fold = MONTHLY_FOLDS[0],
    max_levels: int = encoding.MAX_LEVELS,
) -> DataFrame:
    """Save the machine models seen in the training set and use them to one-hot encode all rows."""
    keys_df = materialize(_load_keys_with_model(spark, data_dir), "marks")
    train_levels = keys_df.filter(fold.in_train()).select("model").dropna().distinct()
    saved_levels = overwrite_table(
        train_levels, output_dir or new_shared_path(spark, "model-levels")
    )
    return encoding.one_hot_array(
        keys_df, "model", encoding.collect_levels(saved_levels, "model", max_levels)
    )


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the one-hot columns each fold's train and test sets must share, flagging any missing."""
    keys_df = _load_keys_with_model(spark, data_dir)
    return splits.align_one_hot_columns(keys_df, read_folds(spark, data_dir), "model")


def time_series_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's train and test sets with non-null numeric features and encoded labels."""
    labelled_df = materialize(_load_labelled_table(spark, data_dir), "labelled")
    encoded_df = (
        encoding.encode_labels(
            labelled_df, encoding.build_label_dictionary(labelled_df)
        )
        .transform(encoding.one_hot, "model", MACHINE_MODELS)
        .fillna(0, features.NUMERIC_FEATURES)
        .select(*_ENCODED_COLUMNS, "label")
    )
    return splits.explode_folds(encoded_df, read_folds(spark, data_dir))


def expanding_train_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's expanding-window train set, with one-hot machine models and text labels."""
    encoded_df = encoding.one_hot(
        _load_labelled_table(spark, data_dir), "model", MACHINE_MODELS
    )
    folds_df = splits.explode_folds(
        encoded_df.select(*_ENCODED_COLUMNS, LABEL), read_folds(spark, data_dir)
    )
    return folds_df.filter(col("split") == "train").drop("split")


def month_bounded_split(
    spark: SparkSession,
    data_dir: str,
    date_pairs: Sequence[tuple[datetime, datetime]] = _DATE_PAIRS,
) -> DataFrame:
    """Return the class balance of each (train end, test start) fold, testing through month end."""
    folds = [
        Fold.until_month_end(fold_id, *pair)
        for fold_id, pair in enumerate(date_pairs, start=1)
    ]
    class_balance = splits.class_balance(_load_labels(spark, data_dir), folds)
    return class_balance.withColumnRenamed("test_end", "month_end")


def random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return a reproducible, unstratified 80/20 train/test split of the keys and labels."""
    return _load_labels(spark, data_dir).withColumn(
        "split", splits.split_at_random(seed=seed)
    )


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled table 2:1 by key hash, so assignments stay stable as the data grows."""
    return _load_labelled_table(spark, data_dir).select(
        splits.split_by_hash().alias("split"), "*"
    )


def split_store_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train and eval splits with a one-day gap to separate directories and read them back."""
    split_col = splits.split_by_time(splits.TRAIN_END, splits.EVAL_START)
    split_df = (
        _load_labelled_table(spark, data_dir)
        .withColumn("split", split_col)
        .dropna(subset="split")
    )
    examples = ExampleStore(spark, output_dir or new_shared_path(spark, "examples"))
    examples.replace(split_df)
    return union_with_source(
        {name: examples.read_split(name) for name in ("train", "eval")}, "split"
    )
