"""Assign labelled examples to training and test sets.

Splits are applied after feature engineering. Splitting raw readings would leave gaps in the
rolling windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from wearcast.functions import values
from wearcast.functions.time import timestamp_ntz_literal
from wearcast.functions.values import make_struct, make_struct_array
from wearcast.schema import KEYS, LABEL, TIME, VERSION
from wearcast.sources.settings import MONTHLY_FOLDS, Fold

TRAIN_END = MONTHLY_FOLDS[-1].train_end
EVAL_START = MONTHLY_FOLDS[-1].test_start

_HASH_BUCKETS = 2**32


def split_by_time(
    train_end: datetime = TRAIN_END, eval_start: datetime | None = None
) -> Column:
    """Assign ``train`` before ``train_end``, ``eval`` from ``eval_start``, and null in between."""
    time = col(TIME)
    return when(time < timestamp_ntz_literal(train_end), "train").when(
        time >= timestamp_ntz_literal(eval_start or train_end), "eval"
    )


def split_at_random(
    test_share: float = 0.2, seed: int = 42, keys: Sequence[str] = KEYS
) -> Column:
    """Assign ``train`` or ``test`` by a seeded key hash, independent of order and partitioning."""
    hash_bucket = pmod(xxhash64(lit(seed), *keys), lit(_HASH_BUCKETS))
    return when(hash_bucket < test_share * _HASH_BUCKETS, "test").otherwise("train")


def split_by_hash(
    train_parts: int = 2, eval_parts: int = 1, keys: Sequence[str] = KEYS
) -> Column:
    """Assign ``train`` or ``eval`` by key hash alone, so late data never changes a row's split."""
    hash_bucket = pmod(
        xxhash64(*map(values.column, keys)), lit(train_parts + eval_parts)
    )
    return when(hash_bucket < train_parts, "train").otherwise("eval")


def explode_folds(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Emit each row once per fold that uses it, with ``fold`` and ``split``, without a shuffle."""
    assignments = make_struct_array(
        "fold bigint, split string", [(fold.fold, fold.side()) for fold in folds]
    )
    return df.select(inline(assignments), "*").filter(isnotnull("split"))


def count_per_fold(
    df: DataFrame, folds: Sequence[Fold], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``train_rows`` and ``test_rows`` per fold and group in a single pass."""

    def build_fold_row(fold: Fold) -> tuple:
        counts = count_if(fold.in_train()), count_if(fold.in_test())
        return fold.fold, fold.version, timestamp_ntz_literal(fold.test_end), *counts

    fold_schema = f"fold bigint, {VERSION} string, test_end timestamp_ntz"
    fold_counts = make_struct_array(
        f"{fold_schema}, train_rows bigint, test_rows bigint",
        map(build_fold_row, folds),
    )
    return df.groupBy(*by).agg(fold_counts.alias("folds")).select(*by, inline("folds"))


def class_balance(labelled_df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return each class's row count and share per fold and split, including zero counts."""
    split_counts = array(
        make_struct(split="train", row_count=col("train_rows")),
        make_struct(split="test", row_count=col("test_rows")),
    )
    split_window = Window.partitionBy("fold", "split")
    return (
        count_per_fold(labelled_df, folds, [LABEL])
        .select("fold", LABEL, "test_end", inline(split_counts))
        .select(
            "fold",
            "split",
            LABEL,
            (row_number().over(split_window.orderBy(LABEL)) - 1).alias("label"),
            "test_end",
            "row_count",
            try_divide("row_count", F.sum("row_count").over(split_window)).alias(
                "class_share"
            ),
        )
    )


def align_one_hot_columns(
    df: DataFrame, folds: Sequence[Fold], category_col: str
) -> DataFrame:
    """List the one-hot columns each fold's splits must share, with the count of ones per split."""
    position = row_number().over(Window.partitionBy("fold").orderBy(category_col)) - 1
    return (
        count_per_fold(df.filter(isnotnull(category_col)), folds, [category_col])
        .filter(col("train_rows") + col("test_rows") > 0)
        .select(
            "fold",
            concat(lit(f"{category_col}_"), category_col).alias("column_name"),
            position.alias("column_no"),
            col("train_rows").alias("train_ones"),
            col("test_rows").alias("test_ones"),
        )
    )
