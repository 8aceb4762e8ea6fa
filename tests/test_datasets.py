from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, count, count_if

from tests.support import (
    assert_same_rows,
    at_hour,
    make_readings,
    collect_sorted_rows,
    run_sql,
)
from wearcast.operators import encoding, splits
from wearcast.queries import datasets
from wearcast.queries.definitions import load_sql_definition
from wearcast.session import create_small_dataframe
from wearcast.sources.settings import Fold, get_latest_fold, next_month_start

FOLD = Fold(3, at_hour(10), at_hour(20), at_hour(30))


@pytest.fixture(scope="module")
def marks(spark):
    return spark.range(30_000).selectExpr(
        "id % 30 AS machineid",
        "TIMESTAMP_NTZ '2015-01-01' + INTERVAL 3 HOUR * (id div 30) AS datetime",
    )


@pytest.mark.parametrize(
    ("moment", "expected"),
    [
        (datetime(2015, 12, 31, 1), datetime(2016, 1, 1, 1)),
        (datetime(2015, 1, 31), datetime(2015, 2, 1)),
        (datetime(2015, 11, 1, 0, 0, 5), datetime(2015, 12, 1, 0, 0, 5)),
    ],
)
def test_next_month_start(moment, expected):
    assert next_month_start(moment) == expected


def test_fold_version_ordering_and_validation():
    assert FOLD.version == "v_3_20150301"
    tied_fold = Fold(2, at_hour(10), at_hour(11), at_hour(99))
    earlier_fold = Fold(9, at_hour(9), at_hour(20), at_hour(30))
    assert get_latest_fold([tied_fold, FOLD, earlier_fold]) == FOLD
    with pytest.raises(ValueError, match="train first"):
        Fold(1, at_hour(10), at_hour(5), at_hour(30))


def test_explode_folds_handles_boundary_timestamps(spark):
    readings_df = make_readings(spark, [(h, 1.0) for h in (9, 10, 20, 30)])
    folds_df = splits.explode_folds(readings_df, [FOLD])
    expected = [(3, at_hour(9), "train"), (3, at_hour(20), "test")]
    assert collect_sorted_rows(folds_df, "fold", "datetime", "split") == expected
    assert splits.explode_folds(readings_df, []).isEmpty()


@pytest.mark.parametrize(
    ("split", "share"), [(splits.split_at_random, 0.2), (splits.split_by_hash, 1 / 3)]
)
def test_holdout_fraction_matches_target_overall_and_per_machine(marks, split, share):
    holdout_count_expr = count_if(col("split") != "train")
    counts_df = (
        marks.withColumn("split", split())
        .rollup("machineid")
        .agg(count("*"), holdout_count_expr)
    )
    for _, row_count, holdout_count in counts_df.collect():
        assert abs(holdout_count - share * row_count) <= 2 * math.sqrt(row_count)


def test_random_split_depends_on_seed_not_partitioning(marks):
    def collect_test_rows(df, seed):
        return set(
            collect_sorted_rows(df.filter(splits.split_at_random(seed=seed) == "test"))
        )

    baseline = collect_test_rows(marks, 42)
    assert collect_test_rows(marks.repartition(7), 42) == baseline
    assert len(collect_test_rows(marks, 43) & baseline) == pytest.approx(
        0.2 * len(baseline), rel=0.15
    )


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (datasets.random_split, "failure_labels"),
        (datasets.hash_split, "labeled_features"),
    ],
)
def test_split_preserves_all_rows(spark, awkward_dir, query, source):
    result = query(spark, awkward_dir).toArrow()
    assert len(result["split"].unique()) == 2
    assert_same_rows(
        result.drop(["split"]), run_sql(awkward_dir, load_sql_definition(source))
    )


def test_writing_splits_overwrites_existing_data(
    spark, awkward_dir, learnable_dir, tmp_path
):
    datasets.split_store_read(spark, awkward_dir, str(tmp_path))
    assert {path.name for path in tmp_path.glob("*/split=*")} == {
        "split=train",
        "split=eval",
    }
    rewritten_df = datasets.split_store_read(spark, learnable_dir, str(tmp_path))
    assert_same_rows(
        rewritten_df, run_sql(learnable_dir, load_sql_definition("split_store_read"))
    )


def test_label_encoding_round_trips(spark, many_partitions):
    names = [
        "none",
        "",
        "\U0001f527",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "Comp1",
        "none",
    ]
    df = create_small_dataframe(spark, [(name,) for name in names], "failure string")
    dictionary_df = encoding.build_label_dictionary(df)
    assert collect_sorted_rows(dictionary_df, "label", "failure") == list(
        enumerate(sorted(set(names)))
    )
    encoded_df = encoding.encode_labels(df, dictionary_df).select("label")
    assert_same_rows(
        encoding.decode_labels(encoded_df, dictionary_df).select("failure"), df
    )


def test_aligns_columns_of_separately_encoded_datasets(spark):
    def one_hot_encode(*models):
        df = create_small_dataframe(
            spark, [(model,) for model in models], "model string"
        )
        return encoding.one_hot(df, "model", encoding.collect_levels(df, "model"))

    train_df, test_df = encoding.align_columns(
        one_hot_encode("b", "a.1"), one_hot_encode("c", None)
    )
    assert train_df.columns == test_df.columns == ["model_a.1", "model_b", "model_c"]
    assert collect_sorted_rows(train_df) == [(0, 1, 0), (1, 0, 0)]
    assert collect_sorted_rows(test_df) == [(0, 0, 0), (0, 0, 1)]
