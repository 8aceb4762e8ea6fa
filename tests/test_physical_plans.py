"""Regression tests for the physical plans of queries whose inputs are too large to broadcast."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows
from wearcast.functions.time import BUCKET_WIDTH
from wearcast.operators.joins import join_lookup_table
from wearcast.operators.resample import READING_COUNT, mean_per_bucket
from wearcast.operators.rolling import rolling_over_instants
from wearcast.operators.slices import backward_fill, forward_fill
from wearcast.plans.features import build_dual_resolution_table, build_labelled_table
from wearcast.plans.refresh import LabelledStore
from wearcast.queries.catalog import get_all_queries
from wearcast.session import materialize, create_small_dataframe, ensure_parallelism
from wearcast.sources.tables import read_table
from wearcast.streaming.features import _aggregate_earliest


@pytest.fixture
def no_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def plan_of(spark, awkward_dir, no_broadcasts, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 999)

    def explain(query_name: str, run: bool = False) -> str:
        df = get_all_queries()[query_name](spark, awkward_dir)
        if run:
            df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def find_file_scans(plan: str, table_name: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table_name}.parquet" in line
    ]


def extract_window_keys(plan: str) -> list[list[str]]:
    partition_specs = re.findall(
        r"Window \[.*\], \[([^\[\]]*)\], \[[^\[\]]*\]$", plan, re.MULTILINE
    )
    return [re.findall(r"(\w+)#", spec) for spec in partition_specs]


@pytest.mark.parametrize(
    "name",
    [
        "hash_split",
        "expanding_train_sets",
        "days_since_replacement",
        "rolling_reading_stats",
        "errors_before_failure",
        "replacement_flags",
        "roc_auc_gate",
        "business_kpi_gate",
        "batch_drift",
    ],
)
def test_plan_has_no_python_udf_cross_join_single_partition_or_forced_broadcast(
    plan_of, name
):
    forbidden_pattern = (
        r"Python|Pandas|CartesianProduct|NestedLoop|SinglePartition|BroadcastExchange"
    )
    assert not re.findall(forbidden_pattern, plan_of(name))


def test_labelled_table_scans_each_input_once(plan_of):
    plan = plan_of("hash_split")
    for table_name in ["telemetry", "machine_errors", "maint", "failures", "machines"]:
        assert len(find_file_scans(plan, table_name)) == 1
    # Two shuffles for telemetry, two for errors, and one for each remaining table.
    assert plan.count("Exchange") == 7


def test_unmatched_errors_and_failures_each_scan_telemetry_once(plan_of):
    scans = find_file_scans(plan_of("unmatched_events"), "telemetry")
    assert sorted("volt" in scan for scan in scans) == [False, True]


def test_forward_fill_window_is_partitioned_by_machine_and_time_slice(plan_of):
    assert extract_window_keys(plan_of("forward_fill"))[0] == ["machineid", "_slice"]


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    [scan] = find_file_scans(plan_of("entity_time_slice"), "telemetry")
    assert "EqualTo(machineid,1)" in scan and "LessThan(datetime" in scan
    assert "rotate" not in scan
    [scan] = find_file_scans(plan_of("rolling_error_counts"), "telemetry")
    assert "volt" not in scan


def test_ensure_parallelism_repartitions_only_when_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert ensure_parallelism(partitioned_df, "id") is partitioned_df
    assert (
        ensure_parallelism(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )


@pytest.mark.parametrize(
    "operator", [forward_fill, backward_fill, rolling_over_instants]
)
def test_high_volume_machine_does_not_cause_partition_skew(
    spark, many_partitions, operator
):
    readings_df = spark.range(50_000).selectExpr(
        "1 AS machineid",
        "TIMESTAMP_NTZ '2015-01-01' + INTERVAL 10 MINUTE * id AS datetime",
        "double(id) AS volt",
    )
    partition_counts_df = (
        operator(readings_df, ["volt"]).groupBy(spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.3


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("forward_fill", "telemetry"),
        ("backward_fill_limit", "telemetry"),
        ("rolling_reading_stats", "telemetry"),
        ("days_since_replacement", "telemetry"),
        ("sensor_drift", "telemetry"),
        ("batch_drift", "machine_errors"),
        ("classification_report", "score_log"),
    ],
)
def test_plan_branches_reuse_one_scan(plan_of, name, table):
    assert len(find_file_scans(plan_of(name, run=True), table)) == 1


@pytest.mark.parametrize("max_bytes", [0, 10**6])
def test_lookup_join_spreads_skewed_key_across_partitions(
    spark, no_broadcasts, many_partitions, max_bytes
):
    skewed_df = spark.range(4000, numPartitions=8).selectExpr(
        "id", "IF(id % 20 < 3, id % 20, 0) AS key"
    )
    lookup_df = create_small_dataframe(
        spark, [(0, "frequent"), (1, None)], "key long, name string"
    )
    joined_df = join_lookup_table(skewed_df, lookup_df, "key", max_bytes).withColumn(
        "task", spark_partition_id()
    )
    assert_same_rows(
        joined_df.select("key", "id", "name"), skewed_df.join(lookup_df, "key", "left")
    )
    assert joined_df.groupBy("task").count().agg(F.max("count")).first()[0] < 0.3 * 4000


def test_refresh_filters_telemetry_without_shuffle(
    awkward, no_broadcasts, tmp_path, capsys
):
    affected_days_df = awkward.machines.selectExpr(
        "machineid", "date_add('2015-03-01', int(age)) AS day"
    )
    LabelledStore(affected_days_df.sparkSession, str(tmp_path))._rebuild(
        awkward, affected_days_df
    ).explain()
    semi_join_keys = re.findall(
        r"SortMergeJoin \[(.*?)\].*LeftSemi", capsys.readouterr().out
    )
    # Only the computed features and the maintenance log are shuffled for semi-join filtering.
    assert [re.findall(r"(\w+)#", keys) for keys in semi_join_keys] == [
        ["machineid", "day"],
        ["machineid"],
    ]


def test_streaming_bucket_aggregation_uses_one_shuffle(awkward, capsys):
    _aggregate_earliest(awkward.telemetry, ["volt"], BUCKET_WIDTH).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_dual_resolution_features_use_two_shuffles(plan_of):
    # One shuffle for the short-window means, and one shared by the bucketing, windows and join.
    assert plan_of("dual_resolution_features").count("Exchange") == 2


def test_dual_resolution_features_sort_once_without_hash_aggregate_after_last_shuffle(
    plan_of,
):
    after_last_shuffle = plan_of("dual_resolution_features").split("Exchange")[0]
    assert (
        after_last_shuffle.count("Sort [") == 1
        and "HashAggregate" not in after_last_shuffle
    )


def test_dual_resolution_table_joins_bucket_means_before_windowing(
    awkward, no_broadcasts, capsys
):
    df = build_dual_resolution_table(awkward)
    df.explain()
    assert "Exchange" not in capsys.readouterr().out.split("Window")[0]
    means_df = mean_per_bucket(awkward.telemetry).drop(READING_COUNT)
    assert_same_rows(
        df, means_df.join(build_labelled_table(awkward), ["machineid", "datetime"])
    )


def test_per_timestamp_averaging_reuses_time_slice_partitioning(plan_of):
    plan = plan_of("rolling_reading_stats")
    assert not re.search(r"Exchange hashpartitioning\(.*datetime", plan)
