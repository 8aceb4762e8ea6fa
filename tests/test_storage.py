from __future__ import annotations

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    crash_before_writing,
    csv_files,
    feed,
    at_hour,
    make_readings,
    collect_sorted_rows,
)
from wearcast import session
from wearcast.plans.arrivals import ReadingStore, MachineRegistry
from wearcast.schema import KEYS, get_feed_schema
from wearcast.sources import daily_table, files
from wearcast.sources.daily_table import DailyTable
from wearcast.sources.stored_table import StoredTable


def make_key_value_df(spark, **values):
    return session.create_small_dataframe(
        spark, values.items(), "key string, value long"
    )


def test_upserts_replace_rows_by_key(spark, tmp_path):
    path = str(tmp_path / "odd [name]")
    table = StoredTable(spark, path, ["key"]).replace(
        make_key_value_df(spark, a=1, b=1, c=1)
    )
    snapshot_df = table.read()
    table.upsert(make_key_value_df(spark, b=2, d=2)).upsert(
        make_key_value_df(spark, d=None)
    ).upsert(make_key_value_df(spark))
    expected = [("a", 1), ("b", 2), ("c", 1), ("d", None)]
    assert collect_sorted_rows(StoredTable(spark, path, ["key"]).read()) == expected
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 1), ("c", 1)]

    with pytest.raises(ValueError, match="name its keys"):
        StoredTable(spark, path).read()
    table.compact()
    assert collect_sorted_rows(StoredTable(spark, path).read()) == expected


def test_read_merges_a_bounded_number_of_commits(spark, tmp_path):
    partitioned = DailyTable(
        spark, str(tmp_path / "daily"), KEYS, get_feed_schema("telemetry"), 4
    )
    unpartitioned = StoredTable(spark, str(tmp_path / "plain"), KEYS, max_commits=4)
    for table in (partitioned, unpartitioned):
        table.upsert(make_readings(spark, [(0, 0.0), (1, -1.0), (48, -1.0)]), "first")
        for batch in range(1, 21):
            table.upsert(make_readings(spark, [(0, float(batch))]), f"batch{batch}")
            commits = {
                re.search("commit=[^/]+", path)[0] for path in table.read().inputFiles()
            }
            assert len(commits) <= 4 + (table is partitioned)
        assert collect_sorted_rows(table.read(), "volt") == [(-1,), (-1,), (20,)]
        assert collect_sorted_rows(table.read(before="batch7"), "volt") == [
            (-1,),
            (-1,),
            (6,),
        ]
    [unchanged_file] = partitioned.read(days=[at_hour(48).date()]).inputFiles()
    assert "-first-" in unchanged_file
    assert (
        partitioned.read(days=[]).isEmpty()
        and partitioned.read(days=[at_hour(24).date()]).isEmpty()
    )


def test_day_partitions_are_listed_once_per_active_commit(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "odd [name]")
    writer, reader = (
        DailyTable(spark, path, KEYS, get_feed_schema("telemetry")) for _ in range(2)
    )
    writer.replace(make_readings(spark, [(96, 0.0)])).replace(
        make_readings(spark, [(0, 1.0), (48, 1.0)])
    )
    monkeypatch.setattr(files, "glob", Mock(wraps=files.glob))

    assert collect_sorted_rows(reader.read(), "volt") == [(1,), (1,)]
    writer.upsert(make_readings(spark, [(48, 2.0)]))
    assert collect_sorted_rows(reader.read(), "volt") == [(1,), (2,)]
    assert collect_sorted_rows(reader.read(days=[at_hour(0).date()]), "volt") == [(1,)]
    assert sum("day=" in call.args[2] for call in files.glob.call_args_list) == 2


def test_tagged_writes_are_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(make_key_value_df(spark, a=1), "first").append(
        make_key_value_df(spark, a=2), "first"
    )
    table.compact().append(make_key_value_df(spark, a=3), "first").append(
        make_key_value_df(spark, a=4), "second"
    )
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 4)]


def test_uncommitted_writes_are_ignored_and_no_files_are_deleted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).replace(make_key_value_df(spark, a=1))
    make_key_value_df(spark, half=0).write.parquet(
        str(tmp_path / "commit=00000001-replace-write1-0000")
    )
    (tmp_path / "commit=00000001-replace-write1-0000" / "_SUCCESS").unlink()
    make_key_value_df(spark, foreign=0).write.parquet(str(tmp_path / "notes"))
    existing_paths = set(tmp_path.rglob("*"))

    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert collect_sorted_rows(table.replace(make_key_value_df(spark, b=2)).read()) == [
        ("b", 2)
    ]
    assert existing_paths <= set(tmp_path.rglob("*"))


def test_materialize_writes_under_shared_root(spark):
    [path] = session.materialize(spark.range(3).coalesce(1), "test").inputFiles()
    assert Path(session.get_shared_root(spark)).name in Path(path).parts


def test_cluster_session_requires_checkpoint_dir():
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_root(cluster_spark)


def test_local_session_falls_back_to_temp_dir():
    local_spark = Mock()
    local_spark.conf.get.return_value = None
    local_spark.sparkContext.getCheckpointDir.side_effect = [None, "file:/chosen"]
    local_spark.sparkContext.master = "local[2]"
    assert session.get_shared_root(local_spark) == "file:/chosen"
    local_spark.sparkContext.setCheckpointDir.assert_called_once()


def test_collect_and_broadcast_enforce_row_limits(spark):
    with pytest.raises(ValueError, match="at most 2 things"):
        session.collect_bounded(spark.range(3), 2, "things")
    large_df = spark.range(3).select(col("id"))
    assert session.broadcast_if_small(large_df, max_rows=2) is large_df
    assert collect_sorted_rows(
        session.broadcast_if_small(large_df, max_rows=3)
    ) == collect_sorted_rows(large_df)


def test_merge_is_idempotent_when_repeated_or_interrupted(spark, tmp_path):
    def make_file(file_number, volt):
        body = f"datetime,machineid,volt\n{at_hour(0)},1,{volt}\n{at_hour(file_number)},1,1"
        return file_number, "telemetry", body

    def open_store():
        initial_df = make_readings(spark, [(0, 10.0), (0, None)])
        return ReadingStore(spark, str(tmp_path)).start_from(initial_df)

    open_store().merge(csv_files(spark, make_file(1, 20)))
    with crash_before_writing("totals"):
        open_store().merge(csv_files(spark, make_file(1, 20), make_file(2, 60)))
    merged_df = open_store().merge(csv_files(spark, make_file(2, 60))).read()
    assert collect_sorted_rows(
        merged_df, "datetime", "volt", "rotate", "stored_readings", "arrived_readings"
    ) == [
        (at_hour(0), 30.0, 10.0, 2, 2),
        (at_hour(1), 1.0, None, 0, 1),
        (at_hour(2), 1.0, None, 0, 1),
    ]


@pytest.mark.parametrize("order", [[1, 2, 1], [2, 1]])
def test_registry_upserts_are_independent_of_file_order(spark, tmp_path, order):
    bodies = {
        1: "machineid,model,age\n1,old,1\n3,new,0",
        2: "machineid,model\n1,x\n1,y\n2,",
    }
    machines_df = feed(spark, "machines", [(1, "m", 9), (2, None, None), (4, "m", 9)])
    registry = MachineRegistry(spark, str(tmp_path)).start_from(machines_df)
    for file_number in order:
        registry.apply(csv_files(spark, (file_number, "machines", bodies[file_number])))
    assert collect_sorted_rows(registry.compare_with(machines_df)) == [
        (1, "y", None, 2, "updated"),
        (2, None, None, 2, "kept"),
        (3, "new", 0, 1, "inserted"),
        (4, "m", 9, None, "kept"),
    ]


def test_read_for_prunes_machines_without_incoming_rows(spark, tmp_path):
    matching_df, other_df = (
        make_readings(spark, [(0, 1.0), (1, 2.0)], machine) for machine in (1, 2)
    )
    table = DailyTable(spark, str(tmp_path), KEYS, matching_df.schema).replace(
        matching_df.union(other_df)
    )
    assert collect_sorted_rows(
        table.read_for(make_readings(spark, [(1, 5.0)]))
    ) == collect_sorted_rows(matching_df)


def test_saturated_bitmap_does_not_drop_rows(spark, monkeypatch):
    monkeypatch.setattr(daily_table, "_BITMAP_WORDS", 1)
    df = spark.range(500).selectExpr(
        "id AS machineid", "TIMESTAMP_NTZ '2015-01-01' AS datetime"
    )
    splits = daily_table.split_by_day_overlap(df, df.filter("machineid < 40"))
    candidate_ids, unmatched_ids = (
        [row.machineid for row in split_df.collect()] for split_df in splits
    )
    assert (
        sorted(candidate_ids + unmatched_ids) == list(range(500))
        and min(unmatched_ids) >= 40
    )


def test_skewed_day_is_aggregated_across_multiple_partitions(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(daily_table, "_ROWS_PER_SHARE", 5)
    df = make_readings(spark, [(h % 20, 1.0) for h in range(40)])
    table = DailyTable(spark, str(tmp_path), KEYS, df.select(*KEYS, "volt").schema)
    table.replace_by_totals(df, [F.sum("volt").alias("volt")])
    assert collect_sorted_rows(table.read()) == [
        (1, at_hour(h), 2.0) for h in range(20)
    ]
    assert len(list(tmp_path.rglob("*.parquet"))) > 1
