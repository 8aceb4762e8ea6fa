from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.orc as orc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sort_rows, generate_text
from wearcast.llm import queries
from wearcast.llm.token_store import read_manifest, read_token_store, write_token_store


def test_round_trips_edge_case_rows(
    spark, odd_docs, byte_bpe_path, library_ids, tmp_path, many_partitions
):
    write_token_store(odd_docs, str(tmp_path), byte_bpe_path, end_id=0)
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    expected = [(doc_id, [*library_ids(text), 0]) for doc_id, text in EDGE_CASE_ROWS]
    assert sort_rows((row.doc_id, row.token_ids) for row in stored_rows) == sort_rows(
        expected
    )

    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    token_counts = [len(row.token_ids) for row in stored_rows]
    assert [row.n_tokens for row in stored_rows] == token_counts
    assert [row.start for row in stored_rows] == list(
        accumulate(token_counts[:-1], initial=0)
    )
    assert read_manifest(spark, str(tmp_path)).count() > 1


def test_writes_empty_table_and_rejects_overwrite(
    spark, no_docs, byte_bpe_path, tmp_path
):
    write_token_store(no_docs, str(tmp_path), byte_bpe_path, end_id=0)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(no_docs, str(tmp_path), byte_bpe_path, end_id=0)


@pytest.fixture(scope="module")
def even_ids(spark, byte_bpe_path, tmp_path_factory):
    """Return the path of a token store with many small ORC stripes and only even document IDs."""
    store_dir = tmp_path_factory.mktemp("store")
    docs_df = make_documents(
        spark, [(2 * i, generate_text(i, words=20)) for i in range(12_000)]
    )
    write_token_store(
        docs_df, str(store_dir), byte_bpe_path, end_id=0, stripe_bytes=2**16
    )
    return store_dir


def count_scanned_rows(spark, store_dir, predicate: str) -> int:
    """Return the number of rows the ORC scan outputs after predicate pushdown."""
    filtered_df = spark.read.orc(str(store_dir / "shards")).filter(predicate)
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_stripes_are_independently_readable(spark, even_ids, library_ids, configure):
    shards = [orc.ORCFile(path) for path in sorted(even_ids.glob("shards/*.orc"))]
    assert shards[0].file_version == "0.12" and shards[0].nstripes > 1
    row = shards[0].read_stripe(1).to_pylist()[0]
    assert row["token_ids"] == [
        *library_ids(generate_text(row["doc_id"] // 2, words=20)),
        0,
    ]

    configure("spark.sql.files.maxPartitionBytes", 2**16)
    partition_ids = (
        read_token_store(spark, str(even_ids))
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert len(partition_ids) == 12_000 and len(set(partition_ids)) > len(shards)


def test_indexes_and_bloom_filters_prune_row_groups(spark, even_ids):
    assert 0 < count_scanned_rows(spark, even_ids, "doc_id = 9000") <= 1000
    # This odd ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(spark, even_ids, "doc_id = 9001") == 0
    filtered_df = read_token_store(spark, str(even_ids)).filter("doc_id = 9000")
    assert (
        "EqualTo(doc_id,9000)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_query_matches_reference_tokenizer(spark, data_root, library_ids):
    docs = (
        pq.read_table(data_root / "sf0.01/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    expected, offset = [], 0
    for doc in docs:
        token_ids = np.array([*library_ids(doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    actual = queries.stored_tokens(spark, str(data_root / "sf0.01")).collect()
    assert sort_rows(actual) == sort_rows(expected)
