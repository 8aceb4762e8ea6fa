from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sort_rows, generate_text
from wearcast.llm.packing import optimal_boundaries, pack_documents

SMALL_PACKING_OPTIONS = {
    "end_id": 50256,
    "max_length": 100,
    "buckets": 4,
    "token_budget": 450,
}


def count_padded_tokens(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, buckets):
    *shorter_lengths, max_length = sorted(histogram)
    choices = combinations(shorter_lengths, min(buckets - 1, len(shorter_lengths)))
    min_tokens = min(
        count_padded_tokens(histogram, [*choice, max_length]) for choice in choices
    )
    boundaries = optimal_boundaries(histogram, buckets)
    assert (
        len(boundaries) <= buckets
        and count_padded_tokens(histogram, boundaries) == min_tokens
    )


def test_edge_case_tokens_are_packed_exactly_once(odd_docs, byte_bpe_path, library_ids):
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = [*library_ids(text), 50256]
        expected += [
            (doc_id, n, token_ids[n : n + 100]) for n in range(0, len(token_ids), 100)
        ]
    packed = pack_documents(odd_docs, byte_bpe_path, **SMALL_PACKING_OPTIONS).collect()
    actual = [
        (r.doc_id, r.token_start, np.frombuffer(r.tokens, "<u2").tolist())
        for r in packed
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert all(2 * row.n_tokens == len(row.tokens) for row in packed)


def test_batches_are_full_and_independent_of_partitioning(
    spark, byte_bpe_path, many_partitions
):
    docs = make_documents(
        spark, [(i, generate_text(i, words=1 + i % 70)) for i in range(300)]
    )
    packed = pack_documents(docs, byte_bpe_path, **SMALL_PACKING_OPTIONS).collect()
    boundaries = optimal_boundaries(Counter(row.n_tokens for row in packed), 4)
    batches = defaultdict(list)
    for row in packed:
        batches[row.batch_id].append(row)
        assert row.padded_length == boundaries[row.bucket]
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
    assert sorted(batches) == list(range(len(batches)))

    partial_batch_counts = Counter()
    for rows in batches.values():
        [length] = {row.padded_length for row in rows}
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert len(rows) * length <= 450
        partial_batch_counts[length] += len(rows) < 450 // length
    assert max(partial_batch_counts.values()) <= 1

    repartitioned = pack_documents(
        docs.repartition(3), byte_bpe_path, **SMALL_PACKING_OPTIONS
    ).collect()
    assert sort_rows(repartitioned) == sort_rows(packed)


def test_single_bucket_of_duplicates_avoids_partition_skew(
    spark, byte_bpe_path, many_partitions
):
    duplicates_df = make_documents(spark, [(i, "the same text") for i in range(4000)])
    packed_df = pack_documents(duplicates_df, byte_bpe_path, **SMALL_PACKING_OPTIONS)
    partition_sizes = Counter(
        row[0] for row in packed_df.select(spark_partition_id(), "slot").collect()
    )
    assert max(partition_sizes.values()) < 1000


def test_rows_with_duplicate_id_and_text_avoid_partition_skew(
    spark, byte_bpe_path, many_partitions
):
    duplicate_rows = [(None, "the same text")] * 2500 + [(7, "one other text")] * 1000
    docs = make_documents(
        spark, duplicate_rows + [(i, "a third text") for i in range(500)]
    )
    packed_df = pack_documents(docs, byte_bpe_path, **SMALL_PACKING_OPTIONS)
    rows = packed_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 1000

    shuffle_key = xxhash64(lit(42), "doc_id", "token_start", "tokens")
    positions = sorted(
        packed_df.select("batch_id", "slot", shuffle_key.alias("draw")).collect()
    )
    assert [row[:2] for row in positions] == [divmod(n, 450 // 4) for n in range(4000)]
    assert [row.draw for row in positions] == sorted(row.draw for row in positions)


def test_large_token_ids_are_stored_as_uint32(spark, byte_bpe_path):
    [row] = pack_documents(
        make_documents(spark, [(1, None)]), byte_bpe_path, end_id=70_000
    ).collect()
    assert np.frombuffer(row.tokens, "<u4").tolist() == [70_000]


def test_empty_table(no_docs, byte_bpe_path):
    assert (
        pack_documents(no_docs, byte_bpe_path, **SMALL_PACKING_OPTIONS).collect() == []
    )


def test_rejects_max_length_above_token_budget(no_docs, byte_bpe_path):
    with pytest.raises(ValueError, match="token_budget"):
        pack_documents(no_docs, byte_bpe_path, end_id=0, max_length=10, token_budget=9)
