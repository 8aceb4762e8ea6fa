from __future__ import annotations

import random
from itertools import groupby

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import sort_rows, with_conflicting_columns
from wearcast.llm import queries, search
from wearcast.llm.search import TopKHits, IndexSegment, quantize, top_k
from wearcast.session import create_small_dataframe


def make_vectors(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id long, weights array<long>")


def brute_force_top_k(rows, query_rows, k):
    results = []
    for query_id, query in query_rows:
        dot_products = (
            (sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        )
        top_hits = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), i) for score, i in dot_products
        )[:k]
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_hits, 1)
        ]
    return sort_rows(results)


def to_ranked_rows(top_hits):
    hits = top_hits.to_arrow().to_pylist()
    return sort_rows(
        (query_id, rank, hit["vec_id"], hit["score"])
        for query_id, query_hits in groupby(hits, lambda hit: hit["query_id"])
        for rank, hit in enumerate(query_hits, 1)
    )


@pytest.mark.parametrize("largest", [1, 30_000, 2**40])
def test_matches_brute_force_across_segments_and_packs(spark, largest):
    rng = random.Random(largest)
    rows = [
        (i, [rng.randint(-largest, largest) for _ in range(5)]) for i in range(-50, 250)
    ]
    layout = {"block_rows": 4, "segment_rows": 10, "range_rows": 25, "pack_rows": 7}
    actual_df = top_k(
        make_vectors(spark, rows), make_vectors(spark, rows[::15]), 6, **layout
    )
    assert sort_rows(actual_df.collect()) == brute_force_top_k(rows, rows[::15], 6)


def test_edge_case_rows_match_brute_force(spark):
    valid_rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [5]),
        (3, []),
        (4, [1, 1, 9]),
        (4, [0, 3, 1]),
    ]
    df = with_conflicting_columns(
        make_vectors(spark, [*valid_rows, (5, None), (6, [9, None]), (None, [9])])
    )
    query_rows = [(1, [2, 1]), (2, [5]), (3, []), (4, [0, 3, 1])]
    assert sort_rows(top_k(df, df, 10).collect()) == brute_force_top_k(
        valid_rows, query_rows, 10
    )


def test_empty_tables(spark):
    df = make_vectors(spark, [(1, [1])])
    empty_df = make_vectors(spark, [])
    assert [top_k(*pair, 3).count() for pair in ((df, empty_df), (empty_df, df))] == [
        0,
        0,
    ]


def test_prunes_most_blocks_when_index_is_clustered_by_topic():
    rng = np.random.default_rng(1)
    weights = np.zeros((4096, 64), np.float32)
    weights[np.arange(4096), np.arange(4096) // 64] = rng.integers(1, 100, 4096)
    top_hits = TopKHits.none_yet(np.array([700]), 5)
    blocks_scored = sum(
        IndexSegment.build(ids, weights[ids], 16).search(weights[[700]], top_hits)
        for ids in np.split(np.arange(4096), 4)
    )
    rows = list(enumerate(weights.astype(int).tolist()))
    assert to_ranked_rows(top_hits) == brute_force_top_k(rows, [rows[700]], 5)
    assert blocks_scored <= 4


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-2, 2), min_size=2, max_size=2), min_size=1, max_size=90
    ),
    st.integers(1, 7),
    st.sampled_from([1, 1000]),
)
def test_breaks_ties_by_smallest_id_for_any_merge_batch_size(
    weights, k, merge_batch_size
):
    ids = np.arange(len(weights))
    matrix = np.array(weights, np.float32)
    top_hits = TopKHits.none_yet(ids, k)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(search, "_HITS_AT_ONCE", merge_batch_size)
        IndexSegment.build(ids, matrix, 3).search(matrix, top_hits)
    rows = list(enumerate(weights))
    assert to_ranked_rows(top_hits) == brute_force_top_k(rows, rows, k)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, float("nan"), float("-inf"), None]
    df = create_small_dataframe(spark, [(values,)], "vector array<float>")
    assert df.select(quantize(col("vector"))).first()[0] == [128, -1, None, None, None]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert sort_rows(
        queries.nearest_embeddings(spark, str(data_dir)).collect()
    ) == sort_rows(expected)
