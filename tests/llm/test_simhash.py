from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sort_rows, generate_text
from wearcast.llm import queries
from wearcast.llm.components import connected_components
from wearcast.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from wearcast.session import create_small_dataframe


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def brute_force_clusters(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = {bits: {bits} for _, bits in fingerprints}
    for a, b in combinations(clusters, 2):
        if (a ^ b).bit_count() <= 2:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))

    def get_min_doc_id(cluster):
        return min(
            (i for i, bits in fingerprints if bits in cluster and i is not None),
            default=None,
        )

    return [
        (doc_id, bits, get_min_doc_id(clusters[bits])) for doc_id, bits in fingerprints
    ]


@pytest.mark.parametrize(
    "distance, segment_bits", [(0, 2), (1, 4), (2, 2), (2, 32), (3, 8)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance, segment_bits):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(3))):
        flippable_bits = [0, 1, 2, 30, 31, 32, 60, 61, 62, 63]
        for _ in range(60):
            fingerprints.add(
                centre
                ^ sum(1 << b for b in rng.sample(flippable_bits, rng.randint(0, 4)))
            )
    df = create_small_dataframe(
        spark, [(signed(bits),) for bits in fingerprints], "fingerprint long"
    )
    near_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    )
    expected = [sorted(map(signed, pair)) for pair in near_pairs]
    assert sort_rows(
        find_near_duplicate_pairs(df, distance, segment_bits).collect()
    ) == sort_rows(expected)


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(150)] + [(1000, 1000 + i) for i in range(1, 300)]
    roots = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert len(roots) == 451
    assert {roots[i] for i in range(151)} == {roots[0]} != {roots[1000]}
    assert {roots[i] for i in range(1000, 1300)} == {roots[1000]}


def test_salting_high_degree_nodes_preserves_components(spark, many_partitions):
    star_edges = [(0, leaf) for leaf in range(1, 900)] + [
        (leaf, 5000) for leaf in range(1000, 1600)
    ]
    edges_df = create_small_dataframe(
        spark, [*star_edges, (7000, 7001)], "a long, b long"
    )
    roots = dict(connected_components(edges_df, links_per_task=500).collect())
    expected = [set(range(900)), {*range(1000, 1600), 5000}, {7000, 7001}]
    actual = [
        {node for node in roots if roots[node] == root} for root in set(roots.values())
    ]
    assert sorted(actual, key=min) == expected


def test_edge_case_rows_match_brute_force(odd_docs):
    expected = [
        (i, signed(bits), cluster_id)
        for i, bits, cluster_id in brute_force_clusters(EDGE_CASE_ROWS)
    ]
    assert sort_rows(cluster_near_duplicates(odd_docs).collect()) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    actual = drop_near_duplicates(odd_docs).collect()
    expected = [EDGE_CASE_ROWS[index] for index in (0, 2, 3, 4, 7, 9, 10, 11, 12)]
    assert sort_rows(row[:2] for row in actual) == sort_rows(expected)
    assert list(actual[0].asDict()) == odd_docs.columns and set(actual[0][2:]) == {
        "extra"
    }


def test_deduplication_shuffles_documents_once(odd_docs, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    drop_near_duplicates(odd_docs).explain()
    exchanges = re.findall(
        r"Exchange hashpartitioning\(.*row_key", capsys.readouterr().out
    )
    # Expect one shuffle for the documents and one for the keys of the retained rows.
    assert len(exchanges) == 2


def test_clusters_many_exact_and_near_duplicates(spark):
    original = generate_text(9, words=2000)
    rows = [(i, "a very common text") for i in range(100, 900)]
    rows += [(i, f"{original} {i}") for i in range(20)] + [
        (i, generate_text(i)) for i in range(20, 100)
    ]
    expected = [
        (i, signed(bits), cluster_id)
        for i, bits, cluster_id in brute_force_clusters(rows)
    ]
    assert len({bits for _, bits, cluster_id in expected if cluster_id == 0}) > 1
    assert sort_rows(
        cluster_near_duplicates(make_documents(spark, rows)).collect()
    ) == sort_rows(expected)


def test_empty_table(no_docs):
    assert cluster_near_duplicates(no_docs).collect() == []


def test_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    clusters = brute_force_clusters((doc["doc_id"], doc["text"]) for doc in docs)
    actual = queries.simhash_clusters(spark, str(data_root / "sf0.01")).collect()
    assert sort_rows(actual) == sort_rows(
        (i, f"{bits:016x}", cluster_id) for i, bits, cluster_id in clusters
    )
