from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, with_conflicting_columns
from wearcast.llm import sketches
from wearcast.session import create_small_dataframe


def reference_digests(text):
    lines = {line.strip() for line in (text or "").encode().splitlines()} - {b""}
    hashes = np.array([xxh64_intdigest(line, 42) for line in lines], np.uint64)
    return set(hashes.astype(np.int64).tolist())


def brute_force_diff(old_text, new_text):
    old = reference_digests(old_text)
    new = reference_digests(new_text)
    return (
        sorted(old - new),
        sorted(new - old),
        len(old & new) / len(old | new) if old | new else 1,
    )


def compare_text_pairs(spark, pairs):
    versions_df = with_conflicting_columns(
        create_small_dataframe(spark, pairs, "old string, new string")
    )
    result = sketches.compare_versions(spark, "old", "new").alias("result")
    return versions_df.select("old", "new", result).select("old", "new", "result.*")


def test_sketch_diff_matches_brute_force_diff(spark):
    rng = random.Random(1)
    lines = [f"paragraph {i}" for i in range(60)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(40))) for _ in range(500)]
    rows = compare_text_pairs(
        spark, pairwise([*texts, *(text for _, text in EDGE_CASE_ROWS)])
    ).collect()
    for row in rows:
        assert (row.removed, row.added, row.likeness) == brute_force_diff(
            row.old, row.new
        )
    assert len(rows) == 513 and len({row.cells for row in rows}) > 3


def test_cell_count_scales_with_diff_size_not_document_length(spark):
    long_text = generate_text(1, words=50_000)
    small_diff, large_diff = compare_text_pairs(
        spark, [(long_text, f"{long_text}\nnew"), (long_text, "other")]
    ).collect()
    assert small_diff.cells == sketches.DEFAULT_CELLS < large_diff.cells
    assert small_diff.added == [spark.sql("SELECT xxhash64('new')").first()[0]]


def test_compare_fingerprints_recovers_only_small_diffs(spark):
    long_text = generate_text(1, words=5000)
    versions_df = compare_text_pairs(
        spark, [(long_text, f"new\n{long_text}"), (long_text, "other"), ("a", None)]
    )
    fingerprints_df = versions_df.selectExpr(
        "old_fingerprint AS a", "nvl2(new, new_fingerprint, NULL) AS b"
    )
    diffs_df = fingerprints_df.select(sketches.compare_fingerprints(spark, "a", "b"))
    actual = [diff for [diff] in diffs_df.collect()]
    assert actual == [
        brute_force_diff(long_text, f"new\n{long_text}"),
        None,
        brute_force_diff("a", None),
    ]


def test_fingerprint_documents_handles_edge_case_rows(odd_docs):
    rows = sketches.fingerprint_documents(odd_docs).collect()
    by_id = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) and {
        len(row.fingerprint) for row in rows
    } == {512}
    assert by_id[1] == by_id[2**62] and by_id[3] == by_id[4] == by_id[5]
    assert len({row.fingerprint for row in rows}) == 9


def test_empty_table(spark, no_docs):
    assert (
        sketches.fingerprint_documents(no_docs).collect()
        == compare_text_pairs(spark, []).collect()
        == []
    )


def test_cell_count_must_be_multiple_of_three(no_docs):
    with pytest.raises(ValueError, match="multiple of 3"):
        sketches.fingerprint_documents(no_docs, cells=10)
