"""Find near-duplicate documents using SimHash fingerprints.

Each fingerprint is embedded as a vector of per-segment popcounts. Flipping a bit changes one count
by one, so the Manhattan distance between two vectors is a lower bound on the Hamming distance
between their fingerprints. A range join on the vector grid therefore finds every near-duplicate
pair, and an exact distance check removes the false positives.
"""

from __future__ import annotations

from collections import Counter
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wearcast.functions.values import column
from wearcast.llm.batches import make_batch_udf, unique_column_name, sanitize_text
from wearcast.llm.components import connected_components
from wearcast.operators.joins import join_with_hot_keys
from wearcast.session import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SHINGLE_BATCH_SIZE = 2**15


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest id in the connected component. Null and blank texts have fingerprint 0, which is
    matched as usual. Duplicate rows are preserved. ``component_id`` is null only if every id in
    the cluster is null. Empty input yields an empty result.
    """
    fingerprints = _compute_fingerprints(docs, column(id_col), text_col, shingle_words)
    return _assign_clusters(fingerprints, max_distance).toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster from :func:`cluster_near_duplicates`, with all columns.

    The row with the smallest id is kept; null ids sort last, and a hash of the text breaks ties.
    """
    row_key = struct(
        column(id_col).isNull().alias("anonymous"),
        column(id_col).alias("id"),
        xxhash64(column(text_col)).alias("text_hash"),
    )
    clusters = _assign_clusters(
        _compute_fingerprints(docs, row_key, text_col, shingle_words), max_distance
    )
    key_col, row_num_col = (
        unique_column_name(docs.columns, name) for name in ("row_key", "copy")
    )
    canonical_keys = clusters.filter(col("member") == col("first")).select(
        col("first").alias(key_col)
    )
    # Spark drops duplicate rows within each task before the shuffle. The join reuses that shuffle
    # only if both join keys have exactly the same type.
    return (
        docs.withColumn(key_col, row_key.cast(canonical_keys.schema[key_col].dataType))
        .withColumn(
            row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        )
        .filter(col(row_num_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, row_num_col)
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, segment_bits: int = 2
) -> DataFrame:
    """Return all distinct ``fingerprint`` pairs ``a < b`` within Hamming distance ``max_distance``.

    Two vectors are within that Manhattan distance if and only if some grid cell is within half of
    it from both, so each fingerprint is exploded to its neighbouring cells and joined on the cell.
    With 2-bit segments and distance 2, each fingerprint expands to about 49 cells, and two
    unrelated fingerprints collide with a probability of about 6e-11. Wider segments produce fewer
    cells but more false positives. The fan-out grows about 25-fold per two extra bits of distance.
    """
    if segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError("segment_bits must be 2, 4, 8, 16 or 32")
    left_radius = max_distance // 2
    left = _explode_neighbor_cells(fingerprints, left_radius, segment_bits).toDF(
        "a", "cell"
    )
    right = _explode_neighbor_cells(
        fingerprints, max_distance - left_radius, segment_bits
    ).toDF("b", "cell")
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    # The hint prevents a broadcast join: size estimates ignore the fan-out from the explode.
    candidates = left.join(right.hint("merge"), "cell")
    return (
        candidates.filter((col("a") < col("b")) & (distance <= max_distance))
        .drop("cell")
        .distinct()
    )


def _compute_fingerprints(
    docs: DataFrame, row_key: Column, text_col: str, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash_udf = make_batch_udf(
        docs.sparkSession, partial(_simhash_batch, shingle_words), "long"
    )
    fingerprints = docs.select(
        row_key.alias("member"),
        simhash_udf(sanitize_text(text_col)).alias("fingerprint"),
    )
    return materialize(fingerprints, "fingerprints")


def _simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    packed = b"".join(_simhash(text, shingle_words) for text in lowercased)
    return pa.array(np.frombuffer(packed, np.int64))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    """Compute the SimHash: the bits set in more than half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace. A text with too few words forms a single shingle.
    """
    joined = b" ".join(text.split())
    if not joined:
        return bytes(BITS // 8)
    boundaries = np.flatnonzero(np.frombuffer(b" %b " % joined, np.uint8) == ord(" "))
    width = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-width]
    ends = boundaries[width:] - 1
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes = np.array(
            [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(starts)).tobytes()


def _assign_clusters(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Label each ``member`` and ``fingerprint`` with its cluster's smallest member, ``first``."""
    # Deduplicate fingerprints map-side, so even heavy duplication never reaches a shuffle or join.
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("member").alias("first"), F.count("*").alias("copies")
        ),
        "distinct-fingerprints",
    )
    roots = connected_components(
        find_near_duplicate_pairs(distinct, max_distance)
    ).toDF("fingerprint", "root")
    duplicates = materialize(
        distinct.join(roots, "fingerprint", "left")
        .filter(col("root").isNotNull() | (col("copies") > 1))
        .select("fingerprint", coalesce("root", "fingerprint").alias("root"), "first"),
        "shared-fingerprints",
    )
    min_members = duplicates.groupBy("root").agg(F.min("first").alias("first"))
    cluster_labels = join_with_hot_keys(
        duplicates.drop("first"), min_members, "root"
    ).drop("root")
    return join_with_hot_keys(fingerprints, cluster_labels, "fingerprint").select(
        "member", "fingerprint", coalesce("first", "member").alias("first")
    )


def _segment_popcounts(fingerprint: Column, segment_bits: int) -> Column:
    """Return the embedding packed into a long, with each segment replaced by its popcount."""
    counts, width = fingerprint, 1
    while width < segment_bits:
        low_mask = sum(
            ((1 << width) - 1) << shift for shift in range(0, BITS, 2 * width)
        )
        upper = shiftrightunsigned(counts, width).bitwiseAND(low_mask)
        counts, width = _add_unsigned(counts.bitwiseAND(low_mask), upper), 2 * width
    return counts


def _add_unsigned(left: Column, right: Column) -> Column:
    """Add signed ``right`` to ``left`` interpreted as unsigned. The sum must fit in 64 bits."""
    sign_bit = lit(-(2**63))
    return (left.bitwiseXOR(sign_bit) + right).bitwiseXOR(sign_bit)


def _neighbor_offsets(radius: int, segment_bits: int) -> list[dict[int, int]]:
    """Return all grid offsets within Manhattan distance ``radius``, as {segment shift: delta}."""
    unit_steps = list(product(range(0, BITS, segment_bits), (-1, 1)))
    offsets = []
    for distance in range(radius + 1):
        for steps in map(Counter, combinations_with_replacement(unit_steps, distance)):
            offset = {shift: sign * count for (shift, sign), count in steps.items()}
            if len(offset) == len(steps):
                offsets.append(offset)
    return offsets


def _explode_neighbor_cells(
    fingerprints: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each ``fingerprint`` to one row per grid ``cell`` within ``radius`` of its own."""
    base_cell = _segment_popcounts(col("fingerprint"), segment_bits)
    cells = fingerprints.select("fingerprint", base_cell.alias("cell"))
    offsets = [
        [*offset.items(), *[(0, 0)] * radius]
        for offset in _neighbor_offsets(radius, segment_bits)
    ]
    cells = cells.withColumn("move", explode(sequence(lit(0), lit(len(offsets) - 1))))
    for step in range(radius):
        lookup = np.array([offset[step] for offset in offsets], np.int32)
        shift, delta = (lit(values)[col("move")] for values in lookup.T)
        shifted = call_function("shiftrightunsigned", col("cell"), shift)
        count = shifted.bitwiseAND((1 << segment_bits) - 1)
        xor_mask = call_function("shiftleft", count.bitwiseXOR(count + delta), shift)
        cells = cells.filter((count + delta).between(0, segment_bits))
        cells = cells.withColumn("cell", col("cell").bitwiseXOR(xor_mask))
    return cells.drop("move")
