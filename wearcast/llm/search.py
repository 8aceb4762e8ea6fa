"""Exact top-k inner product search with block-max pruning.

Each dimension is treated as a term. Documents are grouped into blocks of adjacent ids. A block
stores each term's maximum weight (and its minimum, for negative query weights) along with a
forward index of its documents. A query uses these to compute an upper bound for every block,
scores the blocks in descending order of bound, and stops at the first bound below its k-th best
score (Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning", 2024).

The index is range-partitioned by id and the queries are batched into packs, both of bounded size.
A task searches one range for one pack, segment by segment, carrying each query's k-th score across
segments. Pruning is effective when weights are sparse or adjacent ids have similar vectors. On
dense vectors in random order, few blocks are pruned and nearly all rows are scored.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from wearcast.functions.values import column
from wearcast.llm.batches import sizes_to_offsets
from wearcast.session import ship_package

_LONG = np.iinfo(np.int64)
_WAVE_GROWTH = 8
# These two limits cap a task's working memory and do not affect results.
_MAX_BOUNDS_PER_BATCH = 2**22
_HITS_AT_ONCE = 2**18


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null or not finite."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < math.inf, floor(value * scale))

    return transform(vector, quantize_component)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    block_rows: int = 16,
    segment_rows: int = 65_536,
    range_rows: int = 2**22,
    pack_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "weights",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` documents.

    Both inputs hold integer vectors. Ties go to the smaller id, and a query never matches its own
    id. Rows with a null id, vector or weight are ignored. Shorter vectors are zero-padded, and
    scores saturate at the int64 limits. Duplicate documents are separate candidates; queries are
    deduplicated by id, keeping the smallest vector. If either input is empty, the result is
    empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    ship_package(spark)
    documents = _filter_valid_vectors(vectors, id_col, vector_col)
    unique_queries = (
        _filter_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    num_ranges = max(
        spark.sparkContext.defaultParallelism, -(-documents.count() // range_rows)
    )
    num_packs = unique_queries.count() // pack_rows + 1

    segments = (
        documents.repartitionByRange(num_ranges, "id", xxhash64("vector"))
        .sortWithinPartitions("id")
        .withColumn("range", spark_partition_id() % num_ranges)
        .mapInArrow(
            partial(_build_segments, block_rows, segment_rows),
            "range int, segment binary",
        )
        .withColumn("pack", _explode_range(num_packs))
    )
    packed_queries = (
        unique_queries.withColumn("pack", pmod(F.hash("id"), lit(num_packs)))
        .groupBy("pack")
        .applyInArrow(_pack_queries, "pack int, queries binary")
        .withColumn("range", _explode_range(num_ranges))
    )
    tiles = segments.join(packed_queries.hint("merge"), ["pack", "range"])
    hits = tiles.mapInArrow(
        partial(_search_tiles, k), "query_id long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class TopKHits(NamedTuple):
    """Running top-k hits, sorted best first. The first axis of every array indexes queries."""

    query_ids: np.ndarray
    found: np.ndarray
    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def none_yet(cls, query_ids: np.ndarray, k: int) -> TopKHits:
        """Create an empty top-k whose slots hold a sentinel that any document can replace."""
        shape = len(query_ids), k
        hit_counts = np.zeros(len(query_ids), np.int64)
        return cls(
            query_ids, hit_counts, np.full(shape, _LONG.min), np.full(shape, _LONG.max)
        )

    def floors(self, dtype: np.dtype) -> np.ndarray:
        """Return each query's k-th score, the threshold for entering its top k."""
        kth_scores = self.scores[:, -1]
        return np.where(kth_scores == _LONG.min, -math.inf, kth_scores.astype(dtype))

    def contenders(self, hits: np.ndarray) -> np.ndarray:
        """Return the columns of ``hits`` (query index, score, id) that can enter the top k."""
        query_idx, scores, ids = hits
        qualifies = (scores > self.scores[query_idx, -1]) | (
            ids <= self.ids[query_idx, -1]
        )
        return hits[:, qualifies & (ids != self.query_ids[query_idx])]

    def admit(self, hits: np.ndarray) -> None:
        """Merge candidate hits into the top k in place."""
        k = self.scores.shape[1]
        affected, hit_counts = np.unique(hits[0], return_counts=True)
        existing = [
            affected.repeat(k),
            self.scores[affected].ravel(),
            self.ids[affected].ravel(),
        ]
        query_idx, scores, ids = np.hstack([existing, hits])
        order = np.lexsort((ids, ~scores, query_idx))
        top_idx = order[sizes_to_offsets(hit_counts + k)[:-1, None] + np.arange(k)]
        self.scores[affected], self.ids[affected] = scores[top_idx], ids[top_idx]
        self.found[affected] = np.minimum(self.found[affected] + hit_counts, k)

    def to_arrow(self) -> pa.RecordBatch:
        """Return ``query_id``, ``vec_id`` and ``score`` for every occupied slot."""
        occupied = np.arange(self.scores.shape[1]) < self.found[:, None]
        columns = [
            self.query_ids.repeat(self.found),
            self.ids[occupied],
            self.scores[occupied],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])


class IndexSegment(NamedTuple):
    """A segment of the block-max index. The first axis of every array indexes blocks."""

    ids: np.ndarray
    filled: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, weights: np.ndarray, block_rows: int
    ) -> IndexSegment:
        """Index documents sorted by id, padding the final block with the last document."""
        slots = np.arange(-(-len(ids) // block_rows) * block_rows).reshape(
            -1, block_rows
        )
        rows = np.minimum(slots, len(ids) - 1)
        forward = weights[rows]
        return cls(
            ids[rows], slots == rows, forward, forward.max(axis=1), forward.min(axis=1)
        )

    def search(self, queries: np.ndarray, top_hits: TopKHits) -> int:
        """Update ``top_hits`` in place and return the number of (query, block) pairs scored.

        Each query scans blocks in its own order of bounds, in batches of increasing size. Within
        a batch, all queries that need a block share one matrix product with its forward index.
        """
        bounds = (
            np.maximum(queries, 0) @ self.maxima.T
            + np.minimum(queries, 0) @ self.minima.T
        )
        order = np.argsort(-bounds)
        num_scored, start, end = 0, 0, 1
        while True:
            block_idx = order[:, start:end]
            thresholds = top_hits.floors(queries.dtype)
            is_candidate = (
                np.take_along_axis(bounds, block_idx, axis=1) >= thresholds[:, None]
            )
            if not is_candidate.any():
                return num_scored
            mask = np.zeros(bounds.shape, bool)
            np.put_along_axis(mask, block_idx, is_candidate, axis=1)
            self._score_blocks(
                np.ascontiguousarray(mask.T), queries, thresholds, top_hits
            )
            num_scored += int(is_candidate.sum())
            start, end = end, _WAVE_GROWTH * end

    def _score_blocks(
        self,
        mask: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        top_hits: TopKHits,
    ) -> None:
        pending, num_pending = [], 0
        for block in np.flatnonzero(mask.any(axis=1)).tolist():
            query_idx = np.flatnonzero(mask[block])
            scores = self.forward[block, self.filled[block]] @ queries[query_idx].T
            rows, cols = np.divmod(
                np.flatnonzero(scores >= thresholds[query_idx]), len(query_idx)
            )
            if not len(rows):
                continue
            clipped = scores[rows, cols].clip(_LONG.min, _LONG.max).astype(np.int64)
            hits = top_hits.contenders(
                np.array([query_idx[cols], clipped, self.ids[block, rows]])
            )
            pending.append(hits)
            num_pending += hits.shape[1]
            if num_pending >= _HITS_AT_ONCE:
                top_hits.admit(np.hstack(pending))
                pending, num_pending = [], 0
        if num_pending:
            top_hits.admit(np.hstack(pending))


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed = rows.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<long>").alias("vector"),
    )
    return typed.filter(col("id").isNotNull() & forall("vector", isnotnull))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _build_segments(
    block_rows: int, segment_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch(batches, segment_rows):
        segment = IndexSegment.build(
            rows["id"].to_numpy(), _to_padded_matrix(rows["vector"]), block_rows
        )
        yield pa.record_batch(
            {"range": [rows["range"][0]], "segment": [_to_bytes(*segment)]}
        )


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``size`` rows; only the last may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        while len(rows) >= size:
            yield rows[:size]
            rows = rows[size:]
        pending = [remainder for remainder in rows.to_batches() if len(remainder)]
    if pending:
        yield pa.Table.from_batches(pending)


def _pack_queries(rows: pa.Table) -> pa.Table:
    queries = _to_bytes(rows["id"].to_numpy(), _to_padded_matrix(rows["vector"]))
    return pa.table({"pack": rows["pack"][:1], "queries": [queries]})


def _search_tiles(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = (
        tile for batch in batches for tile in zip(batch["queries"], batch["segment"])
    )
    for pack, pack_tiles in groupby(tiles, lambda tile: tile[0].as_py()):
        query_ids, queries = _from_bytes(pack)
        top_hits = TopKHits.none_yet(query_ids, k)
        for _, segment_bytes in pack_tiles:
            ids, filled, *weights = _from_bytes(segment_bytes.as_py())
            num_terms = min(weights[0].shape[-1], queries.shape[-1])
            dtype = _select_exact_dtype(
                num_terms * _max_abs(weights[0]) * _max_abs(queries)
            )
            segment = IndexSegment(
                ids,
                filled,
                *(array[..., :num_terms].astype(dtype) for array in weights),
            )
            batch_size = max(1, _MAX_BOUNDS_PER_BATCH // len(ids))
            for start in range(0, len(queries), batch_size):
                batch_slice = slice(start, start + batch_size)
                top_hits_view = TopKHits(*(array[batch_slice] for array in top_hits))
                segment.search(
                    queries[batch_slice, :num_terms].astype(dtype), top_hits_view
                )
        yield top_hits.to_arrow()


def _select_exact_dtype(max_sum: int) -> type:
    """Return the fastest dtype that sums integers up to ``max_sum`` without rounding."""
    if max_sum < 2**24:
        return np.float32
    return np.float64 if max_sum < 2**53 else object


def _max_abs(weights: np.ndarray) -> int:
    return max(int(weights.max(initial=0)), -int(weights.min(initial=0)))


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as zero-padded rows, using the smallest dtype that fits their values."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    dtype = np.min_scalar_type(max(-_max_abs(values) - 1, _LONG.min))
    matrix = np.zeros((len(list_array), lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _to_bytes(*arrays: np.ndarray) -> bytes:
    stream = io.BytesIO()
    np.savez(stream, *arrays)
    return stream.getvalue()


def _from_bytes(data: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(data)).values())
