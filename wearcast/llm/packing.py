"""Pack a corpus into length-bucketed batches of sequences with minimal padding.

Bucket boundaries are chosen by dynamic programming over the sequence length histogram. Within a
bucket, sequences are shuffled by a seeded hash and fill batches up to the token budget, so only
the last batch of each bucket can be partial.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    row_number,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from wearcast.functions.values import column
from wearcast.llm.batches import (
    make_batch_udf,
    split_at_offsets,
    sizes_to_offsets,
    offsets_to_group_ids,
    sanitize_text,
)
from wearcast.llm.byte_bpe import Vocabulary
from wearcast.llm.fragments import TOKENIZER_SLICE_BYTES
from wearcast.session import collect_bounded, materialize, get_shuffle_partitions

MAX_LENGTH = 2048
BUCKETS = 16
TOKEN_BUDGET = 65_536

# Upper bound on the number of hash ranges that buckets are split into for row numbering.
_MAX_RANGE_PARTITIONS = 2**20
_SALTS_PER_SHARE = 16
_SEQUENCE_COLUMNS = ["doc_id", "token_start", "n_tokens", "tokens"]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise all texts and return one row per sequence, with its batch assignment.

    Each text is terminated with ``end_id`` and split into sequences of at most ``max_length``, so
    no token is dropped. A null or empty text yields a sequence of only ``end_id``. Rows with null
    or duplicate ids are packed like any other, and an empty input returns an empty result.

    ``batch_id`` is contiguous from 0, and ``slot`` is the row index within the batch. All rows of
    a batch share ``bucket`` and ``padded_length``, and the row count times that length is within
    ``token_budget``. ``doc_id``, ``token_start`` and ``n_tokens`` locate the sequence in its
    document. ``tokens`` holds its ids, unpadded, as little-endian unsigned 16-bit integers, or
    32-bit if the vocabulary requires it. The result does not depend on partitioning.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError("need 1 <= max_length <= token_budget and at least one bucket")
    vocabulary = Vocabulary(tokenizer_path)
    id_type = np.dtype("<u2" if max(vocabulary.size, end_id + 1) <= 2**16 else "<u4")
    tokenize = partial(_tokenize_to_sequences, vocabulary, end_id, max_length, id_type)
    tokenize_udf = make_batch_udf(
        docs.sparkSession, tokenize, "array<binary>", TOKENIZER_SLICE_BYTES
    )
    sequences = docs.select(
        column(id_col).alias("doc_id"),
        posexplode_outer(tokenize_udf(sanitize_text(text_col))).alias("part", "tokens"),
    ).select(
        "doc_id",
        (col("part").cast("long") * max_length).alias("token_start"),
        (F.length("tokens") / id_type.itemsize).cast("int").alias("n_tokens"),
        "tokens",
    )
    # Materialise the hash so that counts scan narrow columns and only the last pass reads tokens.
    sort_hash = xxhash64(lit(seed), "doc_id", "token_start", "tokens")
    sequences = sequences.withColumns(
        {"draw": sort_hash, "serial": monotonically_increasing_id()}
    )
    sequences = materialize(sequences, "sequences")
    histogram = dict(
        collect_bounded(sequences.groupBy("n_tokens").count(), max_length, "lengths")
    )
    boundaries = optimal_boundaries(histogram, buckets) or [max_length]
    return _assign_batches(sequences, histogram, boundaries, token_budget)


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` padded lengths that minimise padding for ``{length: count}``.

    Ties are broken in favour of smaller boundaries, comparing from last to first.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = sizes_to_offsets([histogram[length] for length in lengths.tolist()])
    # min_cost[n] is the minimum padded size of the n shortest lengths with the buckets used so far.
    min_cost = np.concatenate([[0], lengths * cum_counts[1:]])
    backpointers = [np.zeros(len(min_cost), int)]
    for _ in range(1, min(buckets, len(lengths))):
        prev_cost = min_cost.copy()
        starts = np.zeros(len(min_cost), int)
        for end in range(1, len(min_cost)):
            costs = prev_cost[:end] + lengths[end - 1] * (
                cum_counts[end] - cum_counts[:end]
            )
            starts[end] = costs.argmin()
            min_cost[end] = costs[starts[end]]
        backpointers.append(starts)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(int(lengths[end - 1]))
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _tokenize_to_sequences(
    vocabulary: Vocabulary,
    end_id: int,
    max_length: int,
    id_type: np.dtype,
    texts: pa.Array,
) -> pa.ListArray:
    ids = vocabulary.encode(texts, end_id)
    token_offsets = ids.offsets.to_numpy()
    offsets = sizes_to_offsets(-(-np.diff(token_offsets) // max_length))
    text_ids = offsets_to_group_ids(offsets)
    starts = (
        token_offsets[text_ids]
        + (np.arange(len(text_ids)) - offsets[text_ids]) * max_length
    )
    packed = ids.values.to_numpy().astype(id_type).view(np.uint8)
    sequences = split_at_offsets(
        packed, np.append(starts, token_offsets[-1]) * id_type.itemsize
    )
    return pa.ListArray.from_arrays(offsets, sequences)


def _assign_batches(
    sequences: DataFrame,
    histogram: Mapping[int, int],
    boundaries: list[int],
    token_budget: int,
) -> DataFrame:
    padded_lengths = np.array(boundaries, np.int32)
    batch_sizes = token_budget // padded_lengths.astype(np.int64)
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    for length, count in histogram.items():
        bucket_sizes[np.searchsorted(padded_lengths, length)] += count
    batch_offsets = sizes_to_offsets(-(-bucket_sizes // batch_sizes))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return lit(values)[col("bucket")]

    bucket = size(
        F.filter(lit(padded_lengths), lambda length: length < col("n_tokens"))
    )
    bucketed = sequences.withColumn("bucket", bucket)
    ranked = _assign_bucket_positions(
        _assign_range_partitions(bucketed, len(boundaries), int(bucket_sizes.sum()))
    )
    batch_in_bucket = call_function(
        "div", col("position"), lookup_by_bucket(batch_sizes)
    )
    return ranked.select(
        (lookup_by_bucket(batch_offsets) + batch_in_bucket).alias("batch_id"),
        (col("position") % lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
        "bucket",
        lookup_by_bucket(padded_lengths).alias("padded_length"),
        *_SEQUENCE_COLUMNS,
    )


def _assign_range_partitions(
    sequences: DataFrame, buckets: int, total_rows: int
) -> DataFrame:
    """Add a partition key, ``lane``, that is non-decreasing in the ``draw`` hash.

    Each partition is a hash range small enough for one task. Duplicate rows share a hash, so a
    hot key (a hash with more rows than the per-task average) ends its range and is salted into
    its own partitions. There are fewer hot keys than tasks, and since the rows of a hot key are
    identical, their relative order does not matter.
    """
    num_tasks = get_shuffle_partitions(sequences.sparkSession)
    range_bits = max(
        1, (min(64 * num_tasks, _MAX_RANGE_PARTITIONS) // buckets).bit_length() - 1
    )
    rows_per_task = total_rows // num_tasks + 1
    hot_keys_df = sequences.groupBy("draw").count().filter(col("count") > rows_per_task)
    hot_key_rows = sorted(collect_bounded(hot_keys_df, num_tasks, "hot draws"))
    hot_keys, row_counts = np.array(hot_key_rows, np.int64).reshape(-1, 2).T

    hot_key_idx = size(F.filter(lit(hot_keys), lambda key: key < col("draw")))
    is_hot = get(lit(hot_keys), hot_key_idx) == col("draw")
    num_salts = get(lit(_SALTS_PER_SHARE * row_counts // rows_per_task), hot_key_idx)
    partition_key = struct(
        shiftright("draw", 64 - range_bits).alias("range"),
        hot_key_idx.alias("hot_draws_passed"),
        when(is_hot, 1 + pmod(xxhash64("serial"), num_salts))
        .otherwise(0)
        .alias("salt"),
    )
    return sequences.withColumn("lane", partition_key)


def _assign_bucket_positions(sequences: DataFrame) -> DataFrame:
    """Add each sequence's ``position`` within its bucket, ordered by the ``draw`` hash.

    To avoid sending a whole bucket to one task, the position is the rank within a range partition
    (``lane``) plus the row count of earlier partitions. It does not depend on the partition count.
    """
    running_total = F.sum("count").over(Window.partitionBy("bucket").orderBy("lane"))
    partition_offsets = (
        sequences.groupBy("bucket", "lane")
        .count()
        .select("bucket", "lane", (running_total - col("count")).alias("lane_start"))
    )
    window = Window.partitionBy("lane_start", "bucket").orderBy(
        "draw", "doc_id", "token_start"
    )
    position = col("lane_start") + row_number().over(window) - 1
    with_offsets = sequences.join(broadcast(partition_offsets), ["bucket", "lane"])
    return with_offsets.withColumn("position", position)
