"""Store a tokenised corpus as ORC shards sorted by document id.

Token ids are stored in an integer array column, which ORC run-length encodes.
Stripes are small, so many tasks can read one shard. Row indexes and Bloom filters on ``doc_id``
let readers skip stripes and row groups that cannot contain the requested documents.

    <path>/shards/     doc_id, shard, offset (token offset within the shard), n_tokens, token_ids
    <path>/manifest/   shard, documents, tokens, min_doc_id, max_doc_id, first_token

The manifest is written last, so a partially written store cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64

from wearcast.functions.values import column
from wearcast.llm.batches import sizes_to_offsets, slice_by_bytes, sanitize_text
from wearcast.llm.byte_bpe import Vocabulary
from wearcast.llm.fragments import TOKENIZER_SLICE_BYTES
from wearcast.session import (
    broadcast_if_small,
    collect_bounded,
    ship_package,
    create_small_dataframe,
)

MAX_SHARDS = 1_000_000

_SHARD_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
_MANIFEST_SCHEMA = "shard int, documents long, tokens long, min_doc_id long, max_doc_id long, first_token long"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    stripe_bytes: int = 2**24,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenise each text, append ``end_id``, and write the token ids to the new directory ``path``.

    Documents are range-partitioned by id in a single shuffle, and each partition becomes a shard.
    The session's shuffle settings determine the shard count. A null or empty text encodes to just
    ``end_id``. Null ids sort first, ties on id are broken by a hash of the text, and duplicate
    rows are preserved. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sort_keys = ["doc_id", xxhash64("text")]
    shards = (
        docs.select(
            column(id_col).cast("long").alias("doc_id"), column(text_col).alias("text")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            "doc_id",
            spark_partition_id().alias("shard"),
            sanitize_text("text").alias("text"),
        )
        .mapInArrow(
            partial(_encode_shard, Vocabulary(tokenizer_path), end_id), _SHARD_SCHEMA
        )
    )
    orc_options = {
        "compression": "zstd",
        "orc.compression.zstd.level": 1,
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        # Each row is a whole document, so the writer must check memory usage frequently.
        "orc.row.batch.size": 128,
        "orc.rows.between.memory.checks": 128,
        "orc.create.index": True,
        "orc.row.index.stride": 1000,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    shards.write.options(**orc_options).orc(f"{path}/shards")
    _build_manifest(_read_shards(spark, path)).coalesce(1).write.orc(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader, which uses its indexes to skip data.
    """
    shard_offsets = read_manifest(spark, path).select("shard", "first_token")
    joined = _read_shards(spark, path).join(
        broadcast_if_small(shard_offsets, MAX_SHARDS), "shard"
    )
    start = col("first_token") + col("offset")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "token_ids")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard with its size, document id range and starting token offset."""
    return spark.read.orc(f"{path}/manifest")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards")


def _encode_shard(
    vocabulary: Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        for row_slice in slice_by_bytes([batch["text"]], TOKENIZER_SLICE_BYTES):
            rows = batch[row_slice]
            token_ids = vocabulary.encode(rows["text"], end_id)
            offsets = tokens_written + token_ids.offsets.to_numpy().astype("int64")
            tokens_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "shard": rows["shard"],
                    "offset": offsets[:-1],
                    "n_tokens": offsets[1:] - offsets[:-1],
                    "token_ids": token_ids,
                }
            )


def _build_manifest(shards: DataFrame) -> DataFrame:
    shard_stats = shards.groupBy("shard").agg(
        count("*"), F.sum("n_tokens").alias("tokens"), F.min("doc_id"), F.max("doc_id")
    )
    rows = sorted(collect_bounded(shard_stats, MAX_SHARDS, "shards"))
    shard_offsets = sizes_to_offsets([row.tokens for row in rows]).tolist()
    manifest_rows = [(*row, offset) for row, offset in zip(rows, shard_offsets)]
    return create_small_dataframe(shards.sparkSession, manifest_rows, _MANIFEST_SCHEMA)
