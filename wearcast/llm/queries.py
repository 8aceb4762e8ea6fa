"""Predefined ``(spark, data_dir)`` queries that apply the operators to full corpus tables."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from wearcast.llm import (
    licenses,
    packing,
    pieces,
    quality,
    search,
    secrets,
    simhash,
    token_store,
)
from wearcast.llm.batches import make_batch_udf
from wearcast.llm.byte_network import ByteNetwork
from wearcast.llm.fragments import resolve_tokenizer_path
from wearcast.llm.tables import read_corpus_table
from wearcast.session import new_scratch_path

BYTE_BPE = "byte_bpe_50k.json"
BYTE_BPE_END_OF_TEXT = 50256
PIECE_BPE = "piece_bpe_32k.model"

# DuckDB equivalent of nearest_embeddings.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.weights, d.weights)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding by quantised inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(col("embedding")).alias("weights")
    )
    return search.top_k(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into batches of token sequences that minimise padding."""
    return pack_for_training(read_corpus_table(spark, data_dir, "documents"))


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = pieces.round_trip_pieces(
        docs, resolve_tokenizer_path(PIECE_BPE, tokenizer_dir)
    )
    id_strings = col("token_ids").cast("array<string>")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(id_strings, ","), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's secrets: base rule counts and digest, and all spans as a string."""
    findings = secrets.find_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_match=True
    )
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids as ORC and read back each document's offset, token count and checksum."""
    path = output_dir or new_scratch_path(spark, "token-store")
    docs = read_corpus_table(spark, data_dir, "documents")
    token_store.write_token_store(
        docs, path, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir), end_id=0
    )
    checksum = make_batch_udf(spark, _crc32_of_ids, "long")(col("token_ids"))
    stored = token_store.read_token_store(spark, path)
    return stored.select("doc_id", "start", "n_tokens", checksum.alias("ids_crc32"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, train_quality_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families each document declares and the paragraphs that declare them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs, licenses.fit_license_model(docs))


def train_quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Fit on the labelled documents in ``data_dir``, holding out a fixed 25% for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the byte-level BPE tokenizer, appending an end-of-text token to each."""
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE, tokenizer_dir)
    return packing.pack_documents(docs, tokenizer_path, end_id=BYTE_BPE_END_OF_TEXT)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _crc32_of_ids(lists: pa.ListArray) -> pa.Int64Array:
    ids = lists.flatten().to_numpy().astype("<u4")
    offsets = lists.offsets.to_numpy()
    bounds = pairwise((offsets - offsets[0]).tolist())
    return pa.array([zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64())
