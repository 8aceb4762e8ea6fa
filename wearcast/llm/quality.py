"""Train a text quality classifier on labelled documents and score a training corpus with it.

The model is the byte-level network in :mod:`wearcast.llm.byte_network`. Its only input is the
text. Scoring needs no shuffle: the weights (about 140 kB) are serialised with the tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from wearcast.functions.values import column
from wearcast.llm.batches import (
    make_batch_udf,
    split_at_offsets,
    to_utf8_buffer,
    sanitize_text,
)
from wearcast.llm.byte_network import CHUNK_BYTES, ByteNetwork, split_into_chunks
from wearcast.llm.fitting import sample_by_hash

QUALITY_THRESHOLD = 0.7


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8192,
    max_chunks_per_document: int = 16,
    steps: int = 600,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> ByteNetwork:
    """Fit the network on a sample of the documents whose label is 0 or 1.

    Up to ``max_documents`` documents are sampled by id hash, with up to
    ``max_chunks_per_document`` chunks spread across each (at most 16 MB by default). The sample,
    and therefore the model, is independent of partitioning.

    Rows with a null id or label are ignored. Duplicate ids count once, with their lowest label.
    With no labelled documents, the model scores every text 0.8 and so accepts them all.
    """
    doc_id = column(id_col).alias("id")
    id_hash = xxhash64("id", lit(seed))
    valid_labels = (
        labels.select(doc_id, column(label_col).alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(docs.select(doc_id).distinct(), "id", "left_semi")
    )
    sampled_labels = (
        sample_by_hash(valid_labels, id_hash, 2 * max_documents)
        .orderBy(id_hash, "id")
        .limit(max_documents)
    )

    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks, offsets = split_into_chunks(texts, max_chunks_per_document)
        return split_at_offsets(chunks.ravel(), offsets * CHUNK_BYTES)

    sample_chunks_udf = make_batch_udf(docs.sparkSession, sample_chunks, "binary")
    sample = (
        docs.select(doc_id, column(text_col).alias("text"))
        .join(broadcast(sampled_labels), "id")
        .select("id", "label", sample_chunks_udf(sanitize_text("text")).alias("chunks"))
        .groupBy("id", "label")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("id")
    )

    rng = np.random.default_rng(seed)
    targets = sample["label"].to_numpy().astype(np.float32)
    model = ByteNetwork.untrained(rng, prior=(targets.sum() + 4) / (len(targets) + 5))
    if len(targets):
        data, offsets = to_utf8_buffer(sample["chunks"].combine_chunks())
        model.fit(
            data.reshape(-1, CHUNK_BYTES), offsets // CHUNK_BYTES, targets, rng, steps
        )
    return model


def score_quality(
    docs: DataFrame,
    model: ByteNetwork,
    *,
    threshold: float = QUALITY_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` label.

    ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0. Null and empty texts
    get the same score. Rows with null or duplicate ids are scored as usual, and empty input
    yields an empty result.
    """
    scored = docs.select(
        column(id_col).alias("doc_id"), _score_column(docs, model, text_col)
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    model: ByteNetwork,
    *,
    threshold: float = QUALITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`score_quality` accepts, with all columns unchanged."""
    return docs.filter(_score_column(docs, model, text_col) >= threshold)


def _score_column(docs: DataFrame, model: ByteNetwork, text_col: str) -> Column:
    score_udf = make_batch_udf(docs.sparkSession, model.probabilities, "double")
    return score_udf(sanitize_text(text_col)).alias("score")
