"""Detect licence declarations in documents.

Each line is treated as a paragraph and classified by :mod:`wearcast.llm.license_model`. A
prediction is confirmed if the paragraph also contains most of one of that family's templates. An
unconfirmed line may be part of a line-wrapped notice, so it is reclassified together with the
surrounding lines. The scan requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    posexplode,
    split,
    xxhash64,
)

from wearcast.functions.values import column
from wearcast.llm.batches import (
    make_batch_udf,
    sizes_to_offsets,
    offsets_to_group_ids,
    sanitize_text,
)
from wearcast.llm.fitting import sample_by_hash
from wearcast.llm.license_model import CLASSES, UNKNOWN, LicenseModel

_PARAGRAPH_BATCH_SIZE = 8192
_FINDING_SCHEMA = (
    "family: string, start: long, end: long, probability: double, similarity: double"
)
_FINDING_TYPE = pa.struct(
    {
        "family": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
    }
)


class _LicensePrediction(NamedTuple):
    family: str
    probability: float
    similarity: float


def fit_license_model(
    docs: DataFrame,
    *,
    max_paragraphs: int = 4000,
    max_paragraph_bytes: int = 2000,
    notice_rate: float = 0.05,
    seed: int = 42,
    text_col: str = "text",
) -> LicenseModel:
    """Train the licence classifier, using paragraphs from ``docs`` as negative examples.

    At most ``max_paragraphs`` paragraphs of up to ``max_paragraph_bytes`` each are sampled by
    hash from about half as many documents. ``notice_rate`` is the assumed fraction of paragraphs
    with a notice, used to calibrate the probabilities. Null texts are ignored, and if ``docs`` is
    empty the model is trained on its templates alone.
    """
    texts = docs.select(sanitize_text(text_col).alias("text"))
    texts = texts.withColumn("source", xxhash64(lit(seed), "text"))
    paragraphs = sample_by_hash(texts, col("source"), max_paragraphs // 2 + 1).select(
        "source", posexplode(split("text", "\n")).alias("line", "paragraph")
    )
    sample = (
        paragraphs.filter(octet_length("paragraph").between(1, max_paragraph_bytes))
        .select(xxhash64("source", "line").alias("draw"), "paragraph")
        .distinct()
        .orderBy("draw", "paragraph")
        .limit(max_paragraphs)
    )
    model = LicenseModel()
    model.fit([row.paragraph for row in sample.collect()], notice_rate, seed)
    return model


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
    wrapped_lines: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``licenses`` and ``findings`` for each input row.

    ``findings`` lists, in order, the paragraph spans (code points, end exclusive) where a family
    reaches ``min_probability``, with their ``similarity`` to its nearest template. Findings that
    reach ``min_similarity`` are confirmed. ``licenses`` holds their distinct families, sorted, and
    ``license`` is the family of the first one, or ``unknown``. An unconfirmed line is reclassified
    with ``wrapped_lines`` lines of context on either side, and takes that prediction if confirmed.

    A null or empty text has no findings. Rows with null or duplicate ids are scanned like any
    other, and an empty input returns an empty result.
    """
    scan_batch = partial(
        _find_licenses, model, min_probability, min_similarity, wrapped_lines
    )
    scan_udf = make_batch_udf(
        docs.sparkSession, scan_batch, f"array<struct<{_FINDING_SCHEMA}>>"
    )
    scanned = docs.select(
        column(id_col).alias("doc_id"),
        scan_udf(sanitize_text(text_col)).alias("findings"),
    )
    confirmed = F.filter("findings", lambda x: x["similarity"] >= min_similarity)[
        "family"
    ]
    return scanned.select(
        "doc_id",
        coalesce(get(confirmed, 0), lit(CLASSES[UNKNOWN])).alias("license"),
        array_sort(array_distinct(confirmed)).alias("licenses"),
        "findings",
    )


def _find_licenses(
    model: LicenseModel,
    min_probability: float,
    min_similarity: float,
    wrapped_lines: int,
    texts: pa.Array,
) -> pa.ListArray:
    lines = pc.split_pattern(texts, "\n")
    paragraphs = lines.flatten()
    text_offsets = lines.offsets.to_numpy()
    text_ids = offsets_to_group_ids(text_offsets)

    def get_context(line: int) -> str:
        text_bounds = text_offsets[text_ids[line] : text_ids[line] + 2]
        start, end = np.clip(
            [line - wrapped_lines, line + wrapped_lines + 1], *text_bounds
        )
        return " ".join(paragraphs[start:end].to_pylist())

    predictions = dict(_predict_paragraphs(model, min_probability, paragraphs))
    unconfirmed = [
        line for line in predictions if predictions[line].similarity < min_similarity
    ]
    contexts = pa.array(map(get_context, unconfirmed), pa.string())
    for i, prediction in _predict_paragraphs(model, min_probability, contexts):
        if prediction.similarity >= min_similarity:
            predictions[unconfirmed[i]] = prediction

    char_offsets = sizes_to_offsets(pc.utf8_length(paragraphs).to_numpy() + 1)
    findings = [[] for _ in range(len(texts))]
    for line, (family, *scores) in sorted(predictions.items()):
        start, next_start = (
            char_offsets[line : line + 2] - char_offsets[text_offsets[text_ids[line]]]
        )
        findings[text_ids[line]].append((family, start, next_start - 1, *scores))
    return pa.array(findings, pa.list_(_FINDING_TYPE))


def _predict_paragraphs(
    model: LicenseModel, min_probability: float, paragraphs: pa.Array
) -> Iterator[tuple[int, _LicensePrediction]]:
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        batch = paragraphs[start : start + _PARAGRAPH_BATCH_SIZE]
        probabilities = model.probabilities(batch)
        max_probs = probabilities.max(axis=1)
        families = np.where(
            max_probs >= min_probability, probabilities.argmax(axis=1), UNKNOWN
        )
        for family in np.unique(families[families != UNKNOWN]):
            rows = np.flatnonzero(families == family)
            for row, similarity in zip(
                rows, model.template_similarity(batch.take(rows), family)
            ):
                yield start + row, _LicensePrediction(
                    CLASSES[family], float(max_probs[row]), similarity
                )
