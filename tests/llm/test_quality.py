from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, write_corpus
from wearcast.llm import queries
from wearcast.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_WIDTH,
    ByteNetwork,
    split_into_chunks,
)
from wearcast.llm.quality import fit_quality_model, filter_by_quality, score_quality
from wearcast.llm.tables import read_corpus_table
from wearcast.session import create_small_dataframe


def example(number):
    """Return a labelled row. Every third text is deliberately corrupted and labelled 0."""
    text = generate_text(number)
    corrupted = (
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text[:5]} " * 100,
    )
    return (number, text, 1) if number % 3 else (number, corrupted[number // 3 % 3], 0)


def labelled(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, text string, quality int")


def weights_equal(left, right):
    return all(map(np.array_equal, left.parameters, right.parameters))


@pytest.fixture(scope="module")
def model(spark):
    train_df = labelled(spark, map(example, range(240)))
    return fit_quality_model(train_df, train_df, steps=300)


@given(st.integers(0, 400))
def test_chunks_cover_every_sliding_window(count):
    text = "".join(f"{number:03d}|" for number in range(count)).encode()
    chunks = [chunk.tobytes() for chunk in split_into_chunks(pa.array([text]))[0]]
    windows = (text[start : start + FILTER_WIDTH] for start in range(len(text)))
    assert all(any(window in chunk for chunk in chunks) for window in windows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [param.shape for param in ByteNetwork.untrained(rng, 0.5).parameters]
    weights = [rng.normal(0, 0.2, shape) for shape in shapes]
    texts = pa.array([generate_text(seed).encode()[:CHUNK_BYTES] for seed in range(4)])
    labels = np.array([0, 1, 1, 0])
    gradients = ByteNetwork(*weights)._gradients(split_into_chunks(texts)[0], labels)

    def compute_loss(layer, step):
        perturbed = [
            w + step * gradients[n] * (n == layer) for n, w in enumerate(weights)
        ]
        scores = ByteNetwork(*perturbed).probabilities(texts).to_numpy()
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for layer, gradient in enumerate(gradients):
        slope = (compute_loss(layer, 1e-3) - compute_loss(layer, -1e-3)) / 2e-3
        assert slope == pytest.approx((gradient**2).sum(), rel=0.02)


def test_classifies_unseen_documents(spark, model):
    unseen = [example(number) for number in range(1000, 1150)]
    predicted = dict(
        score_quality(labelled(spark, unseen), model).drop("score").collect()
    )
    assert np.mean([predicted[doc_id] == label for doc_id, _, label in unseen]) >= 0.97


def test_long_texts_are_scored_without_truncation(spark, model):
    prefix = generate_text(1, words=5000)
    suffix = generate_text(2, words=20_000)
    docs = make_documents(
        spark, [(1, prefix + suffix), (2, prefix + suffix.replace(" ", " | "))]
    )
    assert [row.doc_id for row in filter_by_quality(docs, model).collect()] == [1]


def test_edge_case_rows_are_scored_and_filtered(odd_docs, model):
    scored = score_quality(odd_docs, model).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert scored[4].score == pytest.approx(scored[5].score)
    accepted = [
        row for row, result in zip(odd_docs.collect(), scored) if result.predicted
    ]
    assert filter_by_quality(odd_docs, model).collect() == accepted != []


def test_training_ignores_partitioning_and_invalid_labels(spark, odd_docs):
    clean_labels = [(1, None, 1), (2, None, 0), (3, None, 0), (7, None, 1)]
    dirty_labels = [
        *clean_labels,
        (2, None, 1),
        (4, None, None),
        (None, None, 1),
        (99, None, 0),
        (6, None, 5),
    ]
    expected = fit_quality_model(odd_docs, labelled(spark, clean_labels), steps=5)
    actual = fit_quality_model(
        odd_docs.repartition(5), labelled(spark, dirty_labels), steps=5
    )
    assert weights_equal(expected, actual)


def test_training_sample_respects_size_limits(spark, monkeypatch):
    fit_calls = []
    monkeypatch.setattr(ByteNetwork, "fit", lambda _, *args: fit_calls.append(args))
    train_df = labelled(spark, map(example, range(300)))
    fit_quality_model(train_df, train_df, max_documents=50, max_chunks_per_document=2)
    [(chunks, _, labels, *_)] = fit_calls
    assert (len(labels), len(chunks)) == (50, 100)


def test_accepts_all_documents_when_trained_without_labels(spark, no_docs, odd_docs):
    model = fit_quality_model(no_docs, labelled(spark, []))
    assert filter_by_quality(odd_docs, model).count() == len(EDGE_CASE_ROWS)
    assert score_quality(no_docs, model).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    rows = [example(number) for number in range(40)]
    held_out_ids = {
        row.id for row in spark.range(40).where("crc32(string(id)) % 4 = 2").collect()
    }

    def train_model(flipped_ids):
        labels = [
            (doc_id, label ^ (doc_id in flipped_ids)) for doc_id, _, label in rows
        ]
        data_dir = tmp_path_factory.mktemp("labels")
        docs = [row[:2] for row in rows]
        return queries.train_quality_model(
            spark, write_corpus(data_dir, documents=docs, labels=labels)
        )

    assert held_out_ids and weights_equal(train_model(held_out_ids), train_model(()))


def test_query_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    held_out_df = queries.quality_scores(spark, data_dir).where("held_out")
    results = held_out_df.join(labels_df, "doc_id").toPandas()
    assert (results.predicted == results.quality).groupby(
        results.quality
    ).mean().min() > 0.95
