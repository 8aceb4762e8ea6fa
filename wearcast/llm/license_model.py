"""A sparse logistic regression that classifies paragraphs by licence family.

Features are the word unigrams and bigrams of the templates. Positive examples are templates with
random word substitutions, embedded in ordinary prose. Examples of the ``unknown`` class are that
prose alone, hard negatives, and statements that name some other licence.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearcast.llm.batches import split_at_offsets, sizes_to_offsets, to_utf8_buffer
from wearcast.llm.fitting import minimize, softmax
from wearcast.llm.license_templates import (
    FAMILIES,
    HARD_NEGATIVES,
    SUBJECTS,
    VERSIONS,
    LicenseFamily,
)

CLASSES = ("unknown", *FAMILIES)
UNKNOWN = 0

_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])

# Row and column indices of the nonzero entries in a sparse binary matrix, sorted by row.
SparseFeatures = tuple[np.ndarray, np.ndarray]


class NGramVocabulary:
    """Indexes the word unigrams and bigrams of a corpus for feature extraction."""

    def __init__(self, texts: Sequence[str]):
        corpus = pa.array(texts)
        self._words = pc.unique(_words(corpus)[0])
        codes = np.unique(self._codes(corpus)[1])
        self.size = len(codes)
        self._numbers = np.full(len(self._words) * (len(self._words) + 1), -1, np.int32)
        self._numbers[codes] = np.arange(self.size)

    def find(self, paragraphs: pa.Array) -> SparseFeatures:
        """Return the paragraph and n-gram indices of all distinct vocabulary matches."""
        rows, codes = self._codes(paragraphs)
        ngram_ids = self._numbers[codes]
        flat_indices = np.sort((rows * self.size + ngram_ids)[ngram_ids >= 0])
        return np.divmod(flat_indices[np.diff(flat_indices, prepend=-1) > 0], self.size)

    def _codes(self, paragraphs: pa.Array) -> SparseFeatures:
        words, rows = _words(paragraphs)
        ids = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        in_vocab = ids >= 0
        bigram_starts = np.flatnonzero(
            in_vocab[:-1] & in_vocab[1:] & (rows[:-1] == rows[1:])
        )
        bigram_codes = (ids[bigram_starts] + 1) * len(self._words) + ids[
            bigram_starts + 1
        ]
        return np.append(rows[in_vocab], rows[bigram_starts]), np.append(
            ids[in_vocab], bigram_codes
        )


class LicenseModel:
    """Licence family classifier, with template matching to confirm its predictions."""

    def __init__(self) -> None:
        templates = [family.templates for family in FAMILIES.values()]
        self._ngrams = NGramVocabulary(
            [*(text for texts in templates for text in texts), *HARD_NEGATIVES]
        )
        self._templates = [
            None,
            *(self._ngrams.find(pa.array(texts)) for texts in templates),
        ]
        self._weights = np.zeros((self._ngrams.size, len(CLASSES)), np.float32)
        self._bias = np.zeros(len(CLASSES), np.float32)

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return each paragraph's probability distribution over ``CLASSES``."""
        return softmax(self._logits(self._ngrams.find(paragraphs), len(paragraphs)))

    def template_similarity(self, paragraphs: pa.Array, family: int) -> np.ndarray:
        """Return the highest fraction of a ``family`` template's n-grams found per paragraph."""
        has_ngram = np.zeros((len(paragraphs), self._ngrams.size), bool)
        has_ngram[self._ngrams.find(paragraphs)] = True
        template_ids, ngrams = self._templates[family]
        sizes = np.bincount(template_ids)
        overlap = np.add.reduceat(
            has_ngram[:, ngrams], sizes_to_offsets(sizes)[:-1], axis=1, dtype=np.int16
        )
        return (overlap / sizes).max(axis=1)

    def fit(self, paragraphs: Sequence[str], notice_rate: float, seed: int) -> None:
        """Train the model, then calibrate it on examples built from held-out ``paragraphs``."""
        sample = pa.array(paragraphs, pa.string())
        max_similarity = np.max(
            [self.template_similarity(sample, n) for n in range(1, len(CLASSES))], 0
        )
        negatives = [
            text
            for text, similarity in zip(paragraphs, max_similarity)
            if similarity < 0.8
        ]
        rng = random.Random(seed)
        self._train(*make_examples(negatives[len(negatives) // 4 :], 300, rng))
        self._calibrate(
            *make_examples(negatives[: len(negatives) // 4], 100, rng), notice_rate
        )

    def _logits(self, features: SparseFeatures, num_rows: int) -> np.ndarray:
        rows, ngrams = features
        return self._bias + _sum_by_group(rows, self._weights[ngrams], num_rows)

    def _train(
        self, texts: pa.Array, labels: np.ndarray, l2_penalty: float = 2e-5
    ) -> None:
        rows, ngrams = features = self._ngrams.find(texts)
        by_ngram = np.argsort(ngrams, kind="stable")
        targets = np.eye(len(CLASSES), dtype=np.float32)[labels]

        def compute_gradients() -> list[np.ndarray]:
            errors = (softmax(self._logits(features, len(labels))) - targets) / len(
                labels
            )
            grad_weights = _sum_by_group(
                ngrams[by_ngram], errors[rows[by_ngram]], self._ngrams.size
            )
            return [grad_weights + l2_penalty * self._weights, errors.sum(axis=0)]

        minimize([self._weights, self._bias], compute_gradients, steps=200, rate=0.3)

    def _calibrate(
        self, texts: pa.Array, labels: np.ndarray, notice_rate: float
    ) -> None:
        """Fit a temperature and an ``unknown`` bias, reweighting notices to ``notice_rate``."""
        logits = self._logits(self._ngrams.find(texts), len(labels))
        targets = np.eye(len(CLASSES))[labels]
        unknown_mask = np.eye(len(CLASSES))[UNKNOWN]
        is_notice = labels != UNKNOWN
        sample_weights = notice_rate * is_notice / is_notice.sum()
        sample_weights += (1 - notice_rate) * ~is_notice / (~is_notice).sum()
        scale, offset = np.ones(1), np.zeros(1)

        def compute_gradients() -> list[np.ndarray]:
            errors = (
                softmax(scale * logits + offset * unknown_mask) - targets
            ) * sample_weights[:, None]
            return [(errors * logits).sum(), errors[:, UNKNOWN].sum()]

        minimize([scale, offset], compute_gradients, steps=200, rate=0.1)
        self._weights *= scale
        self._bias[:] = scale * self._bias + offset * unknown_mask


def make_examples(
    paragraphs: Sequence[str], examples_per_family: int, rng: random.Random
) -> tuple[pa.Array, np.ndarray]:
    """Generate example texts and labels. ``paragraphs`` must not contain licence notices."""
    negatives = [*paragraphs, *HARD_NEGATIVES]

    def augment(template: str) -> str:
        words = [word if rng.random() > 0.02 else "other" for word in template.split()]
        prefix, suffix = (
            rng.choice(negatives) if rng.random() < 0.3 else "" for _ in range(2)
        )
        return " ".join(
            [prefix, rng.choice(SUBJECTS), *words, rng.choice(VERSIONS), suffix]
        )

    examples = [(text, UNKNOWN) for text in negatives]
    other_licenses = LicenseFamily(
        ("other", "other license", "other public license")
    ).templates
    templates = [(family.notices, family.templates) for family in FAMILIES.values()]
    for _ in range(examples_per_family):
        examples.append((augment(rng.choice(HARD_NEGATIVES)), UNKNOWN))
        examples.append((augment(rng.choice(other_licenses)), UNKNOWN))
        for label, (notices, family_templates) in enumerate(templates, 1):
            candidates = notices if rng.random() < 0.25 else family_templates
            examples.append((augment(rng.choice(candidates)), label))
    texts, labels = zip(*examples)
    return pa.array(texts), np.array(labels)


def _words(paragraphs: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all lowercased alphanumeric tokens and the paragraph index of each."""
    lowered = pc.replace_substring(pc.ascii_lower(paragraphs), "licenc", "licens")
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(lowered.cast(pa.string()), "", " ")
    )
    in_word = _IS_WORD_BYTE[data]
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    rows = np.repeat(
        np.arange(len(paragraphs)), np.diff(np.searchsorted(starts, offsets))
    )
    return split_at_offsets(data[in_word], sizes_to_offsets(ends - starts)), rows


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows of ``values`` by group. ``group_ids`` must be sorted."""
    sums = np.zeros((num_groups, values.shape[1]), values.dtype)
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    sums[group_ids[starts]] = np.add.reduceat(values, starts)
    return sums
