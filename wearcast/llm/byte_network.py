"""A convolutional binary classifier over the UTF-8 bytes of a text.

Each text is split into overlapping chunks. Each chunk passes through a convolution, max pooling
and a hidden layer, and the chunk scores are averaged to give the logit of the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wearcast.llm.batches import sizes_to_offsets, offsets_to_group_ids, to_utf8_buffer
from wearcast.llm.fitting import minimize, sigmoid

CHUNK_BYTES = 128
CHUNK_OVERLAP = 16
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN_UNITS = 32

# This byte never occurs in valid UTF-8, so it can safely pad texts shorter than one chunk.
PADDING = 0xFF

_POSITIONS = CHUNK_BYTES - FILTER_WIDTH + 1
_CHUNKS_IN_CACHE = 1024


def split_into_chunks(
    texts: pa.Array, max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks of all texts as rows of bytes, and the row offsets of each text.

    Chunks are spaced evenly from the first byte to the last. Without ``max_chunks`` they overlap
    by at least ``CHUNK_OVERLAP``, so the convolution covers every window of the text.
    """
    data, byte_offsets = to_utf8_buffer(texts)
    lengths = np.diff(byte_offsets)
    excess = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = (1 - (-excess // (CHUNK_BYTES - CHUNK_OVERLAP))).clip(1, max_chunks)
    offsets = sizes_to_offsets(counts)
    text_ids = offsets_to_group_ids(offsets)
    chunk_idx = np.arange(len(text_ids)) - offsets[text_ids]
    starts = byte_offsets[text_ids] + chunk_idx * excess[text_ids] // np.maximum(
        counts[text_ids] - 1, 1
    )
    padded = np.concatenate([data, np.full(CHUNK_BYTES, PADDING, np.uint8)])
    chunks = sliding_window_view(padded, CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_ids, None]] = PADDING
    return chunks, offsets


@dataclass
class ByteNetwork:
    """Byte-level CNN. ``filters[k, b]`` holds the weights for byte ``b`` at window offset ``k``."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, prior: float) -> ByteNetwork:
        """Initialise a network with random filters that predicts ``prior`` for every text."""
        weights = (
            rng.normal(0, 0.25, (FILTER_WIDTH, 256, FILTERS)),
            np.full(FILTERS, -1.0),
            rng.normal(0, FILTERS**-0.5, (FILTERS + 1, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.log([prior / (1 - prior)]),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, texts: pa.Array) -> pa.DoubleArray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks, offsets = split_into_chunks(texts)
        blocks = np.split(
            chunks, range(_CHUNKS_IN_CACHE, len(chunks), _CHUNKS_IN_CACHE)
        )
        scores = [
            self._judge(block, self._pool(block))[1] @ self.output for block in blocks
        ]
        return pa.array(self._combine(np.concatenate(scores), offsets))

    def fit(
        self,
        chunks: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
        steps: int,
        batch_size: int = 48,
        chunks_per_text: int = 4,
        crops_per_batch: int = 6,
        learning_rate: float = 0.02,
        weight_decay: float = 1e-3,
    ) -> None:
        """Minimise cross-entropy on mini-batches of ``batch_size`` texts.

        Each step samples ``chunks_per_text`` chunks per text and truncates ``crops_per_batch`` of
        the texts. Very short texts are rare in a sample and would otherwise be misclassified as
        repetitive, since both activate few filters.
        """
        initial_filters = self.filters.copy()

        def compute_gradients() -> list[np.ndarray]:
            text_ids = rng.integers(len(labels), size=batch_size)
            shape = (batch_size, chunks_per_text)
            chunk_ids = rng.integers(
                offsets[text_ids, None], offsets[text_ids + 1, None], shape
            )
            batch = chunks[chunk_ids]
            for i in range(crops_per_batch):
                batch[i, :, rng.integers(1, CHUNK_BYTES) :] = PADDING
            grads = self._gradients(batch.reshape(-1, CHUNK_BYTES), labels[text_ids])
            grads[0] += weight_decay * (self.filters - initial_filters)
            grads[2] += weight_decay * self.hidden
            grads[4] += weight_decay * self.output
            return grads

        minimize(self.parameters, compute_gradients, steps, learning_rate)
        vars(self).pop("_pair_filters", None)

    @property
    def parameters(self) -> list[np.ndarray]:
        """All weight arrays, in field order."""
        return [getattr(self, name) for name in self.__dataclass_fields__]

    @cached_property
    def _pair_filters(self) -> np.ndarray:
        """Filter weights precomputed per byte pair, which halves the lookups during inference."""
        summed = self.filters[0::2, :, None] + self.filters[1::2, None, :]
        return summed.reshape(FILTER_WIDTH // 2, 256 * 256, FILTERS)

    def _pool(self, chunks: np.ndarray) -> np.ndarray:
        bytes_by_position = np.ascontiguousarray(chunks.T, np.intp)
        pairs = bytes_by_position[:-1] << 8 | bytes_by_position[1:]
        pooled = np.full((len(chunks), FILTERS), -np.inf, np.float32)
        for position in range(_POSITIONS):
            response = self._pair_filters[0].take(pairs[position], axis=0)
            for pair in range(1, FILTER_WIDTH // 2):
                response += self._pair_filters[pair].take(
                    pairs[position + 2 * pair], axis=0
                )
            np.maximum(pooled, response, out=pooled)
        return pooled

    def _judge(
        self, chunks: np.ndarray, pooled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inputs and activations of the hidden layer."""
        padding_ratio = (chunks == PADDING).mean(axis=1)
        inputs = np.column_stack([pooled + self.filter_bias, padding_ratio])
        return inputs, np.maximum(inputs @ self.hidden + self.hidden_bias, 0)

    def _combine(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(
            np.add.reduceat(scores, offsets[:-1]) / np.diff(offsets) + self.output_bias
        )

    def _gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy. All texts must have the same chunk count."""
        chunks_per_text = len(chunks) // len(labels)
        windows = sliding_window_view(chunks, FILTER_WIDTH, axis=1)
        responses = sum(
            self.filters[k].take(windows[..., k], axis=0) for k in range(FILTER_WIDTH)
        )
        max_positions = responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, max_positions[:, None], axis=1)[:, 0]
        inputs, activations = self._judge(chunks, pooled)
        probs = self._combine(
            activations @ self.output, chunks_per_text * np.arange(len(labels) + 1)
        )

        grad_scores = np.repeat(probs - labels, chunks_per_text) / len(chunks)
        grad_hidden = np.outer(grad_scores, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden[:FILTERS].T
        grad_filters = np.zeros_like(self.filters)
        max_windows = windows[np.arange(len(chunks))[:, None], max_positions]
        weight_indices = (
            np.arange(FILTER_WIDTH),
            max_windows,
            np.arange(FILTERS)[:, None],
        )
        np.add.at(
            grad_filters,
            weight_indices,
            grad_pooled[..., None].astype(grad_filters.dtype),
        )
        return [
            grad_filters,
            grad_pooled.sum(axis=0),
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_scores,
            grad_scores.sum(keepdims=True),
        ]
