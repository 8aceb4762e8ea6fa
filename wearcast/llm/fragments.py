"""Tokenise texts by encoding each distinct fragment (usually a word) only once."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearcast.llm.batches import split_at_offsets, to_utf8_buffer

TOKEN_IDS = pa.list_(pa.int32())
# Larger than the default slice size, because each slice requires a full scan of the fragment cache.
TOKENIZER_SLICE_BYTES = 2**22


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class FragmentEncoder:
    """Splits texts at boundaries no token can span and keeps fragment token ids in an LRU cache.

    ``find_boundaries`` returns a mask of the bytes, from the second on, that may start a fragment.
    ``encode_uncached`` returns the token ids for cache misses. When the cache exceeds ``capacity``
    fragments or ``capacity_bytes``, the least recently used half is evicted.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_uncached: Callable[[pa.StringArray], pa.ListArray],
        capacity: int = 1_500_000,
        capacity_bytes: int = 2**26,
    ):
        self._find_cuts = find_boundaries
        self._encode_new = encode_uncached
        self._capacity = capacity
        self._capacity_bytes = capacity_bytes
        self._fragments = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS)
        self._idle = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._find_cuts(data)
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = split_at_offsets(data, fragment_offsets).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        token_offsets = ids.offsets.take(
            np.searchsorted(fragment_offsets, text_offsets)
        )
        return pa.ListArray.from_arrays(token_offsets, ids.values)

    def _ids_of(self, unique_fragments: pa.BinaryArray) -> pa.ListArray:
        # Hashing the slice's fragments rather than the cached ones keeps the hash table small.
        match_indices = (
            pc.index_in(self._fragments, unique_fragments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(match_indices >= 0)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[match_indices[hits]] = hits
        self._idle += 1
        self._idle[hits] = 0

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            uncached = unique_fragments.take(misses)
            cache_indices[misses] = len(self._fragments) + np.arange(len(uncached))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_new(uncached.cast(pa.string()))]
            )
            self._fragments = pa.concat_arrays([self._fragments, uncached])
            self._idle = np.concatenate([self._idle, np.zeros(len(uncached), np.int32)])
        ids = self._ids.take(cache_indices)
        self._forget()
        # The arrays above grow with every slice, so the allocator cannot reuse their old buffers.
        pa.default_memory_pool().release_unused()
        return ids

    def _forget(self) -> None:
        while (
            len(self._fragments) > self._capacity
            or self._fragments.nbytes + self._ids.nbytes > self._capacity_bytes
        ):
            recent_idx = np.argsort(self._idle, kind="stable")[: len(self._idle) // 2]
            self._fragments, self._ids = self._fragments.take(
                recent_idx
            ), self._ids.take(recent_idx)
            self._idle = self._idle[recent_idx]
