"""Byte-level BPE using the tokenizers library, encoding each distinct word only once."""

from __future__ import annotations

import json
import string
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wearcast.llm.batches import sizes_to_offsets, to_utf8_buffer
from wearcast.llm.fragments import TOKEN_IDS, FragmentEncoder

_FRAGMENTS_PER_CALL = 128


class Vocabulary:
    """A tokenizer's JSON definition, serialized with the tasks that use it."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    @property
    def size(self) -> int:
        """The largest token ID plus one."""
        return max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1

    def encode(self, texts: pa.Array, eos_token_id: int | None = None) -> pa.ListArray:
        """Encode full texts as the library does, adding no special tokens but ``eos_token_id``."""
        token_ids = _get_encoder(self._definition).encode(texts)
        if eos_token_id is None:
            return token_ids
        offsets = token_ids.offsets.to_numpy()
        values = np.insert(token_ids.values.to_numpy(), offsets[1:], eos_token_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), values
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> FragmentEncoder | _WholeTextEncoder:
    """Return one encoder per worker process so that later tasks reuse its cache."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _splits_by_standard_pattern(json.loads(definition)):
        return _WholeTextEncoder(tokenizer)
    splitter = _WordSplitter(tokenizer)
    return FragmentEncoder(splitter.find_cuts, splitter.encode)


def _splits_by_standard_pattern(definition: dict) -> bool:
    """Check whether text reaches the model unmodified, split by the standard byte-level regex."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("continuing_subword_prefix")
        and not definition["model"].get("end_of_word_suffix")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in definition["added_tokens"]
        )
    )


class _WholeTextEncoder:
    """Fallback encoder for tokenizers with no known safe split points."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [_encode_with_tokenizer(self._tokenizer, t) for t in texts.to_pylist()],
            TOKEN_IDS,
        )


class _WordSplitter:
    """Find positions where the byte-level regex always splits, regardless of context.

    Safe split points lie between a visible character and whitespace, and between an ASCII letter
    or digit and punctuation, unless an added token contains that byte pair.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        alphanumeric = list((string.ascii_letters + string.digits).encode())
        self._splits = np.zeros((256, 256), bool)
        self._splits[np.ix_(range(ord("!"), 0xC0), list(b" \t\r\n"))] = True
        self._splits[np.ix_(alphanumeric, list(string.punctuation.encode()))] = True

        # The vocabulary represents each byte as one character.
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
            for pair in pairwise(token.content.encode()):
                self._splits[pair] = False
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )

    def find_cuts(self, data: np.ndarray) -> np.ndarray:
        split_mask = self._splits.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        # Outside ASCII, only two-byte characters from U+00C0 upward are known to be visible.
        split_mask[1:] &= (data[1:-1] < 0x80) | (data[:-2] >= 0xC3)
        return split_mask

    def encode(self, fragments: pa.StringArray) -> pa.ListArray:
        """Encode fragments, joining adjacent ones at safe split points to save tokenizer calls."""
        data, fragment_offsets = to_utf8_buffer(fragments)
        is_group_boundary = ~self.find_cuts(data)[fragment_offsets[1:-1] - 1]
        is_group_boundary[_FRAGMENTS_PER_CALL::_FRAGMENTS_PER_CALL] = True
        group_offsets = np.concatenate(
            [[0], np.flatnonzero(is_group_boundary) + 1, [len(fragments)]]
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(group_offsets, fragments), ""
        ).to_pylist()
        encoded = (_encode_with_tokenizer(self._tokenizer, text) for text in texts)
        token_ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_offsets = sizes_to_offsets(self._token_bytes[token_ids])
        if token_offsets[-1] != len(data):
            raise ValueError("the vocabulary does not cover every byte")
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, fragment_offsets), token_ids
        )


def _encode_with_tokenizer(tokenizer: Tokenizer, text: str) -> list[int]:
    # Only the batch API can skip offset tracking, and a single-item batch spawns no threads.
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
