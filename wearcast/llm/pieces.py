"""Encode and decode text with a SentencePiece BPE model.

Encoding starts from single characters. A priority queue holds the adjacent pairs that form a
piece, ordered by piece score; the best pair is merged and the two new adjacent pairs are queued.
Texts are first split between any two bytes that are never adjacent within a piece, so each
distinct word is encoded once. In every batch, all newly encoded words and one full text are
validated against the sentencepiece library, and a mismatch fails the job.

The model must use byte fallback and must not normalise text; other models are rejected.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from wearcast.functions.values import column
from wearcast.llm.batches import make_batch_udf, sanitize_text
from wearcast.llm.fragments import TOKEN_IDS, TOKENIZER_SLICE_BYTES, FragmentEncoder

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

_INVALID_UTF8_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_path: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, without BOS or EOS tokens.

    Null or empty text yields no tokens. Ties between merges go to the leftmost pair. Rows with
    null or duplicate ids are encoded as usual, and empty input yields an empty result.
    """
    encode_udf = _make_model_udf(docs, model_path, PieceModel.encode, "array<int>")
    token_ids = encode_udf(sanitize_text(text_col)).alias("token_ids")
    return docs.select(column(id_col).alias("doc_id"), token_ids)


def decode_pieces(
    df: DataFrame,
    model_path: str,
    *,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's token ids.

    A null array decodes to an empty string, null and control ids produce no text,
    out-of-vocabulary ids map to the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    decode_udf = _make_model_udf(df, model_path, PieceModel.decode, "string")
    ids = coalesce(array_compact(column(ids_col)), array())
    return df.select(column(id_col).alias("doc_id"), decode_udf(ids).alias("text"))


def round_trip_pieces(
    docs: DataFrame, model_path: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode as in :func:`encode_pieces` and add the ``decoded`` text in the same pass."""
    result_type = "token_ids array<int>, decoded string"
    round_trip_udf = _make_model_udf(
        docs, model_path, PieceModel.round_trip, result_type
    )
    result = round_trip_udf(sanitize_text(text_col)).alias("both")
    return docs.select(column(id_col).alias("doc_id"), result).select(
        "doc_id", "both.*"
    )


def _make_model_udf(
    df: DataFrame,
    model_path: str,
    method: Callable[[PieceModel, pa.Array], pa.Array],
    result_type: str,
) -> Callable[[Column], Column]:
    content = Path(model_path).read_bytes()

    def apply_model(values: pa.Array) -> pa.Array:
        return method(_load_model(content), values)

    return make_batch_udf(
        df.sparkSession, apply_model, result_type, TOKENIZER_SLICE_BYTES
    )


@lru_cache(maxsize=1)
def _load_model(content: bytes) -> PieceModel:
    """Load the model once per worker process, so later tasks reuse its cache of encoded words."""
    return PieceModel(content)


class PieceModel:
    """BPE tokenizer for Arrow arrays, built from a serialised SentencePiece model."""

    def __init__(self, content: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=content)
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        normalised = processor.normalize(probe := "A  ﬁ\t\n").replace(SPACE_MARK, " ")
        if processor.unk_id() in self._byte_ids or not normalised.endswith(probe):
            raise ValueError(
                "the model must fall back to bytes and leave text unnormalised"
            )
        self._prefix = normalised.removesuffix(probe)

        piece_ids = range(processor.get_piece_size())
        self._is_control = np.array(
            [processor.is_control(piece_id) for piece_id in piece_ids]
        )
        self._ids: dict[str, int] = {}
        self._costs: dict[str, float] = {}
        id_to_bytes = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        id_to_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self._splits = np.ones((256, 256), bool)
        self._splits[:, 0x80:0xC0] = False
        self._holds_prefix = np.zeros(len(piece_ids), bool)
        for piece_id in piece_ids:
            if piece_id in id_to_bytes or self._is_control[piece_id]:
                continue
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            self._ids[piece], self._costs[piece] = piece_id, -processor.get_score(
                piece_id
            )
            self._holds_prefix[piece_id] = piece.startswith(self._prefix)
            id_to_bytes[piece_id] = piece.encode()
            for pair in pairwise(id_to_bytes[piece_id]):
                self._splits[pair] = False
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in piece_ids]
        )
        self._fragments = FragmentEncoder(self._find_cuts, self._encode_fragments)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        unescaped = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixes = pc.if_else(pc.equal(unescaped, ""), "", self._prefix)
        ids = self._fragments.encode(
            pc.binary_join_element_wise(prefixes, unescaped, "")
        )
        _check_matches_sentencepiece(
            ids[:1].to_pylist(),
            [self._library.encode(text) for text in texts[:1].to_pylist()],
        )
        return ids

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._library.unk_id()
        )
        offsets = token_ids.offsets.to_numpy()
        sequences = [ids[start:end] for start, end in pairwise(offsets - offsets[0])]
        texts = [self._decode_one(seq) for seq in sequences]
        _check_matches_sentencepiece(
            texts[:1],
            self._library.decode(
                [seq.tolist() for seq in sequences[:1]], num_threads=1
            ),
        )
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ids and the text decoded from them."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        return self._splits.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def _encode_fragments(self, fragments: pa.StringArray) -> pa.ListArray:
        # No piece contains NUL, so it separates the fragment from the space sentencepiece prepends.
        prefix_len = len(self._library.encode("\0"))
        batches = []
        for start in range(0, len(fragments), 2**14):
            words = fragments[start : start + 2**14].to_pylist()
            ids = [self._merge(word) for word in words]
            expected = self._library.encode(
                ["\0" + word for word in words], num_threads=1
            )
            _check_matches_sentencepiece(ids, [seq[prefix_len:] for seq in expected])
            batches.append(pa.array(ids, TOKEN_IDS))
        return pa.concat_arrays(batches)

    def _merge(self, word: str) -> list[int]:
        """Apply BPE merges in priority order and return the word's token ids.

        Symbols are indexed by start offset. A symbol's ``ends`` entry is set to 0 once it has
        been merged into its left neighbour.
        """
        get_cost, length = self._costs.get, len(word)
        ends = list(range(1, length + 1))
        prev_starts = list(range(-1, length))
        heap = [
            (cost, start, start + 1, start + 2)
            for start in range(length - 1)
            if (cost := get_cost(word[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (cost := get_cost(word[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (cost, prev_starts[start], start, end))
            if end < length and (cost := get_cost(word[start : ends[end]])) is not None:
                heapq.heappush(heap, (cost, start, end, ends[end]))

        ids = []
        for start, end in enumerate(ends):
            if not end:
                continue
            if (symbol := word[start:end]) in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def _decode_one(self, ids: np.ndarray) -> str:
        # A control id produces no text, but the bytes around it must not form one character.
        is_control = self._is_control[ids]
        text = "".join(
            self._spell(run) for run in np.split(ids, np.flatnonzero(is_control))
        )
        if text and self._holds_prefix[ids[is_control.argmin()]]:
            return text.removeprefix(self._prefix)
        return text

    def _spell(self, ids: np.ndarray) -> str:
        pieces = self._spellings.take(ids)
        raw_bytes = pieces.buffers()[2][: pieces.total_values_length].to_pybytes()
        try:
            return raw_bytes.decode()
        except UnicodeDecodeError:
            return _INVALID_UTF8_BYTE.sub(
                "�", raw_bytes.decode(errors="surrogateescape")
            )


def _check_matches_sentencepiece(actual: list, expected: list) -> None:
    if actual and actual != expected:
        raise ValueError(
            "the result differs from sentencepiece's; is this a merge-type model?"
        )
