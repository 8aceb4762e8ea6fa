from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from wearcast.llm import queries
from wearcast.llm.byte_bpe import Vocabulary
from wearcast.llm.fragments import TOKEN_IDS, FragmentEncoder, resolve_tokenizer_path
from wearcast.llm.pieces import (
    PieceModel,
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from wearcast.session import create_small_dataframe

EDGE_CASE_STRINGS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'’.!1é×ß▁日🙂\x00",
    "  ",
    "s",
    "ll",
    "the",
    "<s>",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from([*EDGE_CASE_STRINGS, "<|endoftext|>"]) | st.text(max_size=3),
        max_size=25,
    ).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(queries.PIECE_BPE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def vocabulary(byte_bpe_path):
    return Vocabulary(byte_bpe_path)


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_byte_bpe_encoding_matches_reference_tokenizer(vocabulary, library_ids, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_non_byte_level_tokenizers_encode_unsplit_text():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Two  Words."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Vocabulary(path).encode(pa.array([text, ""]), 7).to_pylist() == [
        [*expected, 7],
        [7],
    ]


def test_fragment_cache_eviction_does_not_change_results():
    cache_misses = []

    def encode_as_bytes(fragments):
        cache_misses.extend(fragments.to_pylist())
        return pa.array(
            [list(fragment.encode()) for fragment in fragments.to_pylist()], TOKEN_IDS
        )

    encoder = FragmentEncoder(
        lambda data: data[1:] == ord(" "), encode_as_bytes, capacity=100
    )
    for seed in range(30):
        text = "always " + generate_text(seed, words=20)
        assert encoder.encode(pa.array([text])).to_pylist() == [list(text.encode())]
    assert cache_misses.count("always") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 132, 153, 229, 259, 264, 28705])
        | st.integers(0, 31_999),
        max_size=8,
    )
)
def test_decode_matches_sentencepiece(model, library, token_ids):
    assert (
        model.decode(pa.array([[264], token_ids], TOKEN_IDS))[1].as_py()
        == library.decode([token_ids])[0]
    )


def test_encode_raises_on_incorrect_bpe_merge(model_path, monkeypatch):
    monkeypatch.setattr(PieceModel, "_merge", lambda self, word: [0])
    with pytest.raises(ValueError, match="differs"):
        PieceModel(Path(model_path).read_bytes()).encode(pa.array(["", "word"]))


def test_encodes_and_decodes_edge_case_rows(odd_docs, model_path, library):
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS]
    encoded_df = encode_pieces(odd_docs, model_path)
    assert sort_rows(encoded_df.collect()) == sort_rows(expected)
    decoded = decode_pieces(encoded_df, model_path).collect()
    assert sort_rows(decoded) == sort_rows(
        (doc_id, library.decode([token_ids])[0]) for doc_id, token_ids in expected
    )


def test_decodes_null_and_out_of_range_token_ids(spark, model_path):
    df = create_small_dataframe(
        spark, [(1, None), (2, [264, None]), (3, [-1])], "doc_id int, x array<int>"
    )
    decoded = decode_pieces(
        with_conflicting_columns(df), model_path, ids_col="x"
    ).collect()
    assert sort_rows(decoded) == [(1, ""), (2, "a"), (3, " ⁇ ")]


def test_empty_table(no_docs, model_path):
    assert round_trip_pieces(no_docs, model_path).collect() == []


def test_query_matches_sentencepiece(spark, data_root, library):
    def build_expected_row(doc):
        token_ids = library.encode(doc["text"] or "")
        texts = ",".join(map(str, token_ids)), library.decode(token_ids)
        return (
            doc["doc_id"],
            len(token_ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    docs = pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    actual = queries.piece_digests(spark, str(data_root / "sf0.01")).collect()
    assert sort_rows(actual) == sort_rows(map(build_expected_row, docs))
