from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_conflicting_columns
from wearcast.llm.fragments import resolve_tokenizer_path
from wearcast.llm.queries import BYTE_BPE


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)).coalesce(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def byte_bpe_path() -> str:
    return resolve_tokenizer_path(BYTE_BPE)


@pytest.fixture(scope="session")
def library_ids(byte_bpe_path):
    """Return a reference encoder that maps a whole text to token ids using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(byte_bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
