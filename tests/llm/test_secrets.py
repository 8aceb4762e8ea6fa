from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    write_corpus,
)
from wearcast.llm import queries
from wearcast.llm.secrets import DEFAULT_RULES, Rule, find_secrets, redact_secrets
from wearcast.llm.trigrams import (
    MATCH_ALL,
    TrigramIndex,
    build_trigram_query,
    trigrams_of,
)

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
SAMPLES = {
    "assign": 'API_Key" : "hunter22"',
    "access": "AKIA" + "X" * 16,
    "hex": HEX,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nXXXX\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_test_" + "x" * 16,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Authorization: Bearer " + "x" * 16,
    "url_password": "ftp://user:madeup@example.com",
}

PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "é", "ab", "abc", "cab", "[ab]", "[a-c]", "[^a]", ".", r"\b", ""]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{4,5}"])
        ),
        st.builds(str.format, st.sampled_from(["(?i:{})", "(?={})", "(?!{})"]), inner),
    ),
    max_leaves=8,
)


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return TrigramIndex(pa.array(texts), trigrams_of(query)).candidates(query).tolist()


@settings(max_examples=500, deadline=None)
@given(PATTERNS, st.lists(st.text("abcABé ", max_size=10), min_size=1, max_size=25))
def test_trigram_index_has_no_false_negatives(pattern, texts):
    matching_ids = {
        doc_id
        for doc_id, text in enumerate(texts)
        if re.search(pattern, text, re.ASCII)
    }
    assert matching_ids <= set(candidates(pattern, texts))


def test_posting_list_intersection_and_union():
    texts = ["a SECRET", "sec ret", "my token", "tok", "en", "secre cret"]
    assert candidates("secret|token", texts) == [0, 2, 5]


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        r.kind for r in DEFAULT_RULES if build_trigram_query(r.pattern) == MATCH_ALL
    ] == ["hex"]


def test_indexed_scan_matches_full_scan(spark):
    texts = [
        f"{generate_text(n)} 🙂 {secret} {generate_text(n + 1)}"
        for n, secret in enumerate(SAMPLES.values())
    ]
    texts.append(generate_text(0, words=300_000) + " ".join(["", *SAMPLES.values()]))
    actual = dict(find_secrets(make_documents(spark, enumerate(texts))).collect())
    for doc_id, text in enumerate(texts):
        spans = [
            (rule.kind, *span) for rule in DEFAULT_RULES for span in rule.spans(text)
        ]
        assert list(map(tuple, actual[doc_id])) == sorted(
            spans, key=lambda span: span[1]
        )
    assert [actual[doc_id][0].kind for doc_id in range(len(SAMPLES))] == list(SAMPLES)


def test_query_matches_hand_computed_spans(spark, tmp_path):
    texts = [f'🙂token="{HEX}"', "token:token: abcdefg", "to\N{KELVIN SIGN}en=abcdefg"]
    texts += [SAMPLES["slack"], None]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    expected_spans = "assign:1:40,hex:8:40"
    empty_digest = hashlib.sha256(b"").hexdigest()
    assert sort_rows(queries.secret_spans(spark, data_dir).collect()) == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        ),
        (1, 0, 0, 0, empty_digest, ""),
        (2, 0, 0, 0, empty_digest, ""),
        (3, 0, 0, 0, empty_digest, "slack:0:17"),
        (4, 0, 0, 0, empty_digest, ""),
    ]


def test_whole_match_includes_key_but_min_length_applies_to_value(spark):
    docs = make_documents(spark, [(1, "password=short token: 'abcdef'")])
    assert list(map(tuple, find_secrets(docs).first().spans)) == [("assign", 23, 29)]
    whole_match_spans = find_secrets(docs, whole_match=True).first().spans
    assert list(map(tuple, whole_match_spans)) == [("assign", 15, 29)]


def test_overlapping_secrets_are_redacted_once(spark):
    docs = make_documents(spark, [(1, f"é token={HEX}zz and {HEX}")])
    assert redact_secrets(docs).first().text == "é token=[REDACTED] and [REDACTED]"
    assert (
        redact_secrets(docs, [Rule("digits", r"\d+")]).first().text.count("[REDACTED]")
        == 4
    )


def test_edge_case_rows_have_no_secrets_and_are_unchanged(odd_docs):
    assert sort_rows(find_secrets(odd_docs).collect()) == sort_rows(
        (i, []) for i, _ in EDGE_CASE_ROWS
    )
    assert sort_rows(redact_secrets(odd_docs).collect()) == sort_rows(
        odd_docs.collect()
    )


def test_empty_table(no_docs):
    assert find_secrets(no_docs).collect() == redact_secrets(no_docs).collect() == []
