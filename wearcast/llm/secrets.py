"""Find and redact credentials.

Each batch of texts gets its own trigram index, so no shuffle is needed. A rule's regex runs only
on the texts that match its trigram query, or on all texts if it has no required trigram.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from wearcast.functions.values import column
from wearcast.llm.batches import make_batch_udf, sanitize_text
from wearcast.llm.trigrams import TrigramIndex, build_trigram_query, trigrams_of

REDACTED = "[REDACTED]"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """A regex rule that detects one ``kind`` of secret.

    The secret is the capture ``group`` of a match and must have at least ``min_length``
    characters. Matches are leftmost and non-overlapping; a match that is too short still consumes
    its text. The pattern is compiled with ``re.ASCII``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str, whole_match: bool = False) -> Iterator[tuple[int, int]]:
        """Yield the start and end code point offsets of each secret, or of its whole match."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if whole_match else (start, end)


# Password and token assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identified by a documented prefix or delimiters.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{20,})*)",
    ),
    Rule("github", r"\b(?:gh[opsur]_|github_pat_)\w{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: ?bearer ([\w.~+/=-]{16,})", group=1),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", group=1),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    whole_match: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (kind, start, end) for each row.

    Offsets are in code points, and ends are exclusive. Spans are sorted by start, then by rule
    order; spans from different rules may overlap. Null or empty text has no spans. Rows with null
    or duplicate ids are scanned as usual, and empty input yields an empty result.

    By default a span covers only the secret. With ``whole_match`` it covers the full regex match,
    such as the variable name in a password assignment as well as its value.
    """
    result_type = "array<struct<kind: string, start: long, end: long>>"
    scan_udf = make_batch_udf(
        docs.sparkSession, _SecretScanner(rules, whole_match).spans, result_type
    )
    return docs.select(
        column(id_col).alias("doc_id"), scan_udf(sanitize_text(text_col)).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    replacement: str = REDACTED,
    text_col: str = "text",
) -> DataFrame:
    """Redact secrets in the text column, keeping all rows and columns.

    Overlapping secrets get a single replacement. Null text and text without secrets are unchanged.
    """
    redact = partial(_SecretScanner(rules).redact, replacement)
    redacted = make_batch_udf(docs.sparkSession, redact, "string")(
        sanitize_text(text_col)
    )
    return docs.withColumn(text_col, coalesce(redacted, column(text_col)))


class _SecretScanner:
    def __init__(self, rules: Sequence[Rule], whole_match: bool = False):
        self._whole_match = whole_match
        self._rules = [(rule, build_trigram_query(rule.pattern)) for rule in rules]
        self._trigrams = set().union(*(trigrams_of(query) for _, query in self._rules))

    def spans(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(self._scan(texts), _SPANS_TYPE)

    def redact(self, replacement: str, texts: pa.Array) -> pa.StringArray:
        """Return redacted texts, with null for unchanged ones to avoid copying them to the JVM."""
        redacted = [
            _replace(text.as_py(), spans, replacement) if spans else None
            for text, spans in zip(texts, self._scan(texts))
        ]
        return pa.array(redacted, pa.string())

    def _scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        index = TrigramIndex(texts, self._trigrams)
        strings = texts.to_pylist()
        spans_by_row = [[] for _ in strings]
        for rule, query in self._rules:
            for row in index.candidates(query).tolist():
                spans = rule.spans(strings[row], self._whole_match)
                spans_by_row[row] += [(rule.kind, *span) for span in spans]
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _replace(text: str, spans: list[tuple[str, int, int]], replacement: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
