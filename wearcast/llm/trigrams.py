"""Prefilter regular-expression searches with an inverted index of byte trigrams.

Each pattern compiles to a Boolean trigram query that every matching text must satisfy (Cox,
"Regular expression matching with a trigram index", 2012). Index and queries ignore ASCII case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearcast.llm.batches import to_utf8_buffer

# Subpatterns that match more strings than this are not expanded into an exact set.
_MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class AllOf:
    """An AND query: matches texts that satisfy every subquery."""

    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    """An OR query: matches texts that satisfy at least one subquery."""

    parts: frozenset[Query]


Query = bytes | AllOf | AnyOf
# The query for a pattern with no required trigrams.
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query a text must satisfy to match ``pattern`` under ``re.ASCII``."""
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def trigrams_of(query: Query) -> set[bytes]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_of, query.parts))
    )


class TrigramIndex:
    """An inverted index from each of ``trigrams`` to the sorted indices of ``texts`` containing it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        self._size = len(texts)
        keys = sorted(trigrams)
        key_codes = np.array([int.from_bytes(key, "big") for key in keys], np.int64)
        data, text_offsets = to_utf8_buffer(pc.ascii_lower(texts))

        is_key_prefix = np.zeros(256 * 256, bool)
        is_key_prefix[key_codes >> 8] = True
        bigrams = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        positions = np.flatnonzero(is_key_prefix[bigrams])
        codes = bigrams[positions].astype(np.int64) << 8 | data[positions + 2]
        key_indices = np.searchsorted(key_codes[:-1], codes)
        is_key = key_codes[key_indices] == codes
        positions = positions[is_key]
        key_indices = key_indices[is_key]

        text_indices = np.searchsorted(text_offsets, positions, side="right") - 1
        within_text = positions + 3 <= text_offsets[text_indices + 1]
        entries = np.unique((key_indices * self._size + text_indices)[within_text])
        posting_offsets = np.searchsorted(
            entries, np.arange(len(keys) + 1) * self._size
        )
        self.postings = {
            key: entries[start:end] - key_index * self._size
            for key_index, (key, (start, end)) in enumerate(
                zip(keys, pairwise(posting_offsets))
            )
        }

    def candidates(self, query: Query) -> np.ndarray:
        """Return the sorted indices of the texts that satisfy ``query``."""
        if isinstance(query, bytes):
            return self.postings[query]
        if query == MATCH_ALL:
            return np.arange(self._size)
        posting_lists = sorted(map(self.candidates, query.parts), key=len)
        return reduce(
            np.union1d if isinstance(query, AnyOf) else np.intersect1d, posting_lists
        )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[bytes] | Query:
    """Return the exact strings a node sequence matches, or a trigram query if there are too many."""
    required, exact_strings = [], {b""}
    for opcode, argument in nodes:
        node_result = _analyze_node(opcode, argument)
        if not isinstance(node_result, set):
            required += [_as_query(exact_strings), node_result]
            exact_strings = {b""}
        elif len(exact_strings) * len(node_result) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = node_result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_result
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_node(opcode: object, argument) -> set[bytes] | Query:
    match opcode:
        case syntax.LITERAL:
            return {chr(argument).encode(errors="surrogatepass").lower()}
        case syntax.RANGE if argument[1] - argument[0] < _MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_node(syntax.LITERAL, c)
                    for c in range(argument[0], argument[1] + 1)
                ]
            )
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in argument])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[3])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT:
            return _analyze_repeat(*argument)
    return MATCH_ALL


def _analyze_repeat(
    min_count: int, max_count: int, body: Iterable[tuple]
) -> set[bytes] | Query:
    if (min_count, max_count) == (0, 1):
        return _analyze_alternation([{b""}, _analyze_sequence(body)])
    # Unrolling more than three repetitions adds no new trigrams.
    unrolled = _analyze_sequence([*body] * min(min_count, 3))
    return unrolled if min_count == max_count <= 3 else _as_query(unrolled)


def _analyze_alternation(branches: list[set[bytes] | Query]) -> set[bytes] | Query:
    if all(isinstance(branch, set) for branch in branches):
        if len(exact_strings := set().union(*branches)) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, branches))


def _as_query(known: set[bytes] | Query) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(q.parts if isinstance(q, AllOf) else [q] for q in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
