"""Allow or block pages by URL, using a small set of site rules and a blocklist of any size.

The blocklist is summarised in a blocked Bloom filter of bounded size, which is broadcast. Only
possible matches are shuffled into an exact hash join with the blocklist, which removes the false
positives. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    bit_or,
    broadcast,
    call_function,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    left,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from wearcast.functions.values import column, evaluate_once
from wearcast.operators.joins import join_with_hot_keys
from wearcast.session import materialize

# A block is one cache line of eight 64-bit words, and a URL sets one bit in each word.
_BLOCK_WORDS = 8
_BLOCK_BYTES = 8 * _BLOCK_WORDS

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source and do not affect page content.
_TRACKING_PARAM = r"^(utm_[^=]*|gclid|fbclid)(=|$)"
_PERCENT_ESCAPE = "%[0-9A-Fa-f]{2}"
# Characters that are equivalent to their percent-encoded form (RFC 3986, section 2.3).
_UNRESERVED = "[A-Za-z0-9._~-]"


class SiteRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path, e.g. ``example.com/de/``."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    *,
    bits_per_url: int = 12,
    max_filter_bytes: int = 2**25,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``.
    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page
    is blocked when its canonical URL is in the canonicalized ``blocklist``. A blocklist too large
    for ``max_filter_bytes`` sends more pages to the exact join but does not change the results.

    A null URL, or one without ``://``, has an empty host and path and never matches the blocklist.
    Every row of ``pages`` is classified, including those with null or duplicate ids. Duplicate
    blocklist entries are ignored. Either input may be empty.
    """
    parsed = pages.select(column(id_col).alias("page_id"), *_parse_url(column(url_col)))
    parsed = parsed.withColumn("canonical_url", evaluate_once(_canonical_url())).drop(
        "query"
    )
    blocked_urls = blocklist.select(*_parse_url(column(url_col)))
    blocked_urls = blocked_urls.select(
        _canonical_url().alias("canonical_url")
    ).distinct()
    blocked_urls = materialize(blocked_urls, "listed-urls").dropna()

    filter_bytes = min(blocked_urls.count() * bits_per_url // 8, max_filter_bytes)
    probed = probe_bloom_filter(
        parsed, blocked_urls, "canonical_url", max(1, filter_bytes // _BLOCK_BYTES)
    )
    possible_hits = materialize(probed.filter("possible_hit"), "possible-hits")
    blocklist_lookup = blocked_urls.withColumn("listed", lit(True))
    joined = join_with_hot_keys(
        possible_hits, blocklist_lookup, "canonical_url", "shuffle_hash"
    )
    definite_misses = probed.filter(~col("possible_hit"))
    combined = joined.unionByName(definite_misses, allowMissingColumns=True).fillna(
        {"listed": False}
    )

    blocklist_verdict = when(col("listed"), "block").otherwise("allow")
    return combined.withColumn("fitting", _match_site_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        coalesce("fitting.verdict", blocklist_verdict).alias("verdict"),
        "canonical_url",
        "listed",
    )


def probe_bloom_filter(
    df: DataFrame, members: DataFrame, key: str, num_blocks: int
) -> DataFrame:
    """Add ``possible_hit`` by testing each row's ``key`` against a Bloom filter of ``members``.

    The filter is a table of at most ``num_blocks`` rows, partially aggregated before the shuffle.
    """
    block = pmod(xxhash64(key), lit(num_blocks))
    bit_hash = xxhash64(lit(1), key)
    masks = {
        f"word_{word}": call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int"),
        )
        for word in range(_BLOCK_WORDS)
    }
    words = (bit_or(mask).alias(name) for name, mask in masks.items())
    bloom = members.groupBy(block.alias("block")).agg(*words)
    all_bits_set = reduce(
        operator.and_, (mask.bitwiseAND(col(w)) != 0 for w, mask in masks.items())
    )
    probed = df.withColumn("block", block).join(broadcast(bloom), "block", "left")
    return probed.select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias("possible_hit")
    )


def _parse_url(url: Column) -> list[Column]:
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _HOST_PATH_QUERY, group)
        for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [host.alias("host"), path.alias("path"), query.alias("query")]


def _canonical_url() -> Column:
    """Return the canonical URL, or null if the host is empty.

    Drops the scheme, user info, ``www.``, default port, trailing dot, fragment and tracking
    parameters. Sorts the remaining parameters and normalizes percent-encoding and the path.
    """
    host = regexp_replace("host", r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = _normalize_path(_normalize_escapes(col("path")))
    parameters = split(_normalize_escapes(col("query")), "&")
    parameters = F.filter(
        parameters, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM)
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(col("host") != "", concat_ws("?", concat(host, path), query))


def _normalize_escapes(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""

    def normalize_escape(part: Column) -> Column:
        character = char(conv(part.substr(2, 2), 16, 10).cast("long"))
        prefix = when(character.rlike(_UNRESERVED), character).otherwise(
            upper(part.substr(1, 3))
        )
        normalized = concat(prefix, substr(part, lit(4)))
        return when(part.rlike(f"^{_PERCENT_ESCAPE}"), normalized).otherwise(part)

    parts = transform(split(text, f"(?={_PERCENT_ESCAPE})"), normalize_escape)
    return when(text.contains("%"), array_join(parts, "")).otherwise(text)


def _normalize_path(path: Column) -> Column:
    """Drop empty and ``.`` segments, and resolve each ``..`` to the parent path."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        last_segment = substring_index(acc, "/", -1)
        parent = left(acc, length(acc) - length(last_segment) - 1)
        return when(segment == "..", parent).otherwise(concat(acc, lit("/"), segment))

    cleaned = regexp_replace(path, r"/\.?(?=/|\z)", "")
    segments = array_remove(split(cleaned, "/"), "")
    return when(
        path.contains("/.."), aggregate(segments, lit(""), resolve_segment)
    ).otherwise(cleaned)


def _match_site_rule(rules: Sequence[SiteRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
