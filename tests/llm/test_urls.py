from __future__ import annotations

import pytest
from pyspark.sql.functions import col, format_string

from tests.llm.corpus import sort_rows, with_conflicting_columns
from wearcast.llm.urls import SiteRule, classify_urls, probe_bloom_filter
from wearcast.session import create_small_dataframe

RULES = [SiteRule("block", "net"), SiteRule("allow", "example.net", "/en/")]


def make_pages(spark, urls):
    return create_small_dataframe(spark, enumerate(urls), "page_id long, url string")


def make_numbered_pages(spark, end, step=1):
    url = format_string("https://example.com/%d", "id").alias("url")
    return spark.range(0, end, step).select(col("id").alias("page_id"), url)


def test_site_rules_take_precedence_over_blocklist(spark):
    # All URLs, including the credentials in one of them, are dummy test data.
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?a=/en/": ("example.net", "", None, "allow"),
        "http://Éxample.planet/x://y": ("Éxample.planet", "/x://y", None, "allow"),
        "http://example.com/bad/?b=2&a=1": ("example.com", "/bad/", None, "block"),
        "http://example.com/bad?a=2": ("example.com", "/bad", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = [
        "HTTPS://me:pw@WWW.Example.com.:443/bad?a=1&utm_source=feed&b=2#top",
        "http://a.example.net/en/1?x",
        "example.net/en/",
        None,
    ]
    classified_df = classify_urls(
        with_conflicting_columns(make_pages(spark, cases)),
        make_pages(spark, blocklist),
        RULES,
    )
    assert [
        tuple(row[1:5]) for row in classified_df.orderBy("page_id").collect()
    ] == list(cases.values())


def test_percent_encoding_and_dot_segments_do_not_bypass_blocklist(spark):
    canonical_paths = {
        "/%62a%64": "/bad",
        "//./bad/.": "/bad",
        "/x/é/../../bad": "/bad",
        "/../x/%2e%2E/bad/": "/bad",
        "/bad?%75tm_source=feed": "/bad",
        "/bad/..": "",
        "/..bad/.../.x": "/..bad/.../.x",
        "/x%2f..%2fbad": "/x%2F..%2Fbad",
        "/%2562ad": "/%2562ad",
        "/%c3%a9%zz%4%?%61=%26": "/%C3%A9%zz%4%?a=%26",
    }
    pages_df = make_pages(
        spark, [f"http://example.com{path}" for path in canonical_paths]
    )
    classified_df = classify_urls(
        pages_df, make_pages(spark, ["http://example.com/b%61d"])
    ).orderBy("page_id")
    expected = [
        (f"example.com{path}", path == "/bad") for path in canonical_paths.values()
    ]
    assert [
        (row.canonical_url, row.listed) for row in classified_df.collect()
    ] == expected


@pytest.mark.parametrize("max_filter_bytes", [64, 2**20])
def test_classification_is_exact_regardless_of_bloom_filter_saturation(
    spark, max_filter_bytes
):
    blocklist_df = make_numbered_pages(spark, 6000, step=3)
    classified_df = classify_urls(
        make_numbered_pages(spark, 6000),
        blocklist_df,
        max_filter_bytes=max_filter_bytes,
    )
    expected = [
        (page_id, "allow" if page_id % 3 else "block") for page_id in range(6000)
    ]
    assert sort_rows(classified_df.select("page_id", "verdict").collect()) == sort_rows(
        expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probed_df = probe_bloom_filter(
        make_numbered_pages(spark, 50_000),
        make_numbered_pages(spark, 5000),
        "url",
        5000 * 12 // 512,
    )
    candidate_ids = [row.page_id for row in probed_df.filter("possible_hit").collect()]
    assert (
        set(range(5000)) <= set(candidate_ids)
        and 5000 < len(candidate_ids) < 5000 + 0.01 * 45_000
    )


def test_handles_duplicate_rows_null_ids_and_very_long_urls(spark):
    long_url = "http://example.com/" + "a/" * 100_000 + "?" + "k=v&" * 20_000
    rows = [(None, "http://example.com/hot")] * 500 + [
        (1, long_url),
        (1, "http://example.com/"),
    ]
    df = create_small_dataframe(spark, rows, "page_id long, url string")
    verdict_counts = (
        classify_urls(df, df.limit(501)).groupBy("page_id", "verdict").count().collect()
    )
    assert sort_rows(verdict_counts) == [
        (1, "allow", 1),
        (1, "block", 1),
        (None, "block", 500),
    ]


def test_empty_tables(spark):
    pages_df = make_pages(spark, ["http://example.com/"])
    empty_df = make_pages(spark, [])
    assert classify_urls(empty_df, pages_df).collect() == []
    assert classify_urls(pages_df, empty_df).first().verdict == "allow"
