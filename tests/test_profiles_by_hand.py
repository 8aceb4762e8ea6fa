"""Check drift, histograms and text statistics against hand-computed values."""

from __future__ import annotations

from datetime import date

from tests.support import NAN, collect_sorted_rows
from wearcast.operators import drift, statistics
from wearcast.session import create_small_dataframe

JULY, AUGUST, SEPTEMBER = (date(2015, month, 1) for month in (7, 8, 9))


def test_category_drift(spark):
    batches = {JULY: "aaab", AUGUST: ["a", "c", None], SEPTEMBER: "aaaaaabb"}
    rows = [
        ("log", day, category)
        for day, categories in batches.items()
        for category in categories
    ]
    df = create_small_dataframe(
        spark, rows, "feed string, delivered date, category string"
    )
    assert collect_sorted_rows(drift.category_drift(df, "feed")) == [
        ("log", AUGUST, 4, 2, 0.5, True),
        ("log", SEPTEMBER, 4, 8, 0.0, False),
    ]


def test_sensor_drift(spark):
    batches = {JULY: [1, 2, 3, 4], AUGUST: [2, 2.5, 9, 9, NAN], SEPTEMBER: [-5, 50]}
    rows = [(day, float(value)) for day, values in batches.items() for value in values]
    df = create_small_dataframe(spark, rows, "delivered date, volt double")
    assert collect_sorted_rows(drift.sensor_drift(df, ["volt"], bins=2)) == [
        ("volt", AUGUST, 4, 4, 0.25, True),
        ("volt", SEPTEMBER, 4, 2, 0.0, False),
    ]


def test_histograms(spark):
    rows = [("a", value) for value in (0.0, 0.5, 1.0, 4.0, None)] + [("b", 7.0)]
    df = create_small_dataframe(spark, rows, "split string, volt double")
    histograms_df = statistics.histograms(df, ["volt"], ["split"], bins=4)
    counts = collect_sorted_rows(histograms_df, "split", "bin_no", "value_count")
    assert [count for *_, count in counts] == [2, 1, 0, 1, 1, 0, 0, 0]


def test_text_statistics(spark):
    rows = [("a", text) for text in ("bb", "bb", "a", "a", "", None)] + [("b", None)]
    df = create_small_dataframe(spark, rows, "split string, text string")
    assert collect_sorted_rows(statistics.summarize_text(df, "text", ["split"])) == [
        ("a", 6, 1, 3, 1.2, "a", 2),
        ("b", 1, 1, 0, None, None, 0),
    ]
