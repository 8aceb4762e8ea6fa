from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import isnotnull, lit

from tests.support import at_hour, collect_sorted_rows, run_sql
from wearcast.operators import metrics
from wearcast.queries import evaluation
from wearcast.queries.definitions import load_sql_definition
from wearcast.session import create_small_dataframe
from wearcast.sources.settings import read_gates
from wearcast.sources.tables import read_table


def make_predictions(spark, actual, predicted):
    """Build 3-hourly labels and predictions for one machine, one per character; "." means "none"."""
    rows = [
        ("v", 1, at_hour(3 * i), *("none" if label == "." else label for label in pair))
        for i, pair in enumerate(zip(actual, predicted, strict=True))
    ]
    columns = "machineid long, datetime timestamp_ntz, actual string, predicted string"
    return create_small_dataframe(spark, rows, f"model_version string, {columns}")


@pytest.fixture
def versions(spark):
    return create_small_dataframe(
        spark, [("v",), ("unscored",)], "model_version string"
    )


def test_metrics_match_known_values_and_mllib(spark):
    predictions_df = make_predictions(spark, "aaabbc", "aabbbb")
    class_metrics_df = metrics.class_metrics(predictions_df)
    assert [
        f1 for _, f1 in collect_sorted_rows(class_metrics_df, "class_name", "f1")
    ] == pytest.approx([0.8, 2 / 3, 0])
    model_metrics = metrics.model_metrics(class_metrics_df).first()
    assert model_metrics[1:] == pytest.approx((6, 2 / 3, 0.6222222, 0.4888889))

    indexed_df = predictions_df.selectExpr(
        "double(ascii(actual)) label", "double(ascii(predicted)) prediction"
    )
    assert model_metrics.f1_weighted == pytest.approx(
        MulticlassClassificationEvaluator().evaluate(indexed_df)
    )


def test_approx_auc_has_exact_counts_and_nulls(spark, awkward_dir):
    exact = run_sql(awkward_dir, load_sql_definition("roc_auc_by_class")).to_pylist()
    expected = sorted(tuple(row.values()) for row in exact)
    estimates = collect_sorted_rows(evaluation.approx_roc_auc(spark, awkward_dir))
    assert estimates == [pytest.approx(row, abs=0.003) for row in expected]


def test_business_kpi_gate_evaluates_every_registered_version(spark, awkward_dir):
    gate_results_df = evaluation.business_kpi_gate(spark, awkward_dir).filter(
        isnotnull("passed")
    )
    registered_df = read_table(spark, awkward_dir, "model_versions")
    assert collect_sorted_rows(gate_results_df, "model_version") == collect_sorted_rows(
        registered_df, "model_version"
    )


def test_log_loss_matches_known_values(spark):
    rows = [("a", 0.5, 0.25), ("none", 1.0, 0.0), ("z", 0.5, 0.5), ("a", None, 1.0)]
    df = create_small_dataframe(spark, rows, "actual string, p_a double, p_none double")
    df = df.withColumn("model_version", lit("v"))
    expected = (2, -np.log([0.5, 1e-15]).mean(), -np.log([0.75, 1e-15]).mean())
    assert metrics.log_loss(df, ["a", "none"]).first()[1:] == pytest.approx(expected)


def test_run_summary_matches_known_values(spark):
    metrics_schema = (
        "scored_rows long, accuracy double, f1_weighted double, f1_macro double"
    )
    rows = [("a", 10, 0.5, 0.25, 0.0), ("b", 30, 1.0, 0.75, 0.5)]
    model_metrics_df = create_small_dataframe(
        spark, rows, f"model_version string, {metrics_schema}"
    )
    runs_df = create_small_dataframe(
        spark, zip("abcd", "rrrs"), "model_version string, run_name string"
    )
    assert collect_sorted_rows(metrics.run_summary(model_metrics_df, runs_df)) == [
        ("r", 2, 40, 0.75, 0.5, 1.0, 0.5, 0.25),
        ("s", 0, 0, None, None, None, None, None),
    ]
