"""Evaluate model versions from logged predictions, apply quality gates and publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearcast.operators import auc, gates, metrics
from wearcast.plans.registry import Registry
from wearcast.session import new_shared_path
from wearcast.sources.settings import read_gates
from wearcast.sources.stored_table import overwrite_table
from wearcast.sources.tables import read_table


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for each model version."""
    return metrics.confusion_matrix(_read_scores(spark, data_dir))


def version_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, weighted F1 and macro F1 for each model version."""
    return metrics.model_metrics(metrics.class_metrics(_read_scores(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and support per version and class, with their averages."""
    return metrics.classification_report(
        metrics.class_metrics(_read_scores(spark, data_dir))
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multiclass and binary (failure vs. no failure) log loss for each model version."""
    return metrics.log_loss(_read_scores(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and range of the fold metrics for each cross-validation run."""
    return metrics.run_summary(
        version_metrics(spark, data_dir), _read_versions(spark, data_dir)
    )


def roc_auc_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact one-vs-rest ROC-AUC per version and class."""
    return auc.exact_auc(_read_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC per version and class to within 0.003, in a single pass."""
    return auc.approximate_auc(_read_scores(spark, data_dir))


def roc_auc_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each version's ROC-AUC exceeds that of the baseline it would replace."""
    return gates.compare_with_baseline(
        _read_versions(spark, data_dir), _read_scores(spark, data_dir)
    )


def evaluate_and_bless(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each version's metrics, check them against the quality gates and write the results."""
    output_dir = output_dir or new_shared_path(spark, "evaluation")
    class_metrics = overwrite_table(
        metrics.class_metrics(_read_scores(spark, data_dir)),
        f"{output_dir}/class_metrics",
    )
    gate_results = gates.judge(
        _read_versions(spark, data_dir), class_metrics, read_gates(spark, data_dir)
    )
    return overwrite_table(gate_results, f"{output_dir}/blessing")


def business_kpi_gate(
    spark: SparkSession,
    data_dir: str,
    policy: gates.ServicePolicy = gates.ServicePolicy(),
) -> DataFrame:
    """Evaluate each version on missed failures, unnecessary service visits and their cost."""
    return gates.judge_service(
        _read_versions(spark, data_dir), _read_scores(spark, data_dir), policy
    )


def model_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish improved versions that pass the quality gates and return the serving registry."""
    registry = Registry(spark, output_dir or new_shared_path(spark, "registry"))
    versions = _read_versions(spark, data_dir)
    scores = _read_scores(spark, data_dir)
    return registry.publish(versions, scores, read_gates(spark, data_dir)).read()
