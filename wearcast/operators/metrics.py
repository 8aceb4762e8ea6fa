"""Classification metrics per model version.

``predictions`` is any DataFrame with ``model_version``, ``actual`` and ``predicted``. It is reduced
to confusion counts before the shuffle, and the metrics are derived from those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    log,
    when,
)

from wearcast.functions.values import (
    all_not_null,
    nan_to_null,
    ratio_or_zero,
    make_struct,
)
from wearcast.operators.reshape import aggregate_to_rows
from wearcast.schema import CLASSES, NO_FAILURE, VERSION

CLASS_METRIC_NAMES = ("precision", "recall", "f1")
MODEL_METRIC_NAMES = ("accuracy", "f1_weighted", "f1_macro")
MIN_PROBABILITY = 1e-15


def _confusion_counts(predictions: DataFrame) -> DataFrame:
    valid_df = predictions.dropna(subset=["actual", "predicted"])
    return valid_df.groupBy(VERSION, "actual", "predicted").agg(
        count("*").alias("row_count")
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix per version, with each cell's share of its actual class."""
    support = F.sum("row_count").over(Window.partitionBy(VERSION, "actual"))
    return _confusion_counts(predictions).withColumn(
        "actual_share", col("row_count") / support
    )


def class_metrics(predictions: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and F1 per version for each actual or predicted class."""
    return metrics_from_confusion_counts(_confusion_counts(predictions))


def metrics_from_confusion_counts(
    counts: DataFrame, by: Sequence[str] = (VERSION,)
) -> DataFrame:
    """Compute :func:`class_metrics` per group from ``actual``, ``predicted`` and ``row_count``."""
    row_count = col("row_count")
    correct = when(col("actual") == col("predicted"), row_count).otherwise(0)
    class_counts = array(
        make_struct(
            class_name=col("actual"), support=row_count, predicted_rows=0, hits=correct
        ),
        make_struct(
            class_name=col("predicted"), support=0, predicted_rows=row_count, hits=0
        ),
    )
    return (
        counts.dropna(subset=["actual", "predicted"])
        .select(*by, inline(class_counts))
        .groupBy(*by, "class_name")
        .agg(
            *(F.sum(name).alias(name) for name in ("support", "predicted_rows", "hits"))
        )
        .withColumns(
            {
                "precision": ratio_or_zero("hits", "predicted_rows"),
                "recall": ratio_or_zero("hits", "support"),
                "f1": ratio_or_zero(
                    2 * col("hits"), col("support") + col("predicted_rows")
                ),
            }
        )
    )


def _accuracy() -> Column:
    return F.sum("hits") / F.sum("support")


def _weighted_average(measure: str) -> Column:
    return F.sum(col(measure) * col("support")) / F.sum("support")


def model_metrics(classes: DataFrame, by: Sequence[str] = (VERSION,)) -> DataFrame:
    """Aggregate :func:`class_metrics` into accuracy, weighted F1 and macro F1 per version."""
    return classes.groupBy(*by).agg(
        F.sum("support").alias("scored_rows"),
        _accuracy().alias("accuracy"),
        _weighted_average("f1").alias("f1_weighted"),
        avg("f1").alias("f1_macro"),
    )


def classification_report(classes: DataFrame) -> DataFrame:
    """Append macro, weighted and accuracy rows per version to the :func:`class_metrics` rows."""
    averages = {
        "macro": avg,
        "weighted": _weighted_average,
        "accuracy": lambda measure: _accuracy(),
    }
    summary_structs = [
        make_struct(
            kind=kind,
            class_name="*",
            **{measure: average(measure) for measure in CLASS_METRIC_NAMES},
            support=F.sum("support"),
        )
        for kind, average in averages.items()
    ]
    summary = aggregate_to_rows(classes, summary_structs, [VERSION])
    return (
        classes.withColumn("kind", lit("class")).select(*summary.columns).union(summary)
    )


def run_summary(metrics: DataFrame, versions: DataFrame) -> DataFrame:
    """Summarize the mean and range of :func:`model_metrics` over each cross-validation run."""
    return (
        versions.join(metrics, VERSION, "left")
        .groupBy("run_name")
        .agg(
            count("scored_rows").alias("folds"),
            coalesce(F.sum("scored_rows"), lit(0)).alias("scored_rows"),
            avg("accuracy").alias("mean_accuracy"),
            F.min("accuracy").alias("min_accuracy"),
            F.max("accuracy").alias("max_accuracy"),
            avg("f1_weighted").alias("mean_f1_weighted"),
            avg("f1_macro").alias("mean_f1_macro"),
        )
    )


def cross_entropy(probability: Column) -> Column:
    """Return the per-row loss from the true-class probability, clipped to stay finite at 0."""
    return F.abs(log(least(greatest(probability, lit(MIN_PROBABILITY)), lit(1.0))))


def log_loss(predictions: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Compute multiclass and binary (any failure) log loss per version from ``p_{class}``."""
    actual = col("actual")
    p_healthy = col(f"p_{NO_FAILURE}")
    p_true_class = coalesce(
        *(when(actual == name, col(f"p_{name}")) for name in classes)
    )
    p_true_outcome = when(actual == NO_FAILURE, p_healthy).otherwise(1 - p_healthy)
    return (
        predictions.filter(
            actual.isin(*classes) & all_not_null(nan_to_null(f"p_{c}") for c in classes)
        )
        .groupBy(VERSION)
        .agg(
            count("*").alias("scored_rows"),
            avg(cross_entropy(p_true_class)).alias("multiclass_loss"),
            avg(cross_entropy(p_true_outcome)).alias("binary_loss"),
        )
    )
