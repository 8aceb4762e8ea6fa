"""Monitor the daily performance of each model version as its logged predictions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    lit,
    struct,
    when,
    zeroifnull,
)

from wearcast.functions.values import round_for_comparison
from wearcast.operators import metrics
from wearcast.operators.running_totals import add_stored_totals
from wearcast.schema import NO_FAILURE, TIME, VERSION
from wearcast.sources.stored_table import StoredTable
from wearcast.streaming.batches import process_available

BASELINE_DAYS = 7
MAX_F1_DROP = 0.1

_DAILY_KEYS = [VERSION, "score_date"]


def monitor_scores(
    scores: DataFrame,
    state_dir: str,
    baseline_days: int = BASELINE_DAYS,
    max_f1_drop: float = MAX_F1_DROP,
) -> DataFrame:
    """Update and return the daily report per model version from a stream of logged predictions.

    A version's baseline is its macro F1 over its first ``baseline_days``. A later day is flagged as
    ``drifted`` if its F1 is more than ``max_f1_drop`` below the baseline. Daily confusion counts are
    kept as state, so a late row updates its day and the baseline without rereading the log.
    """

    def compute_confusion_counts(df: DataFrame) -> DataFrame:
        day = col(TIME).cast("date").alias("score_date")
        # Wrapping the actual and predicted labels in a struct makes the key null-safe.
        cell = struct("actual", "predicted").alias("cell")
        return df.groupBy(VERSION, day, cell).agg(count("*").alias("row_count"))

    def build_report(confusion_counts: DataFrame) -> DataFrame:
        return _build_daily_report(
            confusion_counts.select(*_DAILY_KEYS, "cell.*", "row_count"),
            baseline_days,
            max_f1_drop,
        )

    spark = scores.sparkSession
    counts_schema = compute_confusion_counts(scores).schema
    counts = StoredTable(
        spark, f"{state_dir}/counts", [*_DAILY_KEYS, "cell"], schema=counts_schema
    )
    report = StoredTable(
        spark,
        f"{state_dir}/report",
        _DAILY_KEYS,
        schema=build_report(counts.read()).schema,
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        counts.upsert(
            add_stored_totals(counts, compute_confusion_counts(batch_df)), tag
        )
        affected_version_counts = counts.read().join(
            counts.read_tag(tag), VERSION, "left_semi"
        )
        report.upsert(build_report(affected_version_counts), tag)

    process_available(scores, state_dir, process_batch)
    return report.read()


def _build_daily_report(
    confusion_counts: DataFrame, baseline_days: int, max_f1_drop: float
) -> DataFrame:
    first_day = F.min("score_date").over(Window.partitionBy(VERSION))
    confusion_counts = confusion_counts.withColumn(
        "early", col("score_date") < date_add(first_day, baseline_days)
    )
    alerts = when(col("predicted") != NO_FAILURE, col("row_count")).otherwise(0)
    daily_counts = confusion_counts.groupBy(*_DAILY_KEYS, "early").agg(
        F.sum("row_count").alias("row_count"), F.sum(alerts).alias("alerts")
    )
    daily_metrics = metrics.model_metrics(
        metrics.metrics_from_confusion_counts(confusion_counts, _DAILY_KEYS),
        _DAILY_KEYS,
    )
    baselines = metrics.model_metrics(
        metrics.metrics_from_confusion_counts(confusion_counts.filter("early"))
    )
    exceeds_max_drop = (
        round_for_comparison(col("baseline_f1") - col("f1_macro")) > max_f1_drop
    )
    return (
        daily_counts.join(daily_metrics, _DAILY_KEYS, "left")
        .join(
            baselines.select(VERSION, col("f1_macro").alias("baseline_f1")),
            VERSION,
            "left",
        )
        .select(
            *_DAILY_KEYS,
            "row_count",
            "alerts",
            zeroifnull("scored_rows").alias("scored_rows"),
            "accuracy",
            "f1_macro",
            "baseline_f1",
            coalesce(~col("early") & exceeds_max_drop, lit(False)).alias("drifted"),
        )
    )
