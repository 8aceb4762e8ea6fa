"""Train on a CSV directory of precomputed features and labels, inferring the schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from wearcast.functions.values import column
from wearcast.ml.store import ModelStore
from wearcast.ml.training import Learner, predict
from wearcast.operators import metrics, validation
from wearcast.operators.reshape import union_with_source
from wearcast.operators.splits import split_by_hash
from wearcast.operators.statistics import PROFILE_STATS, summarize, summarize_text
from wearcast.plans.trainer import FINAL_VERSION, fit_and_save
from wearcast.schema import KEYS, LABEL, VERSION
from wearcast.session import materialize, run_concurrently
from wearcast.sources import files
from wearcast.sources.csv_folders import read_csv_texts, with_inferred_types
from wearcast.sources.settings import to_rules
from wearcast.sources.stored_table import overwrite_table

# Computed features have high cardinality. Binning them first means only values near the median
# need ranking; medians are exact for any bin width.
_COARSE_STEP = 1 / 64


def train_from_examples(
    spark: SparkSession,
    example_dir: str,
    output_dir: str,
    label: str = LABEL,
    keys: Sequence[str] = KEYS,
    learner: Learner = Learner(),
    multi_line: bool = False,
) -> DataFrame:
    """Split, profile, train, export and evaluate; return each example's ``predicted`` class.

    Every column except ``label`` and ``keys`` is a feature: numeric if all its values are numbers,
    categorical otherwise. Examples are split 2:1 into ``train`` and ``eval`` by a hash of their
    keys. Unlabelled rows are scored but excluded from training and evaluation.

    Writes ``examples``, ``statistics``, ``text_statistics``, ``schema``, ``anomalies``, the
    ``serving`` model, ``predictions``, ``class_report`` and ``metrics`` to ``output_dir``.
    """
    raw_df = read_csv_texts(spark, [files.escape_glob(example_dir)], multi_line)
    examples = with_inferred_types(
        materialize(raw_df, "examples"), keep_text=[label], times=keys
    )
    split_col = split_by_hash(keys=keys)
    splits = {
        name: overwrite_table(
            examples.filter(split_col == name), f"{output_dir}/examples/{name}"
        )
        for name in ("train", "eval")
    }
    serving_store = ModelStore(spark, f"{output_dir}/serving")
    train_df = splits["train"].filter(column(label).isNotNull())
    learner = replace(learner, label=label, keys=keys)
    fit_task = partial(fit_and_save, train_df, serving_store, FINAL_VERSION, learner)
    fitted_model, _ = run_concurrently(
        spark, [fit_task, partial(_profile, splits, output_dir)]
    )

    exported_model = None if fitted_model is None else serving_store.load(FINAL_VERSION)
    scored_splits = {
        name: predict(exported_model, df, [*keys, label]) for name, df in splits.items()
    }
    predictions = overwrite_table(
        union_with_source(scored_splits, "split").select(
            *map(column, keys), "split", column(label), "predicted"
        ),
        f"{output_dir}/predictions",
    )
    eval_predictions = predictions.filter(col("split") == "eval").select(
        lit(FINAL_VERSION).alias(VERSION), column(label).alias("actual"), "predicted"
    )
    class_metrics = overwrite_table(
        metrics.class_metrics(eval_predictions), f"{output_dir}/class_report"
    )
    overwrite_table(metrics.model_metrics(class_metrics), f"{output_dir}/metrics")
    return predictions


def _profile(splits: dict[str, DataFrame], output_dir: str) -> None:
    """Profile both splits and validate them against the schema inferred from the training split."""
    # Headers may contain arbitrary characters, so use positional aliases during processing.
    column_names = splits["train"].columns
    aliases = [f"c{index}" for index in range(len(column_names))]
    aliased_splits = {split: df.toDF(*aliases) for split, df in splits.items()}
    combined_df = union_with_source(aliased_splits, "split")

    def write_report(name: str, report: DataFrame) -> None:
        original_name = lit(column_names)[substr("column_name", lit(2)).cast("int")]
        overwrite_table(
            report.withColumn("column_name", original_name), f"{output_dir}/{name}"
        )

    def get_columns_by_type(*dtypes: str) -> list[str]:
        return [
            name for name, dtype in aliased_splits["train"].dtypes if dtype in dtypes
        ]

    if numeric_cols := get_columns_by_type("bigint", "double"):
        numeric_df = combined_df.withColumns(
            {name: col(name).cast("double") for name in numeric_cols}
        )
        write_report(
            "statistics",
            summarize(numeric_df, numeric_cols, PROFILE_STATS, ["split"], _COARSE_STEP),
        )
    categories = combined_df.unpivot(
        "split", get_columns_by_type("string"), "column_name", "category"
    )
    write_report(
        "text_statistics",
        summarize_text(categories, "category", ["split", "column_name"]),
    )
    schema = materialize(
        validation.infer_schema({"examples": aliased_splits["train"]}), "schema"
    )
    write_report("schema", schema)
    write_report(
        "anomalies",
        validation.count_violations(
            combined_df, to_rules(schema, len(column_names)), ["split"]
        ),
    )
