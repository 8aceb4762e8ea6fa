"""Diagnostics for fitted models: feature importances and loss per boosting round."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from wearcast.ml.boosting import BoostedTreesModel
from wearcast.ml.trees import Chain
from wearcast.ml.vectors import as_array
from wearcast.operators.metrics import MIN_PROBABILITY
from wearcast.operators.reshape import union_with_source
from wearcast.session import ship_package, create_small_dataframe

_LOSS_CURVE_SCHEMA = "round_no int, train_rows bigint, test_rows bigint, train_loss double, test_loss double"


def rank_feature_importances(
    spark: SparkSession, model: PipelineModel | None
) -> DataFrame:
    """Rank a tree model's features by normalized split gain, in descending order."""
    ranked = []
    if model is not None:
        *_, encoder, tree_model, _ = model.stages
        feature_names = list(encoder.inputs())
        if isinstance(tree_model, BoostedTreesModel):
            importances = tree_model.gain_shares(len(feature_names))
        else:
            importances = tree_model.featureImportances.toArray()
        ranked = sorted(
            zip(feature_names, importances.tolist()),
            key=lambda pair: (-pair[1], pair[0]),
        )
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def evaluate_rounds(chain: Chain, examples: DataFrame) -> DataFrame:
    """Return the ``examples`` count, mean ``loss`` and accuracy (``sure``) per ``round_no``.

    An example counts as correct if the predicted probability of its ``label`` exceeds 0.5, or is
    at least 0.5 for the majority class. Each Arrow batch is aggregated to one row per round
    before it is returned to the JVM.
    """
    ship_package(examples.sparkSession)
    batch_totals = examples.select(
        as_array(examples).alias("inputs"), "label"
    ).mapInArrow(
        partial(_aggregate_round_metrics, chain),
        "round_no long, examples long, loss double, sure long",
    )
    means = [(F.sum(name) / F.sum("examples")).alias(name) for name in ("loss", "sure")]
    by_round = batch_totals.groupBy(col("round_no").cast("int").alias("round_no"))
    return by_round.agg(F.sum("examples").alias("examples"), *means)


def _split_by_deciding_trees(
    chain: Chain, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Chain]]:
    """Yield row slices with the chain that scores them; the majority class needs only the detector."""
    detector = Chain(chain.classes[:2], chain.detector)
    for batch in batches:
        is_majority = batch["label"].to_numpy() == chain.classes[0]
        for rows, scoring_chain in (
            (batch.filter(is_majority), detector),
            (batch.filter(~is_majority), chain),
        ):
            for row_slice in scoring_chain.parts(len(rows)):
                yield rows[row_slice], scoring_chain


def _aggregate_round_metrics(
    chain: Chain, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, scoring_chain in _split_by_deciding_trees(chain, batches):
        labels = rows["label"].to_numpy()
        label_probs = np.array(
            list(scoring_chain.own_class_by_round(rows["inputs"], labels))
        )
        yield pa.record_batch(
            {
                "round_no": np.arange(len(label_probs)) + 1,
                "examples": np.full(len(label_probs), len(labels)),
                "loss": np.abs(np.log(label_probs.clip(MIN_PROBABILITY, 1))).sum(
                    axis=1
                ),
                "sure": np.where(
                    labels == chain.classes[0], label_probs >= 0.5, label_probs > 0.5
                ).sum(axis=1),
            }
        )


def loss_curve(
    model: PipelineModel | None, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Compute the train and test cross-entropy loss after each boosting round."""
    if model is None:
        return create_small_dataframe(train.sparkSession, [], _LOSS_CURVE_SCHEMA)
    *preprocessing_stages, tree_model, decoder = model.stages

    def evaluate_split(df: DataFrame) -> DataFrame:
        preprocessed = PipelineModel(preprocessing_stages).transform(df)
        return evaluate_rounds(
            tree_model.chain(), preprocessed.withColumn("label", decoder.class_index())
        )

    def get_metric(split: str, metric: str) -> Column:
        return F.max(when(col("split") == split, col(metric)))

    split_metrics = {"train": evaluate_split(train), "test": evaluate_split(test)}
    row_counts = [
        zeroifnull(get_metric(split, "examples")).alias(f"{split}_rows")
        for split in split_metrics
    ]
    losses = [
        get_metric(split, "loss").alias(f"{split}_loss") for split in split_metrics
    ]
    return (
        union_with_source(split_metrics, "split")
        .groupBy("round_no")
        .agg(*row_counts, *losses)
    )
