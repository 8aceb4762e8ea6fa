"""Train a boosted binary failure classifier with early stopping on a validation set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from wearcast.ml.boosting import BoostedTreesModel
from wearcast.ml.diagnostics import evaluate_rounds
from wearcast.ml.histograms import Booster
from wearcast.ml.stages import ClassDecoder
from wearcast.ml.training import fit_encoder
from wearcast.ml.trees import Chain
from wearcast.schema import KEYS, LABEL, NO_FAILURE
from wearcast.session import collect_bounded, create_small_dataframe

_HISTORY_SCHEMA = (
    "round_no int, valid_loss double, valid_accuracy double, is_best boolean"
)


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The model at the best round, with per-round validation metrics up to the stopping round."""

    model: PipelineModel | None
    history: DataFrame


def find_stopping_point(losses: Sequence[float], patience: int) -> tuple[int, int]:
    """Return the 1-based best and last rounds, stopping after ``patience`` non-improving rounds."""
    best_round = 1
    for round_no, loss in enumerate(losses, start=1):
        if loss < losses[best_round - 1]:
            best_round = round_no
        elif round_no - best_round >= patience:
            return best_round, round_no
    return best_round, len(losses)


def fit_with_early_stopping(
    train: DataFrame,
    validation: DataFrame,
    max_rounds: int = 100,
    patience: int = 10,
    learning_rate: float = 0.1,
    depth: int = 3,
    seed: int = 42,
) -> EarlyStoppingResult:
    """Fit boosted trees on ``train``, with early stopping based on the ``validation`` loss.

    Later rounds do not change earlier trees, so all rounds are fitted up front. The stopping point
    is found in one pass over ``validation``, and the model is truncated to the best round.
    """
    spark = train.sparkSession
    train_count = train.count()
    if not train_count or validation.isEmpty():
        return EarlyStoppingResult(
            None, create_small_dataframe(spark, [], _HISTORY_SCHEMA)
        )

    encoder = fit_encoder(train)
    binary_label = (col(LABEL) != NO_FAILURE).cast("double").alias("label")
    features = array(*encoder.inputs().values()).alias("features")
    examples = train.select(*KEYS, features, binary_label)
    booster = Booster(max_rounds, depth, learning_rate, seed)
    chain = Chain([0, 1], booster.fit(examples, train_count, KEYS).trees)

    round_metrics = evaluate_rounds(chain, validation.select(features, binary_label))
    metric_rows = sorted(
        collect_bounded(round_metrics.drop("examples"), max_rounds, "rounds")
    )
    best_round, last_round = find_stopping_point(
        [row["loss"] for row in metric_rows], patience
    )
    best_model = BoostedTreesModel(chain._replace(detector=chain.detector[:best_round]))

    history_rows = [
        (*row, row["round_no"] == best_round) for row in metric_rows[:last_round]
    ]
    history = create_small_dataframe(spark, history_rows, _HISTORY_SCHEMA)
    return EarlyStoppingResult(
        PipelineModel([encoder, best_model, ClassDecoder([NO_FAILURE, LABEL])]), history
    )
