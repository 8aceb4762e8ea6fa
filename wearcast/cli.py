"""Run the jobs from the command line: ``python -m wearcast --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from wearcast.ml.boosting import BoostedTrees
from wearcast.ml.store import ModelStore
from wearcast.ml.training import Learner, predict
from wearcast.plans.features import build_feature_table
from wearcast.plans.ready_examples import train_from_examples
from wearcast.plans.release import validate_train_publish
from wearcast.plans.trainer import train_from_csv
from wearcast.queries.catalog import get_all_queries
from wearcast.schema import KEYS, LABEL
from wearcast.session import session_builder
from wearcast.sources import settings
from wearcast.sources.landing import read_landing_folder
from wearcast.sources.stored_table import overwrite_table
from wearcast.sources.tables import read_fleet
from wearcast.streaming.ingest import ingest_files
from wearcast.streaming.retraining import Retrainer

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _build_learner(args: argparse.Namespace) -> Learner:
    transform = SQLTransformer(statement=args.transform) if args.transform else None
    return Learner(BoostedTrees(maxIter=args.rounds), transform)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """From five CSV inputs to a saved model and its metrics per fold."""
    folds = (
        settings.read_folds(spark, args.settings)
        if args.settings
        else settings.MONTHLY_FOLDS
    )
    folders = args.input_dir, args.output_dir
    return train_from_csv(spark, *folders, folds, _build_learner(args), args.multi_line)


def _fit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """From a CSV folder of ready-made features and labels to an evaluated, exported model."""
    folders = (args.example_dir, args.output_dir)
    columns = (args.label, args.keys)
    return train_from_examples(
        spark, *folders, *columns, _build_learner(args), args.multi_line
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest, validate, train and evaluate, and publish the model if it is blessed."""
    return validate_train_publish(
        spark,
        args.input_dir,
        args.run_dir,
        args.serving_dir,
        rules=settings.read_rules(spark, args.settings_dir),
        gates=settings.read_gates(spark, args.settings_dir),
        fold=settings.get_latest_fold(settings.read_folds(spark, args.settings_dir)),
        learner=_build_learner(args),
        multi_line=args.multi_line,
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score all feature rows with the newest served model and store the scores."""
    model = ModelStore(spark, args.serving_dir).load()
    return overwrite_table(
        predict(model, build_feature_table(read_fleet(spark, args.data_dir))),
        args.output_dir,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the new files of a landing folder into staging tables."""
    return ingest_files(
        read_landing_folder(spark, args.landing_dir, stream=True), args.state_dir
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate the new files of a landing folder, and retrain if any of them bring rows."""
    fleet = read_fleet(spark, args.data_dir)
    rules = settings.read_rules(spark, args.data_dir)
    files = read_landing_folder(spark, args.landing_dir, stream=True)
    return Retrainer(fleet, rules, args.state_dir, _build_learner(args)).run(files)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries on a folder of Parquet tables."""
    query = get_all_queries()[args.name]
    if "output_dir" in inspect.signature(query).parameters:
        return query(spark, args.data_dir, output_dir=args.output_dir)
    result = query(spark, args.data_dir)
    return overwrite_table(result, args.output_dir) if args.output_dir else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wearcast", description="Predict component failures."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *arguments: str, trains: bool = False
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(command=command)
        for argument in arguments:
            sub.add_argument(argument)
        sub.add_argument("--show", type=int, default=20, help="result rows to print")
        if trains:
            rounds = BoostedTrees.DEFAULTS["maxIter"]
            sub.add_argument(
                "--rounds", type=int, default=rounds, help="boosting rounds"
            )
            sub.add_argument(
                "--transform", help="SQL over __THIS__, for training and scoring"
            )
        return sub

    train = add(_train, "input_dir", "output_dir", trains=True)
    train.add_argument("--settings", help="folder with cv_folds.parquet")
    fit = add(_fit, "example_dir", "output_dir", trains=True)
    fit.add_argument("--label", default=LABEL, help="the column to learn")
    fit.add_argument(
        "--keys", nargs="+", default=KEYS, help="the columns that identify an example"
    )
    release = add(
        _release, "input_dir", "settings_dir", "run_dir", "serving_dir", trains=True
    )
    for reads_csv in (train, fit, release):
        reads_csv.add_argument(
            "--multi-line", action="store_true", help="allow quoted line breaks"
        )
    add(_score, "data_dir", "serving_dir", "output_dir")
    add(_ingest, "landing_dir", "state_dir")
    add(_retrain, "landing_dir", "data_dir", "state_dir", trains=True)
    query = add(_query)
    query.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument("--output-dir", help="where to store what the query produces")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wearcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    args.command(spark, args).show(args.show, truncate=40)
