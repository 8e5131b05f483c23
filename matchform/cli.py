"""The command line: build features, train a model, score with it, forecast fixtures or follow a shot feed."""

import argparse
import json
import sys
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from matchform.features.matrix import rename_outcomes
from matchform.jobs.analysis import analyse
from matchform.jobs.features import build_feature_csv, build_feature_table
from matchform.jobs.prediction import predict_fixtures
from matchform.jobs.training import train_and_evaluate, train_on_own_classes
from matchform.models.base import require_unsaved
from matchform.models.catalog import MODEL_TYPES, load_model
from matchform.models.forest import ForestSettings
from matchform.session import build_session
from matchform.sources.feature_csv import read_feature_csv
from matchform.sources.files import require_disjoint_paths, require_input
from matchform.sources.tables import FEED_SCHEMAS, write_table
from matchform.streaming.shots import FeatureStream
from matchform.vocabulary import FORM_WINDOW, OUTCOMES


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a job and print a one-line JSON summary. Invalid input is reported on stderr with exit status 1."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session(args.master)
    try:
        for path in filter(
            None,
            (args.input, getattr(args, "model", None), getattr(args, "notices", None)),
        ):
            require_input(spark, path)
            require_disjoint_paths(spark, path, args.output)
        print(json.dumps(args.job(spark, args)))
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"matchform: {error}", file=sys.stderr)
        return 1
    return 0


def _run_features(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Turn a shot log into a feature table of the same format."""
    if args.format == "csv":
        options = (args.rejects, args.window, args.keep_keys, args.date_pattern)
        result = build_feature_csv(spark, args.input, args.output, *options)
    else:
        result = build_feature_table(
            spark.read.parquet(args.input), args.output, args.rejects, args.window
        )
    return {"rows": result.row_count, **result.summary(), "columns": result.columns}


def _run_train(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Train and evaluate on a feature table; write the model, its predictions and its analysis."""
    require_unsaved(spark, f"{args.output}/model")
    features = rename_outcomes(_read_features(spark, args), args.labels)
    if args.own_classes:
        run = train_on_own_classes(
            features, test_share=args.test_share, seed=args.seed, **args.settings
        )
    else:
        run = train_and_evaluate(
            features, args.model_type, args.test_share, args.seed, **args.settings
        )
        analyse(run).write(args.output)
    run.write(args.output)
    return {
        "accuracy": run.evaluation.accuracy,
        "log_loss": run.evaluation.log_loss,
        "features": run.feature_names,
    }


def _run_score(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Add a saved model's probabilities and prediction to a feature table."""
    scored = load_model(spark, args.model).predict(_read_features(spark, args))
    return {"rows": write_table(scored, args.output).count()}


def _run_fixtures(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Learn from a Parquet shot log and forecast the announced fixtures that it does not hold."""
    shots = spark.read.parquet(args.input)
    notices = spark.read.parquet(args.notices)
    return {
        "rows": predict_fixtures(
            shots, notices, args.output, ForestSettings(**args.settings)
        ).count()
    }


def _run_follow(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Bring a stored feature table up to date with the Parquet shot files that have arrived in a folder."""
    shots = spark.readStream.schema(FEED_SCHEMAS["shot_log"]).parquet(args.input)
    return {"rows": FeatureStream(spark, args.output).catch_up(shots).count()}


def _read_features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.format == "csv":
        return read_feature_csv(spark, args.input, multi_line=args.multi_line)
    return spark.read.parquet(args.input)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchform", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, job) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input")
        subparser.add_argument("output")
        subparser.set_defaults(job=job)
        return subparser

    features = add_command("features", _run_features)
    train = add_command("train", _run_train)
    score = add_command("score", _run_score)
    fixtures = add_command("fixtures", _run_fixtures)
    add_command("follow", _run_follow)
    for subparser in (features, train, score):
        subparser.add_argument(
            "--format",
            choices=["csv", "parquet"],
            default="csv",
            help="format of the input",
        )
    for subparser in (train, score):
        subparser.add_argument(
            "--multi-line",
            action="store_true",
            help="let quoted CSV values hold line breaks",
        )
    for subparser in (train, fixtures):
        subparser.add_argument(
            "--settings",
            type=json.loads,
            default={},
            help='model settings as JSON: {"max_depth": 12}',
        )
    features.add_argument(
        "--window",
        type=int,
        default=FORM_WINDOW,
        help="matches that form looks back over",
    )
    features.add_argument(
        "--rejects",
        help="folder for refused lines and for matches without a date or team",
    )
    features.add_argument(
        "--keep-keys",
        action="store_true",
        help="keep match_id and date in a CSV output",
    )
    features.add_argument(
        "--date-pattern",
        help="Spark datetime pattern of a CSV input's dates, unless they are ISO",
    )
    model_group = train.add_mutually_exclusive_group()
    model_group.add_argument("--model-type", choices=MODEL_TYPES, default="rf")
    model_group.add_argument(
        "--own-classes",
        action="store_true",
        help="fit a forest to whatever outcomes the input has",
    )
    train.add_argument(
        "--labels",
        nargs=3,
        default=OUTCOMES,
        help="the input's names for away, draw and home: A D H",
    )
    train.add_argument("--test-share", type=float, default=0.2)
    train.add_argument("--seed", type=int, default=42)
    score.add_argument("--model", required=True, help="folder of a saved model")
    fixtures.add_argument(
        "--notices", required=True, help="Parquet table of fixture notices"
    )
    return parser
