"""Queries that train models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchform.features.matrix import feature_matrix, feature_names
from matchform.functions.sql import literal, to_column_map
from matchform.jobs.analysis import analyse
from matchform.jobs.prediction import predict_fixtures
from matchform.jobs.training import (
    hold_out,
    train_and_evaluate,
    train_from_csv,
    train_from_shots,
    train_on_own_classes,
)
from matchform.market.odds import MARKET_COLUMNS, closing_consensus
from matchform.models import diagnostics, validation
from matchform.models.explanations import explain_predictions
from matchform.models.forest import Forest
from matchform.models.mllib import fit_logistic, fit_shallow_forest
from matchform.plans.ingest import export_match_archive
from matchform.sources.tables import read_table
from matchform.vocabulary import OUTCOMES, PROBABILITY_COLUMNS
from matchform.workspace import new_scratch_path

# Time-based splits train on matches before this date and test on the rest.
LATEST_SEASON_START = datetime(2024, 7, 1)
IS_PAST_SEASON = f"(date < {literal(LATEST_SEASON_START)})"


def train_evaluate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return each match's split assignment, with hold-out predictions and metrics."""
    return train_from_csv(
        spark, export_match_archive(spark, data_dir), "rf", multi_line=True
    ).by_match()


def train_evaluate_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and return each match's split assignment, with hold-out predictions and metrics."""
    return train_from_csv(
        spark, export_match_archive(spark, data_dir), "gbt", multi_line=True
    ).by_match()


def train_evaluate_own_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hold-out probabilities for every outcome class in the archive, from a forest that weights draws 3x.

    Also saves the model, each match's split assignment and prediction, the metrics and the classification report.
    """
    run = train_on_own_classes(
        _read_match_archive(spark, data_dir),
        class_weights={"draw": 3},
        split_features=6,
    )
    run.write(new_scratch_path(spark, "own-classes"))
    return run.by_class()


def shots_to_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a feature table from raw shots, then train and evaluate a random forest on it."""
    return train_from_shots(
        read_table(spark, data_dir, "shot_log"),
        new_scratch_path(spark, "feature-table"),
    ).by_match()


def prediction_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the forest's metrics, feature importances and hold-out probability distribution in long format."""
    return (
        analyse(train_and_evaluate(_read_match_archive(spark, data_dir)))
        .write(new_scratch_path(spark, "analysis"))
        .report
    )


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's top 15 features by importance."""
    split = hold_out(_read_match_archive(spark, data_dir))
    return Forest.fit(split.train, split.feature_names).feature_importances(15)


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature contributions to the forest's predicted probabilities for each hold-out match."""
    split = hold_out(_read_match_archive(spark, data_dir))
    return explain_predictions(Forest.fit(split.train, split.feature_names), split.test)


def fixture_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict away, draw and home probabilities for every unplayed fixture."""
    shots, notices = (
        read_table(spark, data_dir, name) for name in ("shot_log", "fixture_notices")
    )
    return predict_fixtures(
        shots, notices, new_scratch_path(spark, "fixture-predictions")
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest's depth and leaf size by cross-validation, then test the best model once and save it."""
    split = hold_out(_read_match_archive(spark, data_dir))
    experiment = validation.grid_search(split.train, split.test, split.feature_names)
    return experiment.save_model(new_scratch_path(spark, "best-forest")).results


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each season with a random forest trained only on earlier seasons."""
    archive = _read_match_archive(spark, data_dir)
    return validation.walk_forward(
        feature_matrix(archive, keep=["date"]), feature_names(archive)
    ).results


def per_competition_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one random forest per competition, evaluating each on its latest season."""
    archive = _read_match_archive(spark, data_dir)
    matrix = feature_matrix(archive, keep=["date", "competition"])
    experiment = validation.per_competition(
        matrix, feature_names(archive), LATEST_SEASON_START
    )
    return experiment.save_model(new_scratch_path(spark, "competition-forests")).results


def class_weighted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how class weighting affects a forest's predictions of draws (a rare class) and overall performance."""
    split = hold_out(_read_match_archive(spark, data_dir))
    return diagnostics.compare_class_weighting(
        split.train, split.test, split.feature_names
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in hold-out log loss when each feature is permuted."""
    split = hold_out(_read_match_archive(spark, data_dir))
    return diagnostics.permutation_importance(
        fit_shallow_forest(split.train, split.feature_names), split.test
    )


def added_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forests trained on form features with and without the bookmakers' closing probabilities."""
    archive = _read_match_archive(spark, data_dir)
    market = closing_consensus(read_table(spark, data_dir, "odds_quotes"), archive)
    split = hold_out(
        archive.join(market.select("match_id", *MARKET_COLUMNS), "match_id")
    )
    feature_sets = {
        "form": feature_names(archive),
        "form_and_market": split.feature_names,
    }
    return diagnostics.compare_feature_sets(split.train, split.test, feature_sets)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest season with a logistic regression fit on earlier seasons, if they contain all three outcomes."""
    archive = _read_match_archive(spark, data_dir)
    matrix = feature_matrix(archive, keep=["date"])
    train = matrix.filter(IS_PAST_SEASON)
    test = matrix.filter(f"NOT {IS_PAST_SEASON}")
    if train.select("outcome").distinct().count() == len(OUTCOMES):
        scored = fit_logistic(train, feature_names(archive)).predict_proba(test)
    else:
        scored = test.filter("false").withColumns(
            to_column_map(dict.fromkeys(PROBABILITY_COLUMNS, "double(NULL)"))
        )
    return scored.select("match_id", "outcome", *PROBABILITY_COLUMNS)


def _read_match_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "processed_matches")
