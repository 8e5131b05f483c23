"""Queries that evaluate each model's logged forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchform.evaluation import (
    calibration,
    comparison,
    ensemble,
    forecasts,
    inspection,
    metrics,
    thresholds,
)
from matchform.sources.tables import read_table

MODEL_KEYS = ("model_name",)


def predicted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted outcome and confidence for each forecast."""
    return forecasts.predicted_labels(_read_forecasts(spark, data_dir))


def accuracy_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and log loss against the actual outcomes."""
    return metrics.accuracy_log_loss(
        _read_forecasts_with_outcomes(spark, data_dir), MODEL_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per outcome, with macro and weighted averages."""
    return metrics.classification_report(
        _read_forecasts_with_outcomes(spark, data_dir), MODEL_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return metrics.confusion_matrix(
        _read_forecasts_with_outcomes(spark, data_dir), MODEL_KEYS
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with majority-class and form-based baselines on the same matches."""
    scored = _read_forecasts_with_outcomes(
        spark, data_dir, ["home_roll_points", "away_roll_points"]
    )
    return metrics.baseline_comparison(scored, MODEL_KEYS)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast probabilities with observed outcome frequencies."""
    return calibration.calibration_table(
        _read_forecasts_with_outcomes(spark, data_dir), MODEL_KEYS
    )


def temperature_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the temperature scaling exponent that best calibrates each model."""
    return calibration.temperature_calibration(
        _read_forecasts_with_outcomes(spark, data_dir)
    )


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest AUC for each model and outcome."""
    return thresholds.class_auc(
        _read_forecasts_with_outcomes(spark, data_dir), MODEL_KEYS
    )


def draw_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and draw recall across decision thresholds for predicting a draw."""
    return thresholds.draw_threshold_sweep(
        _read_forecasts_with_outcomes(spark, data_dir), MODEL_KEYS
    )


def model_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on only the matches that both forecast."""
    return comparison.model_pair_comparison(
        _read_forecasts_with_outcomes(spark, data_dir)
    )


def ensemble_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's pre-match forecasts with the ensemble mean, by log loss and ranked probability score."""
    prematch = forecasts.get_latest_prematch_forecasts(
        _read_forecasts(spark, data_dir), _read_matches(spark, data_dir)
    )
    return ensemble.ensemble_comparison(prematch)


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's accuracy and log loss."""
    return comparison.bootstrap_intervals(
        _read_forecasts_with_outcomes(spark, data_dir), "forecast_id", MODEL_KEYS
    )


def probability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and exact quartiles of the three probability columns."""
    return inspection.probability_summary(_read_forecasts(spark, data_dir), MODEL_KEYS)


def approx_probability_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the probability quartiles in a single pass, within a small rank error."""
    return inspection.approximate_quartiles(
        _read_forecasts(spark, data_dir), MODEL_KEYS
    )


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bin histograms of the away, draw and home probabilities."""
    return inspection.probability_histogram(
        _read_forecasts(spark, data_dir), MODEL_KEYS
    )


def prediction_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded sample of 10 forecasts per model, with the actual outcome."""
    return inspection.prediction_examples(
        _read_forecasts_with_outcomes(spark, data_dir), "forecast_id", MODEL_KEYS
    )


def uncertain_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 matches with the most uncertain forecasts for each model."""
    return inspection.uncertain_matches(
        _read_forecasts(spark, data_dir), _read_matches(spark, data_dir)
    )


def confident_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all high-confidence forecasts that were incorrect."""
    return inspection.high_confidence_errors(
        _read_forecasts(spark, data_dir), _read_matches(spark, data_dir)
    )


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_forecasts")


def _read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "processed_matches")


def _read_forecasts_with_outcomes(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    return forecasts.join_outcomes(
        _read_forecasts(spark, data_dir), _read_matches(spark, data_dir), extra_columns
    )
