"""Tests for metrics on a hand-computed example, and for estimates that have no exact SQL reference."""

import math

import numpy as np
import pytest

from matchform.evaluation.calibration import temperature_calibration
from matchform.evaluation.metrics import accuracy_log_loss, classification_report
from matchform.plans import audits, forecasts, training_data
from matchform.plans.sql import load_statement
from matchform.vocabulary import OUTCOMES, PROBABILITY_COLUMNS
from tests.comparing import assert_same_rows, run_sql

SCHEMA = "outcome string, prob_away double, prob_draw double, prob_home double"


def test_metrics_with_tied_probabilities_and_no_predicted_draw(spark):
    rows = [
        ("home", 0.125, 0.125, 0.75),
        ("home", 0.375, 0.25, 0.375),
        ("away", 0.5, 0.25, 0.25),
    ]
    scored_df = spark.createDataFrame(
        [*rows, ("draw", 0.25, 0.25, 0.5), ("home", 0.25, 0.25, 0.5)], SCHEMA
    )
    assert_same_rows(accuracy_log_loss(scored_df), [(5, 0.6, 0.808220)], tolerance=1e-6)
    expected_report = [
        ("away", 1 / 2, 1.0, 2 / 3, 1, 0.6),
        ("draw", 0.0, 0.0, 0.0, 1, 0.6),
        ("home", 2 / 3, 2 / 3, 2 / 3, 3, 0.6),
        ("macro avg", 7 / 18, 5 / 9, 4 / 9, 5, 0.6),
        ("weighted avg", 1 / 2, 3 / 5, 8 / 15, 5, 0.6),
    ]
    assert_same_rows(classification_report(scored_df), expected_report)


def test_log_loss_is_finite_for_zero_probability(spark):
    scored_df = spark.createDataFrame([("draw", 0.0, 0.0, 1.0)], SCHEMA)
    assert_same_rows(accuracy_log_loss(scored_df), [(1, 0.0, 52 * math.log(2))])


def test_temperature_calibration_minimizes_log_loss_within_bounds(spark):
    rows_by_model = {
        "overconfident": [("home", 0.0, 0.1, 0.9)] * 7 + [("draw", 0.0, 0.1, 0.9)] * 3,
        "timid": [("away", 0.4, 0.3, 0.3)] * 8 + [("home", 0.4, 0.3, 0.3)] * 2,
        "always right": [("home", 0.0, 0.0, 1.0)],
        "always wrong": [("away", 0.1, 0.1, 0.8)],
        "indifferent": [("draw", 0.3, 0.3, 0.3)],
    }
    rows = [
        (name, *row) for name, model_rows in rows_by_model.items() for row in model_rows
    ]
    calibrations = temperature_calibration(
        spark.createDataFrame(rows, f"model_name string, {SCHEMA}")
    ).collect()
    exponents = {row["model_name"]: row["exponent"] for row in calibrations}
    expected = {
        "timid": math.log(8) / math.log(4 / 3),
        "always right": 10,
        "always wrong": 0.1,
        "indifferent": 1,
    }
    assert {name: exponents[name] for name in expected} == pytest.approx(expected)
    for name, count, exponent, loss_before, loss_after in calibrations:
        probs = np.maximum([row[1:] for row in rows_by_model[name]], 1e-6)
        true_class_probs = probs[
            np.arange(count), [OUTCOMES.index(row[0]) for row in rows_by_model[name]]
        ]
        powers = [1, exponent, *np.linspace(0.1, 10, 2000)]
        losses = [
            np.mean(np.log((probs**power).sum(axis=1) / true_class_probs**power))
            for power in powers
        ]
        assert [loss_before, loss_after] == pytest.approx(losses[:2], abs=1e-12)
        assert loss_after <= min(losses) + 1e-12


def test_bootstrap_intervals_match_normal_approximation(spark, data_dir):
    evaluated_pdf = run_sql(load_statement("judged_forecasts"), data_dir).to_pandas()
    intervals = forecasts.bootstrap_metric_intervals(spark, data_dir).toArrow()
    point_estimates = intervals.select(
        ["model_name", "forecasts", "accuracy", "log_loss"]
    )
    assert_same_rows(
        point_estimates, run_sql(load_statement("accuracy_log_loss"), data_dir)
    )
    for row in intervals.to_pylist():
        model_pdf = evaluated_pdf[evaluated_pdf.model_name == row["model_name"]]
        for name, values in (
            ("accuracy", model_pdf.is_right.astype(float)),
            ("log_loss", model_pdf.loss),
        ):
            std_error = values.std(ddof=0) / math.sqrt(len(values))
            bounds = [
                values.mean() - 1.96 * std_error,
                values.mean() + 1.96 * std_error,
            ]
            assert [row[f"{name}_low"], row[f"{name}_high"]] == pytest.approx(
                bounds, abs=0.6 * std_error
            )


def test_prediction_examples_match_source_forecasts_and_outcomes(spark, awkward_dir):
    evaluated_pdf = (
        run_sql(load_statement("judged_forecasts"), awkward_dir)
        .to_pandas()
        .set_index("forecast_id")
    )
    examples_pdf = (
        forecasts.prediction_examples(spark, awkward_dir)
        .toPandas()
        .set_index("forecast_id")
    )
    columns = ["model_name", "match_id", *PROBABILITY_COLUMNS]
    assert examples_pdf[columns].equals(evaluated_pdf.loc[examples_pdf.index, columns])
    assert list(examples_pdf.true_outcome) == list(
        evaluated_pdf.outcome[examples_pdf.index]
    )
    for model, count in evaluated_pdf.model_name.value_counts().items():
        assert sorted(
            examples_pdf.example_no[examples_pdf.model_name == model]
        ) == list(range(1, min(count, 10) + 1))


def test_coverage_estimates_are_close_to_exact_counts(spark, awkward_dir):
    shots_pdf = (
        run_sql("FROM shot_log", awkward_dir).to_pandas().fillna({"season": "unknown"})
    )
    coverage = audits.approx_season_coverage(spark, awkward_dir).collect()
    assert sorted(row["season"] for row in coverage) == sorted(
        {*shots_pdf.season, "all"}
    )
    for is_total, season, shot_rows, *estimates in coverage:
        group_pdf = shots_pdf if is_total else shots_pdf[shots_pdf.season == season]
        teams = {*group_pdf.home_team, *group_pdf.away_team} - {None}
        assert shot_rows == len(group_pdf)
        exact_counts = [
            group_pdf.shot_id.nunique(),
            group_pdf.match_id.nunique(),
            len(teams),
            group_pdf.player_id.nunique(),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_coverage_returns_total_row_for_empty_log(spark, empty_dir):
    assert_same_rows(
        audits.approx_season_coverage(spark, empty_dir), [(True, "all", 0, 0, 0, 0, 0)]
    )


def assert_near_in_rank(estimate, values, quantile):
    assert (values < estimate).sum() <= (quantile + 0.002) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.002) * len(values) - 1


def test_approximate_quartiles_and_deciles_are_within_rank_tolerance(
    spark, awkward_dir
):
    valid_pdf = run_sql(load_statement("usable_forecasts"), awkward_dir).to_pandas()
    quartiles = forecasts.approx_probability_quartiles(spark, awkward_dir).collect()
    assert len(quartiles) == 9 * valid_pdf.model_name.nunique()
    for model, column, quartile, count, estimate in quartiles:
        values = valid_pdf[valid_pdf.model_name == model][column]
        assert count == len(values)
        assert_near_in_rank(estimate, values, quartile / 4)
    matches_pdf = (
        run_sql("FROM processed_matches", awkward_dir)
        .to_pandas()
        .fillna({"season": "unknown"})
    )
    deciles = training_data.approx_feature_deciles(spark, awkward_dir).collect()
    assert len(deciles) == 2 * 16 * 9
    for season, feature, decile, count, estimate in deciles:
        values = matches_pdf[matches_pdf.season == season][feature].dropna()
        assert count == len(values)
        assert_near_in_rank(estimate, values, decile / 10)
