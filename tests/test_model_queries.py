"""Tests for the built-in queries that train a model, using full default settings on the sample tables."""

import pytest

from matchform.operators.sampling import allocate_class_quotas
from matchform.plans import models, training_data
from matchform.plans.sql import load_statement
from matchform.vocabulary import FEATURES, PROBABILITY_COLUMNS
from tests.comparing import run_sql


@pytest.mark.parametrize(
    "query,table",
    [
        (models.train_evaluate_boosted, "feature_matrix"),
        (models.shots_to_evaluation, "match_features"),
    ],
)
def test_training_job_holdout_accuracy_is_better_than_chance(
    spark, data_dir, query, table
):
    result_pdf = query(spark, data_dir).toPandas()
    test_pdf = result_pdf[result_pdf.split == "test"]
    assert sorted(result_pdf.match_id) == sorted(
        run_sql(load_statement(table), data_dir)["match_id"].to_pylist()
    )
    assert test_pdf[list(PROBABILITY_COLUMNS)].sum(axis=1).to_numpy() == pytest.approx(
        1
    )
    assert (
        result_pdf.accuracy[0]
        == pytest.approx((test_pdf.predicted == test_pdf.outcome).mean())
        and 0.48 < result_pdf.accuracy[0] < 0.75
    )


def test_report_and_ranking_have_same_feature_importances(spark, data_dir):
    ranking_pdf = models.top_feature_importances(spark, data_dir).toPandas()
    report_pdf = models.prediction_analysis_report(spark, data_dir).toPandas()
    importances_pdf = report_pdf[report_pdf.section == "importance"].nlargest(
        15, "amount"
    )
    assert list(zip(ranking_pdf.feature, ranking_pdf.importance)) == list(
        zip(importances_pdf["item"], importances_pdf.amount)
    )
    assert set(ranking_pdf.feature[:2]) == {"home_roll_xg", "away_roll_xg"}


def test_explanations_cover_all_features_for_each_holdout_match(spark, data_dir):
    split_pdf = training_data.stratified_split(spark, data_dir).toPandas()
    test_pdf = split_pdf[split_pdf.split == "test"]
    assert dict(test_pdf.outcome.value_counts()) == allocate_class_quotas(
        dict(split_pdf.outcome.value_counts()), 0.2
    )
    explanations_pdf = models.prediction_explanations(spark, data_dir).toPandas()
    assert dict(
        explanations_pdf.groupby("match_id").feature.nunique()
    ) == dict.fromkeys(test_pdf.match_id, len(FEATURES))
