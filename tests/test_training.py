"""Test the training, analysis and prediction jobs, model experiments and CLI on the sample tables."""

import json
from datetime import datetime

import pytest

from matchform.cli import main
from matchform.features.matrix import feature_matrix
from matchform.jobs.features import build_feature_csv
from matchform.operators.sampling import allocate_class_quotas
from matchform.plans import ingest, models
from matchform.plans.sql import load_statement
from matchform.sources.tables import read_table, table_path
from matchform.vocabulary import FEATURES, OUTCOMES
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_shot, write_file, write_tables

SMALL_FOREST_ARGS = ["--settings", '{"trees": 20, "min_leaf_rows": 10}']


@pytest.fixture
def command(spark, capsys):
    def run(*args):
        assert main([str(arg) for arg in args], spark) == 0
        return json.loads(capsys.readouterr().out)

    return run


def test_full_forest_beats_majority_class_baseline_on_holdout(spark, data_dir):
    results = models.train_evaluate_forest(spark, data_dir).toPandas()
    test = results[results.split == "test"]
    train = results[results.split == "train"]
    assert results.match_id.is_unique and len(results) == len(
        run_sql(load_statement("feature_matrix"), data_dir)
    )
    assert dict(test.outcome.value_counts()) == allocate_class_quotas(
        dict(results.outcome.value_counts()), 0.2
    )
    assert train.predicted.isna().all() and test.predicted.notna().all()
    assert list(results.accuracy.unique()) == pytest.approx(
        [(test.predicted == test.outcome).mean()]
    )
    assert (
        test.outcome.value_counts(normalize=True).max() + 0.05
        < results.accuracy[0]
        < 0.75
    )


def test_train_maps_custom_labels_to_outcomes(spark, command, tmp_path):
    lines = [f"{n},{n % 3},{'ADH'[n % 3]}" for n in range(60)] + ["60,0,void"]
    (tmp_path / "table.csv").write_text("\n".join(["match_id,x,outcome", *lines]))
    settings = ["--settings", '{"trees": 3}']
    assert (
        command(
            "train",
            tmp_path / "table.csv",
            tmp_path / "run",
            "--labels",
            *"ADH",
            *settings,
        )["accuracy"]
        == 1
    )
    matches_df = spark.read.parquet(str(tmp_path / "run/matches"))
    assert_same_rows(
        matches_df.select("match_id", "outcome"),
        [(n, OUTCOMES[n % 3]) for n in range(60)],
    )


def test_feature_job_reports_rejected_lines_and_matches(command, tmp_path):
    lines = ["1,2021-08-07,A,B,1,0,h,Goal,0.5"] * 2 + [
        "2,2021-08-07 15:00:00,A,,1,0,h,Goal,0.5"
    ]
    header = "match_id,date,home_team,away_team,home_goals,away_goals,h_a,result,xG"
    (tmp_path / "shots.csv").write_text("\n".join([header, *lines]))
    stats = command(
        "features",
        tmp_path / "shots.csv",
        tmp_path / "features",
        "--date-pattern",
        "yyyy-MM-dd HH:mm:ss",
    )
    assert (stats["rows"], stats["refused_lines"], stats["set_aside_matches"]) == (
        0,
        2,
        1,
    )


def test_feature_job_parses_default_date_formats_and_reconciles_counts(spark, tmp_path):
    header = "match_id,date,home_team,away_team,home_goals,away_goals,h_a,result,xG"
    valid = [
        "1,2021-08-07 15:00:00,A,B",
        "2,2021-08-14,B,A",
        "3,2021-08-21T12:30:00,A,B",
    ]
    invalid = ["4,2021-02-30,A,B", "4,2021-08-07T25:00:00,A,B", "4,2021-08,A,B", header]
    (tmp_path / "shots").mkdir()
    (tmp_path / "shots/a.csv").write_text(
        "\n".join([header, *valid, valid[0], *invalid, "", "5,,A,", ",,A,B"])
    )
    (tmp_path / "shots/b.csv").write_text("\n\n6\n")
    result = build_feature_csv(
        spark, *(str(tmp_path / name) for name in ("shots", "features", "rejects"))
    )
    date_range = datetime(2021, 8, 14), datetime(2021, 8, 21, 12, 30)
    assert_same_rows(result.report(), [(13, 2, 5, 6, 1, 4, 1, 1, 2, 1, *date_range)])
    rejected_df = spark.read.parquet(str(tmp_path / "rejects/matches"))
    assert_same_rows(
        rejected_df.select("match_id", "reason"), [(5, "no_date,no_away_team")]
    )


def test_feature_job_reports_zero_counts_for_empty_input(spark, empty_dir):
    report_df = ingest.run_feature_job(
        read_table(spark, empty_dir, "shot_csv_lines")
    ).report()
    assert_same_rows(report_df, [(*[0] * 10, None, None)])


def test_cli_builds_features_trains_and_scores_end_to_end(
    spark, command, data_dir, tmp_path
):
    shots = (
        run_sql("SELECT * RENAME (xg AS xG) FROM shot_log", data_dir)
        .to_pandas()
        .drop(columns="note")
    )
    shots.to_csv(tmp_path / "shots.csv", index=False)
    built = command("features", tmp_path / "shots.csv", tmp_path / "features")
    assert (
        built["rows"] == len(run_sql(load_statement("match_features"), data_dir))
        and len(built["columns"]) == 20
    )

    trained = command(
        "train", tmp_path / "features", tmp_path / "run", *SMALL_FOREST_ARGS
    )
    assert trained["features"] == list(FEATURES) and trained["accuracy"] > 0.5
    report = spark.read.parquet(str(tmp_path / "run/report")).toPandas()
    metrics = report.set_index(["section", "statistic", "item"]).amount.sort_index()
    test_count = metrics["report", "support"][list(OUTCOMES)].sum()
    assert len(report) == 2 + 20 + 17 + 24 + 60 and test_count == -(-built["rows"] // 5)
    assert metrics["report", "recall", "weighted avg"] == pytest.approx(
        trained["accuracy"]
    )
    assert [
        metrics["importance"].sum(),
        metrics["summary", "mean"].sum(),
    ] == pytest.approx([1, 1])
    assert (
        set(metrics["histogram"].groupby("item").sum())
        == set(metrics["summary", "count"])
        == {test_count}
    )
    row_counts = {"top_features": 15, "preview": 5, "examples": 10}
    assert {
        name: spark.read.parquet(str(tmp_path / "run" / name)).count()
        for name in row_counts
    } == row_counts

    scored = command(
        "score",
        tmp_path / "features",
        tmp_path / "scored",
        "--model",
        tmp_path / "run/model",
    )
    assert scored["rows"] == built["rows"]


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert (
        main(
            ["features", str(tmp_path / "absent.csv"), str(tmp_path / "features")],
            spark,
        )
        == 1
    )
    assert "no input at" in capsys.readouterr().err


def test_cli_streams_shots_from_directory(command, tmp_path):
    write_file(
        tmp_path / "incoming/first.parquet",
        "shot_log",
        [make_shot(1, 0, "A", "B"), make_shot(2, 7, "B", "A")],
    )
    assert command("follow", tmp_path / "incoming", tmp_path / "live") == {"rows": 1}


def test_unplayed_fixture_probabilities_correlate_with_form(
    spark, command, data_dir, tmp_path
):
    notice_args = ["--notices", table_path(data_dir, "fixture_notices")]
    command(
        "fixtures",
        table_path(data_dir, "shot_log"),
        tmp_path / "forecast",
        *notice_args,
        *SMALL_FOREST_ARGS,
    )
    forecast = (
        spark.read.parquet(str(tmp_path / "forecast")).toPandas().set_index("match_id")
    )
    fixtures = (
        run_sql(load_statement("fixture_features"), data_dir)
        .to_pandas()
        .set_index("match_id")
    )
    played_ids = run_sql(load_statement("match_table"), data_dir)[
        "match_id"
    ].to_pylist()
    assert sorted(forecast.index) == sorted(set(fixtures.index) - set(played_ids))
    assert (forecast.prob_home - forecast.prob_away).corr(
        fixtures.home_roll_xg - fixtures.away_roll_xg
    ) > 0.5


@pytest.mark.parametrize(
    "query",
    [
        models.fixture_predictions,
        models.logistic_baseline,
        models.walk_forward_backtest,
    ],
)
def test_no_predictions_without_training_data(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_no_fixture_predictions_when_played_matches_have_no_prior_history(
    spark, tmp_path
):
    notice = {
        "notice_id": 1,
        "announced_at": datetime(2024, 1, 2),
        **make_shot(2, 7, "B", "A"),
    }
    input_dir = write_tables(
        tmp_path, shot_log=[make_shot(1, 0, "A", "B")], fixture_notices=[notice]
    )
    assert len(run_sql(load_statement("fixture_features"), input_dir)) == 1
    assert models.fixture_predictions(spark, input_dir).count() == 0


def test_balanced_class_weights_improve_draw_recall(spark, data_dir):
    report = (
        models.class_weighted_forest(spark, data_dir)
        .toPandas()
        .set_index(["weighting", "label"])
    )
    assert (
        len(report) == 6
        and report.recall["balanced", "draw"] > report.recall["none", "draw"] + 0.1
    )


def test_expected_goals_have_highest_permutation_importance(spark, data_dir):
    losses = (
        models.permutation_importance(spark, data_dir).toPandas().set_index("feature")
    )
    assert (
        sorted(losses.index) == sorted(FEATURES) and losses.base_log_loss.nunique() == 1
    )
    assert losses.loss_increase.idxmax() in ("home_roll_xg", "away_roll_xg")
    assert abs(losses.loss_increase["hour"]) < 0.01


def test_market_probabilities_reduce_forest_log_loss(spark, data_dir):
    baseline, with_market = sorted(models.added_feature_gain(spark, data_dir).collect())
    assert (baseline["features"], with_market["features"]) == (17, 20)
    assert (
        baseline[2:4] == with_market[2:4]
        and with_market["log_loss"] < baseline["log_loss"]
    )
