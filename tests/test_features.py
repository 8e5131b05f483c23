"""Tests for the feature table on small hand-computed examples, and for its query plan."""

import math

import pytest
from pyspark.errors import SparkRuntimeException

from matchform.features.form import team_form
from matchform.features.matches import match_table, team_timeline
from matchform.features.matrix import LabelIndexer, feature_matrix, feature_names
from matchform.features.table import match_features
from matchform.jobs.features import build_feature_csv, build_feature_table
from matchform.sources.tables import read_table
from matchform.vocabulary import FORM_FEATURES, SCHEDULE_FEATURES
from tests.comparing import assert_same_rows
from tests.made_up import make_shot, write_tables

# Synthetic data with deliberately missing values. Matches 1 and 3 are team debuts, so they count only as history.
SHOT_LOG = """match_id,date,home_team,away_team,home_goals,away_goals,h_a,result,xG
1,2024-01-06 20:00:00,A,B,2,0,h,Goal,0.5
1,2024-01-06 20:00:00,A,B,2,0,h,ShotOnPost,0.25
1,2024-01-06 20:00:00,A,B,2,0,a,Missed,0.125
2,2024-01-13 12:30:00,B,A,1,1,h,Goal,0.5
2,2024-01-13 12:30:00,B,A,1,1,a,Goal,0.25
2,2024-01-13 12:30:00,B,A,1,1,a,,0.125
2,2024-01-13 12:30:00,B,A,1,1,a,SavedShot,
3,2024-01-17 19:45:00,A,C,0,1,a,Goal,0.75
4,2024-01-21 16:00:00,,B,0,1,h,Blocked,0.25
4,2024-01-21 17:00:00,A,B,0,1,a,Goal,0.5
4,2024-01-21 17:00:00,A,B,0,1,,Missed,0.5
5,2024-08-17 15:00:00,C,A,1,0,h,Goal,0.5
,2024-08-18 15:00:00,C,B,9,9,h,Goal,0.5
6,,C,B,1,0,h,Goal,0.5
7,soon,C,B,1,0,h,Goal,0.5
"""
FEATURE_ROWS = [
    (
        "B",
        "A",
        0.125,
        0.0,
        2.0,
        0.0,
        0.0,
        0.0,
        2.0,
        0.75,
        3.0,
        0.0,
        2.0,
        3.0,
        2.0,
        0.0,
        "draw",
        0.0,
        5,
        12,
    ),
    (
        "A",
        "B",
        0.375,
        4 / 3,
        2 / 3,
        1.0,
        1.5,
        1.0,
        0.5,
        0.3125,
        0.5,
        1.5,
        0.5,
        0.0,
        0.0,
        2.0,
        "away",
        -5.0,
        6,
        16,
    ),
    (
        "C",
        "A",
        0.75,
        3.0,
        0.0,
        1.0,
        3.0,
        1.0,
        0.0,
        0.34375,
        1.0,
        0.75,
        0.75,
        1.0,
        1.0,
        1.0,
        "home",
        4.0,
        5,
        15,
    ),
]


def shot_log(spark, directory, rows):
    return read_table(spark, write_tables(directory, shot_log=rows), "shot_log")


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_csv_job_builds_expected_features_and_overwrites_output(spark, tmp_path):
    (tmp_path / "shots.csv").write_text(SHOT_LOG)
    paths = [str(tmp_path / name) for name in ("shots.csv", "new/features", "rejects")]
    assert build_feature_csv(spark, *paths, keep_keys=True).columns[:2] == [
        "match_id",
        "date",
    ]
    result = build_feature_csv(spark, *paths)
    assert result.row_count == 3
    assert result.columns == [
        "home_team",
        "away_team",
        *FORM_FEATURES,
        "outcome",
        *SCHEDULE_FEATURES,
    ]
    assert_same_rows(result.table, FEATURE_ROWS)
    assert_same_rows(
        spark.read.parquet(f"{paths[2]}/matches").select("match_id"), [(6,)]
    )
    assert_same_rows(
        spark.read.parquet(f"{paths[2]}/lines").select("line"),
        [(SHOT_LOG.splitlines()[-1],)],
    )


def test_csv_job_rejects_missing_input_and_overlapping_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        build_feature_csv(
            spark, str(tmp_path / "absent.csv"), str(tmp_path / "features")
        )
    assert not any(tmp_path.iterdir())
    (tmp_path / "shots.csv").write_text(SHOT_LOG)
    with pytest.raises(ValueError, match="overlaps"):
        build_feature_csv(spark, str(tmp_path / "shots.csv"), str(tmp_path))


def test_error_lists_missing_input_columns(spark, data_dir, tmp_path):
    with pytest.raises(ValueError, match="h_a, xg"):
        build_feature_table(
            read_table(spark, data_dir, "shot_log").drop("xg", "h_a"),
            str(tmp_path / "features"),
        )


def test_form_window_covers_previous_25_matches(spark, tmp_path):
    shots_df = shot_log(
        spark, tmp_path, [make_shot(n, 2 * n, "A", f"B{n}", xg=n) for n in range(1, 28)]
    )
    form_df = team_form(team_timeline(match_table(shots_df))).filter(
        "team = 'A' AND match_id IN (1, 2, 26, 27)"
    )
    expected = [(1, 7, None), (2, 2, 1.0), (26, 2, 13.0), (27, 2, 14.0)]
    assert_same_rows(form_df.select("match_id", "rest_days", "roll_xg"), expected)


def test_home_match_sorts_first_on_kickoff_tie(spark, tmp_path):
    shots_df = shot_log(
        spark,
        tmp_path,
        [
            make_shot(1, 0, "B", "A"),
            make_shot(2, 0, "A", "C", home_goals=None, away_goals=None),
        ],
    )
    form_df = team_form(team_timeline(match_table(shots_df))).filter("team = 'A'")
    expected = [(2, 7, None, None), (1, 0, 1.0, None)]
    assert_same_rows(
        form_df.select("match_id", "rest_days", "roll_points", "roll_venue_points"),
        expected,
    )


def test_features_have_no_leakage_from_current_or_future_matches(spark, tmp_path):
    history_rows = [make_shot(n, n, *("AB" if n % 2 else "BA")) for n in range(1, 4)]
    changed_rows = [
        make_shot(4, 4, "A", "B", xg=0.9, home_goals=7),
        make_shot(5, 5, "B", "A"),
    ]
    baseline_df = match_features(
        shot_log(spark, tmp_path / "before", [*history_rows, make_shot(4, 4, "A", "B")])
    )
    assert_same_rows(
        match_features(shot_log(spark, tmp_path, history_rows + changed_rows)).filter(
            "match_id < 5"
        ),
        baseline_df,
    )


def test_shot_log_is_scanned_once_with_column_pruning_and_filter_pushdown(
    spark, data_dir, capsys
):
    plan = get_query_plan(match_table(read_table(spark, data_dir, "shot_log")), capsys)
    assert plan.count("ReadSchema") == 1
    assert "note" not in plan and "PushedFilters: [IsNotNull(match_id)]" in plan


def test_form_shuffles_once_by_team_and_once_by_match(spark, data_dir, capsys):
    plan = get_query_plan(
        match_features(read_table(spark, data_dir, "shot_log")), capsys
    )
    assert plan.count("hashpartitioning") == 2
    assert not any(
        node in plan
        for node in ("Python", "SinglePartition", "Cartesian", "NestedLoop")
    )


def test_feature_matrix_selects_numeric_columns_and_fills_missing_with_zero(spark):
    schema = "match_id long, name string, televised boolean, `odds.home` float, outcome string, seats int"
    rows = [
        (1, "A", True, math.nan, "home", None),
        (2, "B", None, 1.5, "draw", 9),
        (3, "C", True, 1.0, "Home", 1),
    ]
    df = spark.createDataFrame(rows, schema)
    assert feature_names(df) == ["odds.home", "seats"]
    assert_same_rows(feature_matrix(df), [(1, "home", 0.0, 0.0), (2, "draw", 1.5, 9.0)])
    with pytest.raises(ValueError, match="outcome"):
        feature_matrix(df.drop("outcome"))


def test_feature_matrix_assigns_missing_ids_by_row_content(spark, splitting):
    df = (
        spark.range(60)
        .selectExpr("'home' AS outcome", "double(id > 9) AS flag")
        .repartition(4)
    )
    assert_same_rows(
        feature_matrix(df), [(n + 1, "home", float(n > 9)) for n in range(60)]
    )


def test_label_indexer_rejects_unknown_labels(spark):
    indexer = LabelIndexer(
        spark.sql(
            "SELECT explode(array('home', 'home', 'away', NULL, 'draw')) AS outcome"
        )
    )
    assert_same_rows(indexer.classes, [(0, "away"), (1, "draw"), (2, "home")])
    with pytest.raises(SparkRuntimeException, match="Unknown label: void"):
        indexer.encode(spark.sql("SELECT 'void' AS outcome")).collect()
