"""Test ratings and expected points against single-machine reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from matchform.plans import league
from matchform.plans.sql import load_statement
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_shot, write_tables


def expected_points_by_convolution(data_dir):
    xg_by_side = defaultdict(list)
    for row in run_sql("FROM shot_log", data_dir).to_pylist():
        if row["xg"] is not None and 0 <= row["xg"] <= 1:
            xg_by_side[row["match_id"], row["h_a"]].append(row["xg"])
    expected = []
    for match_id in run_sql(load_statement("match_table"), data_dir)[
        "match_id"
    ].to_pylist():
        # Home goals plus away misses equals the goal difference plus the number of away shots.
        pmf = np.ones(1)
        draw_index = len(xg_by_side[match_id, "a"])
        for p in xg_by_side[match_id, "h"] + [1 - p for p in xg_by_side[match_id, "a"]]:
            pmf = np.convolve(pmf, [1 - p, p])
        away = pmf[:draw_index].sum()
        draw = pmf[draw_index]
        home = pmf[draw_index + 1 :].sum()
        expected.append((match_id, away, draw, home, 3 * home + draw, 3 * away + draw))
    return expected


def test_expected_points_match_direct_convolution(spark, splitting, awkward_dir):
    assert_same_rows(
        league.expected_points(spark, awkward_dir),
        expected_points_by_convolution(awkward_dir),
        tolerance=1e-12,
    )


def test_expected_points_with_many_shots_and_extreme_or_missing_xg(spark, tmp_path):
    rows = [
        make_shot(1, 0, "A", "B", h_a="ha"[n % 2], xg=(n % 97) / 200)
        for n in range(8000)
    ]
    rows += [make_shot(2, 0, "A", "B", h_a=side, xg=1.0) for side in "hha" * 40]
    rows += [
        make_shot(3, 0, "A", "B", xg=None),
        make_shot(4, 0, "A", "B"),
        *[make_shot(5, 0, "A", "B", h_a="a", xg=1e-3)] * 900,
    ]
    input_dir = write_tables(tmp_path, shot_log=rows)
    assert_same_rows(
        league.expected_points(spark, input_dir),
        expected_points_by_convolution(input_dir),
        tolerance=1e-12,
    )


def test_adjusted_ratings_match_ridge_regression_solution(spark, awkward_dir):
    timeline_pdf = run_sql(load_statement("team_timeline"), awkward_dir).to_pandas()
    teams = sorted(set(timeline_pdf.team))
    design = np.array(
        [
            side == team
            for side in (timeline_pdf.team, timeline_pdf.opponent)
            for team in teams
        ],
        float,
    ).T
    target = timeline_pdf.xg - timeline_pdf.groupby("is_home").xg.transform("mean")
    ratings = (
        np.linalg.solve(
            design.T @ design + 10 * np.eye(2 * len(teams)), design.T @ target
        )
        + timeline_pdf.xg.mean()
    )
    expected = list(
        zip(
            teams,
            [int((timeline_pdf.team == team).sum()) for team in teams],
            *ratings.reshape(2, -1)
        )
    )
    assert_same_rows(
        league.opponent_adjusted_ratings(spark, awkward_dir), expected, tolerance=1e-4
    )


@pytest.mark.parametrize("split_hot_teams", [False, True])
def test_monthly_elo_ratings_match_sequential_updates(
    spark, awkward_dir, request, split_hot_teams
):
    if split_hot_teams:
        request.getfixturevalue("splitting")
    games_by_month = defaultdict(lambda: defaultdict(list))
    for row in run_sql(load_statement("team_timeline"), awkward_dir).to_pylist():
        if row["team"] != row["opponent"]:
            score = {3: 1, 1: 0.5, 0: 0}[row["points"]]
            games_by_month[row["date"].date().replace(day=1)][row["team"]].append(
                (row["opponent"], score)
            )
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month in sorted(games_by_month):
        start_ratings = ratings.copy()
        for team, games in games_by_month[month].items():
            ratings[team] += 60 * np.mean(
                [
                    s - 1 / (1 + 10 ** ((start_ratings[o] - start_ratings[team]) / 400))
                    for o, s in games
                ]
            )
            expected.append(
                (team, month, len(games), start_ratings[team], ratings[team])
            )
    assert_same_rows(league.monthly_elo_ratings(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "query", [league.opponent_adjusted_ratings, league.monthly_elo_ratings]
)
def test_empty_input_produces_no_ratings(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
