"""Test season projection and simulation against hand-computed results and exhaustive enumeration of outcomes."""

import math
from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import pytest

from matchform.plans import league
from matchform.vocabulary import PROBABILITY_COLUMNS
from tests.comparing import assert_same_rows
from tests.made_up import make_shot, write_tables

CUTOFF = datetime(2025, 3, 1)
TICK = timedelta(microseconds=1)
AUTUMN = datetime(2024, 10, 1)
SPRING = datetime(2025, 4, 1)
NEXT_SEASON = datetime(2025, 7, 1)

# Expected from the test data below: standings (points, goal difference, goals) and fixtures with outcome probabilities.
STANDINGS = {
    "A": (3, 1, 1),
    "B": (0, -1, 0),
    "C": (1, 0, 2),
    "Ａ": (1, 0, 2),
    "\U0001d400": (0, 0, 0),
}
FIXTURES = [
    ("B", "A", (0.25, 0.25, 0.5)),
    ("C", "Ａ", (1 / 3, 1 / 3, 1 / 3)),
    ("\U0001d400", "B", (0.5, 0.5, 0)),
    ("A", "A", (0, 0.1, 0.9)),
]


def make_season_tables():
    def make_notice(notice_id, match_id, date, home_team, away_team, competition="L"):
        match = {
            "match_id": match_id,
            "date": date,
            "home_team": home_team,
            "away_team": away_team,
        }
        return match | {
            "notice_id": notice_id,
            "announced_at": SPRING,
            "competition": competition,
        }

    shots = [
        make_shot(1, 0, "A", "B", date=datetime(2024, 7, 1), competition="L"),
        make_shot(
            2,
            0,
            "C",
            "Ａ",
            date=CUTOFF - TICK,
            competition="L",
            home_goals=2,
            away_goals=2,
        ),
        make_shot(3, 0, "B", "A", date=CUTOFF, competition="L"),
        make_shot(7, 0, "A", "B", date=datetime(2024, 7, 1) - TICK, competition="L"),
        make_shot(8, 0, "A", "B", date=AUTUMN),
        make_shot(
            9, 0, "\U0001d400", "Ａ", date=AUTUMN, competition="Finished", home_goals=0
        ),
    ]
    notices = [
        make_notice(1, 3, CUTOFF, "A", "B"),
        make_notice(2, 3, CUTOFF, "B", "A"),
        make_notice(3, 4, NEXT_SEASON - TICK, "C", "Ａ"),
        make_notice(4, -5, AUTUMN, "\U0001d400", "B"),
        make_notice(5, 6, SPRING, "A", "A"),
        make_notice(6, 8, SPRING, "A", "B"),
        make_notice(7, 10, NEXT_SEASON, "A", "B"),
        make_notice(8, 11, SPRING, "A", "B"),
        make_notice(9, 11, None, "A", "B"),
        make_notice(10, 12, SPRING, "A", "B", competition=None),
    ]
    forecast_specs = [
        (3, AUTUMN, (1, 0, 0)),
        (3, AUTUMN, (0.125, 0.125, 0.25)),
        (3, CUTOFF - TICK, (0, 0, 0)),
        (3, CUTOFF, (1, 0, 0)),
        (4, AUTUMN, (math.nan, 0.5, 0.5)),
        (-5, AUTUMN, (1, 1, 0)),
        (6, AUTUMN, (0, 0.1, 0.9)),
    ]
    forecasts = [
        {
            "forecast_id": forecast_id,
            "match_id": match_id,
            "scored_at": time,
            **dict(zip(PROBABILITY_COLUMNS, probs)),
        }
        for forecast_id, (match_id, time, probs) in enumerate(forecast_specs)
    ]
    return {
        "shot_log": shots,
        "fixture_notices": notices,
        "fixture_forecasts": forecasts,
    }


@pytest.fixture(scope="module")
def season_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("season"), **make_season_tables())


@pytest.fixture(scope="module")
def simulated(spark, season_dir):
    return league.season_simulation(spark, season_dir).toArrow()


def test_projected_points_match_hand_computed_values(spark, season_dir):
    expected = [
        ("L", "A", 1, 3, 3, 3 + 1 + 2.9),
        ("L", "B", 1, 0, 2, 1.75 + 2),
        ("L", "C", 1, 1, 1, 1 + 4 / 3),
        ("L", "Ａ", 1, 1, 1, 1 + 4 / 3),
        ("L", "\U0001d400", 0, 0, 1, 0.5),
        ("Finished", "Ａ", 1, 1, 0, 1.0),
        ("Finished", "\U0001d400", 1, 1, 0, 1.0),
    ]
    assert_same_rows(league.season_projection(spark, season_dir), expected)


def test_simulated_standings_match_exhaustive_enumeration(simulated):
    rank_probs = Counter({("Finished", "Ａ", 1): 1, ("Finished", "\U0001d400", 2): 1})
    mean_points = Counter({("Finished", "Ａ"): 1, ("Finished", "\U0001d400"): 1})
    for outcomes in product(range(3), repeat=len(FIXTURES)):
        standings = {team: list(record) for team, record in STANDINGS.items()}
        prob = 1
        for outcome, (home, away, outcome_probs) in zip(outcomes, FIXTURES):
            standings[home][0] += (0, 1, 3)[outcome]
            standings[away][0] += (3, 1, 0)[outcome]
            prob *= outcome_probs[outcome]
        for rank, team in enumerate(
            sorted(sorted(standings), key=standings.get, reverse=True), start=1
        ):
            rank_probs["L", team, rank] += prob
            mean_points["L", team] += prob * standings[team][0]
    assert len(simulated) == 5 * 5 + 2 * 2
    for row in simulated.to_pylist():
        prob = rank_probs[row["competition"], row["team"], row["place"]]
        assert row["probability"] == pytest.approx(prob, abs=0.02 if prob else 0)
        assert row["mean_points"] == pytest.approx(
            mean_points[row["competition"], row["team"]], abs=0.07
        )


def test_simulation_is_independent_of_row_order_and_partitioning(
    simulated, spark, splitting, tmp_path
):
    reordered_dir = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in make_season_tables().items()}
    )
    assert_same_rows(
        league.season_simulation(spark, reordered_dir), simulated, tolerance=0
    )


def test_simulation_returns_no_rows_for_empty_season(spark, empty_dir):
    assert league.season_simulation(spark, empty_dir).collect() == []
