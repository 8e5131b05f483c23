"""Test queries against hand-computed results on small synthetic datasets that include exact boundary values."""

from datetime import datetime, timedelta
from math import log

import pytest

from matchform.plans import audits, features, forecasts, league, market
from matchform.vocabulary import OUTCOMES
from tests.comparing import assert_same_rows
from tests.made_up import make_shot, write_tables

KICKOFFS = {1: datetime(2024, 1, 6, 15), 2: datetime(2024, 1, 7, 15)}
FIRST, SECOND, THIRD = (datetime(2023, 12, day, 15) for day in (2, 9, 17))


@pytest.fixture(scope="module")
def priced_dir(tmp_path_factory):
    """Write quotes and forecasts for a home win (match 1) and a draw (match 2). One of each is exactly at kickoff."""
    quote_specs = [
        (1, "a", 2, (2, 4, 4)),
        (1, "a", 1e-6, (4, 4, 2)),
        (1, "a", 0, (9, 9, 9)),
        (1, "b", 3, (4, 2, 2)),
        (1, "b", 1, (4, 1, 2)),
        (2, "a", 1, (4, 2, 4)),
    ]
    forecast_specs = [
        (1, "x", 5, (0.1, 0.3, 0.6)),
        (2, "x", 5, (0.2, 0.3, 0.5)),
        (1, "y", 5, (0.5, 0.25, 0.25)),
        (2, "y", 0, (0.1, 0.7, 0.2)),
    ]

    def make_log_rows(specs, id_col, source_col, time_col, prefix):
        return [
            {
                id_col: row_id,
                "match_id": match,
                source_col: name,
                time_col: KICKOFFS[match] - timedelta(hours=hours),
            }
            | {f"{prefix}_{label}": value for label, value in zip(OUTCOMES, values)}
            for row_id, (match, name, hours, values) in enumerate(specs)
        ]

    return write_tables(
        tmp_path_factory.mktemp("priced"),
        processed_matches=[
            {"match_id": 1, "date": KICKOFFS[1], "outcome": "home", "season": "S"},
            {"match_id": 2, "date": KICKOFFS[2], "outcome": "draw"},
        ],
        odds_quotes=make_log_rows(
            quote_specs, "quote_id", "bookmaker", "quoted_at", "odds"
        ),
        match_forecasts=make_log_rows(
            forecast_specs, "forecast_id", "model_name", "scored_at", "prob"
        ),
    )


@pytest.fixture(scope="module")
def played_dir(tmp_path_factory):
    """Write three A-B matches, 7 and 8 days apart. Match 2 arrives at match 3's kickoff; one shot is a year late."""
    shots = [
        make_shot(1, -30, "A", "B", player_id=7, received_at=FIRST),
        make_shot(1, -30, "a ", "B", h_a="a", result="Missed", xg=0.125),
        make_shot(
            2,
            -23,
            "B",
            "A",
            home_goals=2,
            away_goals=2,
            result="Missed",
            xg=0.25,
            player_id=8,
            received_at=THIRD,
        ),
        make_shot(
            3,
            -15,
            "A",
            "B",
            home_goals=0,
            away_goals=3,
            result="Missed",
            xg=1.0,
            player_id=7,
            received_at=THIRD,
        ),
    ]
    league_shots = [shot | {"competition": "L", "season": "S"} for shot in shots]
    return write_tables(tmp_path_factory.mktemp("played"), shot_log=league_shots)


EXPECTED_MARKET_ROWS = {
    market.closing_odds_consensus: [
        (1, 2, 0.225, 0.325, 0.45, 1.125, 4.0, 4.0, 2.0),
        (2, 1, 0.25, 0.5, 0.25, 1.0, 4.0, 2.0, 4.0),
    ],
    market.bookmaker_scorecard: [
        ("a", 2, 0.0, log(2), 1.0),
        ("b", 1, 0.25, -log(0.4), 2 / 3),
    ],
    market.forecast_vs_market: [
        ("x", "S", 1, -log(0.6), -log(0.45), 0.26, 0.45875),
        ("x", "unknown", 1, -log(0.3), log(2), 0.78, 0.375),
        ("y", "S", 1, log(4), -log(0.45), 0.875, 0.45875),
    ],
    market.value_bet_backtest: [
        ("x", KICKOFFS[1].date(), 2, 1, 2.0, 2, 2.0, 1.0),
        ("x", KICKOFFS[2].date(), 1, 0, 0.0, 3, 2.0, 2 / 3),
        ("y", KICKOFFS[1].date(), 1, 0, 0.0, 1, 0.0, 0.0),
    ],
    forecasts.class_auc: [
        *[(model, "away", 0, 2, None) for model in "xy"],
        *[(model, "home", 1, 1, 1.0) for model in "xy"],
        ("x", "draw", 1, 1, 0.5),
        ("y", "draw", 1, 1, 1.0),
    ],
    forecasts.model_pair_comparison: [
        ("x", "y", 2, 0, 1, 1, 0, -log(0.6 * 0.3) / 2, -log(0.25 * 0.7) / 2)
    ],
    forecasts.ensemble_comparison: [
        ("x", 1, -log(0.6), -log(0.425), 0.085, 0.2103125),
        ("y", 1, log(4), -log(0.425), 0.40625, 0.2103125),
    ],
}

EXPECTED_MATCH_ROWS = {
    features.head_to_head_form: [
        (1, "A", "B", 0, None, None, None, None),
        (2, "B", "A", 1, 0.0, 0.125, 0.5, FIRST),
        (3, "A", "B", 2, 2.0, 0.25, 0.1875, SECOND),
    ],
    features.player_form: [
        (7, 1, FIRST, 1, 1, 0.5, None, None, None),
        (8, 2, SECOND, 1, 0, 0.25, None, None, None),
        (7, 3, THIRD, 1, 0, 1.0, 1.0, 1.0, 0.5),
    ],
    audits.late_row_restatements: [
        (2, "changed", 1, "draw", "draw"),
        (3, "changed", 1, "away", "away"),
    ],
    audits.team_name_variants: [("A", 3, "A", 2), ("a ", 1, "A", 2)],
    league.season_standings: [
        ("L", "S", "B", 1, 3, 1, 1, 1, 5, 3, 4, 0.375, 1.5),
        ("L", "S", "A", 2, 3, 1, 1, 1, 3, 5, 4, 1.5, 0.375),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_MARKET_ROWS)
def test_market_queries_return_expected_rows(spark, priced_dir, query):
    assert_same_rows(query(spark, priced_dir), EXPECTED_MARKET_ROWS[query])


@pytest.mark.parametrize("query", EXPECTED_MATCH_ROWS)
def test_match_queries_return_expected_rows(spark, played_dir, query):
    assert_same_rows(query(spark, played_dir), EXPECTED_MATCH_ROWS[query])


def test_draw_threshold_is_inclusive(spark, priced_dir):
    sweep_df = forecasts.draw_threshold_sweep(spark, priced_dir)
    expected = [("x", 30, 2, 0.5, 1.0, 2 / 3, 0.5), ("x", 31, 0, 0.0, 0.0, 0.0, 0.5)]
    assert_same_rows(
        sweep_df.filter("model_name = 'x' AND threshold_percent IN (30, 31)"), expected
    )


def test_seven_day_window_includes_lower_bound(spark, played_dir):
    team_df = (
        features.fixture_congestion(spark, played_dir)
        .filter("team = 'A'")
        .drop("is_home", "team", "date")
    )
    assert_same_rows(team_df, [(1, 0, 0, 0, 0), (2, 1, 1, 1, 0), (3, 0, 1, 2, 1)])


def test_point_in_time_form_excludes_shot_received_at_kickoff(spark, played_dir):
    team_df = (
        audits.form_known_at_kickoff(spark, played_dir)
        .filter("team = 'B'")
        .drop("is_home", "team")
    )
    assert_same_rows(
        team_df, [(1, 0, 0, None, None), (2, 1, 1, 0.125, 0.0), (3, 2, 1, 0.1875, 0.0)]
    )


def test_cleaning_deduplicates_shots_and_normalizes_team_names(spark, tmp_path):
    log_dir = write_tables(
        tmp_path,
        shot_log=[make_shot(1, 0, "A", "B")] * 2
        + [make_shot(2, 7, "a ", "B", shot_id=2)],
    )
    cleaned_df = features.cleaned_match_features(spark, log_dir)
    assert_same_rows(
        cleaned_df.select("match_id", "home_team", "home_roll_xg"), [(2, "A", 0.5)]
    )


def test_closing_line_value_uses_same_bookmakers_last_quote_before_kickoff(
    spark, priced_dir
):
    alerts_df = market.closing_line_value(spark, priced_dir).filter("match_id = 1")
    expected = [
        (0, 0, "draw", "a", 4.0, 1, 4.0, 1.0, "unchanged"),
        (0, 0, "home", "a", 4.0, 1, 2.0, 2.0, "shortened"),
        (0, 1, "draw", "a", 4.0, 1, 4.0, 1.0, "unchanged"),
        (0, 1, "home", "a", 2.0, 1, 2.0, 1.0, "unchanged"),
        (0, 3, "home", "b", 2.0, 3, 2.0, 1.0, "unchanged"),
        (2, 1, "away", "a", 4.0, 1, 4.0, 1.0, "unchanged"),
        (2, 3, "away", "b", 4.0, 3, 4.0, 1.0, "unchanged"),
    ]
    assert_same_rows(alerts_df.drop("model_name", "match_id"), expected)


def test_player_is_absent_after_five_matches_and_expires_after_twenty_five(
    spark, tmp_path
):
    shots = [
        make_shot(day, day, "A", "B", player_id=7 if day == 189 else None)
        for day in range(220)
    ]
    squads_df = features.squad_availability(
        spark, write_tables(tmp_path, shot_log=shots)
    ).filter("team = 'A'")
    expected = {day: (0, 0, 0.0, 0.0) for day in range(220)} | {0: (0, 0, None, None)}
    expected |= dict.fromkeys(range(190, 195), (1, 0, 0.02, 0.0)) | dict.fromkeys(
        range(195, 215), (0, 1, 0.0, 0.02)
    )
    assert_same_rows(
        squads_df.drop("is_home", "team"),
        [(day, *squad) for day, squad in expected.items()],
    )
