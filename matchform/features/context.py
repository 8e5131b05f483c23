"""Contextual features: head-to-head form, fixture congestion and player form."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchform.functions.football import points
from matchform.functions.numbers import sum_ignoring_missing
from matchform.functions.sql import aliased, to_aliased_columns, explode_rows
from matchform.operators.running import running_totals
from matchform.operators.skew import skew_join
from matchform.operators.trailing import TrailingWindow
from matchform.session import estimate_tasks_for_rows
from matchform.vocabulary import FORM_WINDOW, GOAL
from matchform.workspace import materialize


def head_to_head_form(matches: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Compute each home team's form over its last `window` meetings with the same opponent, at either venue."""

    def pick_by_team_order(if_home_first: str, otherwise: str) -> str:
        """Map between home/away order and the pair's first/second order by team name."""
        return f"if(home_team < away_team, {if_home_first}, {otherwise})"

    by_venue = {
        "team": ("home_team", "away_team"),
        "points": (
            points("home_goals", "away_goals"),
            points("away_goals", "home_goals"),
        ),
        "xg": ("shot_xg_sum_h", "shot_xg_sum_a"),
    }
    by_name = {
        f"first_{name}": pick_by_team_order(home, away)
        for name, (home, away) in by_venue.items()
    }
    by_name |= {
        f"second_{name}": pick_by_team_order(away, home)
        for name, (home, away) in by_venue.items()
    }
    id_columns = ["match_id", "home_team", "away_team"]
    meetings = matches.filter("home_team <> away_team").selectExpr(
        *id_columns, "date", *aliased(by_name)
    )
    history = TrailingWindow(
        meetings, ["first_team", "second_team"], ["date", "match_id"], window
    )
    first_xg = history.mean("first_xg", window)
    second_xg = history.mean("second_xg", window)
    form_exprs = {
        "meetings": history.count(window),
        "h2h_points": pick_by_team_order(
            history.mean("first_points", window), history.mean("second_points", window)
        ),
        "h2h_xg_for": pick_by_team_order(first_xg, second_xg),
        "h2h_xg_against": pick_by_team_order(second_xg, first_xg),
        "last_meeting": history.previous("date"),
    }
    return history.with_columns(form_exprs).select(*id_columns, *form_exprs)


def fixture_congestion(
    timeline: DataFrame, lookback_days: Sequence[int] = (7, 14, 30)
) -> DataFrame:
    """Count each team's matches in each lookback period, and its away matches in the longest one.

    Each match increments a running count just after kick-off and decrements it just after the period ends.
    This is linear in the number of matches, whereas a range frame would rescan the whole period for every row.
    """
    counters = {f"matches_{days}d": (days, "played") for days in lookback_days}
    counters[f"away_matches_{max(lookback_days)}d"] = (
        max(lookback_days),
        "played_away",
    )

    def build_delta_row(days: int) -> dict[str, str]:
        delta_exprs = {
            name: {0: n, period: f"-{n}"}.get(days, "0L")
            for name, (period, n) in counters.items()
        }
        return {
            "date": f"date + INTERVAL {days} DAYS",
            "is_change": "true",
            **delta_exprs,
        }

    count_aggs = {"played": "count(*)", "played_away": "count_if(NOT is_home)"}
    kickoffs = timeline.groupBy("team", "date").agg(*to_aliased_columns(count_aggs))
    deltas = kickoffs.selectExpr(
        "team", explode_rows(map(build_delta_row, sorted({0, *lookback_days})))
    )
    id_columns = ["match_id", "is_home", "team", "date"]
    match_rows = timeline.selectExpr(
        *id_columns, "false AS is_change", *aliased(dict.fromkeys(counters, "0L"))
    )
    events = match_rows.unionByName(deltas, allowMissingColumns=True)
    counts = running_totals(
        events, ["team"], ["date", "is_change"], {name: name for name in counters}
    )
    return counts.filter("NOT is_change").select(*id_columns, *counters)


def player_form(
    shots: DataFrame, matches: DataFrame, window: int = FORM_WINDOW
) -> DataFrame:
    """Compute each shooter's match totals and their rolling means over the previous `window` appearances."""
    aggs = {
        "shots": "count(result)",
        "goals": f"count_if(result = '{GOAL}')",
        "xg": sum_ignoring_missing("xg"),
    }
    player_shots = shots.filter("player_id IS NOT NULL AND match_id IS NOT NULL")
    kickoffs = materialize(matches.select("match_id", "date"), "kickoffs")
    tasks = estimate_tasks_for_rows(shots.sparkSession, shots.count())
    joined = skew_join(
        player_shots.select("player_id", "match_id", "result", "xg"),
        kickoffs,
        ["match_id"],
        tasks=tasks,
    )
    appearances = materialize(
        joined.groupBy("player_id", "match_id", "date").agg(*to_aliased_columns(aggs)),
        "appearances",
    )
    history = TrailingWindow(
        appearances, ["player_id"], ["date", "match_id"], window, tasks=tasks
    )
    return history.with_columns(
        {f"roll_{name}": history.mean(name, window) for name in aggs}
    )
