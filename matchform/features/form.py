"""Team form: rest days and rolling means over a team's previous matches, overall and by venue.

Teams are keyed by exact name, and their history spans seasons and competitions. These functions scan the
timeline more than once, so it should be derived from a materialized match table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchform.functions.sql import call, to_aliased_columns, over, struct
from matchform.functions.times import elapsed_days
from matchform.operators.running import top_n_per_key
from matchform.operators.trailing import TrailingWindow
from matchform.vocabulary import DEBUT_REST_DAYS, FORM_WINDOW

OVERALL_MEASURES = ("shots", "xg", "sot", "points", "goals_against", "goals_for")
VENUE_MEASURES = ("points", "goals_for", "goals_against")
FEATURE_MEASURES = ("xg", "points", "goals_against", "goals_for")

# Sort each team's rows by kick-off time, with the home match first on ties.
HISTORY_ORDER = ("date", "is_away", "match_id")


def feature_name(measure: str) -> str:
    """Map a timeline measure to its name in feature tables."""
    return {"goals_for": "goals_scored", "goals_against": "goals_conceded"}.get(
        measure, measure
    )


def with_history_order(timeline: DataFrame) -> DataFrame:
    """Add the `is_away` sort column required by `HISTORY_ORDER`."""
    return timeline.selectExpr("*", "NOT is_home AS is_away")


def team_history(timeline: DataFrame, max_window: int) -> TrailingWindow:
    """Build a trailing window over each team's last `max_window` matches, overall or per venue."""
    return TrailingWindow(
        with_history_order(timeline),
        ["team"],
        HISTORY_ORDER,
        max_window,
        lanes=["is_home"],
    )


def team_form(
    timeline: DataFrame, window: int = FORM_WINDOW, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute each team's pre-match rest days and rolling means over its previous `window` matches.

    The current match is excluded. Means are null if there is no previous match, overall or at that venue.
    """
    history = team_history(timeline, window)
    rest_days = (
        f"coalesce({elapsed_days(history.previous('date'), 'date')}, {DEBUT_REST_DAYS})"
    )
    means = {
        f"roll_{measure}": history.mean(measure, window) for measure in OVERALL_MEASURES
    }
    means |= {
        f"roll_venue_{measure}": history.mean(measure, window, "is_home")
        for measure in VENUE_MEASURES
    }
    form = history.with_columns({"rest_days": rest_days, **means})
    return form.selectExpr("match_id", "team", "rest_days", "is_home", *means, *keep)


def form_by_window_length(
    timeline: DataFrame, window_sizes: Sequence[int] = (5, 10, 25, 50)
) -> DataFrame:
    """Compute rolling xG and points for several window sizes with a single shuffle."""
    history = team_history(timeline, max(window_sizes))
    form_exprs = [
        {
            "window_size": str(size),
            "team": "team",
            "matches_used": history.count(size),
            "roll_xg": history.mean("xg", size),
            "roll_points": history.mean("points", size),
            "roll_venue_points": history.mean("points", size, "is_home"),
        }
        for size in window_sizes
    ]
    with_form_array = history.with_columns(
        {"forms": call("array", map(struct, form_exprs))}
    )
    return with_form_array.selectExpr("match_id", "is_home", "inline(forms)")


def current_team_form(timeline: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Compute each team's form ahead of its next match. Venue form falls back to overall form.

    Each input partition emits only the latest `window` matches per team and venue, regardless of history length.
    """
    newest_first = [f"{name} DESC" for name in HISTORY_ORDER]
    recent = top_n_per_key(
        with_history_order(timeline),
        ["team", "is_home"],
        newest_first,
        window,
        "venue_age",
    )
    recent = recent.selectExpr(
        "*", f"row_number() {over(['team'], newest_first)} AS age"
    )
    overall_means = {
        measure: f"avg({measure}) FILTER (WHERE age <= {window})"
        for measure in FEATURE_MEASURES
    }
    means = {
        f"roll_{feature_name(measure)}": mean for measure, mean in overall_means.items()
    }
    means |= {
        f"{side}_venue_{feature_name(m)}": f"coalesce(avg({m}) FILTER (WHERE is_{side}), {overall_means[m]})"
        for side in ("home", "away")
        for m in VENUE_MEASURES
    }
    team_stats = timeline.groupBy("team").agg(
        *to_aliased_columns({"matches": "count(*)", "last_date": "max(date)"})
    )
    return team_stats.join(
        recent.groupBy("team").agg(*to_aliased_columns(means)), "team"
    )
