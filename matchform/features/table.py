"""The feature table: both teams' pre-match form, schedule features and the outcome of each match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchform.features.form import (
    FEATURE_MEASURES,
    VENUE_MEASURES,
    feature_name,
    team_form,
)
from matchform.features.matches import match_table, team_timeline
from matchform.functions.football import OUTCOME
from matchform.functions.sql import to_aliased_columns
from matchform.vocabulary import FORM_FEATURES, FORM_WINDOW, HEADER_COLUMNS
from matchform.workspace import materialize

IDENTITY_COLUMNS = ("match_id", "date", "home_team", "away_team")

# The home team's rest advantage, the weekday (Monday is 0) and the hour of kick-off.
SCHEDULE_COLUMNS = (
    "double(home_rest_days - away_rest_days) AS rest_days_diff",
    "weekday(date) AS day_code",
    "hour(date) AS hour",
)

# The score and the match's own shots are excluded to prevent target leakage.
FEATURE_TABLE_COLUMNS = (
    *IDENTITY_COLUMNS,
    *FORM_FEATURES,
    f"{OUTCOME} AS outcome",
    *SCHEDULE_COLUMNS,
)

BOTH_HAVE_HISTORY = "(home_roll_xg IS NOT NULL AND away_roll_xg IS NOT NULL)"


def match_features(
    shots: DataFrame, window: int = FORM_WINDOW, keep_keys: bool = True
) -> DataFrame:
    """Build the feature table from a shot log, with one row per match in which both teams have played before.

    If `keep_keys` is false, `match_id` and `date` are dropped.
    """
    features = build_features_from_matches(
        materialize(match_table(shots), "matches"), window
    )
    return features if keep_keys else features.drop("match_id", "date")


def build_features_from_matches(
    matches: DataFrame, window: int = FORM_WINDOW
) -> DataFrame:
    """Build features from a materialized match table. A team's first match has no row, but counts as history."""
    with_form = join_team_form(matches, team_form(team_timeline(matches), window))
    return with_form.filter(BOTH_HAVE_HISTORY).selectExpr(*FEATURE_TABLE_COLUMNS)


def join_team_form(matches: DataFrame, form: DataFrame) -> DataFrame:
    """Join each match header to its teams' `home_` and `away_` form, including teams' first matches.

    Venue form falls back to overall form for a team's first match at that venue.
    """
    return matches.select("match_id", *HEADER_COLUMNS).join(
        pivot_form_by_side(form), "match_id"
    )


def pivot_form_by_side(form: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pivot the two form rows of each match into one, so that form is computed and shuffled only once."""
    measures = [
        m for m in ("shots", "sot", *FEATURE_MEASURES) if f"roll_{m}" in form.columns
    ]
    side_exprs = {name: name for name in (*keep, "rest_days")}
    side_exprs |= {f"roll_{feature_name(m)}": f"roll_{m}" for m in measures}
    side_exprs |= {
        f"venue_{feature_name(m)}": f"coalesce(roll_venue_{m}, roll_{m})"
        for m in VENUE_MEASURES
    }
    pivot_aggs = {
        f"{side}_{name}": f"max({expr}) FILTER (WHERE {condition})"
        for side, condition in (("home", "is_home"), ("away", "NOT is_home"))
        for name, expr in side_exprs.items()
    }
    return form.groupBy("match_id").agg(*to_aliased_columns(pivot_aggs))
