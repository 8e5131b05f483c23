"""League standings and home advantage, from a match table with `competition` and `season` columns."""

from pyspark.sql import DataFrame

from matchform.features.matches import team_timeline
from matchform.functions.football import OUTCOME, OUTCOME_SHARES
from matchform.functions.sql import to_aliased_columns
from matchform.operators.running import add_row_numbers
from matchform.vocabulary import UNKNOWN
from matchform.workspace import materialize

SEASON_KEY = ("competition", "season")


def season_standings(matches: DataFrame) -> DataFrame:
    """Rank teams within each competition and season by points, goal difference, goals scored and then name."""
    timeline = team_timeline(
        matches.dropna(subset=SEASON_KEY),
        keep=[*SEASON_KEY, "shot_xg_sum_h", "shot_xg_sum_a"],
    )
    agg_exprs = {
        "played": "count(*)",
        "wins": "count_if(points = 3)",
        "draws": "count_if(points = 1)",
        "losses": "count_if(points = 0)",
        "goals_for": "sum(goals_for)",
        "goals_against": "sum(goals_against)",
        "points": "sum(points)",
        "xg_for": "sum(xg)",
        "xg_against": "sum(if(is_home, shot_xg_sum_a, shot_xg_sum_h))",
    }
    team_totals = materialize(
        timeline.groupBy(*SEASON_KEY, "team").agg(*to_aliased_columns(agg_exprs)),
        "season-totals",
    )
    standings = add_row_numbers(
        team_totals,
        SEASON_KEY,
        ["points DESC", "goals_for - goals_against DESC", "goals_for DESC", "team"],
        "place",
    )
    return standings.selectExpr(*SEASON_KEY, "team", "int(place) AS place", *agg_exprs)


def home_advantage(matches: DataFrame) -> DataFrame:
    """Aggregate outcome shares and mean home and away goals and xG by competition, season, both, and overall."""
    grain = "array('competition_season', 'competition', 'season', 'all')[grouping_id()]"
    agg_exprs = {
        "matches": "count(*)",
        **OUTCOME_SHARES,
        "mean_home_goals": "avg(home_goals)",
        "mean_away_goals": "avg(away_goals)",
        "mean_home_xg": "avg(shot_xg_sum_h)",
        "mean_away_xg": "avg(shot_xg_sum_a)",
    }
    return (
        matches.na.fill(UNKNOWN, list(SEASON_KEY))
        .selectExpr("*", f"{OUTCOME} AS outcome")
        .cube(*SEASON_KEY)
        .agg(*to_aliased_columns({"grain": grain, **agg_exprs}))
        .na.fill("all", list(SEASON_KEY))
        .selectExpr("grain", *SEASON_KEY, *agg_exprs)
    )
