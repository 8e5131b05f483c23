"""Queries for team and competition statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchform.features.matches import match_table, team_timeline
from matchform.league import adjusted_ratings, chances, elo, standings
from matchform.league.outlook import SeasonOutlook
from matchform.plans.features import stored_match_table
from matchform.sources.tables import read_table

# As-of timestamp for projecting and simulating the latest season.
OUTLOOK_CUTOFF = datetime(2025, 3, 1)


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league standings with expected goals for each competition and season."""
    return standings.season_standings(
        match_table(read_table(spark, data_dir, "shot_log"), standings.SEASON_KEY)
    )


def home_advantage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home advantage in results, goals and expected goals by competition, by season and overall."""
    return standings.home_advantage(
        match_table(read_table(spark, data_dir, "shot_log"), standings.SEASON_KEY)
    )


def expected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected points for each match from the xG of its shots."""
    return chances.expected_points(read_table(spark, data_dir, "shot_log"))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's xG attack and defence ratings, adjusted for opponent strength and home advantage."""
    return adjusted_ratings.opponent_adjusted_ratings(
        stored_match_table(spark, data_dir)
    )


def monthly_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Elo ratings for all teams."""
    return elo.monthly_elo_ratings(team_timeline(stored_match_table(spark, data_dir)))


def season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each team's end-of-season points as of `OUTLOOK_CUTOFF`."""
    return _build_season_outlook(spark, data_dir).projection()


def season_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's final position probabilities from 10,000 simulations of the fixtures left at the cutoff."""
    return _build_season_outlook(spark, data_dir).simulation()


def _build_season_outlook(spark: SparkSession, data_dir: str) -> SeasonOutlook:
    matches = match_table(read_table(spark, data_dir, "shot_log"), ["competition"])
    notices, forecasts = (
        read_table(spark, data_dir, name)
        for name in ("fixture_notices", "fixture_forecasts")
    )
    return SeasonOutlook.at(OUTLOOK_CUTOFF, matches, notices, forecasts)
