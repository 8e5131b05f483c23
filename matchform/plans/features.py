"""Queries for each pipeline stage from the shot log to the feature table, plus additional features."""

from pyspark.sql import DataFrame, SparkSession

from matchform.features import cleaning, context, fixtures, form, matches, squad, table
from matchform.jobs.features import build_feature_table
from matchform.sources.tables import read_table
from matchform.vocabulary import HEADER_COLUMNS
from matchform.workspace import new_scratch_path, materialize


def side_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shots, expected goals and shots on target by match and side."""
    return matches.side_totals(read_table(spark, data_dir, "shot_log"))


def side_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot both sides' shot totals into one row per match, including matches without a valid header."""
    return matches.side_pivot(read_table(spark, data_dir, "shot_log"))


def match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each match's kick-off, teams, score, competition and season from potentially conflicting rows."""
    shots = read_table(spark, data_dir, "shot_log")
    return matches.match_headers(shots, [*HEADER_COLUMNS, "competition", "season"])


def match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide row per match with its header, score and both sides' shot totals."""
    return matches.match_table(read_table(spark, data_dir, "shot_log"))


def stored_match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the match table for queries that read it more than once."""
    return materialize(match_table(spark, data_dir), "matches")


def team_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and match, with the points earned."""
    return matches.team_timeline(match_table(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rest days, trailing form and trailing venue form before every match."""
    return form.team_form(_stored_timeline(spark, data_dir))


def match_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all form columns for both teams to every match, including each team's first match."""
    matches_df = stored_match_table(spark, data_dir)
    return table.join_team_form(
        matches_df, form.team_form(matches.team_timeline(matches_df))
    ).drop("home_goals", "away_goals")


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table: both teams' pre-match form, schedule features and the outcome."""
    output_dir = new_scratch_path(spark, "feature-table")
    shots = read_table(spark, data_dir, "shot_log")
    return build_feature_table(
        shots, f"{output_dir}/features", f"{output_dir}/rejects"
    ).table


def cleaned_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table after deduplicating shots and canonicalizing team names."""
    shots = read_table(spark, data_dir, "shot_log")
    matches_df = materialize(
        matches.match_table(cleaning.deduplicate_shots(shots)), "matches"
    )
    return table.build_features_from_matches(
        materialize(cleaning.canonicalize_team_names(matches_df, shots), "matches")
    )


def form_by_window_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team form over the last 5, 10, 25 and 50 matches, to help choose a window size."""
    return form.form_by_window_length(_stored_timeline(spark, data_dir))


def current_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's current form ahead of its next match."""
    return form.current_team_form(_stored_timeline(spark, data_dir))


def fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model-ready features for announced fixtures, as of their scheduled kick-off."""
    notices = read_table(spark, data_dir, "fixture_notices")
    return fixtures.fixture_features(notices, stored_match_table(spark, data_dir))


def head_to_head_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home team's form in previous matches against the same opponent."""
    return context.head_to_head_form(stored_match_table(spark, data_dir))


def fixture_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches each team played in the week, two weeks and month before each match."""
    return context.fixture_congestion(_stored_timeline(spark, data_dir))


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shooter's trailing shots, goals and expected goals before each match."""
    return context.player_form(
        read_table(spark, data_dir, "shot_log"), match_table(spark, data_dir)
    )


def squad_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each side's trailing xG between players with and without recent shots."""
    return squad.squad_availability(
        read_table(spark, data_dir, "shot_log"), stored_match_table(spark, data_dir)
    )


def _stored_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.team_timeline(stored_match_table(spark, data_dir))
