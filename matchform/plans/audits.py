"""Data quality queries for the shot log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchform.audits import feature_table, shot_log
from matchform.sources.tables import read_table

# The current feature table is compared with one built from the data available as of this time.
RESTATEMENT_CUTOFF = datetime(2024, 1, 1)


def shot_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each assumption of the feature job."""
    return shot_log.quality_report(read_table(spark, data_dir, "shot_log"))


def match_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose rows have conflicting kick-off times, teams or scores."""
    return shot_log.header_conflicts(read_table(spark, data_dir, "shot_log"))


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sides whose recorded score differs from the goals in their shot rows."""
    return shot_log.score_reconciliation(read_table(spark, data_dir, "shot_log"))


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants that split a team's history, along with the canonical name."""
    return shot_log.team_name_variants(read_table(spark, data_dir, "shot_log"))


def approx_season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shot, match, team and player counts per season and overall."""
    return shot_log.season_coverage(read_table(spark, data_dir, "shot_log"))


def dropped_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exclusion reason for each match missing from the feature table."""
    return feature_table.dropped_matches(read_table(spark, data_dir, "shot_log"))


def late_row_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pre-2024 feature rows that were added, removed or changed by late-arriving shots."""
    return feature_table.find_restated_features(
        read_table(spark, data_dir, "shot_log"), RESTATEMENT_CUTOFF
    )


def form_known_at_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trailing xG computed from the complete data with its point-in-time value at kick-off."""
    return feature_table.point_in_time_form(read_table(spark, data_dir, "shot_log"))
