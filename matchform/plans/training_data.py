"""Queries that prepare and profile the match archive for training."""

from pyspark.sql import DataFrame, SparkSession

from matchform.features import matrix, profile
from matchform.operators import sampling
from matchform.sources.tables import read_table


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric features and the label used for training."""
    return matrix.feature_matrix(read_table(spark, data_dir, "processed_matches"))


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each outcome as its class index in sorted order, then decode it again."""
    labelled = read_table(spark, data_dir, "processed_matches").select(
        "match_id", "outcome"
    )
    indexer = matrix.LabelIndexer(labelled)
    return indexer.decode(indexer.encode(labelled.dropna(subset="outcome")))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a seeded, exact-size 80/20 split, stratified by outcome."""
    labelled = feature_matrix(spark, data_dir).select("match_id", "outcome")
    return sampling.stratified_split(labelled, "match_id", "outcome")


def outcome_by_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome distribution by weekday, kick-off hour and rest advantage."""
    return profile.outcome_by_schedule(read_table(spark, data_dir, "processed_matches"))


def feature_summary_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature's distribution and missing values by outcome."""
    return profile.feature_summary_by_outcome(
        read_table(spark, data_dir, "processed_matches")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations, to show where importance is split across correlated features."""
    return profile.feature_correlations(
        read_table(spark, data_dir, "processed_matches")
    )


def approx_feature_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of every feature by season."""
    return profile.feature_deciles(read_table(spark, data_dir, "processed_matches"))
