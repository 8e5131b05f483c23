"""Queries on bookmaker odds."""

from pyspark.sql import DataFrame, SparkSession

from matchform.market import alerts, backtests, odds
from matchform.sources.tables import read_table


def closing_odds_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's consensus closing probabilities, with the bookmaker margin removed, and its best odds."""
    quotes = read_table(spark, data_dir, "odds_quotes")
    return odds.closing_consensus(
        quotes, read_table(spark, data_dir, "processed_matches")
    )


def bookmaker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bookmaker's closing odds by margin, predictive accuracy and how often they are the best price."""
    quotes = read_table(spark, data_dir, "odds_quotes")
    return odds.bookmaker_scorecard(
        quotes, read_table(spark, data_dir, "processed_matches")
    )


def forecast_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's pre-match forecasts with the closing odds, by season."""
    return backtests.forecast_vs_market(*_read_market_inputs(spark, data_dir))


def value_bet_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative return of each model's flat-stake value bets at the best closing odds."""
    return backtests.value_bet_backtest(*_read_market_inputs(spark, data_dir))


def closing_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure closing line value by comparing each pre-match value alert with its bookmaker's closing odds."""
    return alerts.closing_line_value(*_read_market_inputs(spark, data_dir))


def _read_market_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("match_forecasts", "odds_quotes", "processed_matches")
    ]
