"""Backtest models against closing odds, using only pre-match forecasts."""

from pyspark.sql import DataFrame

from matchform.evaluation.forecasts import get_latest_prematch_forecasts
from matchform.functions.numbers import sum_if
from matchform.functions.probabilities import brier_score, log_loss
from matchform.functions.sql import literal, to_aliased_columns, over, explode_rows
from matchform.market.odds import VALUE_THRESHOLD, closing_consensus
from matchform.vocabulary import OUTCOMES, UNKNOWN


def forecast_vs_market(
    forecasts: DataFrame, quotes: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compare each model's log loss and Brier score with the market's on the same matches, by season."""
    metric_exprs = {
        "matches": "count(*)",
        "model_log_loss": f"avg({log_loss()})",
        "market_log_loss": f"avg({log_loss('market')})",
        "model_brier": f"avg({brier_score()})",
        "market_brier": f"avg({brier_score('market')})",
    }
    return (
        get_latest_prematch_forecasts(
            forecasts, matches.na.fill(UNKNOWN, ["season"]), ["season"]
        )
        .join(closing_consensus(quotes, matches), "match_id")
        .groupBy("model_name", "season")
        .agg(*to_aliased_columns(metric_exprs))
    )


def value_bet_backtest(
    forecasts: DataFrame,
    quotes: DataFrame,
    matches: DataFrame,
    threshold: float = VALUE_THRESHOLD,
) -> DataFrame:
    """Backtest flat-stake value betting and return daily and cumulative results per model.

    Stakes one unit on each outcome whose probability times the best closing odds exceeds `threshold`.
    """
    explode_outcomes = explode_rows(
        {"probability": f"prob_{c}", "price": f"best_{c}", "won": f"outcome = '{c}'"}
        for c in OUTCOMES
    )
    # Each window partition has at most one row per day, so it stays small regardless of the number of bets.
    window = over(["model_name"], ["match_day"])
    return (
        get_latest_prematch_forecasts(forecasts, matches)
        .join(closing_consensus(quotes, matches), "match_id")
        .selectExpr("model_name", "date(date) AS match_day", explode_outcomes)
        .filter(f"probability * price > {literal(threshold)}")
        .groupBy("model_name", "match_day")
        .agg(
            *to_aliased_columns(
                {
                    "bets": "count(*)",
                    "wins": "count_if(won)",
                    "payout": sum_if("won", "price"),
                }
            )
        )
        .selectExpr(
            "*",
            f"sum(bets) {window} AS total_bets",
            f"sum(payout) {window} AS total_payout",
        )
        .selectExpr("*", "total_payout / total_bets AS return_rate")
    )
