"""Bookmaker decimal odds and implied probabilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchform.functions.football import IS_DECIDED
from matchform.functions.numbers import sum_terms, is_finite
from matchform.functions.probabilities import log_loss
from matchform.functions.sql import aliased, to_aliased_columns, over
from matchform.operators.running import latest_per_key
from matchform.operators.skew import skew_join
from matchform.vocabulary import OUTCOMES

MARKET_COLUMNS = tuple(f"market_{label}" for label in OUTCOMES)

# A value bet has an expected return per unit stake above this threshold.
VALUE_THRESHOLD = 1.05

# A quote is valid if all three odds are finite and above 1. Anything else indicates a suspended market.
IS_VALID_QUOTE = (
    "("
    + " AND ".join(
        f"odds_{label} > 1 AND {is_finite(f'odds_{label}')}" for label in OUTCOMES
    )
    + ")"
)

# Sum of a quote's implied probabilities; the excess over 1 is the bookmaker's margin.
OVERROUND = sum_terms(f"1 / odds_{label}" for label in OUTCOMES)
_FAIR_PROBABILITY_EXPRS = {
    f"market_{label}": f"1 / odds_{label} / {OVERROUND}" for label in OUTCOMES
}


def closing_quotes(
    quotes: DataFrame, matches: DataFrame, match_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid quote strictly before kick-off per match and bookmaker, with `match_cols` joined in."""
    joined = skew_join(
        quotes.filter(IS_VALID_QUOTE),
        matches.select("match_id", "date", *match_cols),
        ["match_id"],
    )
    prematch_quotes = joined.filter("quoted_at < date").drop("date")
    return latest_per_key(
        prematch_quotes, ["match_id", "bookmaker"], ["quoted_at", "quote_id"]
    )


def closing_consensus(quotes: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate closing quotes per match into mean margin-free probabilities, mean overround and best odds."""
    consensus_exprs = {
        "bookmakers": "count(*)",
        **{
            name: f"avg({probability})"
            for name, probability in _FAIR_PROBABILITY_EXPRS.items()
        },
        "mean_overround": f"avg({OVERROUND})",
        **{f"best_{label}": f"max(odds_{label})" for label in OUTCOMES},
    }
    return (
        closing_quotes(quotes, matches)
        .groupBy("match_id")
        .agg(*to_aliased_columns(consensus_exprs))
    )


def bookmaker_scorecard(quotes: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each bookmaker's closing margin, log loss and share of best odds (including ties) on decided matches."""
    best_price_count = sum_terms(
        f"int(odds_{label} = max(odds_{label}) {over(['match_id'])})"
        for label in OUTCOMES
    )
    metric_exprs = {
        "matches": "count(*)",
        "mean_margin": f"avg({OVERROUND}) - 1",
        "log_loss": f"avg({log_loss('market')})",
        "best_price_share": f"avg(best_prices) / {len(OUTCOMES)}",
    }
    return (
        closing_quotes(quotes, matches.filter(IS_DECIDED), ["outcome"])
        .selectExpr(
            "*", f"{best_price_count} AS best_prices", *aliased(_FAIR_PROBABILITY_EXPRS)
        )
        .groupBy("bookmaker")
        .agg(*to_aliased_columns(metric_exprs))
    )
