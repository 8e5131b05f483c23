"""Value bet alerts and their closing line value (CLV)."""

from pyspark.sql import DataFrame

from matchform.functions.probabilities import HAS_VALID_PROBABILITIES
from matchform.functions.sql import case_when, literal, explode_rows
from matchform.functions.times import time_slot
from matchform.market.odds import IS_VALID_QUOTE, VALUE_THRESHOLD, closing_quotes
from matchform.operators.skew import skew_join
from matchform.vocabulary import OUTCOMES
from matchform.workspace import materialize

# Compare each forecast with quotes published up to this many hours after it.
ALERT_HOURS = 6

ALERT_KEY_COLUMNS = (
    "forecast_id",
    "quote_id",
    "label",
    "model_name",
    "match_id",
    "bookmaker",
)


def value_alerts(
    forecasts: DataFrame,
    quotes: DataFrame,
    hours: int = ALERT_HOURS,
    threshold: float = VALUE_THRESHOLD,
) -> DataFrame:
    """Return an alert for each outcome quoted within `hours` after a forecast with `expected_return > threshold`.

    Expects valid forecasts and deduplicated, valid quotes. Uses a binned range join: each forecast is joined only
    to quotes for the same match in the same or the next time slot.
    """
    first_slot = time_slot("scored_at", hours)
    binned_forecasts = forecasts.selectExpr(
        "*", f"explode(array({first_slot}, {first_slot} + 1)) AS slot"
    )
    binned_quotes = quotes.selectExpr("*", f"{time_slot('quoted_at', hours)} AS slot")
    explode_outcomes = explode_rows(
        {
            "label": literal(label),
            "alert_odds": f"odds_{label}",
            "expected_return": f"prob_{label} * odds_{label}",
        }
        for label in OUTCOMES
    )
    return (
        skew_join(binned_quotes, binned_forecasts, ["match_id", "slot"])
        .filter(
            f"quoted_at >= scored_at AND quoted_at <= scored_at + INTERVAL {hours} HOURS"
        )
        .selectExpr("*", explode_outcomes)
        .filter(f"expected_return > {literal(threshold)}")
        .select(*ALERT_KEY_COLUMNS, "expected_return", "alert_odds", "quoted_at")
    )


def closing_line_value(
    forecasts: DataFrame, quotes: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compare each pre-match alert with the same bookmaker's closing quote, which may be the alert's own quote.

    If a model has an edge over the market, the odds tend to shorten after its alerts (`price_ratio` > 1).
    This takes far fewer bets to detect than profitability does.
    """
    quotes = materialize(quotes.filter(IS_VALID_QUOTE).distinct(), "valid-quotes")
    odds_cols = {label: f"odds_{label}" for label in OUTCOMES}
    closing = closing_quotes(quotes, matches).selectExpr(
        "match_id",
        "bookmaker",
        "quote_id AS closing_quote_id",
        "quoted_at AS closed_at",
        *odds_cols.values(),
    )
    alerts = materialize(
        value_alerts(forecasts.filter(HAS_VALID_PROBABILITIES), quotes), "alerts"
    )
    movement_expr = """
        CASE WHEN closing_odds < alert_odds THEN 'shortened'
             WHEN closing_odds > alert_odds THEN 'drifted'
             ELSE 'unchanged' END"""
    return (
        skew_join(alerts, closing, ["match_id", "bookmaker"])
        # A valid quote is pre-match if and only if it is no later than the bookmaker's closing quote.
        .filter("quoted_at <= closed_at")
        .selectExpr(
            *ALERT_KEY_COLUMNS,
            "alert_odds",
            "closing_quote_id",
            f"{case_when('label', odds_cols)} AS closing_odds",
        )
        .selectExpr(
            "*",
            "alert_odds / closing_odds AS price_ratio",
            f"{movement_expr} AS movement",
        )
    )
