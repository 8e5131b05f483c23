"""Select forecasts for evaluation and join them to actual outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchform.functions.football import IS_DECIDED
from matchform.functions.probabilities import (
    CONFIDENCE,
    HAS_VALID_PROBABILITIES,
    PREDICTED,
)
from matchform.operators.running import latest_per_key
from matchform.operators.skew import skew_join


def predicted_labels(forecasts: DataFrame) -> DataFrame:
    """Return each forecast's most likely outcome and its probability, or nulls if the probabilities are invalid."""
    return forecasts.selectExpr(
        "forecast_id",
        "model_name",
        "match_id",
        f"if({HAS_VALID_PROBABILITIES}, {PREDICTED}, NULL) AS predicted",
        f"if({HAS_VALID_PROBABILITIES}, {CONFIDENCE}, NULL) AS confidence",
    )


def join_outcomes(
    forecasts: DataFrame, matches: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Join valid forecasts to matches with a known result, adding the match's `outcome` and `extra_columns`."""
    outcomes = matches.filter(IS_DECIDED).select("match_id", "outcome", *extra_columns)
    return skew_join(forecasts.filter(HAS_VALID_PROBABILITIES), outcomes, ["match_id"])


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return each model's latest forecast for each match."""
    return latest_per_key(
        forecasts, ["match_id", "model_name"], ["scored_at", "forecast_id"]
    )


def get_latest_prematch_forecasts(
    forecasts: DataFrame, matches: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each model's latest valid forecast strictly before kick-off, with the match's `outcome` and `date`."""
    return get_latest_forecasts(
        join_outcomes(forecasts, matches, ["date", *extra_columns]).filter(
            "scored_at < date"
        )
    )
