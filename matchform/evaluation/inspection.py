"""Forecast diagnostics: probability distributions and example rows for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchform.evaluation.forecasts import join_outcomes, get_latest_forecasts
from matchform.functions import probabilities
from matchform.functions.probabilities import (
    CONFIDENCE,
    IS_CORRECT,
    HAS_VALID_PROBABILITIES,
    PREDICTED,
)
from matchform.functions.sql import literal
from matchform.operators import distributions
from matchform.operators.running import top_n_per_key
from matchform.operators.sampling import sample_rows
from matchform.vocabulary import PROBABILITY_COLUMNS

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
_FIXTURE = ("date", "home_team", "away_team")


def probability_summary(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each probability column."""
    summary = distributions.summarize(
        _unpivot_probabilities(scored, by), [*by, "column_name"], QUARTILES
    )
    return summary.withColumnRenamed("present_values", "forecasts").drop(
        "missing_values"
    )


def approximate_quartiles(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the quartiles of each probability column in a single pass, with at most 0.1% rank error."""
    unpivoted = _unpivot_probabilities(scored, by)
    quartiles = distributions.approximate_quantiles(
        unpivoted, [*by, "column_name"], 4, "quartile"
    )
    return quartiles.withColumnRenamed("present_values", "forecasts")


def probability_histogram(
    scored: DataFrame, by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Compute an equal-width histogram of each probability column over its observed range."""
    counts = distributions.histogram(
        _unpivot_probabilities(scored, by), [*by, "column_name"], bins
    )
    return counts.withColumnRenamed("count", "forecasts")


def prediction_examples(
    scored: DataFrame, key: str, by: Sequence[str] = (), count: int = 10, seed: int = 42
) -> DataFrame:
    """Return a seeded sample of scored rows, with the actual outcome as `true_outcome`."""
    output_columns = dict.fromkeys(
        [*by, "example_no", key, "match_id", *PROBABILITY_COLUMNS]
    )
    return sample_rows(scored, key, count, seed, by).selectExpr(
        *output_columns, "outcome AS true_outcome"
    )


def uncertain_matches(
    forecasts: DataFrame, matches: DataFrame, count: int = 100
) -> DataFrame:
    """For each model, return the `count` known matches whose latest valid forecast has the lowest confidence."""
    latest = get_latest_forecasts(forecasts.filter(HAS_VALID_PROBABILITIES)).join(
        matches.select("match_id", *_FIXTURE), "match_id"
    )
    return top_n_per_key(
        latest, ["model_name"], [CONFIDENCE, "match_id"], count, "place"
    ).selectExpr(
        "model_name",
        "place",
        "match_id",
        "forecast_id",
        *_FIXTURE,
        f"{CONFIDENCE} AS confidence",
        f"{probabilities.entropy()} AS entropy",
    )


def high_confidence_errors(
    forecasts: DataFrame, matches: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Return incorrect forecasts with confidence above `threshold`, along with their log loss."""
    confident = join_outcomes(
        forecasts.filter(f"{CONFIDENCE} > {literal(threshold)}"), matches, _FIXTURE
    )
    return confident.filter(f"NOT {IS_CORRECT}").selectExpr(
        "forecast_id",
        "model_name",
        "match_id",
        *_FIXTURE,
        f"{PREDICTED} AS predicted",
        "outcome",
        f"{CONFIDENCE} AS confidence",
        f"{probabilities.true_probability()} AS true_probability",
        f"{probabilities.log_loss()} AS loss",
    )


def _unpivot_probabilities(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return distributions.melt(
        scored.filter(HAS_VALID_PROBABILITIES), by, PROBABILITY_COLUMNS, "column_name"
    )
