"""Probability calibration: reliability tables and per-model temperature scaling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from matchform.functions.numbers import sum_terms, share
from matchform.functions.probabilities import true_probability
from matchform.functions.sql import (
    aliased,
    case_when,
    literal,
    to_aliased_columns,
    explode_rows,
)
from matchform.vocabulary import OUTCOMES
from matchform.workspace import materialize

# Probabilities are clipped to this lower bound before exponentiation.
MIN_PROBABILITY = 1e-6
EXPONENT_RANGE = (0.1, 10.0)
_EXPONENT_TOLERANCE = 1e-7


def one_versus_rest(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode each scored row into one row per `label`, with its `probability` and a `happened` flag."""
    label_rows = (
        {"label": f"'{c}'", "probability": f"prob_{c}", "happened": f"outcome = '{c}'"}
        for c in OUTCOMES
    )
    return scored.selectExpr(*by, explode_rows(label_rows))


def calibration_table(
    scored: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed frequency per outcome and probability bin."""
    bin_key = {"bin_no": f"int(least(floor(probability * {bins}), {bins - 1}))"}
    agg_exprs = {
        "forecasts": "count(*)",
        "mean_probability": "avg(probability)",
        "observed_share": share("happened"),
    }
    return (
        one_versus_rest(scored, by)
        .groupBy(*by, "label", *to_aliased_columns(bin_key))
        .agg(*to_aliased_columns(agg_exprs))
    )


def temperature_calibration(scored: DataFrame) -> DataFrame:
    """For each `model_name`, fit the probability exponent that minimizes log loss after renormalization.

    An exponent below 1 softens an overconfident model. The loss is convex in the exponent, so Newton's method needs
    few iterations. Each iteration runs one aggregation over all models and collects one row per model.
    """
    floor = literal(MIN_PROBABILITY)
    log_ratios = {
        c: f"ln(greatest(prob_{c}, {floor}) / greatest({true_probability()}, {floor}))"
        for c in OUTCOMES
    }
    log_odds = materialize(
        scored.selectExpr("model_name", *aliased(log_ratios)), "log-odds"
    )
    searches: dict[str, _NewtonSearch] = {}
    while True:
        for row in (
            _compute_loss_derivatives(log_odds, searches)
            .select("model_name", "slope", "curvature")
            .collect()
        ):
            searches.setdefault(row["model_name"], _NewtonSearch()).advance(row)
        if all(search.done for search in searches.values()):
            return _compute_loss_derivatives(log_odds, searches).drop(
                "slope", "curvature"
            )


@dataclass
class _NewtonSearch:
    """Bracketed Newton's method. Falls back to bisection if a step leaves the bracket or converges too slowly."""

    exponent: float = 1.0
    low: float = 0.0
    high: float = float("inf")
    last_move: float = float("inf")
    done: bool = False

    def advance(self, row: Row) -> None:
        if self.done or row["slope"] == 0:
            self.done = True
            return
        self.low, self.high = (
            (self.exponent, self.high)
            if row["slope"] < 0
            else (self.low, self.exponent)
        )
        candidate = (
            self.exponent - row["slope"] / row["curvature"]
            if row["curvature"] > 0
            else float("nan")
        )
        if not (
            self.low <= candidate <= self.high
            and abs(candidate - self.exponent) < 0.75 * self.last_move
        ):
            candidate = (self.low + self.high) / 2
        candidate = min(max(candidate, EXPONENT_RANGE[0]), EXPONENT_RANGE[1])
        self.exponent, self.last_move = candidate, abs(candidate - self.exponent)
        self.done = self.last_move < _EXPONENT_TOLERANCE


def _compute_loss_derivatives(
    log_odds: DataFrame, searches: Mapping[str, _NewtonSearch]
) -> DataFrame:
    """Compute each model's log loss and its first two derivatives at the current exponent."""
    exponent = case_when(
        "model_name",
        {model: literal(search.exponent) for model, search in searches.items()},
    )
    weights = {f"{label}_weight": f"exp(exponent * {label})" for label in OUTCOMES}
    total_weight = sum_terms(weights)
    mean = f"({sum_terms(f'{label}_weight * {label}' for label in OUTCOMES)} / {total_weight})"
    mean_square = f"({sum_terms(f'{label}_weight * {label} * {label}' for label in OUTCOMES)} / {total_weight})"
    agg_exprs = {
        "forecasts": "count(*)",
        "exponent": "max(exponent)",
        "log_loss_before": f"avg(ln({sum_terms(f'exp({label})' for label in OUTCOMES)}))",
        "log_loss_after": f"avg(ln({total_weight}))",
        "slope": f"avg({mean})",
        "curvature": f"avg({mean_square} - {mean} * {mean})",
    }
    weighted = log_odds.selectExpr(
        "*", f"coalesce({exponent}, 1D) AS exponent"
    ).selectExpr("*", *aliased(weights))
    return weighted.groupBy("model_name").agg(*to_aliased_columns(agg_exprs))
