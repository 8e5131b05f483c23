"""Comparison of individual models with their ensemble."""

from pyspark.sql import DataFrame

from matchform.functions.probabilities import log_loss, ranked_probability_score
from matchform.functions.sql import aliased, to_aliased_columns, over
from matchform.vocabulary import OUTCOMES


def ensemble_comparison(forecasts: DataFrame) -> DataFrame:
    """Compare each model with the unweighted mean of all models, on matches it shares with at least one other.

    `forecasts` must have one labeled row per model and match, which bounds each window partition by the model count.
    """
    match_window = over(["match_id"])
    ensemble_exprs = {"models": f"count(*) {match_window}"} | {
        f"mean_{label}": f"avg(prob_{label}) {match_window}" for label in OUTCOMES
    }
    agg_exprs = {
        "matches": "count(*)",
        "log_loss": f"avg({log_loss()})",
        "ensemble_log_loss": f"avg({log_loss('mean')})",
        "ranked_score": f"avg({ranked_probability_score()})",
        "ensemble_ranked_score": f"avg({ranked_probability_score('mean')})",
    }
    return (
        forecasts.selectExpr("*", *aliased(ensemble_exprs))
        .filter("models > 1")
        .groupBy("model_name")
        .agg(*to_aliased_columns(agg_exprs))
    )
