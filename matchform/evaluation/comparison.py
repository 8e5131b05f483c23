"""Model comparisons that account for sampling noise and differences in match coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchform.evaluation.forecasts import get_latest_forecasts
from matchform.functions.numbers import sum_if
from matchform.functions.probabilities import IS_CORRECT, log_loss
from matchform.functions.sql import to_aliased_columns, struct
from matchform.operators.sampling import seeded_hash_expr, poisson_count_expr
from matchform.session import estimate_tasks_for_table


def model_pair_comparison(scored: DataFrame) -> DataFrame:
    """Compare each pair of models on their shared matches, using each model's latest forecast per match.

    Each match has one result per model. Matches are first aggregated by which models were correct, so model
    pairs are generated from that small table instead of per match.
    """
    result_struct = struct(
        {"model": "model_name", "hit": IS_CORRECT, "loss": log_loss()}
    )
    patterns = (
        get_latest_forecasts(scored)
        .groupBy("match_id")
        .agg(
            *to_aliased_columns(
                {"verdicts": f"sort_array(collect_list({result_struct}))"}
            )
        )
        .selectExpr(
            "arrays_zip(verdicts.model, verdicts.hit) AS pattern", "inline(verdicts)"
        )
        .groupBy("pattern", "model", "hit")
        .agg(*to_aliased_columns({"size": "count(*)", "loss": "sum(loss)"}))
    )

    def count_matches(condition: str) -> str:
        return sum_if(f"model < other.model AND {condition}", "size")

    agg_exprs = {
        "matches": count_matches("true"),
        "both_right": count_matches("hit AND other.hit"),
        "only_a_right": count_matches("hit AND NOT other.hit"),
        "only_b_right": count_matches("NOT hit AND other.hit"),
        "both_wrong": count_matches("NOT hit AND NOT other.hit"),
        "log_loss_a": f"{sum_if('model < other.model', 'loss')} / {count_matches('true')}",
        "log_loss_b": f"{sum_if('model > other.model', 'loss')} / {count_matches('true')}",
    }
    return (
        patterns.selectExpr("*", "explode(pattern) AS other")
        .filter("model <> other.model")
        .groupBy(
            *to_aliased_columns(
                {
                    "model_a": "least(model, other.model)",
                    "model_b": "greatest(model, other.model)",
                }
            )
        )
        .agg(*to_aliased_columns(agg_exprs))
    )


def bootstrap_intervals(
    scored: DataFrame,
    key: str,
    by: Sequence[str] = (),
    resamples: int = 500,
    seed: int = 42,
) -> DataFrame:
    """Compute accuracy and log loss with 95% confidence intervals from a Poisson bootstrap.

    Each row gets a Poisson(1) weight per resample, derived from a hash of its unique `key` (Chamandy et al., 2012).
    The data is scanned once and aggregated map-side per resample. Resample 0 is the original data.
    """
    metrics = {"accuracy": f"double({IS_CORRECT})", "log_loss": log_loss()}
    intervals = {"forecasts": "max(size) FILTER (WHERE resample = 0)"}
    for name in metrics:
        intervals[name] = f"max({name}) FILTER (WHERE resample = 0)"
        intervals[f"{name}_low"] = (
            f"percentile({name}, 0.025) FILTER (WHERE resample > 0)"
        )
        intervals[f"{name}_high"] = (
            f"percentile({name}, 0.975) FILTER (WHERE resample > 0)"
        )
    weighted_means = {
        name: f"try_divide(sum({name} * copies), sum(copies))" for name in metrics
    }
    return (
        scored.select(
            *by,
            *to_aliased_columns(
                {"ticket": seeded_hash_expr(key, seed, "bootstrap"), **metrics}
            ),
        )
        .repartition(estimate_tasks_for_table(scored), "ticket")
        .selectExpr("*", f"explode(sequence(0, {resamples})) AS resample")
        .selectExpr("*", "xxhash64(ticket, resample) AS luck")
        .selectExpr("*", f"if(resample = 0, 1, {poisson_count_expr('luck')}) AS copies")
        .groupBy(*by, "resample")
        .agg(*to_aliased_columns({"size": "sum(copies)", **weighted_means}))
        .groupBy(*by)
        .agg(*to_aliased_columns(intervals))
    )
