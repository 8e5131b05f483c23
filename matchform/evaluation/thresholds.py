"""Decision threshold analysis: ROC AUC and a threshold sweep for draw predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchform.evaluation.calibration import one_versus_rest
from matchform.functions.numbers import ratio_or_zero
from matchform.functions.sql import aliased, to_aliased_columns
from matchform.operators.running import running_totals
from matchform.workspace import materialize


def class_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each outcome, counting ties as half.

    A running total gives the number of negatives ranked below the positives at each distinct probability.
    """
    keys = [*by, "label"]
    count_exprs = {
        "positives": "count_if(happened)",
        "negatives": "count_if(NOT happened)",
    }
    probability_counts = materialize(
        one_versus_rest(scored, by)
        .groupBy(*keys, "probability")
        .agg(*to_aliased_columns(count_exprs)),
        "probability-levels",
    )
    cumulative = running_totals(
        probability_counts, keys, ["probability"], {"negatives_so_far": "negatives"}
    )
    u_statistic = "sum(positives * (negatives_so_far - negatives / 2))"
    auc = f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))"
    return cumulative.groupBy(*keys).agg(
        *to_aliased_columns(
            {name: f"sum({name})" for name in count_exprs} | {"auc": auc}
        )
    )


def draw_threshold_sweep(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute draw precision, recall, F1 and overall accuracy at each draw threshold from 0% to 100% in 1% steps.

    Rows are aggregated once, binned by the highest threshold they meet, so the sweep runs over at most 101 bins.
    """
    # Floating-point error can put prob_draw * 100 on either side of an integer, so check the nearest threshold.
    nearest_percent = "int(rint(prob_draw * 100))"
    threshold_bin = f"if(prob_draw >= {nearest_percent} / 100, {nearest_percent}, {nearest_percent} - 1)"
    count_exprs = {
        "size": "count(*)",
        "draws": "count_if(outcome = 'draw')",
        "right_otherwise": "count_if(outcome = if(prob_home > prob_away, 'home', 'away'))",
    }

    def sum_bins(if_draw_predicted: str, otherwise: str) -> str:
        term = (
            f"if(band.reached >= threshold_percent, {if_draw_predicted}, {otherwise})"
        )
        return f"aggregate(bands, 0L, (sum, band) -> sum + {term})"

    predicted_draws = sum_bins("band.size", "0")
    true_positives = sum_bins("band.draws", "0")
    actual_draws = sum_bins("band.draws", "band.draws")
    sweep_metrics = {
        "draws_called": predicted_draws,
        "draw_precision": ratio_or_zero(true_positives, predicted_draws),
        "draw_recall": ratio_or_zero(true_positives, actual_draws),
        "draw_f1": ratio_or_zero(
            f"2 * {true_positives}", f"{predicted_draws} + {actual_draws}"
        ),
        "accuracy": f"try_divide({sum_bins('band.draws', 'band.right_otherwise')}, {sum_bins('band.size', 'band.size')})",
    }
    return (
        scored.groupBy(*by, *to_aliased_columns({"reached": threshold_bin}))
        .agg(*to_aliased_columns(count_exprs))
        .groupBy(*by)
        .agg(
            *to_aliased_columns(
                {"bands": f"collect_list(struct(reached, {', '.join(count_exprs)}))"}
            )
        )
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold_percent")
        .selectExpr(*by, "threshold_percent", *aliased(sweep_metrics))
    )
