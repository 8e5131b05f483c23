"""Classification metrics for scored rows with an `outcome` and the three probability columns.

Each metric is a single aggregation with map-side combine, over the whole table or grouped by the `by` columns.
"""

from collections.abc import Sequence
from itertools import product, starmap

from pyspark.sql import DataFrame

from matchform.functions.numbers import sum_terms, missing_to_zero, ratio_or_zero, share
from matchform.functions.probabilities import (
    CONFIDENCE,
    IS_CORRECT,
    PREDICTED,
    entropy,
    predicted_class,
    log_loss,
)
from matchform.functions.sql import (
    call,
    literal,
    to_aliased_columns,
    explode_rows,
    struct,
)
from matchform.vocabulary import OUTCOMES

REPORT_RATES = ("precision", "recall", "f1")

HEADLINE_METRICS = {"accuracy": share(IS_CORRECT), "log_loss": f"avg({log_loss()})"}

# Class frequencies, aliased as the probability columns. This is the optimal constant forecast.
CONSTANT_FORECAST = {
    f"prob_{label}": share(f"outcome = '{label}'") for label in OUTCOMES
}


def accuracy_log_loss(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the number of `forecasts`, accuracy and mean log loss."""
    return scored.groupBy(*by).agg(
        *to_aliased_columns({"forecasts": "count(*)", **HEADLINE_METRICS})
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all nine confusion matrix cells, both as counts and normalized by actual outcome."""
    cells = explode_rows(
        {
            "outcome": literal(actual),
            "predicted": literal(predicted),
            "forecasts": _confusion_cell_name(actual, predicted),
            "outcome_share": ratio_or_zero(
                _confusion_cell_name(actual, predicted), _support(actual)
            ),
        }
        for actual, predicted in product(OUTCOMES, OUTCOMES)
    )
    return _count_confusion_cells(scored, by).selectExpr(*by, cells)


def classification_report(
    scored: DataFrame,
    by: Sequence[str] = (),
    every_label: bool = False,
    classes: Sequence[str] = OUTCOMES,
) -> DataFrame:
    """Compute precision, recall, F1 and support per label, plus macro and weighted averages.

    Labels absent from both the outcomes and the predictions are omitted unless `every_label` is set.
    """
    count_exprs = {"total": "count(*)", "hits": "count_if(outcome = guess)"}
    for index, label in enumerate(map(literal, classes)):
        count_exprs[f"hits_{index}"] = (
            f"count_if(outcome = {label} AND guess = {label})"
        )
        count_exprs[f"support_{index}"] = f"count_if(outcome = {label})"
        count_exprs[f"guesses_{index}"] = f"count_if(guess = {label})"

    def build_label_row(index: int, label: str) -> str:
        true_positives = f"hits_{index}"
        support = f"support_{index}"
        predicted_count = f"guesses_{index}"
        fields = {
            "label": literal(label),
            "precision": ratio_or_zero(true_positives, predicted_count),
            "recall": ratio_or_zero(true_positives, support),
            "f1": ratio_or_zero(
                f"2 * {true_positives}", f"{predicted_count} + {support}"
            ),
            "support": support,
        }
        return f"if({predicted_count} + {support} > 0 OR {literal(every_label)}, {struct(fields)}, NULL)"

    def build_average_row(label: str, weight: str, total_weight: str) -> str:
        means = {
            r: f"aggregate(lines, 0D, (sum, line) -> sum + line.{r} * {weight}) / {total_weight}"
            for r in REPORT_RATES
        }
        return struct({"label": literal(label), **means, "support": "total"})

    averages = [
        build_average_row("macro avg", "1", "size(lines)"),
        build_average_row("weighted avg", "line.support", "total"),
    ]
    return (
        scored.selectExpr(*by, "outcome", f"{predicted_class(classes)} AS guess")
        .groupBy(*by)
        .agg(*to_aliased_columns(count_exprs))
        .filter("total > 0")
        .selectExpr(
            "*",
            f"array_compact({call('array', starmap(build_label_row, enumerate(classes)))}) AS lines",
        )
        .selectExpr(
            *by,
            f"inline(lines || {call('array', averages)})",
            "hits / total AS accuracy",
        )
    )


def baseline_comparison(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare model metrics with three naive baselines on the same rows.

    The baselines predict the majority class, the team with more rolling points (requires `home_roll_points` and
    `away_roll_points`), and the class frequencies.
    """
    form_prediction = f"if({missing_to_zero('away_roll_points')} > {missing_to_zero('home_roll_points')}, 'away', 'home')"
    agg_exprs = {
        "forecasts": "count(*)",
        **HEADLINE_METRICS,
        "form_accuracy": share(f"outcome = {form_prediction}"),
    }
    totals = scored.groupBy(*by).agg(*to_aliased_columns(agg_exprs | CONSTANT_FORECAST))
    return totals.selectExpr(
        *by,
        "forecasts",
        *HEADLINE_METRICS,
        f"{PREDICTED} AS majority_class",
        f"{CONFIDENCE} AS majority_accuracy",
        "form_accuracy",
        f"{entropy()} AS share_log_loss",
    )


def _count_confusion_cells(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    cells = {
        _confusion_cell_name(a, p): f"count_if(outcome = '{a}' AND guess = '{p}')"
        for a, p in product(OUTCOMES, OUTCOMES)
    }
    predictions = scored.selectExpr(*by, "outcome", f"{PREDICTED} AS guess")
    return (
        predictions.groupBy(*by)
        .agg(*to_aliased_columns({"total": "count(*)", **cells}))
        .filter("total > 0")
    )


def _confusion_cell_name(actual: str, predicted: str) -> str:
    return f"{actual}_as_{predicted}"


def _support(actual: str) -> str:
    return sum_terms(_confusion_cell_name(actual, predicted) for predicted in OUTCOMES)
