"""Random forest diagnostics: class weighting, permutation importance and feature set comparison."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from matchform.evaluation.metrics import HEADLINE_METRICS, classification_report
from matchform.features.matrix import feature_values, row_key
from matchform.functions.sql import (
    aliased,
    call,
    case_when,
    is_one_of,
    literal,
    to_aliased_columns,
    over,
)
from matchform.models.base import OutcomeModel
from matchform.models.mllib import fit_shallow_forest
from matchform.operators.running import add_row_numbers
from matchform.operators.sampling import seeded_hash_expr
from matchform.session import estimate_tasks_for_table
from matchform.vocabulary import OUTCOMES


def compare_class_weighting(
    train: DataFrame, test: DataFrame, features: Sequence[str], max_depth: int = 6
) -> DataFrame:
    """Return per-class test metrics for an unweighted forest and one with balanced class weights."""
    class_sizes = dict(train.groupBy("outcome").count().collect())
    balanced_weights = {
        label: literal(sum(class_sizes.values()) / (len(OUTCOMES) * size))
        for label, size in class_sizes.items()
    }

    def fit_and_predict(weighting: str, weight_expr: str) -> DataFrame:
        forest = fit_shallow_forest(
            train, features, max_depth=max_depth, weight=weight_expr
        )
        return forest.predict_proba(test).selectExpr("*", f"'{weighting}' AS weighting")

    predictions = _run_trials_concurrently(
        train.sparkSession,
        fit_and_predict,
        [("none", "1D"), ("balanced", case_when("outcome", balanced_weights))],
    )
    return classification_report(predictions, ["weighting"], every_label=True).filter(
        is_one_of("label", OUTCOMES)
    )


def permutation_importance(
    model: OutcomeModel, test: DataFrame, seed: int = 42
) -> DataFrame:
    """Compute the increase in test log loss when each feature is permuted across the test rows.

    Rows are numbered in two independent random orders and joined on row number to form the permutation. Each row
    is then scored once unchanged and once per feature with that feature permuted, all in a single pass.
    """
    features = model.features
    feature_array = call("array", feature_values(features).values())
    features_df = test.selectExpr(
        f"{row_key(test)} AS match_id", "outcome", f"{feature_array} AS own"
    )
    base_df, shuffled_df = (
        add_row_numbers(
            features_df, [], [seeded_hash_expr("match_id", seed, role)], "seat"
        )
        for role in ("taker", "donor")
    )
    permuted_exprs = {
        name: f"if(scrambled = {i}, donated[{i}], own[{i}])"
        for i, name in enumerate(features)
    }
    permuted_df = (
        base_df.repartition(estimate_tasks_for_table(test), "seat")
        .join(shuffled_df.selectExpr("seat", "own AS donated"), "seat")
        .selectExpr("*", f"explode(sequence(-1, {len(features) - 1})) AS scrambled")
        .selectExpr("outcome", "scrambled", *aliased(permuted_exprs))
    )
    return (
        model.predict_proba(permuted_df)
        .groupBy("scrambled")
        .agg(
            *to_aliased_columns(
                {"test_rows": "count(*)", "loss": HEADLINE_METRICS["log_loss"]}
            )
        )
        .selectExpr(
            "*", f"first(loss) {over(['test_rows'], ['scrambled'])} AS base_log_loss"
        )
        .filter("scrambled >= 0")
        .selectExpr(
            f"{literal(features)}[scrambled] AS feature",
            "test_rows",
            "base_log_loss",
            "loss AS shuffled_log_loss",
            "loss - base_log_loss AS loss_increase",
        )
    )


def compare_feature_sets(
    train: DataFrame, test: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Fit one forest per named feature set on the same rows, and return each one's test accuracy and log loss."""
    row_count_exprs = {"train_rows": f"{train.count()}L", "test_rows": "count(*)"}

    def evaluate_feature_set(name: str, features: Sequence[str]) -> DataFrame:
        columns = {
            "feature_set": literal(name),
            "features": literal(len(features)),
            **row_count_exprs,
            **HEADLINE_METRICS,
        }
        return (
            fit_shallow_forest(train, features)
            .predict_proba(test)
            .selectExpr(*aliased(columns))
        )

    return _run_trials_concurrently(
        train.sparkSession, evaluate_feature_set, feature_sets.items()
    )


def _run_trials_concurrently(
    spark: SparkSession, run_trial: Callable[..., DataFrame], trials: Iterable[tuple]
) -> DataFrame:
    """Run the trials concurrently to reduce idle time between Spark jobs, and union the results."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_trial), *trial)
            for trial in trials
        ]
    return reduce(DataFrame.union, [future.result() for future in futures])
