"""Analysis job: build evaluation and diagnostic tables for a training run."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from matchform.evaluation.inspection import (
    QUARTILES,
    prediction_examples,
    probability_histogram,
    probability_summary,
)
from matchform.evaluation.metrics import REPORT_RATES, accuracy_log_loss
from matchform.features.matrix import row_key
from matchform.functions.sql import literal, explode_rows
from matchform.jobs.training import TrainingResult
from matchform.sources.tables import write_table
from matchform.vocabulary import PROBABILITY_COLUMNS


@dataclass(frozen=True)
class Analysis:
    """Analysis tables for a training run. `report` has one row per `section`, `item` and `statistic`."""

    report: DataFrame
    top_features: DataFrame
    preview: DataFrame
    examples: DataFrame

    def write(self, output_dir: str) -> "Analysis":
        """Write each table to `<output_dir>/<name>` and return the persisted tables."""
        return Analysis(
            **{
                name: write_table(df, f"{output_dir}/{name}")
                for name, df in vars(self).items()
            }
        )


def analyse(
    run: TrainingResult,
    top_features: int = 15,
    preview_rows: int = 5,
    examples: int = 10,
    seed: int = 42,
) -> Analysis:
    """Report metrics, feature importances and the hold-out probability distribution from one scoring pass."""
    scored = run.evaluation.scored
    importances = run.feature_importances
    column_renames = {"forecasts": "count", "min_value": "min", "max_value": "max"}
    summary = probability_summary(scored).withColumnsRenamed(column_renames)
    sections = [
        _section(
            "metrics", accuracy_log_loss(scored), "'all'", ["accuracy", "log_loss"]
        ),
        _section("report", run.evaluation.report, "label", [*REPORT_RATES, "support"]),
        _section("importance", importances, "feature", ["importance"]),
        _section(
            "summary",
            summary,
            "column_name",
            ["count", "mean", "std", "min", *QUARTILES, "max"],
        ),
        probability_histogram(scored).selectExpr(
            "'histogram'", "column_name", "'bin_' || bin_no", "double(forecasts)"
        ),
    ]
    return Analysis(
        report=reduce(DataFrame.union, sections),
        top_features=importances.filter(f"place <= {top_features}"),
        preview=scored.select("match_id", *PROBABILITY_COLUMNS)
        .orderBy("match_id")
        .limit(preview_rows),
        examples=prediction_examples(
            scored, row_key(scored), count=examples, seed=seed
        ),
    )


def _section(
    name: str, df: DataFrame, item_expr: str, statistics: Sequence[str]
) -> DataFrame:
    unpivot_expr = explode_rows(
        {"statistic": literal(stat), "amount": f"double({stat})"} for stat in statistics
    )
    return df.selectExpr(f"'{name}' AS section", f"{item_expr} AS item", unpivot_expr)
