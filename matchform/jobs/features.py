"""Feature job: build and write a model-ready feature table from a shot log."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from matchform.features.matches import (
    HAS_DATE_AND_TEAMS,
    roll_up_shots,
    finalize_rollups,
)
from matchform.features.table import build_features_from_matches
from matchform.functions.sql import call, literal, to_aliased_columns
from matchform.sources.feature_csv import read_feature_csv, write_feature_csv
from matchform.sources.files import require_disjoint_paths
from matchform.sources.shot_csv import LineCounts, ShotCsv
from matchform.sources.tables import write_table
from matchform.vocabulary import FORM_WINDOW
from matchform.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

_MATCH_METRICS = {
    "matches": "count(*)",
    "set_aside_matches": f"count_if(NOT {HAS_DATE_AND_TEAMS})",
}
_DATE_METRICS = {"first_date": "string(min(date))", "last_date": "string(max(date))"}
_ROW_METRICS = {
    "row_count": "count(*)",
    "midnight_rows": "count_if(hour = 0)",
    **_DATE_METRICS,
}


@dataclass(frozen=True)
class FeatureJobResult:
    """The feature table read back from storage, with run metrics including counts of excluded input.

    `midnight_rows` counts rows with an `hour` of 0, which may come from a date without a time. `first_date` and
    `last_date` are the earliest and latest kick-offs written. `lines` is set only for CSV input.
    """

    table: DataFrame
    matches: int
    set_aside_matches: int
    row_count: int
    midnight_rows: int
    first_date: str | None
    last_date: str | None
    lines: LineCounts | None = None

    @property
    def columns(self) -> list[str]:
        return self.table.columns

    @property
    def refused_lines(self) -> int:
        return self.lines.refused_lines if self.lines else 0

    def summary(self) -> dict[str, int | str | None]:
        """Return all metrics by name. Each match is rejected, is a team's first match, or has a feature row."""
        return (asdict(self.lines) if self.lines else {}) | {
            "matches": self.matches,
            "set_aside_matches": self.set_aside_matches,
            "debut_matches": self.matches - self.set_aside_matches - self.row_count,
            "feature_rows": self.row_count,
            "midnight_rows": self.midnight_rows,
            "first_date": self.first_date,
            "last_date": self.last_date,
        }

    def report(self) -> DataFrame:
        """Return the summary as a typed, single-row DataFrame for a run log."""
        metric_exprs = [
            f"cast({literal(value)} AS {'timestamp_ntz' if name in _DATE_METRICS else 'bigint'}) AS {name}"
            for name, value in self.summary().items()
        ]
        return self.table.sparkSession.range(1, numPartitions=1).selectExpr(
            *metric_exprs
        )


def build_feature_table(
    shots: DataFrame,
    output_path: str,
    rejects_path: str | None = None,
    window: int = FORM_WINDOW,
) -> FeatureJobResult:
    """Build the feature table from `shots` and write it as Parquet, overwriting any existing output.

    Matches missing a date or a team are excluded. If `rejects_path` is set, they are written to
    `<rejects_path>/matches` with a `reason` column.
    """
    features, match_counts, observation = _build_observed_features(
        shots, rejects_path, window
    )
    table = write_table(features, output_path)
    return _log_result(
        FeatureJobResult(table, **match_counts, **observation.get), output_path
    )


def build_feature_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rejects_path: str | None = None,
    window: int = FORM_WINDOW,
    keep_keys: bool = False,
    date_pattern: str | None = None,
) -> FeatureJobResult:
    """Read shot-log CSV files and write the feature table as CSV with a header, overwriting any existing output.

    A missing input raises FileNotFoundError before anything is written. If `rejects_path` is set, rejected
    lines go to `<rejects_path>/lines` and matches missing a date or a team to `<rejects_path>/matches`, each with
    the reason. `keep_keys` adds `match_id` and `date` to the output. Without a `date_pattern`, each line's date may
    be formatted as `2021-08-07 15:00:00`, `2021-08-07T15:00:00` or `2021-08-07` (parsed as midnight).
    """
    for path in filter(None, (output_path, rejects_path)):
        require_disjoint_paths(spark, input_path, path)
    source = ShotCsv(spark, input_path, date_pattern)
    if rejects_path:
        write_table(source.rejects(), f"{rejects_path}/lines")
    features, match_counts, observation = _build_observed_features(
        source.shots(), rejects_path, window
    )
    if not keep_keys:
        features = features.drop("match_id", "date")
    write_feature_csv(features, output_path)
    table = read_feature_csv(spark, output_path, features.schema)
    return _log_result(
        FeatureJobResult(table, **match_counts, **observation.get, lines=source.counts),
        output_path,
    )


def _build_observed_features(
    shots: DataFrame, rejects_path: str | None, window: int
) -> tuple[DataFrame, dict[str, int], Observation]:
    """Return the features, the match counts, and an Observation that is populated when the features are written."""
    matches, match_counts = materialize_with_metrics(
        finalize_rollups(roll_up_shots(shots)), "matches", _MATCH_METRICS
    )
    if rejects_path:
        null_checks = [
            f"if({name} IS NULL, 'no_{name}', NULL)"
            for name in ("date", "home_team", "away_team")
        ]
        reason = f"array_join({call('array', null_checks)}, ',') AS reason"
        write_table(
            matches.filter(f"NOT {HAS_DATE_AND_TEAMS}").selectExpr("*", reason),
            f"{rejects_path}/matches",
        )
    features = build_features_from_matches(matches.filter(HAS_DATE_AND_TEAMS), window)
    observation = Observation()
    return (
        features.observe(observation, *to_aliased_columns(_ROW_METRICS)),
        match_counts,
        observation,
    )


def _log_result(result: FeatureJobResult, path: str) -> FeatureJobResult:
    log.info(
        "Wrote %d matches to %s with the columns %s",
        result.row_count,
        path,
        ", ".join(result.columns),
    )
    if result.refused_lines or result.set_aside_matches:
        log.warning(
            "Refused %d lines and set aside %d matches",
            result.refused_lines,
            result.set_aside_matches,
        )
    return result
