"""Queries that write and ingest CSV files."""

from pyspark.sql import DataFrame, SparkSession

from matchform.features.profile import column_profile
from matchform.functions.csv_text import FULL_TIME
from matchform.functions.sql import to_aliased_columns
from matchform.jobs.features import FeatureJobResult, build_feature_csv
from matchform.sources.feature_csv import read_feature_csv, write_feature_csv
from matchform.sources.shot_csv import EXPORTED_FILE_ID_EXPR, ShotCsv, export_lines
from matchform.sources.tables import read_table
from matchform.vocabulary import SHOT_COLUMNS
from matchform.workspace import new_scratch_path


def shot_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived CSV files into typed shots. Rejected lines are quarantined with their source file path."""
    shot_csv = ShotCsv(spark, _land(read_table(spark, data_dir, "shot_csv_lines")))
    shot_csv.rejects().write.parquet(new_scratch_path(spark, "rejected-lines"))
    return shot_csv.shots().selectExpr(
        f"{EXPORTED_FILE_ID_EXPR} AS file_id", *SHOT_COLUMNS
    )


def shot_csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each archived CSV file by validation status."""
    part_audits = ShotCsv(
        spark, _land(read_table(spark, data_dir, "shot_csv_lines"))
    ).audit()
    count_exprs = {
        name: f"sum({name})" for name in part_audits.columns if name.endswith("_lines")
    }
    return part_audits.groupBy(
        *to_aliased_columns({"file_id": EXPORTED_FILE_ID_EXPR}), "missing_columns"
    ).agg(*to_aliased_columns(count_exprs))


def feature_job_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job end to end on the shot-log CSV files and read back the model-ready CSV."""
    return run_feature_job(
        read_table(spark, data_dir, "shot_csv_lines"), FULL_TIME
    ).table


def run_feature_job(
    lines: DataFrame, date_pattern: str | None = None
) -> FeatureJobResult:
    """Export archived CSV lines to files and run the feature job on them in a scratch directory."""
    spark = lines.sparkSession
    input_dir = _land(lines)
    output_dir = new_scratch_path(spark, "feature-job")
    return build_feature_csv(
        spark,
        input_dir,
        f"{output_dir}/features",
        f"{output_dir}/rejects",
        date_pattern=date_pattern,
    )


def feature_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the match archive's columns after a CSV round trip, flagging those used as model features."""
    return column_profile(
        read_feature_csv(spark, export_match_archive(spark, data_dir), multi_line=True)
    )


def export_match_archive(spark: SparkSession, data_dir: str) -> str:
    """Write `processed_matches` as CSV with a header for the training job, and return its path.

    Names may contain line breaks, so read the output with `multi_line`. Each file is sized for a single task.
    """
    path = new_scratch_path(spark, "match-archive-csv")
    write_feature_csv(read_table(spark, data_dir, "processed_matches"), path)
    return path


def _land(lines: DataFrame) -> str:
    landing_dir = new_scratch_path(lines.sparkSession, "shot-csv")
    export_lines(lines, landing_dir)
    return landing_dir
