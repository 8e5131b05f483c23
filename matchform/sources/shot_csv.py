"""Read and export shot logs as CSV files with headers, where the column order varies between files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchform.functions import csv_text
from matchform.functions.numbers import sum_terms, sum_if
from matchform.functions.sql import aliased, literal, to_aliased_columns
from matchform.operators.skew import skew_join
from matchform.session import estimate_tasks_for_table
from matchform.sources.files import require_input
from matchform.vocabulary import SHOT_COLUMNS
from matchform.workspace import materialize_with_metrics

# Column names required in every file's header, in the order of SHOT_COLUMNS.
REQUIRED_COLUMNS = (
    "match_id",
    "date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "h_a",
    "result",
    "xG",
)

# Validation statuses in order of precedence. Each line gets the first one that applies.
VERDICTS = ("empty", "unusable_file", "malformed", "bad_value", "accepted")

# Extracts the `file_id` partition value from a `file` path written by `export_lines`.
EXPORTED_FILE_ID_EXPR = (
    "bigint(substring_index(substring_index(file, '/file_id=', -1), '/', 1))"
)

_FILE_AND_LINE_EXPRS = {
    "file": "_metadata.file_path",
    "line": r"if(endswith(value, '\r'), left(value, length(value) - 1), value)",
}


@dataclass(frozen=True)
class LineCounts:
    """Line counts by validation status, excluding headers. `no_match_lines` are accepted lines with no `match_id`."""

    data_lines: int
    empty_lines: int
    refused_lines: int
    accepted_lines: int
    no_match_lines: int


class ShotCsv:
    """Parses the CSV files at a path, directory or glob pattern once and validates each line.

    Files are read as splittable text, so large files are processed in parallel. Multiline records are not supported.
    `date_pattern` is a Spark datetime pattern, by default `yyyy-MM-dd HH:mm:ss`. Pass None to also accept a `T`
    separator and date-only values. `counts` holds the line counts by validation status.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_pattern: str | None = csv_text.FULL_TIME,
    ):
        require_input(spark, path)
        raw_lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        header_count_exprs = {"lines": "count(*)", "empty": "count_if(header = '')"}
        headers, header_counts = materialize_with_metrics(
            _read_headers(raw_lines), "csv-headers", header_count_exprs
        )
        lines = skew_join(
            raw_lines.selectExpr(*aliased(_FILE_AND_LINE_EXPRS)), headers, ["file"]
        )
        line_count_exprs = {
            status: f"count_if(verdict = '{status}')"
            for status in ("empty", "accepted")
        }
        line_count_exprs |= {
            "lines": "count(*)",
            "no_match": "count_if(verdict = 'accepted' AND match_id IS NULL)",
        }
        self._lines, line_counts = materialize_with_metrics(
            _parse_and_validate_lines(lines, date_pattern),
            "csv-lines",
            line_count_exprs,
        )
        data_count, empty_count = (
            line_counts[name] - header_counts[name] for name in header_count_exprs
        )
        self.counts = LineCounts(
            data_count,
            empty_count,
            data_count - empty_count - line_counts["accepted"],
            line_counts["accepted"],
            line_counts["no_match"],
        )

    def shots(self) -> DataFrame:
        """Return one row per accepted line, with its source `file` and the nine typed columns."""
        return self._lines.filter("verdict = 'accepted'").select("file", *SHOT_COLUMNS)

    def rejects(self) -> DataFrame:
        """Return the rejected lines: `file`, `line`, `verdict` and `copies`, the occurrence count within the file."""
        rejected = self._lines.filter("verdict NOT IN ('accepted', 'empty')")
        return _count_data_lines(rejected, "line", "verdict").filter("copies > 0")

    def audit(self) -> DataFrame:
        """Return one row per `file`, with its `missing_columns` and data line counts by validation status."""
        status_count_exprs = {
            f"{status}_lines": sum_if(f"verdict = '{status}'", "copies")
            for status in VERDICTS
        }
        line_counts = _count_data_lines(self._lines, "missing_columns", "verdict")
        return line_counts.groupBy("file", "missing_columns").agg(
            *to_aliased_columns({"data_lines": "sum(copies)", **status_count_exprs})
        )


def read_shot_csv(
    spark: SparkSession, path: str, date_pattern: str | None = csv_text.FULL_TIME
) -> DataFrame:
    """Read the CSV files at `path` and return the shots that pass validation."""
    return ShotCsv(spark, path, date_pattern).shots().drop("file")


def export_lines(
    lines: DataFrame, output_dir: str, lines_per_part: int = 100_000
) -> None:
    """Write an archive of `file_id`, `line_no` and `line_text` back out as CSV files.

    Each file becomes the partition directory `file_id=<id>`. Large files are split into parts that are written in
    parallel, and every part begins with the file's header.
    """
    parts = lines.selectExpr(
        "file_id", "line_no", "line_text", f"line_no div {lines_per_part} AS part"
    )
    repeated_headers = (
        parts.groupBy("file_id")
        .agg(
            *to_aliased_columns(
                {
                    "header": "min(struct(line_no, line_text, part))",
                    "parts": "collect_set(part)",
                }
            )
        )
        .selectExpr(
            "file_id",
            "header.line_no",
            "header.line_text",
            "explode(array_remove(parts, header.part))",
        )
    )
    (
        parts.union(repeated_headers)
        .repartition(estimate_tasks_for_table(lines), "file_id", "part")
        .sortWithinPartitions("file_id", "part", "line_no")
        .select("file_id", "part", "line_text")
        .write.partitionBy("file_id", "part")
        .option("maxRecordsPerFile", 0)
        .text(output_dir)
    )


def _read_headers(raw_lines: DataFrame) -> DataFrame:
    """Return each file's header and the positions of the required columns. Only a file's first split is read."""
    required_expr = literal(REQUIRED_COLUMNS)
    names_expr = csv_text.split_fields("header")
    return (
        raw_lines.filter("_metadata.file_block_start = 0")
        .selectExpr(
            *aliased(_FILE_AND_LINE_EXPRS), "monotonically_increasing_id() AS position"
        )
        .groupBy("file")
        .agg(*to_aliased_columns({"header": "min_by(line, position)"}))
        .selectExpr("*", f"{names_expr} AS names")
        .selectExpr(
            "file",
            "header",
            f"transform({required_expr}, name -> int(array_position(names, name)) - 1) AS places",
            f"array_join(sort_array(array_except({required_expr}, names)), ',') AS missing_columns",
            "size(names) AS width",
        )
    )


def _parse_and_validate_lines(lines: DataFrame, date_pattern: str | None) -> DataFrame:
    """Parse each line and assign its validation status. Headers always fail, as the text `date` is not a valid date."""
    parse_exprs = {
        "match_id": csv_text.parse_bigint("match_id"),
        "date": csv_text.parse_timestamp("date", date_pattern),
        "home_goals": csv_text.parse_bigint("home_goals"),
        "away_goals": csv_text.parse_bigint("away_goals"),
        "xg": csv_text.parse_finite_double("xg"),
    }
    non_null_count_expr = sum_terms(f"int({name} IS NOT NULL)" for name in parse_exprs)
    structural_error_expr = f"""
        CASE WHEN line = '' THEN 'empty'
             WHEN missing_columns <> '' THEN 'unusable_file'
             WHEN size(fields) > width OR {csv_text.has_unclosed_quote("line")} THEN 'malformed' END"""
    metadata_columns = ["file", "missing_columns", "line", "is_header", "fault"]
    projections = [
        {
            name: f"get(fields, places[{index}])"
            for index, name in enumerate(SHOT_COLUMNS)
        },
        {name: csv_text.missing_to_null(name) for name in SHOT_COLUMNS},
        {name: parse_exprs.get(name, name) for name in SHOT_COLUMNS}
        | {"filled_as_text": non_null_count_expr},
    ]
    lines = lines.selectExpr("*", f"{csv_text.split_fields('line')} AS fields")
    lines = lines.selectExpr(
        "*", "line = header AS is_header", f"{structural_error_expr} AS fault"
    )
    for projection in projections:
        lines = lines.selectExpr(*metadata_columns, *aliased(projection))
    status_expr = f"coalesce(fault, if({non_null_count_expr} < filled_as_text, 'bad_value', 'accepted'))"
    return lines.selectExpr("*", f"{status_expr} AS verdict").selectExpr(
        "file",
        "missing_columns",
        "if(verdict = 'accepted', NULL, line) AS line",
        "is_header",
        "verdict",
        *SHOT_COLUMNS,
    )


def _count_data_lines(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Count lines per file and group, excluding the header once. Repeated header lines count as data."""
    return lines.groupBy("file", *group_columns).agg(
        *to_aliased_columns({"copies": "count(*) - max(int(is_header))"})
    )
