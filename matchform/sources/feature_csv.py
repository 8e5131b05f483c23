"""Write feature tables losslessly as CSV with a header, and read them with schema inference."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from matchform.functions.csv_text import (
    INTEGER,
    NUMBER,
    matches_pattern,
    missing_to_null,
)
from matchform.functions.sql import call, to_aliased_columns, quote_identifier
from matchform.sources.files import require_input, require_replaceable

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_ROWS_PER_FILE = 500_000
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?"
_NARROWEST_TYPE_EXPR = f"""
    CASE WHEN {matches_pattern("text", INTEGER)} AND try_cast(text AS bigint) IS NOT NULL THEN 'bigint'
         WHEN {matches_pattern("text", f"{NUMBER}|[+-]?(?i:inf|infinity)")} THEN 'double'
         WHEN {matches_pattern("text", "(?i:true|false)")} THEN 'boolean'
         WHEN {matches_pattern("text", _TIMESTAMP_PATTERN)} AND try_cast(text AS timestamp_ntz) IS NOT NULL THEN 'timestamp_ntz'
         ELSE 'string' END"""


def write_feature_csv(df: DataFrame, path: str) -> int:
    """Write `df` as a directory of CSV files with headers, overwriting any previous output; return the row count."""
    require_replaceable(df.sparkSession, path)
    observation = Observation()
    writer = (
        df.observe(observation, *to_aliased_columns({"rows": "count(*)"}))
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS)
    )
    writer.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_MAX_ROWS_PER_FILE,
    ).csv(path)
    return observation.get["rows"]


def read_feature_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with identical headers. Without a `schema`, infer each column's type from all its values.

    Spark's built-in inference would read a numeric column containing `NA` as a string. All-null columns are
    inferred as double. By default each record is one line, so large files are splittable and a malformed line
    cannot corrupt other records. A line with the wrong number of fields fails the read. With `multi_line`, quoted
    values may contain line breaks; each file is then read by one task, and its quoting is assumed to be valid.
    """
    require_input(spark, path)
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    )
    raw = reader.csv(path, schema=schema)
    if schema is not None:
        return raw
    columns = raw.columns
    column_types = [set() for _ in raw.columns]
    cells = raw.selectExpr(
        f"posexplode({call('array', map(quote_identifier, columns))}) AS (place, text)"
    )
    non_null_cells = cells.filter(f"{missing_to_null('text')} IS NOT NULL")
    try:
        type_rows = (
            non_null_cells.selectExpr("place", _NARROWEST_TYPE_EXPR)
            .distinct()
            .collect()
        )
    except Py4JJavaError as error:
        if "MALFORMED_RECORD" not in str(error):
            raise
        raise ValueError(
            f"A line of {path} has an unclosed quote, or not {len(columns)} fields"
        ) from error
    for column_index, type_name in type_rows:
        column_types[column_index].add(type_name)
    cast_exprs = [
        f"cast({missing_to_null(quote_identifier(name))} AS {_common_type(types)})"
        for name, types in zip(columns, column_types)
    ]
    return raw.selectExpr(*cast_exprs).toDF(*columns)


def _common_type(types: set[str]) -> str:
    if len(types) == 1:
        return next(iter(types))
    return "double" if types <= {"bigint", "double"} else "string"
