"""Helpers for building SQL expressions and passing them to the DataFrame API."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quote_identifier(name: str) -> str:
    """Quote a column name, which may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float | datetime | Iterable | None) -> str:
    """Format a SQL literal. Floats become doubles, datetimes TIMESTAMP_NTZ, and non-string iterables arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Also escape the dollar sign to prevent Spark's ${...} variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    return str(value) if isinstance(value, int) else call("array", map(literal, value))


def call(function: str, arguments: Iterable[str]) -> str:
    """Build a SQL function call with any number of arguments."""
    return f"{function}({', '.join(arguments)})"


def is_one_of(expression: str, values: Iterable) -> str:
    """Build an IN predicate that tests `expression` against literal values."""
    return f"({expression} IN ({', '.join(map(literal, values))}))"


def case_when(expression: str, cases: Mapping) -> str:
    """Build a CASE that maps values of `expression` to result expressions, defaulting to null."""
    branches = " ".join(
        f"WHEN {literal(value)} THEN {result}" for value, result in cases.items()
    )
    return f"CASE {expression} {branches} END" if cases else "NULL"


def over(
    partition_by: Sequence[str],
    order_by: Sequence[str] = (),
    rows_between: str | None = None,
) -> str:
    """Build the OVER clause of a window function."""
    ordering = f" ORDER BY {', '.join(order_by)}" if order_by else ""
    frame = f" ROWS BETWEEN {rows_between}" if rows_between else ""
    return f"OVER (PARTITION BY {', '.join(partition_by) or 'true'}{ordering}{frame})"


def aliased(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its key, for `selectExpr`."""
    return [
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in expressions.items()
    ]


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct with one named field per expression."""
    return call("struct", aliased(fields))


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a generator expression that explodes each input row into one row per entry in `rows`, in one scan."""
    return f"inline({call('array', map(struct, rows))})"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert expressions to Columns aliased with their keys, for `agg`, `groupBy` and `observe`."""
    return [expr(expression) for expression in aliased(expressions)]


def to_column_map(expressions: Mapping[str, str]) -> dict[str, Column]:
    """Convert expressions to a name-to-Column mapping, for `withColumns`."""
    return {name: expr(expression) for name, expression in expressions.items()}


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise a ValueError listing any columns missing from `df`. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise ValueError(f"The {description} lacks the column(s): {', '.join(missing)}")
