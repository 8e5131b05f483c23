"""Pearson correlations between the columns of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchform.functions.numbers import nan_to_null
from matchform.functions.sql import (
    aliased,
    call,
    literal,
    to_aliased_columns,
    over,
    quote_identifier,
)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair, with `column_a`, `column_b`, `row_count` and `correlation`.

    The first pass computes the means and the second sums centred products, which avoids losing precision to large
    offsets. The correlation is null if either column is constant. The columns must not contain nulls.
    """
    names = sorted(columns)
    quoted_columns = [quote_identifier(name) for name in names]
    # Centre a constant column on its own value, since its computed mean may have rounding error.
    mean_expr = "coalesce(if(min({0}) = max({0}), min({0}), avg({0})), 0D)".format
    row_count, *means = df.selectExpr(
        "count(*)", *map(mean_expr, quoted_columns)
    ).first()
    centred_exprs = {
        f"c{i}": f"{column} - {literal(means[i])}"
        for i, column in enumerate(quoted_columns)
    }
    # A row of zeros leaves the sums unchanged and ensures every pair is returned even for empty input.
    zero_row = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["0D"] * len(names)
    )
    norm_expr = "max(if(a = b, sqrt(product), NULL))"
    return (
        df.selectExpr(*aliased(centred_exprs))
        .union(zero_row)
        .selectExpr("*", f"posexplode({call('array', centred_exprs)}) AS (a, factor)")
        .groupBy("a")
        .agg(
            *to_aliased_columns(
                {
                    "products": call(
                        "array", [f"sum(factor * {name})" for name in centred_exprs]
                    )
                }
            )
        )
        .selectExpr("a", "posexplode(products) AS (b, product)")
        .selectExpr(
            "*", f"{norm_expr} {over(['a'])} * {norm_expr} {over(['b'])} AS scale"
        )
        .filter("a < b")
        .selectExpr(
            f"{literal(names)}[a] AS column_a",
            f"{literal(names)}[b] AS column_b",
            f"{row_count}L AS row_count",
            f"{nan_to_null('try_divide(product, scale)')} AS correlation",
        )
    )
