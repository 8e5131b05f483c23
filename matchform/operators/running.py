"""Per-key running totals and ranks that stay parallel under key skew.

`order_by` is a list of SQL expressions, each of which may end in DESC.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from matchform.functions.sql import (
    call,
    to_aliased_columns,
    over,
    to_column_map,
    struct,
)
from matchform.operators.skew import BLOCK_COLUMN, split_hot_keys


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_exprs: Mapping[str, str],
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each of the non-null `value_exprs`.

    Hot keys are summed within each block, then offset by the total of the preceding blocks.
    `df` is scanned more than once; pass a materialized table or a cheap projection of one.
    """
    blocks = split_hot_keys(df, keys, order_by)
    cumulative_window = over(
        [*keys, BLOCK_COLUMN], order_by, "UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    block_running_sums = to_column_map(
        {name: f"sum({expr}) {cumulative_window}" for name, expr in value_exprs.items()}
    )
    totals = blocks.whole.withColumns(block_running_sums)
    if blocks.cut is not None:
        # Small enough to broadcast: one row per hot-key block, so at most three per shuffle partition.
        block_offsets = broadcast(_compute_block_offsets(blocks.cut, keys, value_exprs))
        hot_key_totals = (
            blocks.cut.withColumns(block_running_sums)
            .join(
                block_offsets,
                F.expr(f"{call('struct', [*keys, BLOCK_COLUMN])} = _place"),
            )
            .withColumns(
                to_column_map(
                    {name: f"{name} + _carried.{name}" for name in value_exprs}
                )
            )
        )
        totals = totals.unionByName(hot_key_totals.drop("_place", "_carried"))
    return totals.drop(BLOCK_COLUMN)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add 1-based row numbers per key, sorted by `order_by`. With no keys, number the whole table."""
    return running_totals(df, keys, order_by, {output_column: "1"})


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, ranked from 1 in `rank_column`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark limits each input partition to `n` rows per
    key before the shuffle. For larger `n`, rows are ranked block by block.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return (
            add_row_numbers(df, keys, order_by, rank_column)
            .filter(f"{rank_column} <= {n}")
            .withColumn(rank_column, F.expr(f"int({rank_column})"))
        )
    return df.selectExpr(
        "*", f"row_number() {over(keys, order_by)} AS {rank_column}"
    ).filter(f"{rank_column} <= {n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the `order_by` columns. Each input partition shuffles at most one row per key."""
    return top_n_per_key(
        df, keys, [f"{name} DESC" for name in order_by], 1, "_age"
    ).drop("_age")


def _compute_block_offsets(
    hot_blocks: DataFrame, keys: Sequence[str], value_exprs: Mapping[str, str]
) -> DataFrame:
    block_totals = hot_blocks.groupBy(*keys, BLOCK_COLUMN).agg(
        *to_aliased_columns(
            {name: f"sum({expr})" for name, expr in value_exprs.items()}
        )
    )
    preceding_window = over(keys, [BLOCK_COLUMN], "UNBOUNDED PRECEDING AND 1 PRECEDING")
    offsets_expr = struct(
        {name: f"coalesce(sum({name}) {preceding_window}, 0)" for name in value_exprs}
    )
    return block_totals.selectExpr(
        f"{call('struct', [*keys, BLOCK_COLUMN])} AS _place",
        f"{offsets_expr} AS _carried",
    )
