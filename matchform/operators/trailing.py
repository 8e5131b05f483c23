"""Exact per-key trailing windows that stay parallel under key skew.

Each hot key is split into contiguous blocks, and each block is padded with copies of the rows just before it.
Standard Spark window functions then run per block, and the overlap rows are dropped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from matchform.functions.sql import over, to_column_map
from matchform.operators.skew import BLOCK_COLUMN, split_hot_keys
from matchform.session import estimate_tasks_for_table


class TrailingWindow:
    """Rows partitioned for window functions with a lookback of at most `max_lookback` rows.

    The `order_by` columns must be unique within a key. `lanes` lists low-cardinality columns, such as home or away,
    that can subpartition a window: each subpartition gets its full lookback, however old its rows are.
    All windows share one shuffle, into `tasks` partitions if specified.

        history = TrailingWindow(events, keys=["user"], order_by=["time", "id"], max_lookback=10)
        history.with_columns({"recent": history.mean("value", 10), "before": history.previous("time")})
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        max_lookback: int,
        lanes: Sequence[str] = (),
        tasks: int | None = None,
    ):
        if max_lookback < 1:
            raise ValueError(
                f"A trailing window needs at least one row, not {max_lookback}"
            )
        self._keys = keys
        self._order = order_by
        self._depth = max_lookback
        self._lanes = lanes
        self._schema = rows.schema
        blocks = split_hot_keys(rows, keys, order_by)
        padded_df = blocks.whole.selectExpr("*", "false AS _borrowed")
        if blocks.cut is not None:
            padded_df = padded_df.union(blocks.cut.selectExpr("*", "false")).union(
                self._lend_to_later_blocks(blocks.cut)
            )
        # Omit a constant block ID: Spark prunes it from window keys but not shuffle keys, causing a second shuffle.
        self._partition = list(keys) if blocks.cut is None else [*keys, BLOCK_COLUMN]
        self._rows = padded_df.repartition(
            tasks or estimate_tasks_for_table(rows), *self._partition
        )

    def preceding(self, window_size: int, *lanes: str) -> str:
        """Build an OVER clause for up to `window_size` preceding rows, subpartitioned by `lanes`."""
        self._require_within_depth(window_size)
        return self._over(lanes, f"{window_size} PRECEDING AND 1 PRECEDING")

    def count(self, window_size: int, *lanes: str) -> str:
        """Build an expression for the number of rows in the `preceding` frame."""
        self._require_within_depth(window_size)
        return f"bigint(least(row_number() {self._over(lanes)} - 1, {window_size}))"

    def mean(
        self, column: str, window_size: int, *lanes: str, with_current: bool = False
    ) -> str:
        """Build a rolling mean expression over up to `window_size` rows; null if the frame is empty.

        The frame ends at the current row if `with_current` is set, and at the previous row otherwise.
        """
        self._require_within_depth(window_size)
        offset = 0 if with_current else 1
        if not isinstance(self._schema[column].dataType, IntegralType):
            return f"avg({column}) {self._over(lanes, f'{offset + window_size - 1} PRECEDING AND {offset} PRECEDING')}"
        # Spark recomputes a sliding frame for every row. For integers, subtracting two running totals is just as exact.
        end_window, start_window = (
            self._over(lanes, f"UNBOUNDED PRECEDING AND {n} PRECEDING")
            for n in (offset, offset + window_size)
        )
        sum_expr = (
            f"sum({column}) {end_window} - coalesce(sum({column}) {start_window}, 0)"
        )
        return f"try_divide({sum_expr}, count({column}) {end_window} - count({column}) {start_window})"

    def previous(self, column: str, *lanes: str) -> str:
        """Build a lag expression for the previous row's value."""
        return f"lag({column}) {self._over(lanes)}"

    def carried_forward(self, column: str, *lanes: str) -> str:
        """Build a forward-fill expression. Within each subpartition, `column` must be always null or never null."""
        return f"last({column}, true) {self._over(lanes, 'UNBOUNDED PRECEDING AND CURRENT ROW')}"

    def with_columns(self, *steps: Mapping[str, str]) -> DataFrame:
        """Return the input rows with each step's columns added. A step may reference columns from earlier steps."""
        df = self._rows
        for columns in steps:
            df = df.withColumns(to_column_map(columns))
        return df.filter("NOT _borrowed").drop(BLOCK_COLUMN, "_borrowed")

    def _require_within_depth(self, window_size: int) -> None:
        if not 1 <= window_size <= self._depth:
            raise ValueError(
                f"A window must hold from 1 to {self._depth} rows, not {window_size}"
            )

    def _over(self, lanes: Sequence[str], rows_between: str | None = None) -> str:
        if not set(lanes) <= set(self._lanes):
            raise ValueError(f"Windows can be narrowed only by {list(self._lanes)}")
        return over([*self._partition, *lanes], self._order, rows_between)

    def _lend_to_later_blocks(self, hot_blocks: DataFrame) -> DataFrame:
        """Replicate each block's last rows into later blocks while they are within their subpartition's lookback."""
        subpartition_keys = [*self._keys, *self._lanes]
        recency_rank = f"row_number() {over([*subpartition_keys, BLOCK_COLUMN], [f'{name} DESC' for name in self._order])}"
        tail_rows = hot_blocks.selectExpr("*", f"{recency_rank} AS _age").filter(
            f"_age <= {self._depth}"
        )
        last_target_block = f"lead({BLOCK_COLUMN}, {self._depth}) {over(subpartition_keys, self._order)}"
        return (
            tail_rows.selectExpr(
                "*", f"max({BLOCK_COLUMN}) {over(self._keys)} AS _last_block"
            )
            .selectExpr("*", f"coalesce({last_target_block}, _last_block) AS _reach")
            .filter(f"_reach > {BLOCK_COLUMN}")
            .withColumns(
                to_column_map(
                    {
                        BLOCK_COLUMN: f"explode(sequence({BLOCK_COLUMN} + 1, _reach))",
                        "_borrowed": "true",
                    }
                )
            )
            .drop("_age", "_last_block", "_reach")
        )
