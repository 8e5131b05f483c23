"""Summary statistics, quantiles and histograms of a `value` column, per group. Group keys must not be null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from matchform.functions.numbers import nan_to_null
from matchform.functions.sql import (
    aliased,
    literal,
    to_aliased_columns,
    to_column_map,
    quote_identifier,
    explode_rows,
)
from matchform.operators.running import running_totals
from matchform.operators.skew import skew_join
from matchform.workspace import materialize

# The quantile sketch has a rank error of at most 0.1%. The exact search uses a margin of five times that.
_SKETCH_ACCURACY = 1000
_BRACKET_MARGIN = 5 / _SKETCH_ACCURACY


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    var_name: str,
) -> DataFrame:
    """Unpivot `value_columns` into `var_name` (the source column name) and `value`, converting NaN to null."""
    return df.selectExpr(
        *id_columns,
        explode_rows(
            {var_name: literal(c), "value": nan_to_null(quote_identifier(c))}
            for c in value_columns
        ),
    )


def summarize(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quantiles per group.

    Quantile q is the linearly interpolated value at position q * (n - 1) of the sorted values. The first pass
    brackets it with a sketch. The second only counts the values outside the brackets, so about 1% of the
    values are shuffled per quantile, and no task holds a whole group in memory.
    """
    lower_quantiles = sorted(max(q - _BRACKET_MARGIN, 0.0) for q in quantiles.values())
    upper_quantiles = sorted(min(q + _BRACKET_MARGIN, 1.0) for q in quantiles.values())
    agg_exprs = {
        "present_values": "count(value)",
        "missing_values": "count(*) - count(value)",
        "mean": "avg(value)",
        "std": "if(count(value) > 1 AND min(value) = max(value), 0D, stddev_samp(value))",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "brackets": f"percentile_approx(value, {literal(lower_quantiles + upper_quantiles)}, {_SKETCH_ACCURACY})",
    }
    group_stats = materialize(
        df.groupBy(*keys).agg(*to_aliased_columns(agg_exprs)), "moments"
    )
    snapped_df = _join_group_stats(
        df.filter("value IS NOT NULL"), group_stats, keys
    ).withColumns(to_column_map(_snap_to_brackets(len(quantiles))))
    value_counts = materialize(
        snapped_df.groupBy(*keys, "present_values", "value").count(), "bracketed-values"
    )
    exact_quantiles = (
        running_totals(value_counts, keys, ["value"], {"reached": "count"})
        .groupBy(*keys, "present_values")
        .agg(
            *to_aliased_columns(
                {
                    name: _value_at_position_expr(
                        f"{literal(q)} * (present_values - 1)"
                    )
                    for name, q in quantiles.items()
                }
            )
        )
    )
    columns = [
        "present_values",
        "missing_values",
        "mean",
        "std",
        "min_value",
        *quantiles,
        "max_value",
    ]
    return group_stats.join(
        exact_quantiles, [*keys, "present_values"], "left"
    ).selectExpr(*keys, *columns)


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], num_buckets: int, index_column: str
) -> DataFrame:
    """Estimate the cut points of `num_buckets` equal-frequency buckets per group in one pass, within 0.1% rank error."""
    probabilities = literal([i / num_buckets for i in range(1, num_buckets)])
    agg_exprs = {
        "present_values": "count(*)",
        "estimates": f"percentile_approx(value, {probabilities}, {_SKETCH_ACCURACY})",
    }
    return (
        df.filter("value IS NOT NULL")
        .groupBy(*keys)
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr("*", "posexplode(estimates) AS (step, estimate)")
        .selectExpr(*keys, f"step + 1 AS {index_column}", "present_values", "estimate")
    )


def histogram(df: DataFrame, keys: Sequence[str], num_bins: int) -> DataFrame:
    """Count values in `num_bins` equal-width bins over each group's range, including empty bins.

    Bins include their lower edge, and the last also includes its upper edge. The range of a constant group is
    widened by 0.5 on each side.
    """
    non_null_df = df.filter("value IS NOT NULL")
    margin = "if(min(value) = max(value), 0.5D, 0D)"
    bin_width = f"((high - low) / {num_bins})"
    bound_exprs = {"low": f"min(value) - {margin}", "high": f"max(value) + {margin}"}
    ranges = materialize(
        non_null_df.groupBy(*keys).agg(*to_aliased_columns(bound_exprs)), "ranges"
    )

    def edge_expr(index: str) -> str:
        return f"if({index} >= {num_bins}, high, low + ({index}) * {bin_width})"

    # Floating-point division can put a value on an edge in the wrong bin; search the edges only as a fallback.
    estimated_bin = (
        f"int(least(floor(try_divide(value - low, {bin_width})), {num_bins - 1}))"
    )
    fallback_bin = f"size(filter(sequence(0, {num_bins - 1}), step -> {edge_expr('step')} <= value)) - 1"
    bin_no = f"if({edge_expr('guess')} <= value AND value < {edge_expr('guess + 1')}, guess, {fallback_bin})"
    return (
        _join_group_stats(non_null_df, ranges, keys)
        .selectExpr("*", f"{estimated_bin} AS guess")
        .groupBy(*ranges.columns, *to_aliased_columns({"bin_no": bin_no}))
        .count()
        .groupBy(*ranges.columns)
        .agg(
            *to_aliased_columns(
                {"counts": "map_from_entries(collect_list(struct(bin_no, count)))"}
            )
        )
        .selectExpr("*", f"explode(sequence(0, {num_bins - 1})) AS bin_no")
        .selectExpr(
            *keys,
            "bin_no",
            f"{edge_expr('bin_no')} AS bin_low",
            f"{edge_expr('bin_no + 1')} AS bin_high",
            "coalesce(counts[bin_no], 0) AS count",
        )
    )


def _join_group_stats(
    df: DataFrame, group_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's statistics. With no keys, add the single row of statistics as literals."""
    if keys:
        return skew_join(df, group_stats, keys)
    stats_row = group_stats.first()
    return df.selectExpr(
        "*",
        *aliased(
            {
                c: f"cast({literal(stats_row[c])} AS {dtype})"
                for c, dtype in group_stats.dtypes
            }
        ),
    )


def _snap_to_brackets(num_brackets: int) -> dict[str, str]:
    """Snap values outside the brackets to a bracket edge, preserving sort order and the values inside."""
    when_clauses = [
        f"WHEN value <= brackets[{num_brackets + i}] THEN greatest(value, brackets[{i}])"
        for i in range(num_brackets)
    ]
    is_small_group = f"present_values <= {_SKETCH_ACCURACY}"
    return {
        "value": f"CASE WHEN {is_small_group} THEN value {' '.join(when_clauses)} ELSE element_at(brackets, -1) END"
    }


def _value_at_position_expr(position: str) -> str:
    """Build an aggregate expression that interpolates the sorted values at a fractional, zero-based position."""
    lower, upper = (
        f"min(if(reached > {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"if({lower} = {upper}, {lower}, {lower} + ({position} - floor({position})) * ({upper} - {lower}))"
