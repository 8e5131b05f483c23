"""Conversion of feature rows into binned training examples for the tree learners."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchform.features.matrix import feature_values, row_key
from matchform.functions.sql import call, case_when, literal, over
from matchform.operators.sampling import POISSON_CUMULATIVE, seeded_hash_expr
from matchform.operators.skew import skew_join
from matchform.vocabulary import OUTCOMES
from matchform.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

NUM_CLASSES = len(OUTCOMES)

# A binned example uses one byte per bin index and two bytes for its label.
MAX_BINS = 2**8
MAX_CLASSES = 2**16

# Default cap on a tree model's training rows, which bounds model size and training cost.
MAX_TRAINING_ROWS = 50_000

_FLOAT32_MAX = float(np.finfo(np.float32).max)
_ROWS_PER_BLOCK = 8192


def label_index(classes: Sequence[str] = OUTCOMES) -> str:
    """Build an expression for the index of `outcome` in `classes`. An unknown outcome fails the job."""
    index_expr = case_when(
        "outcome", {label: index for index, label in enumerate(classes)}
    )
    return f"coalesce({index_expr}, raise_error(concat_ws(' ', 'Cannot learn from the outcome', outcome)))"


def feature_array_expr(features: Sequence[str]) -> str:
    """Build an array expression of finite float32 features, so that floating-point noise cannot change a split."""
    lower_bound = literal(-_FLOAT32_MAX)
    upper_bound = literal(_FLOAT32_MAX)
    values = feature_values(features).values()
    return call(
        "array",
        [
            f"float(least(greatest({value}, {lower_bound}), {upper_bound}))"
            for value in values
        ],
    )


def build_training_blocks(
    df: DataFrame,
    features: Sequence[str],
    num_bins: int,
    max_rows: int,
    seed: int,
    group: str = "''",
    classes: Sequence[str] = OUTCOMES,
) -> tuple[DataFrame, int]:
    """Return each group's training rows as materialized blocks of binned `examples`, plus the total row count.

    Each block also records its `group` and the group's `size`. One block per group holds the bin `edges`, which
    are computed from all of the group's training rows.
    """
    examples = df.selectExpr(
        f"{group} AS group",
        f"bigint({row_key(df)}) AS id",
        f"{label_index(classes)} AS label",
        f"{feature_array_expr(features)} AS values",
    )
    examples, row_count = materialize_with_count(
        examples.filter("group IS NOT NULL"), "examples"
    )
    if row_count > max_rows:
        examples = stratified_sample(examples, max_rows, seed)

    def bin_group(group_table: pa.Table) -> pa.Table:
        values = to_matrix(group_table["values"].combine_chunks())
        edges = np.array([compute_bin_edges(column, num_bins) for column in values.T])
        binned = np.empty(len(group_table), get_binned_dtype(len(edges)))
        binned["id"], binned["label"], binned["bins"] = (
            group_table["id"],
            group_table["label"],
            assign_bins(values, edges),
        )
        metadata = {
            "group": group_table["group"][0].as_py(),
            "size": len(group_table),
            "edges": None,
        }
        chunks = np.split(
            binned, range(_ROWS_PER_BLOCK, len(group_table), _ROWS_PER_BLOCK)
        )
        blocks = [metadata | {"examples": chunk.tobytes()} for chunk in chunks]
        return pa.Table.from_pylist(
            [blocks[0] | {"edges": edges.tobytes()}, *blocks[1:]]
        )

    blocks = examples.groupBy("group").applyInArrow(
        bin_group, "group string, size long, edges binary, examples binary"
    )
    blocks, metrics = materialize_with_metrics(
        blocks, "binned-examples", {"rows": "sum(if(edges IS NULL, 0, size))"}
    )
    return blocks, metrics["rows"] or 0


def stratified_sample(examples: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Draw a seeded sample with each class's proportional share of `max_rows` per group (rounded down, minimum 1)."""
    quota_expr = (
        f"greatest(1, count * {max_rows} DIV sum(count) {over(['group'])}) AS quota"
    )
    quotas = materialize(
        examples.groupBy("group", "label").count().selectExpr("*", quota_expr), "quotas"
    )
    hash_expr = seeded_hash_expr("id", seed, "training")
    # Only the lowest hashes are sampled, so drop the rest before the shuffle. The margin is over ten standard deviations.
    is_candidate = f"{hash_expr} / {literal(2.0**64)} + 0.5 <= (quota + 10 * sqrt(quota) + 100) / count"
    ranked_df = (
        skew_join(examples, quotas, ["group", "label"])
        .filter(is_candidate)
        .selectExpr(
            "*", f"row_number() {over(['group', 'label'], [hash_expr])} AS place"
        )
    )
    return ranked_df.filter("place <= quota").select(*examples.columns)


def compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute `num_bins` upper bin edges at midpoints between adjacent values, padded with infinity.

    With at most `num_bins` distinct values, each gets its own bin. Otherwise values are binned by midrank, so that
    a very frequent value still gets its own bin.
    """
    distinct, counts = np.unique(values, return_counts=True)
    bin_indices = (
        np.arange(len(counts))
        if len(counts) <= num_bins
        else (counts.cumsum() - counts / 2) * num_bins // len(values)
    )
    boundary_indices = np.flatnonzero(np.diff(bin_indices))
    low = distinct[boundary_indices]
    high = distinct[boundary_indices + 1]
    edges = np.full(num_bins, np.inf, "<f4")
    midpoints = low / 2 + high / 2
    edges[: len(boundary_indices)] = np.where(
        (low <= midpoints) & (midpoints < high), midpoints, low
    )
    return edges


def get_binned_dtype(num_features: int) -> np.dtype:
    """Return the structured dtype of one binned example."""
    return np.dtype([("id", "<i8"), ("label", "<u2"), ("bins", "u1", (num_features,))])


def to_matrix(values: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix."""
    return values.flatten().to_numpy().reshape(len(values), -1)


def assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value to the index of its feature's first bin edge that is greater than or equal to it."""
    return np.column_stack(
        [np.searchsorted(e, column) for e, column in zip(edges, values.T)]
    ).astype(np.uint8)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def uniform_draws(ids: np.ndarray, seed: int, stream: int) -> np.ndarray:
    """Return a deterministic uniform value in [0, 1) for each id, independent of partitioning."""
    offset = np.random.SeedSequence([seed, stream]).generate_state(1, np.uint64)
    return (
        splitmix64(ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + offset)
        >> np.uint64(11)
    ) / 2.0**53


def bootstrap_weights(ids: np.ndarray, seed: int, tree_index: int) -> np.ndarray:
    """Return each row's weight in a tree's bootstrap sample: a Poisson(1) count capped at 15."""
    return np.searchsorted(POISSON_CUMULATIVE, uniform_draws(ids, seed, tree_index))
