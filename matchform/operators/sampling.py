"""Deterministic sampling and splitting by key hash, independent of row order and partitioning."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from matchform.functions.sql import case_when, literal
from matchform.operators.running import top_n_per_key, add_row_numbers

# The search for a class's test threshold narrows the hash range by 12 bits per pass. It collects the full
# hashes once at most 2**12 candidates remain.
_HASH_BITS = 64
_BITS_PER_PASS = 12

# The Poisson(1) CDF at 0, 1, ... 14.
POISSON_CUMULATIVE = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(15))
)


def seeded_hash_expr(key: str, seed: int, namespace: str) -> str:
    """Build a seeded bigint hash expression for a bigint key. Keys never collide; namespaces are independent."""
    return f"xxhash64({literal(f'{namespace}:{seed}')}, bigint({key}))"


def poisson_count_expr(number: str) -> str:
    """Build an expression that maps a uniform 64-bit integer to a Poisson(1) count, used as a bootstrap weight."""
    thresholds = [
        int((probability - 0.5) * 2**_HASH_BITS) for probability in POISSON_CUMULATIVE
    ]
    when_clauses = " ".join(
        f"WHEN {number} < {threshold}L THEN {count}"
        for count, threshold in enumerate(thresholds)
    )
    return f"CASE {when_clauses} ELSE {len(thresholds)} END"


def sample_rows(
    rows: DataFrame,
    key: str,
    count: int,
    seed: int,
    by: Sequence[str] = (),
    name: str = "example_no",
) -> DataFrame:
    """Sample exactly `count` rows per group without replacement, or all rows if the group has fewer."""
    return top_n_per_key(rows, by, [seeded_hash_expr(key, seed, "sample")], count, name)


def allocate_class_quotas(
    class_sizes: Mapping[str, int], test_share: float
) -> dict[str, int]:
    """Allocate ceil(test_share * n) test rows by the largest remainder method, breaking ties by class name."""
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    total = sum(class_sizes.values())
    test_size = math.ceil(Fraction(str(test_share)) * total)
    quotas = {label: test_size * size // total for label, size in class_sizes.items()}
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(test_size * class_sizes[label] % total), label),
    )
    for label in labels_by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    rows: DataFrame, key: str, label: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a `split` column (train or test) so that each class has exactly its quota of test rows.

    The test rows of each class are those with the lowest key hashes. The threshold is found by counting, so
    the table is neither sorted nor shuffled. `key` must be a unique integer, and `label` must not be null.
    """
    hash_expr = seeded_hash_expr(key, seed, "split")
    thresholds = _find_test_thresholds(
        rows.selectExpr(f"{label} AS label", f"{hash_expr} AS number"), test_share
    )
    return rows.withColumn(
        "split",
        expr(f"if({hash_expr} <= {case_when(label, thresholds)}, 'test', 'train')"),
    )


def stratified_folds(
    rows: DataFrame, key: str, label: str, num_folds: int, seed: int = 42
) -> DataFrame:
    """Add a zero-based `fold` column, assigned round-robin within each class."""
    numbered_df = add_row_numbers(
        rows, [label], [seeded_hash_expr(key, seed, "fold")], "fold"
    )
    return numbered_df.withColumn("fold", expr(f"int(fold % {num_folds})"))


def _find_test_thresholds(hashes_df: DataFrame, test_share: float) -> dict[str, int]:
    """Find the k-th smallest hash of each class with a nonzero test quota k, using radix selection."""
    shift = _HASH_BITS - _BITS_PER_PASS
    counts = _count_prefixes(hashes_df, shift)
    quotas = allocate_class_quotas(
        {label: sum(prefix_counts.values()) for label, prefix_counts in counts.items()},
        test_share,
    )
    target_ranks = {label: quota for label, quota in quotas.items() if quota}
    prefixes = {}
    while target_ranks:
        for label, rank in target_ranks.items():
            prefixes[label], target_ranks[label] = _find_prefix_for_rank(
                counts[label], rank
            )
        if shift == 0:
            break
        candidates = hashes_df.filter(
            f"shiftright(number, {shift}) = {case_when('label', prefixes)}"
        )
        max_candidates = max(
            counts[label][prefix] for label, prefix in prefixes.items()
        )
        shift = (
            0
            if max_candidates <= 2**_BITS_PER_PASS
            else max(0, shift - _BITS_PER_PASS)
        )
        counts = _count_prefixes(candidates, shift)
    return prefixes


def _count_prefixes(hashes_df: DataFrame, shift: int) -> dict[str, dict[int, int]]:
    counts = defaultdict(dict)
    for label, prefix, row_count in (
        hashes_df.groupBy("label", shiftright("number", shift)).count().collect()
    ):
        counts[label][prefix] = row_count
    return counts


def _find_prefix_for_rank(
    prefix_counts: Mapping[int, int], rank: int
) -> tuple[int, int]:
    """Return the prefix of the hash at ascending `rank`, and that hash's rank within the prefix."""
    for prefix in sorted(prefix_counts):
        if rank <= prefix_counts[prefix]:
            return prefix, rank
        rank -= prefix_counts[prefix]
    raise RuntimeError("The rows changed while they were being split")
