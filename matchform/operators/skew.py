"""Hot key detection and skew mitigation through range partitioning and salting.

Classifying a key as hot only affects how work is partitioned. It never changes a result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import desc, expr

from matchform.functions.sql import call, is_one_of, quote_identifier
from matchform.session import (
    estimate_size_bytes,
    get_shuffle_partitions,
    estimate_tasks_for_table,
)
from matchform.workspace import materialize

BLOCK_COLUMN = "_block"

# Keys with fewer rows than this are never split: planning the split takes longer than processing them in one task.
MIN_HOT_ROWS_SETTING = "spark.matchform.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 50_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_BYTES_PER_ROW = 20


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate for keys that would each fill half a shuffle partition, or None if there are none.

    Key sizes are estimated in one pass over the key columns, which is skipped if the table is too small to have
    a hot key. At most two hashes per shuffle partition are collected, since no more keys can be that large.
    """
    spark = df.sparkSession
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    if estimate_size_bytes(df) < min_hot_rows * _BYTES_PER_ROW:
        return None
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_hot_rows)
    max_hot_keys = 2 * get_shuffle_partitions(spark)
    hash_expr = call("xxhash64", ["0", *map(quote_identifier, keys)])
    observation = Observation()
    top_keys = (
        df.selectExpr(f"{hash_expr} AS fingerprint")
        .sample(sample_fraction, seed=0)
        .groupBy("fingerprint")
        .count()
        .observe(observation, expr("sum(count) AS total"))
        .filter(f"count > {min_hot_rows * sample_fraction}")
        .orderBy(desc("count"))
        .take(max_hot_keys)
    )
    hot_hashes = [
        row["fingerprint"]
        for row in top_keys
        if row["count"] * max_hot_keys > observation.get["total"]
    ]
    return is_one_of(hash_expr, hot_hashes) if hot_hashes else None


@dataclass(frozen=True)
class KeyBlocks:
    """Rows with a block ID in `BLOCK_COLUMN` that is non-decreasing in each key's sort order.

    `whole` holds the non-hot keys, each in a single block. `cut` holds the hot keys, if any, split into a total
    of at most three blocks per shuffle partition.
    """

    whole: DataFrame
    cut: DataFrame | None


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> KeyBlocks:
    """Range-partition each hot key into contiguous blocks by `order_by`, so that windows can run per block.

    `order_by` holds SQL expressions, each of which may end in DESC. `df` is scanned more than once; pass a
    materialized table or a cheap projection of one.
    """
    is_hot = build_hot_key_filter(df, keys)
    if is_hot is None:
        return KeyBlocks(df.selectExpr("*", f"0 AS {BLOCK_COLUMN}"), None)
    partitioned_df = df.filter(is_hot).repartitionByRange(
        estimate_tasks_for_table(df), *keys, *map(_sort_key, order_by)
    )
    # Every job resamples the range boundaries, so materialize the result to keep the block IDs stable.
    hot_blocks = materialize(
        partitioned_df.selectExpr("*", f"spark_partition_id() AS {BLOCK_COLUMN}"),
        "blocks",
    )
    return KeyBlocks(
        df.filter(f"NOT {is_hot}").selectExpr("*", f"0 AS {BLOCK_COLUMN}"), hot_blocks
    )


def skew_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that tolerates skewed join keys in `fact_df`.

    If `dim_df` is within the session's broadcast threshold, Spark is left to broadcast it. Otherwise, hot keys
    in `fact_df` are salted across all partitions and only their rows in `dim_df` are replicated. Both sides must
    have the same join key types.

    If `tasks` is set, `fact_df` is repartitioned by key into that many partitions, regardless of join strategy. This
    bounds the memory use of the join, and of a downstream aggregation that groups by a superset of the join keys.
    """

    def maybe_repartition(df: DataFrame, *columns: str) -> DataFrame:
        return df if tasks is None else df.repartition(tasks, *columns)

    spark = fact_df.sparkSession
    can_broadcast = (
        estimate_size_bytes(dim_df) <= spark._jconf.autoBroadcastJoinThreshold()
    )
    is_hot = None if can_broadcast else build_hot_key_filter(fact_df, keys)
    if is_hot is None:
        return maybe_repartition(fact_df, *keys).join(dim_df, list(keys), how)
    num_salts = get_shuffle_partitions(spark)
    # Unlike a random salt, the partition ID is stable across task retries.
    salted_df = fact_df.selectExpr(
        "*", f"if({is_hot}, spark_partition_id() % {num_salts}, 0) AS _salt"
    )
    replicated_df = dim_df.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return (
        maybe_repartition(salted_df, *keys, "_salt")
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _sort_key(term: str) -> Column:
    expression = expr(term.removesuffix(" DESC"))
    return expression.desc() if term.endswith(" DESC") else expression
