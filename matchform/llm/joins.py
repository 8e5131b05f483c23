"""Helpers for joining a small table to a large document table without shuffling unmatched documents."""

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    sha2,
    struct,
    unhex,
)

from matchform.functions.sql import call, require_columns

ROW = "row"

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 2**20


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls replaced by empty strings, and any `extra_columns`."""
    require_columns(docs, ["doc_id", "text"], "document table")
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def pack_row() -> Column:
    """Pack all columns into the `ROW` struct to avoid name collisions with an operator's internal columns."""
    return struct("*").alias(ROW)


def unpack_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the `ROW` struct and append `new_columns`, replacing any existing columns with the same names."""
    temp_column = f"results_{uuid.uuid4().hex}"
    unpacked = df.select(
        f"{ROW}.*",
        struct(*(value.alias(name) for name, value in new_columns.items())).alias(
            temp_column
        ),
    )
    return unpacked.withColumns(
        {name: col(temp_column)[name] for name in new_columns}
    ).drop(temp_column)


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of `text`."""
    return unhex(sha2("text", 256))


def bloom_filter_rows(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Pre-filter `df` to the rows whose keys may be in `lookup_df`, without shuffling `df`.

    Uses a fixed-size broadcast Bloom filter with no false negatives. The false positive rate is 1% at three million
    keys and grows with more, so an exact join must follow. Key types must match on both sides.
    """
    return (
        _flag_bloom_matches(df, lookup_df, join_keys).filter("_likely").drop("_likely")
    )


def bloom_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join, shuffling only the rows of `df` that pass a Bloom filter.

    Both sides are read twice, so `lookup_df` should be materialized. This also leaves a plain shuffle on each side
    of the join, which lets adaptive query execution split skewed partitions.
    """
    flagged = _flag_bloom_matches(df, lookup_df, join_keys)
    right_df = lookup_df.withColumnsRenamed(
        {key: f"_partner_{key}" for key in join_keys}
    )
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(f"_partner_{key}")) for key in join_keys)
    )
    joined = flagged.filter("_likely").join(right_df, join_condition, "left")
    combined = joined.unionByName(
        flagged.filter("NOT _likely"), allowMissingColumns=True
    )
    return combined.drop("_likely", *(f"_partner_{key}" for key in join_keys))


def _flag_bloom_matches(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    hash_expr = f"{call('xxhash64', join_keys)} AS _hash"
    word_index = f"pmod(_hash >> 12, {_BLOOM_FILTER_WORDS})"
    bitmask = "(shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int((_hash >> 6) & 63)))"
    bloom_filter = (
        lookup_df.selectExpr(hash_expr)
        .groupBy(expr(f"{word_index} AS _word"))
        .agg(expr(f"bit_or({bitmask}) AS _bits"))
    )
    return (
        df.selectExpr("*", hash_expr)
        .join(broadcast(bloom_filter), expr(f"{word_index} = _word"), "left")
        .withColumn("_likely", expr(f"(coalesce(_bits, 0L) & {bitmask}) = {bitmask}"))
        .drop("_hash", "_word", "_bits")
    )
