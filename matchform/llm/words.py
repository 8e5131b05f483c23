"""Vectorised word splitting and hashing over blocks of texts, for use inside Spark tasks.

A ragged array is a flat array plus an offsets array, `bounds`: row `i` is the slice `bounds[i]:bounds[i + 1]`.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BLOCK_BYTES = 4 * 2**20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BYTES_PER_ROW = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """Dictionary-encoded words: a ragged array of `codes` that index into `vocabulary`, with one row per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def get_block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return evenly sized row slices of about `block_bytes` each, to limit a task's memory use."""
    offsets = lengths_to_bounds(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // block_bytes) + 1)
    return [
        slice(start, stop)
        for start, stop in pairwise(
            np.unique(np.searchsorted(offsets, split_points)).tolist()
        )
    ]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks containing about `block_bytes` of `text` each."""
    for batch in batches:
        for block_slice in get_block_slices(batch["text"], block_bytes):
            yield batch[block_slice]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about one block, unless the session already sets a byte limit.

    Spark's default batch of 10,000 documents is buffered several times in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES * 3 // 4)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to one block of texts at a time."""
    limit_arrow_batches(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in get_block_slices(texts, block_bytes):
                yield func(texts[block_slice])
        # Release unused pool memory, since an idle Python worker still counts against executor memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    # Mark the UDF as nondeterministic so the optimiser does not duplicate it in every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def get_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of `texts` as a ragged array, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow array with one byte string per row."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


def locate_words(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words in a ragged byte array with their start and end offsets."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = to_binary_array(
        data[in_word], lengths_to_bounds(ends - starts)
    ).dictionary_encode()
    return (
        Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, bounds),
        ),
        starts,
        ends,
    )


def split_words(texts: pa.Array) -> Words:
    """Split each text into words on ASCII whitespace."""
    return locate_words(*get_text_bytes(texts))[0]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += padded[shift : shift + len(hashes)]
    return splitmix64_finalize(combined)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array bounds."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def get_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each item in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def count_remaining_items(bounds: np.ndarray) -> np.ndarray:
    """Count the items from each position in a ragged array to the end of its row, inclusive."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def row_sums(items: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array."""
    return np.diff(lengths_to_bounds(items)[bounds])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)
