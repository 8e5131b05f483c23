"""Word shingling and one-permutation MinHash sketches with LSH banding."""

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from matchform.llm import words


def shingle_set(text: Column | str, shingle_size: int) -> Column:
    """Return the 64-bit hashes of a text's distinct shingles of `shingle_size` words, after ASCII lowercasing.

    A shorter text yields one shingle containing all its words, and a text with no words yields none.
    """

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, bounds = _sorted_shingle_sets(texts, shingle_size)
        return words.to_list_array(shingles.view(np.int64), bounds)

    return words.make_text_udf(compute_shingles, "array<long>")(text)


def sketch(
    text: Column | str, shingle_size: int, num_bands: int, rows_per_band: int
) -> Column:
    """Return a struct of the text's distinct shingle count (`n_shingles`) and its LSH bucket per band (`buckets`).

    Two sets with Jaccard similarity s share a given bucket with probability s ** rows_per_band. An empty set has no
    buckets.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, bounds = _sorted_shingle_sets(texts, shingle_size)
        set_sizes = np.diff(bounds)
        min_hashes = signatures(
            shingles,
            words.lengths_to_bounds(set_sizes[set_sizes > 0]),
            num_bands * rows_per_band,
        )
        buckets = words.hash_windows(min_hashes.ravel(), rows_per_band)[
            ::rows_per_band
        ].reshape(-1, num_bands)
        buckets = (
            (buckets + np.arange(num_bands, dtype=np.uint64)).view(np.int64).ravel()
        )
        columns = [
            set_sizes,
            words.to_list_array(
                buckets, words.lengths_to_bounds(num_bands * (set_sizes > 0))
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "buckets"])

    return words.make_text_udf(
        compute_sketches, "n_shingles long, buckets array<long>"
    )(text)


def signatures(shingles: np.ndarray, bounds: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute a MinHash signature of length `num_bins` for each sorted, non-empty set of hashes.

    The hash itself is the single permutation, and its range is partitioned into bins. Each empty bin probes other
    bins until it finds a filled one to copy, using a per-bin probe sequence shared by all sets (optimal
    densification; Shrivastava, 2017).
    """
    flat_indices = words.get_row_indices(bounds) * num_bins + _bin_index(
        shingles, num_bins
    )
    bin_starts = words.find_run_bounds(flat_indices)[:-1]
    min_hashes = np.zeros((len(bounds) - 1) * num_bins, np.uint64)
    is_filled = np.zeros((len(bounds) - 1) * num_bins, bool)
    min_hashes[flat_indices[bin_starts]], is_filled[flat_indices[bin_starts]] = (
        shingles[bin_starts],
        True,
    )
    empty_bins = np.flatnonzero(~is_filled)
    attempts = count(1)
    while len(empty_bins):
        probes = _bin_index(
            words.splitmix64_finalize(
                np.arange(num_bins, dtype=np.uint64)
                + np.uint64(next(attempts) * num_bins)
            ),
            num_bins,
        )
        source_bins = empty_bins + (probes - np.arange(num_bins))[empty_bins % num_bins]
        found = is_filled[source_bins]
        min_hashes[empty_bins[found]] = min_hashes[source_bins[found]]
        empty_bins = empty_bins[~found]
    return min_hashes.reshape(-1, num_bins)


def _bin_index(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> 32).astype(np.int64) * num_bins) >> 32


def _sorted_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    vocabulary, codes, word_bounds = words.split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's only window does not overlap the next text.
    positions = np.arange(len(codes)) + (shingle_size - 1) * words.get_row_indices(
        word_bounds
    )
    padded_hashes = np.zeros(len(codes) + (shingle_size - 1) * len(texts), np.uint64)
    padded_hashes[positions] = words.hash_strings(vocabulary)[codes]
    is_start = words.count_remaining_items(word_bounds) >= shingle_size
    is_start[word_bounds[:-1][np.diff(word_bounds) > 0]] = True
    shingles = words.hash_windows(padded_hashes, shingle_size)[positions[is_start]]
    bounds = words.lengths_to_bounds(is_start)[word_bounds]
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    distinct_indices = words.find_run_bounds(shingles, words.get_row_indices(bounds))[
        :-1
    ]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)
