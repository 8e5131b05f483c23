"""Shard tokens by word, so that each task sees all the counts for its part of an unbounded vocabulary.

One row per token would make the shuffle many times the size of the text. Instead, one row packs all of a text
block's data for a shard: its distinct `words` and, for each word, a run of (state, value) entries.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from matchform.llm import words

SHARD_ROW_SCHEMA = "shard int, words binary, runs binary, states binary, values binary"

# The hash of the end-of-text token.
END = np.uint64(0x2D06800538D394C2)

# Text is processed in chunks of this size so that the working arrays fit in the CPU cache.
_PIECE_BYTES = 2**18
_BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class Tokens(NamedTuple):
    """Dictionary-encoded texts: a ragged array of `codes` into the sorted 64-bit `hashes` of their distinct tokens."""

    hashes: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def compute_token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array with the 64-bit hashes of each text's ASCII-lowercased words, followed by `END`."""
    # Append a placeholder word for the end token.
    prefix, suffix, space = (
        pa.scalar(value, texts.type) for value in ("", ".".ljust(8), " ")
    )
    data, offsets = words.get_text_bytes(
        pc.binary_join_element_wise(
            prefix, texts, suffix, space, null_handling="replace"
        )
    )
    hashes = [np.zeros(0, np.uint64)]
    lengths = np.empty(len(texts), np.int64)
    for chunk in words.get_block_slices(texts, _PIECE_BYTES):
        chunk_offsets = offsets[chunk.start : chunk.stop + 1]
        chunk_hashes, bounds = _hash_words(
            data[chunk_offsets[0] : chunk_offsets[-1]], chunk_offsets - chunk_offsets[0]
        )
        chunk_hashes[bounds[1:] - 1], lengths[chunk] = END, np.diff(bounds)
        hashes.append(chunk_hashes)
    return np.concatenate(hashes), words.lengths_to_bounds(lengths)


def tokenize_texts(texts: pa.Array) -> Tokens:
    """Tokenize each text into ASCII-lowercased words followed by an end token."""
    hashes, bounds = compute_token_hashes(texts)
    return Tokens(*factorize_hashes(hashes), bounds)


@dataclass(frozen=True)
class Entries:
    """Values keyed by (word, state). `codes` index into the sorted, distinct word `hashes`."""

    hashes: np.ndarray
    codes: np.ndarray
    states: np.ndarray
    values: np.ndarray

    @classmethod
    def from_rows(
        cls, rows: pa.Table, state_type: np.dtype, value_type: type
    ) -> "Entries":
        """Deserialize entries from shard rows, preserving row order."""
        hashes = unpack_binary_column(rows["words"], np.uint64)
        hashes, codes = (
            factorize_hashes(hashes)
            if len(rows) > 1
            else (hashes, np.arange(len(hashes)))
        )
        codes = np.repeat(codes, unpack_binary_column(rows["runs"], np.int32))
        return cls(
            hashes,
            codes,
            unpack_binary_column(rows["states"], state_type),
            unpack_binary_column(rows["values"], value_type),
        )

    def keys(self) -> np.ndarray:
        """Return one integer sort key per entry, ordering by word, then state."""
        return pack_pair_keys(self.codes, self.states)

    def in_order(self) -> "Entries":
        """Return the entries sorted by word, then state."""
        order = argsort_pairs(self.codes, self.states)
        return Entries(
            self.hashes,
            self.codes.take(order),
            self.states.take(order),
            self.values.take(order),
        )

    def summed(self) -> "Entries":
        """Sum the values by (word, state), returning one entry per key in sorted order."""
        entries = self.in_order()
        bounds = words.find_run_bounds(entries.codes, entries.states)
        run_starts = bounds[:-1]
        sums = words.row_sums(entries.values, bounds)
        return Entries(
            self.hashes, entries.codes[run_starts], entries.states[run_starts], sums
        )

    def to_rows(self, n_shards: int) -> dict[str, pa.Array]:
        """Serialize the entries into columns with one row per non-empty shard. The entries must be sorted."""
        run_bounds = words.find_run_bounds(self.codes)
        hashes = self.hashes[self.codes[run_bounds[:-1]]]
        shard_ids = assign_shards(hashes, n_shards)
        shard_bounds = words.find_run_bounds(shard_ids)
        return {
            "shard": pa.array(shard_ids[shard_bounds[:-1]]),
            "words": words.to_binary_array(hashes, shard_bounds),
            "runs": words.to_binary_array(
                np.diff(run_bounds).astype(np.int32), shard_bounds
            ),
            "states": words.to_binary_array(self.states, run_bounds[shard_bounds]),
            "values": words.to_binary_array(self.values, run_bounds[shard_bounds]),
        }


class HashIndex:
    """An index of distinct 64-bit hashes that uses their top bits as slots, about twice as fast as `pd.Index`.

    Hashes that collide on a slot overflow to a regular index. A negative entry marks a slot with collisions.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        slot_bits = len(hashes).bit_length() + 2
        self._hashes = hashes
        self._shift = 64 - slot_bits
        self._slots = np.zeros(1 << slot_bits, np.int32)
        slots = (hashes >> self._shift).view(np.int64)
        indices = np.arange(len(hashes), dtype=np.int32)
        self._slots[slots] = indices
        overflow = np.flatnonzero(self._slots.take(slots) != indices)
        self._slots[slots[overflow]] -= len(hashes)
        self._displaced = pd.Index(hashes[overflow])
        self._displaced_places = np.append(overflow, -1)

    def __len__(self) -> int:
        return len(self._hashes)

    def get_indexer(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each hash in `targets`, or -1 if it is absent."""
        if not len(self):
            return np.full(len(targets), -1)
        indices = self._slots.take((targets >> self._shift).view(np.int64))
        has_collision = indices < 0
        indices = (indices + has_collision * np.int32(len(self))).astype(np.int64)
        is_miss = self._hashes.take(indices) != targets
        indices |= -is_miss.view(np.int8)
        overflow = np.flatnonzero(is_miss & has_collision)
        indices[overflow] = self._displaced_places.take(
            self._displaced.get_indexer(targets.take(overflow))
        )
        return indices


def pack_pair_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Pack each pair of non-negative 32-bit integers into a single sort key."""
    return (major.astype(np.int64, copy=False) << 32) | minor


def argsort_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort pairs of non-negative 32-bit integers."""
    return stable_argsort(
        (major.astype(np.int64, copy=False) << int(minor.max(initial=0)).bit_length())
        | minor
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative 64-bit integers.

    Sorting values is several times as fast as `argsort`, so each key's index is packed into its low bits.
    Keys too wide for that are first sorted by their high bits, and a merge sort quickly finishes the ordering.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 63)
    order = (keys >> dropped_bits).view(np.int64)
    order <<= index_bits
    order |= np.arange(len(keys))
    order.sort()
    order &= (1 << index_bits) - 1
    if dropped_bits and ((keys := keys.take(order))[1:] < keys[:-1]).any():
        return order.take(np.argsort(keys, stable=True))
    return order


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct `hashes` and the index of each input hash among them."""
    codes, distinct = pd.factorize(hashes, size_hint=len(hashes) // 4)
    order = stable_argsort(distinct)
    ranks = np.empty(len(distinct), np.int64)
    ranks[order] = np.arange(len(order))
    return distinct.take(order), ranks.take(codes)


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each hash. Shards are hash ranges, so sorted hashes are also sorted by shard."""
    return (((hashes >> 32) * np.uint64(n_shards)) >> 32).astype(np.int32)


def unpack_binary_column(column: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Unpack a binary column into a flat array of `dtype`, in row order."""
    return words.get_text_bytes(column.combine_chunks())[0].view(dtype)


def find_sorted_indices(sorted_keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in `sorted_keys`, or `len(sorted_keys)` if it is absent."""
    indices = np.searchsorted(sorted_keys, targets)
    return (
        np.where(
            sorted_keys.take(indices, mode="clip") == targets, indices, len(sorted_keys)
        )
        if len(sorted_keys)
        else indices
    )


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the lowercased words in a ragged byte array, reading eight bytes at a time.

    Each text must start with one space and end with seven.
    """
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    # Case-fold a-z to A-Z. Only the space maps to zero, so short words can be zero-padded without ambiguity.
    casefolded = data ^ ((data < ord("A")) | (data > ord("Z"))).view(
        np.uint8
    ) * np.uint8(0x20)
    windows = np.ndarray(len(data) - 8, "<u8", casefolded, offset=1, strides=(1,))
    hashes = words.splitmix64_finalize(
        windows[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
    )

    long_words = np.flatnonzero(lengths > 8)
    ends = ends[long_words]
    lengths = lengths[long_words]
    tail_bounds = words.lengths_to_bounds((lengths - 1) >> 3)
    remaining = words.count_remaining_items(tail_bounds)
    tail_hashes = words.splitmix64_finalize(
        words.splitmix64_finalize(
            windows[np.repeat(ends, np.diff(tail_bounds)) - 8 * remaining]
        )
        + remaining.view(np.uint64)
    )
    sums = words.row_sums(tail_hashes.view(np.int64), tail_bounds) + lengths
    hashes[long_words] = words.splitmix64_finalize(
        hashes[long_words] + sums.view(np.uint64)
    )
    return hashes, np.searchsorted(starts, bounds)
