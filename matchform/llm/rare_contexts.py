"""Executor-side helpers that process the suffix tree branches below the frequent contexts, one shard at a time.

A branch is rooted at a rare context whose parent is frequent. Its tokens are hash-partitioned by that context, so
one shard has all counts for the branch. No branch is a hot key, since its root would then be a frequent context.

A fitted shard maps keys to gains: the change in log10 probability from a parent to its retained child context. Each
context has one backoff gain that applies to all tokens, plus one gain for each word observed after it.
"""

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa

from matchform.llm import words
from matchform.llm.token_shards import (
    Entries,
    HashIndex,
    stable_argsort,
    factorize_hashes,
)

# A (context, word) pair. `state` is the branch's frequent parent; `above` indexes the same word's pair one level up.
PAIR_DTYPE = np.dtype(
    [
        ("context", "<u8"),
        ("word", "<u8"),
        ("count", "<i8"),
        ("above", "<i4"),
        ("state", "<i4"),
        ("level", "<u2"),
    ]
)
GAIN_DTYPE = np.dtype([("key", "<u8"), ("gain", "<i8")])

# The non-token fields of an occurrence.
_POSITION_FIELDS = ("levels", "state", "row")
# Occurrence blob header: record count, compressed field size in bytes, and uncompressed hash size in bytes.
_HEADER = "<3Q"
EMPTY_OCCURRENCES = struct.pack(_HEADER, 0, 0, 0)


def occurrence_dtype(max_depth: int) -> np.dtype:
    """Return the dtype of a token occurrence: word, text row, frequent state, and the `levels` tokens before that."""
    return np.dtype(
        [
            ("word", "<u8"),
            ("older", "<u8", (max_depth,)),
            ("levels", "<u2"),
            ("state", "<i4"),
            ("row", "<u2"),
        ]
    )


def pack(records: np.ndarray) -> bytes:
    """Serialize records into one compressed blob."""
    return records.nbytes.to_bytes(8) + pa.compress(
        records.view(np.uint8), "zstd", asbytes=True
    )


def unpack(
    blobs: pa.ChunkedArray, record_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize blobs into a ragged array of records."""
    bounds = words.lengths_to_bounds(
        np.array(
            [int.from_bytes(item.as_buffer()[:8].to_pybytes()) for item in blobs],
            np.int64,
        )
    )
    data = np.empty(bounds[-1], np.uint8)
    for blob, start, stop in zip(blobs, bounds, bounds[1:]):
        data[start:stop] = np.frombuffer(
            pa.decompress(blob.as_buffer()[8:], int(stop - start), "zstd"), np.uint8
        )
    return data.view(record_type), bounds // record_type.itemsize


def pack_occurrences(
    tokens: np.ndarray,
    state_ids: np.ndarray,
    occurrences: dict[str, np.ndarray],
    bounds: np.ndarray,
    n_states: int,
) -> list[bytes]:
    """Losslessly serialize a ragged array of occurrences into one blob per row. Token fields index into `tokens`.

    Hashes do not compress, so a frequent word is encoded as one of `n_states` state IDs. `state_ids` holds the ID
    for each entry of `tokens`, or -1 for rare words, whose hashes are appended in full.
    """
    token_indices = [occurrences["word"], *occurrences["older"]]
    field_type = _field_type(n_states)
    fields = np.empty(
        (len(token_indices) + len(_POSITION_FIELDS), bounds[-1]), field_type
    )
    state_ids = state_ids.astype(field_type)
    for level, indices in enumerate(token_indices):
        fields[level] = state_ids.take(indices, mode="wrap") * (
            level <= occurrences["levels"]
        )
    for field, name in zip(fields[len(token_indices) :], _POSITION_FIELDS):
        field[:] = occurrences[name]
    # Row indices ascend within a blob, so delta encoding improves compression.
    fields[-1, 1:] = np.diff(fields[-1])
    fields[-1, bounds[:-1]] = occurrences["row"][bounds[:-1]]
    rare_indices = np.flatnonzero(
        np.column_stack(fields[: len(token_indices)] == np.iinfo(field_type).max)
    )
    hashes = tokens.take(
        np.stack(token_indices, axis=1, dtype=np.int32).take(rare_indices), mode="wrap"
    )
    hash_bounds = np.searchsorted(rare_indices, bounds * len(token_indices))
    blobs = []
    for (start, stop), (hash_start, hash_stop) in zip(
        pairwise(bounds.tolist()), pairwise(hash_bounds.tolist())
    ):
        compressed_fields = pa.compress(fields[:, start:stop].ravel(), "zstd")
        header = struct.pack(
            _HEADER, stop - start, len(compressed_fields), 8 * (hash_stop - hash_start)
        )
        blobs.append(
            b"".join(
                [
                    header,
                    compressed_fields,
                    pa.compress(hashes[hash_start:hash_stop], "lz4_raw"),
                ]
            )
        )
    return blobs


def unpack_occurrences(
    blobs: pa.ChunkedArray, max_depth: int, frequent_contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize blobs into a ragged array of occurrences. `frequent_contexts` holds each state's context hash."""
    n_fields = 1 + max_depth + len(_POSITION_FIELDS)
    field_type = _field_type(len(frequent_contexts))
    buffers = (blob.as_buffer() for blob in blobs)
    parts = [
        (*struct.unpack_from(_HEADER, buffer), buffer[struct.calcsize(_HEADER) :])
        for buffer in buffers
    ]
    bounds = words.lengths_to_bounds(np.array([part[0] for part in parts], np.int64))
    fields = np.empty((n_fields, bounds[-1]), field_type)
    hashes = []
    for (count, field_bytes, hash_bytes, data), start in zip(parts, bounds.tolist()):
        if count:
            block = fields[:, start : start + count]
            block[:] = np.frombuffer(
                pa.decompress(data[:field_bytes], block.nbytes, "zstd"), field_type
            ).reshape(block.shape)
            np.add.accumulate(block[-1], out=block[-1])
            hashes.append(pa.decompress(data[field_bytes:], hash_bytes, "lz4_raw"))

    # The position fields together are one token wide, so look up whole records and then overwrite that slot.
    state_ids = np.column_stack(
        [*fields[: -len(_POSITION_FIELDS)], np.zeros(bounds[-1], field_type)]
    ).ravel()
    tokens = frequent_contexts.take(state_ids, mode="clip")
    tokens[np.flatnonzero(state_ids == np.iinfo(field_type).max)] = np.frombuffer(
        b"".join(hashes), np.uint64
    )
    occurrences = tokens.view(occurrence_dtype(max_depth))
    for name, field in zip(_POSITION_FIELDS, fields[-len(_POSITION_FIELDS) :]):
        occurrences[name] = field
    return occurrences, bounds


def pack_gains(gains: np.ndarray) -> bytes:
    """Losslessly serialize a shard's gains into one blob: sorted ascending, delta-encoded and byte-transposed."""
    deltas = gains.take(stable_argsort(gains["gain"] - gains["gain"].min(initial=0)))
    deltas["gain"] = np.diff(deltas["gain"], prepend=0)
    return pack(deltas.view(np.uint8).reshape(-1, GAIN_DTYPE.itemsize).T.ravel())


def unpack_gains(blob: pa.ChunkedArray) -> np.ndarray:
    """Deserialize the gains from a shard's single blob, or return an empty array if it has none."""
    gains = (
        unpack(blob, np.dtype(np.uint8))[0]
        .reshape(GAIN_DTYPE.itemsize, -1)
        .T.ravel()
        .view(GAIN_DTYPE)
    )
    gains["gain"] = np.cumsum(gains["gain"])
    return gains


def count_pairs(
    occurrences: np.ndarray,
    frequent_contexts: np.ndarray,
    min_count: float,
    min_divergence: float,
) -> np.ndarray:
    """Count the (context, word) pairs of every context that could survive pruning, ordered by level and context.

    If no word follows a context twice, its divergence is negative, as is that of every context extending it.
    """
    next_words, states, depths = (
        occurrences[name].copy() for name in ("word", "state", "levels")
    )
    # The sorts are stable, so the tokens within each context stay sorted by word.
    indices = stable_argsort(next_words)
    parents = np.zeros(len(occurrences), np.int32)
    pairs_by_level = [np.zeros(0, PAIR_DTYPE)]
    contexts = frequent_contexts.take(states.take(indices))
    for level in range(depths.max(initial=0)):
        contexts = (
            contexts * words.HASH_MULTIPLIER + occurrences["older"][:, level][indices]
        )
        order = stable_argsort(contexts)
        indices = indices.take(order)
        contexts = contexts.take(order)
        pair_bounds = words.find_run_bounds(contexts, next_words.take(indices))
        context_bounds = words.find_run_bounds(contexts.take(pair_bounds[:-1]))
        totals = np.diff(pair_bounds.take(context_bounds))
        n_distinct = np.diff(context_bounds)
        is_candidate = (totals >= min_count) & (
            (n_distinct < totals) | (min_divergence < 0)
        )

        candidates = np.flatnonzero(np.repeat(is_candidate, n_distinct))
        starts = pair_bounds.take(candidates)
        counts = np.diff(pair_bounds).take(candidates)
        pairs = np.empty(len(candidates), PAIR_DTYPE)
        first_indices = indices.take(starts)
        pairs["context"], pairs["above"], pairs["count"] = (
            contexts.take(starts),
            parents.take(order.take(starts)),
            counts,
        )
        pairs["word"], pairs["state"], pairs["level"] = (
            next_words.take(first_indices),
            states.take(first_indices),
            level,
        )
        bounds = words.lengths_to_bounds(
            counts * (depths.take(first_indices) > level + 1)
        )
        pair_ids = words.get_row_indices(bounds)
        active = (starts - bounds[:-1]).take(pair_ids) + np.arange(len(pair_ids))
        indices = indices.take(active)
        contexts = contexts.take(active)
        parents = sum(map(len, pairs_by_level)) + pair_ids
        pairs_by_level.append(pairs)
    return np.concatenate(
        [level_pairs.view(np.uint8) for level_pairs in pairs_by_level]
    ).view(PAIR_DTYPE)


def top_entries(pairs: np.ndarray, state_type: np.dtype) -> Entries:
    """Return the word and frequent state of each pair at the root of a branch."""
    root_pairs = pairs[: np.count_nonzero(pairs["level"] == 0)]
    hashes, codes = factorize_hashes(root_pairs["word"].copy())
    return Entries(
        hashes,
        codes,
        root_pairs["state"].astype(state_type),
        np.zeros(len(root_pairs), np.int8),
    )


def prune_contexts(
    pairs: np.ndarray,
    top_probs: np.ndarray,
    discount: float,
    min_divergence: float,
    log_unit: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gains of the retained contexts, in multiples of `log_unit`, and the frequent states they extend.

    `top_probs` holds two probabilities for each of `top_entries`: leave-one-out, and including the token itself.
    """
    bounds = words.find_run_bounds(pairs["level"], pairs["context"])
    context_ids = words.get_row_indices(bounds)
    n_distinct = np.diff(bounds)
    totals = words.row_sums(pairs["count"], bounds)
    probs, ratios = np.empty((2, 2, len(pairs)))
    level_slices = [
        slice(*span)
        for span in pairwise(words.find_run_bounds(pairs["level"]).tolist())
    ]
    for level, rows in enumerate(level_slices):
        counts = pairs["count"][rows].copy()
        level_distinct = n_distinct.take(context_ids[rows])
        level_totals = totals.take(context_ids[rows])
        for column, left_out in enumerate((1, 0)):
            parent_probs = (
                probs[column].take(pairs["above"][rows])
                if level
                else top_probs[:, column]
            )
            adjusted_counts = counts - left_out
            backoff_mass = (
                discount * (level_distinct - (adjusted_counts == 0)) * parent_probs
            )
            probs[column, rows] = (
                np.maximum(adjusted_counts - discount, 0) + backoff_mass
            ) / (level_totals - left_out)
            ratios[column, rows] = probs[column, rows] / parent_probs

    retained = (
        np.bincount(context_ids, pairs["count"] * np.log(ratios[0])) >= min_divergence
    )
    for rows in reversed(level_slices[1:]):
        retained[
            context_ids.take(pairs["above"][rows][retained.take(context_ids[rows])])
        ] = True
    starts = bounds[:-1][retained]
    pair_ids = np.flatnonzero(retained.take(context_ids))
    backoff_weights = discount * n_distinct / totals
    gains = np.empty(len(starts) + len(pair_ids), GAIN_DTYPE)
    gains["key"] = np.append(
        pairs["context"][starts],
        _word_keys(pairs["context"][pair_ids], pairs["word"][pair_ids]),
    )
    factors = np.append(
        backoff_weights[retained],
        ratios[1].take(pair_ids) / backoff_weights.take(context_ids.take(pair_ids)),
    )
    gains["gain"] = np.rint(np.log10(factors) / log_unit)
    return gains, np.unique(pairs["state"][starts])


def sum_token_gains(
    occurrences: np.ndarray,
    frequent_contexts: np.ndarray,
    key_index: HashIndex,
    gains: np.ndarray,
) -> np.ndarray:
    """Sum each token's gains from its frequent state down to its longest retained context."""
    indices = np.arange(len(occurrences))
    contexts = frequent_contexts.take(occurrences["state"])
    sums = np.zeros(len(occurrences), np.int64)
    depths = occurrences["levels"].copy()
    next_words = occurrences["word"].copy()
    for level in range(depths.max(initial=0)):
        contexts = (
            contexts * words.HASH_MULTIPLIER + occurrences["older"][:, level][indices]
        )
        context_indices = key_index.get_indexer(contexts)
        active = np.flatnonzero(context_indices >= 0)
        indices = indices.take(active)
        contexts = contexts.take(active)
        pair_indices = key_index.get_indexer(
            _word_keys(contexts, next_words.take(indices))
        )
        sums[indices] += gains.take(context_indices.take(active)) + gains.take(
            pair_indices
        ) * (pair_indices >= 0)
        active = np.flatnonzero(depths.take(indices) > level + 1)
        indices = indices.take(active)
        contexts = contexts.take(active)
    return sums


def _field_type(n_states: int) -> np.dtype:
    return np.promote_types(np.min_scalar_type(n_states), np.uint16)


def _word_keys(contexts: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return words.splitmix64_finalize(contexts) + word_hashes
