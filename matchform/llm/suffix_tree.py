"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A node, or state, is a context: the few tokens before the one to predict. Its parent is the same context without
its oldest token, and the root is the empty context. Fitting has four steps, each over all the training text:

1. Find the frequent contexts, which precede at least a given fraction of the tokens. That fraction bounds the size
   of this top part of the tree, which is broadcast.
2. Count the next tokens of each frequent context. These counts and the vocabulary grow with the corpus, so they
   are kept in a table sharded by word.
3. Count all other contexts in a table sharded by context; see `rare_contexts`.
4. Retain the contexts whose next-token distribution diverges enough from their parent's, and their ancestors.

Scoring shuffles each token, with the longest retained frequent context before it, to its word's shard. The token is
also sent to its context's shard, which computes the score adjustment (gain) from the longer, rare contexts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, xxhash64

from matchform.llm import rare_contexts, words
from matchform.llm.joins import select_texts
from matchform.llm.token_shards import (
    END,
    SHARD_ROW_SCHEMA,
    Entries,
    HashIndex,
    Tokens,
    find_sorted_indices,
    unpack_binary_column,
    stable_argsort,
    pack_pair_keys,
    argsort_pairs,
    assign_shards,
    compute_token_hashes,
    tokenize_texts,
)
from matchform.session import (
    get_parallelism,
    session_defaults,
    estimate_tasks_for_table,
)
from matchform.workspace import materialize, materialize_result, temporary_scratch

_TOKENS_PER_SHARD = 2_000_000
_TOKENS_PER_RARE_SHARD = 600_000
_BLOCK_BYTES = 6 * 2**20

# A token with its context is several times its size in the text, so the shuffle is split into this many waves.
_WAVES = 3

# Log probabilities are summed as integer multiples of this unit, so the sums do not depend on partitioning.
_LOG_UNIT = 2.0**-34
_SUMS = ("unknown", "base", "model")
_TEXTS_SCHEMA = "block long, doc_ids array<long>, text_hashes array<long>"
_BLOCK_SCHEMA = f"{_TEXTS_SCHEMA}, lengths array<long>"
_PAYLOAD_SCHEMA = "branches int, parcel binary"
_SURPLUS = ("depth", "context", "parent", "surplus")

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_COMPRESSION_CONFIG = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class Tree:
    """The frequent contexts, root first and parents before children, with one array entry per state.

    `totals` counts the tokens that followed each context, and `kinds` the distinct ones. Each context uses absolute
    discounting: it subtracts `discount` from each count and redistributes that mass by its parent's distribution.
    The root uses add-one smoothing and reserves one pseudocount for unknown words.
    """

    contexts: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    retained: np.ndarray
    discount: float
    totals: np.ndarray | None = None
    kinds: np.ndarray | None = None

    @property
    def state_type(self) -> np.dtype:
        """The smallest integer dtype that can hold a state."""
        return np.min_scalar_type(len(self.contexts))

    def longest_states(self, tokens: Tokens) -> np.ndarray:
        """Return the state of the longest retained context before each token."""
        retained = np.flatnonzero(self.retained)
        index = HashIndex(self.contexts[retained])
        states = np.zeros(len(tokens.codes), self.state_type)
        walk = _ContextWalk(tokens.hashes.take(tokens.codes))
        for _ in range(self.depths[retained].max()):
            indices = index.get_indexer(walk.contexts)
            matched = np.flatnonzero(indices >= 0)
            states[walk.positions.take(matched)] = retained.take(indices.take(matched))
            walk.lengthen(indices >= 0)
        return states

    def counts(self, rows: pa.Table) -> Entries:
        """Deserialize shard rows into next-token counts per word and context."""
        return Entries.from_rows(rows, self.state_type, np.int64)

    def with_ancestors(self, counts: Entries) -> Entries:
        """Roll up counts recorded under each token's longest context to include all of its ancestors."""
        levels = [(counts.codes, counts.states, counts.values)]
        while len(non_root := np.flatnonzero(levels[-1][1] > 0)):
            codes, states, values = (column.take(non_root) for column in levels[-1])
            levels.append(
                (codes, self.parents.take(states).astype(self.state_type), values)
            )
        return Entries(counts.hashes, *map(np.concatenate, zip(*levels))).summed()

    def sizes(self, counts: Entries) -> dict[str, np.ndarray]:
        """Compute one shard's contribution to `totals` and `kinds`."""
        count_by_state = partial(
            np.bincount, counts.states, minlength=len(self.contexts)
        )
        return {
            "totals": count_by_state(weights=counts.values),
            "kinds": count_by_state(),
        }

    def divergences(self, counts: Entries) -> dict[str, np.ndarray]:
        """Compute one shard's contribution to each context's count-weighted KL divergence from its parent, in nats.

        Uses leave-one-out probabilities. Otherwise every context would appear to diverge, since most words follow
        it only once.
        """
        parent_indices = self.above(counts)
        probs = self.chances(counts, parent_indices, left_out=1)
        terms = counts.values * np.log(probs / probs[parent_indices])
        return {"divergence": np.bincount(counts.states, terms, len(self.contexts))}

    def above(self, counts: Entries) -> np.ndarray:
        """For each count, return the index of the same word's count under the parent. The root is its own parent."""
        parents = self.parents.take(counts.states)
        parent_indices = np.flatnonzero(counts.states == 0).take(counts.codes)
        deep_entries = np.flatnonzero(parents > 0)
        parent_indices[deep_entries] = np.searchsorted(
            counts.keys(),
            pack_pair_keys(counts.codes[deep_entries], parents[deep_entries]),
        )
        return parent_indices

    def chances(
        self, counts: Entries, parent_indices: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        """Return P(word | state) for each count, with `left_out` (0 or 1) of its occurrences held out."""
        probs = (counts.values + (1 - left_out)) / (
            self.totals[0] + self.kinds[0] + 1 - left_out
        )
        depths = (
            (self.depths * (self.totals > left_out))
            .astype(np.int32)
            .take(counts.states)
        )
        for depth in range(1, self.depths.max() + 1):
            level = np.flatnonzero(depths == depth)
            states = counts.states[level].astype(np.int64)
            adjusted_counts = counts.values[level] - left_out
            backoff_mass = (
                self.discount
                * (self.kinds[states] - (adjusted_counts == 0))
                * probs[parent_indices[level]]
            )
            probs[level] = (
                np.maximum(adjusted_counts - self.discount, 0) + backoff_mass
            ) / (self.totals[states] - left_out)
        return probs

    def predictor(
        self, counts: Entries
    ) -> Callable[[Entries], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Build a function that returns each token's out-of-vocabulary flag, root probability and state probability."""
        keys = counts.keys()
        unknown_index = len(counts.codes)
        probs = np.append(
            self.chances(counts, self.above(counts)),
            1 / (self.totals[0] + self.kinds[0] + 1),
        )
        root_entries = np.append(np.flatnonzero(counts.states == 0), unknown_index)

        def predict(tokens: Entries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            codes = find_sorted_indices(counts.hashes, tokens.hashes).take(tokens.codes)
            pending = np.flatnonzero(tokens.states > 0)
            root_indices = root_entries.take(codes)
            states = tokens.states[pending]
            backoff_weights = np.ones(len(codes))
            indices = root_indices.copy()
            # Back off only as far as the first context in which the word was observed.
            while len(pending):
                matches = find_sorted_indices(
                    keys, pack_pair_keys(codes[pending], states)
                )
                unmatched = np.flatnonzero(matches == unknown_index)
                indices[pending] = matches
                pending = pending[unmatched]
                states = states[unmatched].astype(np.int64)
                indices[pending] = root_indices[pending]
                backoff_weights[pending] *= (
                    self.discount * self.kinds[states] / self.totals[states]
                )
                states = self.parents[states]
                pending = pending[states > 0]
                states = states[states > 0]
            return (
                root_indices == unknown_index,
                probs.take(root_indices),
                backoff_weights * probs.take(indices),
            )

        return predict


@dataclass(frozen=True)
class Wave:
    """One of `_WAVES` sets of rare-context branches, in `shards` shards. Only states marked in `forks` have branches."""

    number: int
    shards: int
    max_depth: int
    forks: np.ndarray

    def parcels(
        self, frequent_index: HashIndex | pd.Index, texts: pa.Array
    ) -> dict[str, list]:
        """Serialize the tokens of `texts` that belong to this wave's branches into one payload per shard."""
        tokens, text_bounds = compute_token_hashes(texts)
        # A single-word context has the same hash as the word.
        word_states = frequent_index.get_indexer(tokens)
        # A branch's tokens share the preceding token and, if that is frequent, one more. These determine the wave.
        wave_keys = tokens + np.roll(tokens, 1) * (word_states >= 0)
        positions = np.flatnonzero(
            np.roll(assign_shards(wave_keys, _WAVES) == self.number, 1)
        )
        walk = _ContextWalk(tokens, positions)
        active = np.arange(len(positions))
        matches = word_states.take(positions - 1)
        branch_roots, (states, depths) = walk.contexts.copy(), np.zeros(
            (2, len(positions)), np.int32
        )
        for depth in range(1, self.max_depth + 1):
            matched = np.flatnonzero(matches >= 0)
            matched_tokens = active.take(matched)
            states[matched_tokens], depths[matched_tokens] = (
                matches.take(matched),
                depth,
            )
            if depth < self.max_depth:
                active = active.take(walk.lengthen(matches >= 0))
                branch_roots[active], matches = (
                    walk.contexts,
                    frequent_index.get_indexer(walk.contexts),
                )

        rows = words.get_row_indices(np.searchsorted(positions, text_bounds))
        shard_ids = assign_shards(branch_roots << 32, self.shards)
        levels = (
            np.minimum(positions - text_bounds.take(rows) + 1, self.max_depth) - depths
        )
        order = np.flatnonzero((levels > 0) & self.forks.take(states))
        order = order.take(
            np.argsort(
                shard_ids.take(order).astype(np.min_scalar_type(self.shards)),
                stable=True,
            )
        )
        positions = positions.take(order)
        shard_ids = shard_ids.take(order) + self.number * self.shards
        occurrences = {
            "word": positions,
            "older": positions
            - depths.take(order)
            - np.arange(1, self.max_depth + 1)[:, None],
            "levels": levels.astype(np.uint16).take(order),
            "state": states.take(order),
            "row": rows.astype(np.uint16).take(order),
        }
        bounds = words.find_run_bounds(shard_ids)
        payloads = rare_contexts.pack_occurrences(
            tokens, word_states, occurrences, bounds, len(frequent_index)
        )
        return {"branches": shard_ids[bounds[:-1]].tolist(), "parcel": payloads}


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model: the frequent contexts, their next-token counts, and the number of salt buckets per count shard.

    `branches` holds the rest of the tree, as one table of gains per wave.
    """

    tree: Tree
    counts: DataFrame
    salts: np.ndarray
    branches: list[tuple[Wave, DataFrame]]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per document: `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

        The tokens are the ASCII-lowercased words plus an end token, so a null or empty text has one token.
        `n_known` of them occur among the `train_tokens`. `score` is the log10 probability of the text under the
        tree, and `base_score` under the root alone. Each row is scored independently, regardless of its `doc_id`.
        """
        salts = self.salts * max(1, estimate_tasks_for_table(docs) // len(self.salts))
        # Sorting makes the blocks deterministic, so a retried task produces exactly the same output.
        texts = (
            select_texts(docs)
            .sortWithinPartitions("doc_id", "text")
            .withColumn("text_hash", xxhash64("text"))
        )
        requests = texts.mapInArrow(
            partial(_build_shard_requests, self.tree, salts),
            f"{SHARD_ROW_SCHEMA}, salt int, {_BLOCK_SCHEMA}",
        )
        partial_scores = (
            requests.groupBy("shard", "salt")
            .cogroup(_replicate_by_salt(self.counts, salts).groupBy("shard", "salt"))
            .applyInArrow(
                _make_shard_scorer(self.tree),
                ", ".join(
                    [_BLOCK_SCHEMA, *(f"{name} binary" for name in ("rows", *_SUMS))]
                ),
            )
        )
        schema = "doc_id long, text_hash long, n_tokens long, n_known long, base_score double, score double"
        scores = partial_scores.groupBy("block").applyInArrow(
            _sum_partial_scores, schema
        )
        if self.branches:
            with session_defaults(docs.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
                wave_gains = [
                    materialize(
                        _text_gains(texts, self.tree.contexts, *fitted_wave),
                        "text-gains",
                    )
                    for fitted_wave in self.branches
                ]
            gains = (
                reduce(DataFrame.union, wave_gains)
                .groupBy("id", "hash")
                .agg(F.sum("gain").alias("gain"))
            )
            scores = scores.join(
                materialize(gains, "gains"),
                expr("doc_id <=> id AND text_hash = hash"),
                "left",
            )
            scores = scores.withColumn("score", col("score") + col("gain") * _LOG_UNIT)
        train_tokens = lit(int(self.tree.totals[0])).cast("long").alias("train_tokens")
        return scores.select(
            "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
        )


def fit_suffix_tree(
    docs: DataFrame,
    *,
    max_depth: int = 4,
    min_share: float = 0.0,
    min_divergence: float = 2.0,
    discount: float = 0.9,
    broadcast_share: float = 1e-5,
) -> SuffixTreeModel:
    """Fit a suffix tree to all texts in `docs`, without deduplicating rows.

    A context of up to `max_depth` tokens is retained if it precedes at least two tokens and `min_share` of all tokens,
    and if that count times its divergence from its parent reaches `min_divergence` nats. The start of a text is
    also a context. Words are identified by 64-bit hashes. If `docs` is empty, every token has probability 1.

    Contexts that precede `broadcast_share` of all tokens are broadcast. This does not affect which are retained.
    """
    if (
        max_depth < 0
        or not 0 <= min_share <= 1
        or not 0 < broadcast_share <= 1
        or not 0 < discount < 1
    ):
        raise ValueError(
            "The depth must not be negative, and the shares and the discount must lie between 0 and 1"
        )
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    words.limit_arrow_batches(spark)
    with session_defaults(spark, _SHUFFLE_CLEANUP_CONFIG | _COMPRESSION_CONFIG):
        tree, count_lower_bounds = _frequent_contexts(
            texts, max_depth, broadcast_share, discount
        )
        # Salt shards skewed by very frequent words, with one bucket per multiple of the average shard load.
        n_shards = get_parallelism(
            spark, int(count_lower_bounds[0]) // _TOKENS_PER_SHARD
        )
        is_word = tree.depths == 1
        shard_loads = np.bincount(
            assign_shards(tree.contexts[is_word], n_shards),
            count_lower_bounds[is_word],
            n_shards,
        )
        salts = np.maximum(
            1, shard_loads * n_shards // max(1, count_lower_bounds[0])
        ).astype(np.int32)
        counts = materialize(_next_token_counts(texts, tree, salts), "next-tokens")

    tree = replace(
        tree, **_sum_over_shards(counts, tree, tree.sizes, ["totals", "kinds"])
    )
    divergence = _sum_over_shards(counts, tree, tree.divergences, ["divergence"])[
        "divergence"
    ]
    min_count = max(2, min_share * tree.totals[0])
    branches = []
    retained = (divergence >= min_divergence) & (tree.totals >= min_count)
    retained[0] = True
    n_rare_shards = get_parallelism(
        spark, int(tree.totals[0]) // (_WAVES * _TOKENS_PER_RARE_SHARD)
    )
    for wave_number in range(_WAVES):
        wave = Wave(wave_number, n_rare_shards, max_depth, np.ones(len(retained), bool))
        fit_wave = partial(
            _fit_branches, texts, tree, counts, salts, wave, min_count, min_divergence
        )
        with session_defaults(spark, _SHUFFLE_CLEANUP_CONFIG):
            gains = materialize_result(spark, fit_wave, "branches")
        has_branches = np.zeros(len(retained), bool)
        has_branches[
            gains.select(explode("forks")).distinct().toArrow()[0].to_numpy()
        ] = True
        if has_branches.any():
            retained |= has_branches
            branches.append((replace(wave, forks=has_branches), gains.drop("forks")))
    for _ in range(max_depth):
        retained[tree.parents[retained]] = True
    return SuffixTreeModel(replace(tree, retained=retained), counts, salts, branches)


class _ContextWalk:
    """Hashes successively longer contexts of a block's tokens, tracking only the positions that are still active."""

    def __init__(self, tokens: np.ndarray, positions: np.ndarray | None = None) -> None:
        self._tokens, self._depth = tokens, 1
        self.positions = np.arange(len(tokens)) if positions is None else positions
        self.parents = np.uint64(0)
        self.contexts = self._oldest = (
            np.roll(tokens, 1) if positions is None else tokens.take(positions - 1)
        )

    def lengthen(self, mask: np.ndarray) -> np.ndarray:
        """Extend each context selected by `mask` by one older token, if any, and return the extended indices.

        The previous text's end token marks the start of a text.
        """
        extended = np.flatnonzero(mask & (self._oldest != END))
        self._depth += 1
        self.positions, self.parents = self.positions.take(
            extended
        ), self.contexts.take(extended)
        self._oldest = self._tokens.take(self.positions - self._depth, mode="wrap")
        self.contexts = self.parents * words.HASH_MULTIPLIER + self._oldest
        return extended


def _frequent_contexts(
    texts: DataFrame, max_depth: int, min_share: float, discount: float
) -> tuple[Tree, np.ndarray]:
    """Return a tree containing every frequent context, and a lower bound on each count (exact for the root).

    Each block emits only a context's surplus: its count above `min_share / 2` of the block's tokens. A frequent
    context's total surplus is thus at least the other half, which at most 2 / min_share contexts per depth reach.
    """
    n_shards = estimate_tasks_for_table(texts)

    def emit_surpluses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.iter_text_blocks(batches, _BLOCK_BYTES):
            tokens, _ = compute_token_hashes(block["text"])
            walk = _ContextWalk(tokens)
            candidates = [np.zeros((0, len(_SURPLUS)), np.int64)]
            for depth in range(1, max_depth + 1):
                codes, contexts = pd.factorize(
                    walk.contexts, size_hint=len(walk.contexts) // 2
                )
                surplus, parents = np.bincount(codes) - int(
                    len(tokens) * min_share / 2
                ), np.zeros_like(contexts)
                parents[codes], selected = walk.parents, np.flatnonzero(surplus > 0)
                columns = (
                    column.take(selected).view(np.int64)
                    for column in (contexts, parents, surplus)
                )
                candidates.append(
                    np.column_stack([np.full(len(selected), depth), *columns])
                )
                walk.lengthen((surplus > 0).take(codes))
            # Every shard receives a row from every block, so it can compute the total token count.
            candidates = np.concatenate(candidates)
            shard_ids = assign_shards(
                candidates[:, 1].view(np.uint64), n_shards
            ).astype(np.int64)
            bounds = len(_SURPLUS) * words.lengths_to_bounds(
                np.bincount(shard_ids, minlength=n_shards)
            )
            payloads = words.to_binary_array(
                candidates.take(stable_argsort(shard_ids), axis=0).ravel(), bounds
            )
            yield pa.record_batch(
                {
                    "shard": np.arange(n_shards),
                    "size": np.full(n_shards, len(tokens)),
                    "found": payloads,
                }
            )

    def select_frequent(rows: pa.Table) -> pa.Table:
        candidates = unpack_binary_column(rows["found"], np.int64).reshape(
            -1, len(_SURPLUS)
        )
        total_tokens = pc.sum(rows["size"]).as_py()
        candidates = candidates.take(
            stable_argsort(candidates[:, 1].astype(np.uint64)), axis=0
        )
        threshold = total_tokens * min_share / 2
        run_bounds = words.find_run_bounds(candidates[:, 1])
        summed = np.column_stack(
            [
                candidates[run_bounds[:-1], :-1],
                words.row_sums(candidates[:, -1], run_bounds),
            ]
        )
        root = [[0, 0, 0, total_tokens]] if rows["shard"][0].as_py() == 0 else []
        return pa.table(
            dict(
                zip(
                    _SURPLUS,
                    np.vstack(
                        [*root, summed[summed[:, -1] >= max(threshold, 2 - threshold)]]
                    ).T,
                )
            )
        )

    with temporary_scratch(texts.sparkSession):
        by_shard = texts.mapInArrow(
            emit_surpluses, "shard long, size long, found binary"
        ).groupBy("shard")
        table = materialize(
            by_shard.applyInArrow(
                select_frequent, ", ".join(f"{name} long" for name in _SURPLUS)
            ),
            "contexts",
        ).toArrow()
    n_tokens, table = table["surplus"].to_numpy().max(initial=0), table.filter(
        pc.field("depth") > 0
    )
    table = table.sort_by([("depth", "ascending"), ("context", "ascending")])
    depths, contexts, parents = (
        np.append(0, table[name].to_numpy()) for name in ("depth", "context", "parent")
    )
    parent_states = pd.Index(contexts).get_indexer(parents).astype(np.int32)
    tree = Tree(
        contexts.view(np.uint64),
        parent_states,
        depths,
        np.ones(len(depths), bool),
        discount,
    )
    return tree, np.append(n_tokens, table["surplus"].to_numpy())


def _next_token_counts(texts: DataFrame, tree: Tree, salts: np.ndarray) -> DataFrame:
    """Count next tokens per block, then merge them into one row per shard with a salted aggregation."""

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in _numbered_blocks(batches):
            tokens = tokenize_texts(block["text"])
            ones = np.ones(len(tokens.codes), np.int8)
            counts = Entries(
                tokens.hashes, tokens.codes, tree.longest_states(tokens), ones
            ).summed()
            yield pa.record_batch(_salt_entries(counts, salts, block_id))

    def merge_blocks(rows: pa.Table) -> pa.Table:
        return pa.table(
            tree.with_ancestors(tree.counts(rows).summed()).to_rows(len(salts))
        )

    def merge_salt_buckets(rows: pa.Table) -> pa.Table:
        return (
            rows
            if len(rows) == 1
            else pa.table(tree.counts(rows).summed().to_rows(len(salts)))
        )

    salted_counts = (
        texts.mapInArrow(count_blocks, f"{SHARD_ROW_SCHEMA}, salt int")
        .groupBy("shard", "salt")
        .applyInArrow(merge_blocks, SHARD_ROW_SCHEMA)
    )
    return (
        salted_counts.groupBy("shard").applyInArrow(
            merge_salt_buckets, SHARD_ROW_SCHEMA
        )
        if salts.max() > 1
        else salted_counts
    )


def _sum_over_shards(
    counts: DataFrame,
    tree: Tree,
    compute_stats: Callable[[Entries], dict[str, np.ndarray]],
    names: list[str],
) -> dict[str, np.ndarray]:
    """Apply `compute_stats` to each shard and sum the resulting per-state arrays."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), len(tree.contexts)))
        for batch in batches:
            for row in range(len(batch)):
                stats = compute_stats(tree.counts(pa.table(batch[row : row + 1])))
                sums += [stats[name] for name in names]
        states = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch({"state": states} | dict(zip(names, sums[:, states])))

    schema = ", ".join(["state long", *(f"{name} double" for name in names)])
    table = (
        counts.mapInArrow(sum_partition, schema)
        .groupBy("state")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )
    return {
        name: np.bincount(
            table["state"].to_numpy(), table[name].to_numpy(), len(tree.contexts)
        )
        for name in names
    }


def _fit_branches(
    texts: DataFrame,
    tree: Tree,
    counts: DataFrame,
    salts: np.ndarray,
    wave: Wave,
    min_count: float,
    min_divergence: float,
) -> DataFrame:
    """Return one row per shard of a wave: its serialized gains, and the states (`forks`) with retained branches.

    Each shard counts its own contexts and looks up their backoff probabilities in the word shards.
    """

    def shard_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_index = HashIndex(tree.contexts)
        schema = pa.schema({"branches": pa.int32(), "parcel": pa.binary()})
        for block in words.iter_text_blocks(batches):
            yield pa.record_batch(
                wave.parcels(frequent_index, block["text"]), schema=schema
            )

    def count_shard_pairs(payloads: pa.Table) -> pa.Table:
        occurrences, _ = rare_contexts.unpack_occurrences(
            payloads["parcel"], wave.max_depth, tree.contexts
        )
        pairs = rare_contexts.count_pairs(
            occurrences, tree.contexts, min_count, min_divergence
        )
        pair_counts = pa.table(
            {
                "branches": payloads["branches"][:1],
                "parcel": [rare_contexts.pack(pairs)],
            }
        )
        return pair_counts.filter([len(pairs) > 0])

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, branch_shard in enumerate(batch["branches"].to_pylist()):
                pairs, _ = rare_contexts.unpack(
                    batch["parcel"][row : row + 1], rare_contexts.PAIR_DTYPE
                )
                columns = _salt_entries(
                    rare_contexts.top_entries(pairs, tree.state_type).summed(),
                    salts,
                    branch_shard,
                )
                yield pa.record_batch(
                    columns
                    | {
                        "branches": np.full(
                            len(columns["shard"]), branch_shard, np.int32
                        )
                    }
                )

    def look_up_probs(requests: pa.Table, shard: pa.Table) -> pa.Table:
        shard_counts, prob_chunks = tree.counts(shard), []
        keys = shard_counts.keys()
        parent_indices = tree.above(shard_counts)
        backoff_probs = [
            tree.chances(shard_counts, parent_indices, left_out) for left_out in (1, 0)
        ]
        for chunk in words.get_block_slices(requests["values"], 2**21):
            tokens = Entries.from_rows(requests[chunk], tree.state_type, np.int64)
            indices = find_sorted_indices(
                keys,
                pack_pair_keys(
                    find_sorted_indices(shard_counts.hashes, tokens.hashes)[
                        tokens.codes
                    ],
                    tokens.states,
                ),
            )
            prob_pairs = np.column_stack(
                [probs.take(indices) for probs in backoff_probs]
            )
            sizes = pc.binary_length(requests[chunk]["values"]).to_numpy() // 8
            prob_chunks.append(
                words.to_binary_array(
                    prob_pairs.ravel(), 2 * words.lengths_to_bounds(sizes)
                )
            )
        return requests.select(["branches", "shard"]).append_column(
            "chances", pa.chunked_array(prob_chunks, pa.binary())
        )

    def prune_branches(pair_counts: pa.Table, answers: pa.Table) -> pa.Table:
        pairs, _ = rare_contexts.unpack(pair_counts["parcel"], rare_contexts.PAIR_DTYPE)
        top_entries = rare_contexts.top_entries(pairs, tree.state_type)
        order = argsort_pairs(top_entries.codes, top_entries.states)
        indices = np.empty(len(top_entries.codes), np.int64)
        indices[order] = words.get_row_indices(
            words.find_run_bounds(top_entries.keys()[order])
        )
        probs = unpack_binary_column(
            answers.sort_by("shard")["chances"], np.float64
        ).reshape(-1, 2)[indices]
        gains, fork_states = rare_contexts.prune_contexts(
            pairs, probs, tree.discount, min_divergence, _LOG_UNIT
        )
        columns = {
            "parcel": [rare_contexts.pack_gains(gains)],
            "forks": pa.array([fork_states], pa.list_(pa.int32())),
        }
        return pa.table({"branches": pair_counts["branches"]} | columns)

    pair_counts = materialize(
        texts.mapInArrow(shard_occurrences, _PAYLOAD_SCHEMA)
        .groupBy("branches")
        .applyInArrow(count_shard_pairs, _PAYLOAD_SCHEMA),
        "pairs",
    )
    responses = (
        pair_counts.mapInArrow(
            build_requests, f"{SHARD_ROW_SCHEMA}, salt int, branches int"
        )
        .groupBy("shard", "salt")
        .cogroup(_replicate_by_salt(counts, salts).groupBy("shard", "salt"))
        .applyInArrow(look_up_probs, "branches int, shard int, chances binary")
    )
    cogrouped = pair_counts.groupBy("branches").cogroup(responses.groupBy("branches"))
    return cogrouped.applyInArrow(
        prune_branches, f"{_PAYLOAD_SCHEMA}, forks array<int>"
    )


def _text_gains(
    texts: DataFrame, contexts: np.ndarray, wave: Wave, gains: DataFrame
) -> DataFrame:
    """Compute the `gain` that a wave's branches add to the score, for each distinct text `id` and `hash`."""
    n_salts = max(1, estimate_tasks_for_table(texts) // (_WAVES * wave.shards))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_index = HashIndex(contexts)
        for block_id, block in _numbered_blocks(batches):
            payloads = wave.parcels(frequent_index, block["text"])
            # An extra row without tokens carries the block's document ids and text hashes.
            branch_shards = [
                *payloads["branches"],
                wave.number * wave.shards + block_id % wave.shards,
            ]
            metadata_bounds = np.append(np.zeros(len(branch_shards), int), len(block))
            yield pa.record_batch(
                {
                    "branches": pa.array(branch_shards, pa.int32()),
                    "parcel": [*payloads["parcel"], rare_contexts.EMPTY_OCCURRENCES],
                    "salt": np.full(len(branch_shards), block_id % n_salts, np.int32),
                    "block": np.full(len(branch_shards), block_id),
                    "doc_ids": words.to_list_array(block["doc_id"], metadata_bounds),
                    "text_hashes": words.to_list_array(
                        block["text_hash"], metadata_bounds
                    ),
                }
            )

    def look_up_gains(requests: pa.Table, shard: pa.Table) -> pa.Table:
        shard_gains = rare_contexts.unpack_gains(shard["parcel"])
        keys = HashIndex(shard_gains["key"].copy())
        values = shard_gains["gain"].copy()
        sums = {"rows": [], "gains": []}
        for chunk in words.get_block_slices(requests["parcel"], 2**20):
            occurrences, bounds = rare_contexts.unpack_occurrences(
                requests[chunk]["parcel"], wave.max_depth, contexts
            )
            token_gains = rare_contexts.sum_token_gains(
                occurrences, contexts, keys, values
            )
            nonzero = np.flatnonzero(token_gains != 0)
            text_rows = occurrences["row"][nonzero]
            bounds = np.searchsorted(nonzero, bounds)
            text_bounds = words.find_run_bounds(
                words.get_row_indices(bounds), text_rows
            )
            request_bounds = np.searchsorted(text_bounds, bounds)
            sums["rows"].append(
                words.to_binary_array(text_rows[text_bounds[:-1]], request_bounds)
            )
            sums["gains"].append(
                words.to_binary_array(
                    words.row_sums(token_gains[nonzero], text_bounds), request_bounds
                )
            )
        passthrough = {
            name: requests[name] for name in ("block", "doc_ids", "text_hashes")
        }
        return pa.table(
            passthrough
            | {
                name: pa.chunked_array(chunks, pa.binary())
                for name, chunks in sums.items()
            }
        )

    def sum_block_gains(answers: pa.Table) -> pa.Table:
        doc_ids, text_hashes = (
            pc.list_flatten(answers[name]) for name in ("doc_ids", "text_hashes")
        )
        total = np.zeros(len(doc_ids), np.int64)
        np.add.at(
            total,
            unpack_binary_column(answers["rows"], np.uint16),
            unpack_binary_column(answers["gains"], np.int64),
        )
        return pa.table({"id": doc_ids, "hash": text_hashes, "gain": total})

    return (
        texts.mapInArrow(
            build_requests, f"{_PAYLOAD_SCHEMA}, salt int, {_TEXTS_SCHEMA}"
        )
        .groupBy("branches", "salt")
        .cogroup(
            gains.selectExpr(
                "*", f"explode(sequence(0, {n_salts - 1})) AS salt"
            ).groupBy("branches", "salt")
        )
        .applyInArrow(look_up_gains, f"{_TEXTS_SCHEMA}, rows binary, gains binary")
        .groupBy("block")
        .applyInArrow(sum_block_gains, "id long, hash long, gain long")
        .distinct()
    )


def _build_shard_requests(
    tree: Tree, salts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's tokens by shard, with text row indices as values. One row also carries the text metadata."""
    for block_id, block in _numbered_blocks(batches):
        tokens = tokenize_texts(block["text"])
        text_rows = words.get_row_indices(tokens.bounds).astype(np.uint16)
        entries = Entries(
            tokens.hashes, tokens.codes, tree.longest_states(tokens), text_rows
        ).in_order()
        columns = _salt_entries(entries, salts, block_id)
        n_rows = len(columns["shard"])
        metadata_bounds = words.lengths_to_bounds(
            len(block) * (np.arange(n_rows) == block_id % n_rows)
        )
        columns["block"] = np.full(n_rows, block_id)
        columns["doc_ids"] = words.to_list_array(block["doc_id"], metadata_bounds)
        columns["text_hashes"] = words.to_list_array(
            block["text_hash"], metadata_bounds
        )
        columns["lengths"] = words.to_list_array(
            np.diff(tokens.bounds), metadata_bounds
        )
        yield pa.record_batch(columns)


def _make_shard_scorer(tree: Tree) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a cogroup function that scores each request row's tokens against a shard and sums the results per text."""

    def score_chunk(requests: pa.Table, predict: Callable) -> pa.Table:
        tokens = Entries.from_rows(requests, tree.state_type, np.uint16)
        run_bounds = words.find_run_bounds(tokens.codes, tokens.states)
        run_columns = (
            column.take(run_bounds[:-1])
            for column in (tokens.codes, tokens.states, tokens.values)
        )
        is_unknown, *probs = predict(Entries(tokens.hashes, *run_columns))
        terms = [is_unknown, *(np.rint(np.log10(prob) / _LOG_UNIT) for prob in probs)]
        request_ids = words.get_row_indices(
            words.lengths_to_bounds(
                pc.binary_length(requests["values"]).to_numpy() // 2
            )
        )
        stride = int(tokens.values.max(initial=0)) + 1
        run_ids = words.get_row_indices(run_bounds)
        text_codes, text_keys = pd.factorize(
            request_ids * stride + tokens.values, size_hint=len(request_ids) // 4
        )
        request_bounds = np.searchsorted(
            text_keys // stride, np.arange(len(requests) + 1)
        )
        sums = {"rows": (text_keys % stride).astype(np.uint16)} | {
            name: np.zeros(len(text_keys), np.int64) for name in _SUMS
        }
        for name, term in zip(_SUMS, terms):
            np.add.at(sums[name], text_codes, term.astype(np.int64).take(run_ids))
        passthrough = {
            name: requests[name]
            for name in ("block", "doc_ids", "text_hashes", "lengths")
        }
        return pa.table(
            passthrough
            | {
                name: words.to_binary_array(values, request_bounds)
                for name, values in sums.items()
            }
        )

    def score_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        predict = tree.predictor(tree.counts(shard))
        chunks = words.get_block_slices(requests["values"], 2**19) or [slice(0, 0)]
        return pa.concat_tables(
            score_chunk(requests[chunk], predict) for chunk in chunks
        )

    return score_shard


def _sum_partial_scores(answers: pa.Table) -> pa.Table:
    doc_ids, hashes, lengths = (
        pc.list_flatten(answers[name]) for name in ("doc_ids", "text_hashes", "lengths")
    )
    rows = unpack_binary_column(answers["rows"], np.uint16)
    sums = np.zeros((len(_SUMS), len(doc_ids)), np.int64)
    for name, total in zip(_SUMS, sums):
        np.add.at(total, rows, unpack_binary_column(answers[name], np.int64))
    n_unknown, base_sums, model_sums = sums
    columns = {
        "doc_id": doc_ids,
        "text_hash": hashes,
        "n_tokens": lengths,
        "n_known": lengths.to_numpy() - n_unknown,
    }
    return pa.table(
        columns | {"base_score": base_sums * _LOG_UNIT, "score": model_sums * _LOG_UNIT}
    )


def _numbered_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Enumerate a task's blocks, each with fewer than 65,536 texts, using ids that are unique across tasks."""
    first_block_id = TaskContext.get().partitionId() * (2**31 - 1)
    return enumerate(words.iter_text_blocks(batches, _BLOCK_BYTES), first_block_id)


def _salt_entries(
    entries: Entries, salts: np.ndarray, block_id: int
) -> dict[str, pa.Array]:
    columns = entries.to_rows(len(salts))
    return columns | {
        "salt": pa.array(
            np.int64(block_id) % salts[columns["shard"].to_numpy()], pa.int32()
        )
    }


def _replicate_by_salt(counts: DataFrame, salts: np.ndarray) -> DataFrame:
    max_salt_expr = f"array({', '.join(map(str, salts - 1))})[shard]"
    return counts.selectExpr("*", f"explode(sequence(0, {max_salt_expr})) AS salt")
