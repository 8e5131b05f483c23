"""Tests for the probabilistic suffix tree against a dictionary-based reference implementation."""

import math
import random
import time
import timeit
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from matchform.llm import queries, rare_contexts, token_shards, words
from matchform.llm.suffix_tree import Wave, fit_suffix_tree
from matchform.llm.token_shards import tokenize_texts
from tests.llm.corpora import split_lowercase_words, make_edge_case_rows, table


class ReferenceTree:
    def __init__(
        self, texts, max_depth=4, min_share=0.0, min_divergence=2.0, discount=0.9
    ):
        self.max_depth = max_depth
        self.discount = discount
        self.following = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.following[context[start:]][token] += 1
        self.totals = {
            context: token_counts.total()
            for context, token_counts in self.following.items()
        }
        frequent_contexts = [
            candidate
            for candidate, total in self.totals.items()
            if candidate and total >= max(2, min_share * self.totals[()])
        ]
        retained_contexts = [
            context
            for context in frequent_contexts
            if self.divergence(context) >= min_divergence
        ]
        self.states = {
            (),
            *(
                context[start:]
                for context in retained_contexts
                for start in range(len(context))
            ),
        }

    def events(self, text):
        tokens = ["", *split_lowercase_words(text), ""]
        return [
            (tuple(tokens[max(0, i - self.max_depth) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, context, token, n_held_out=0):
        count = self.following[context][token] - n_held_out
        n_distinct = len(self.following[context])
        if not context:
            return (count + 1) / (self.totals[()] - n_held_out + n_distinct + 1)
        backoff_mass = (
            self.discount
            * (n_distinct - (n_held_out and not count))
            * self.chance(context[1:], token, n_held_out)
        )
        return (max(count - self.discount, 0) + backoff_mass) / (
            self.totals[context] - n_held_out
        )

    def divergence(self, context):
        counts = self.following[context].items()
        return sum(
            n
            * math.log(
                self.chance(context, token, 1) / self.chance(context[1:], token, 1)
            )
            for token, n in counts
        )

    def scores(self, text):
        events = self.events(text)
        states = [
            next(
                context[n:]
                for n in range(len(context) + 1)
                if context[n:] in self.states
            )
            for context, _ in events
        ]
        n_known = sum(token in self.following[()] for _, token in events)
        base_score = sum(math.log10(self.chance((), token)) for _, token in events)
        score = sum(
            math.log10(self.chance(state, token))
            for state, (_, token) in zip(states, events)
        )
        return len(events), n_known, self.totals[()], base_score, score


def assert_scores(scored_rows, reference, input_rows):
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    actual = sorted(
        (str(row.doc_id), *(row[name] for name in columns)) for row in scored_rows
    )
    for row, expected in zip(
        actual,
        sorted((str(doc_id), *reference.scores(text)) for doc_id, text in input_rows),
        strict=True,
    ):
        assert row[:4] == expected[:4] and row[4:] == pytest.approx(
            expected[4:], rel=1e-9
        )


def make_context_dependent_text(seed):
    """Generate text in which the word after "of the" depends on the word before it, and "the" is very frequent."""
    phrases = [
        "top of the league",
        "end of the match",
        "the",
        "the the",
        "A",
        "goal",
        f"rare{seed}",
    ]
    return " ".join(random.Random(seed).choices(phrases, k=20))


def test_matches_reference_on_edge_cases_and_skewed_tokens(spark):
    train_rows = (
        [(1000 + n, make_context_dependent_text(n)) for n in range(150)]
        + make_edge_case_rows()[:20]
        + make_edge_case_rows()[-8:]
    )
    reference = ReferenceTree([text for _, text in train_rows], min_share=0.004)
    model = fit_suffix_tree(table(spark, train_rows, clashing=True), min_share=0.004)
    assert ("top", "of", "the") in reference.states and (
        "goal",
        "a",
    ) not in reference.states
    assert model.tree.retained.sum() == len(reference.states) and model.salts.max() > 1
    rows = make_edge_case_rows() + [
        (2000 + n, make_context_dependent_text(140 + n)) for n in range(20)
    ]
    assert_scores(
        model.score(table(spark, rows, clashing=True)).collect(), reference, rows
    )
    for state in reference.states:
        assert sum(
            reference.chance(state, token)
            for token in [*reference.following[()], "unknown"]
        ) == pytest.approx(1)


def test_retains_context_seen_twice_in_large_corpus(spark):
    train_rows = [(n, "pass shot " * 1500) for n in range(100)] + [
        (100, "own goal"),
        (101, "own goal"),
    ]
    reference = ReferenceTree([text for _, text in train_rows])
    rows = [(1, "own goal"), (2, "shot own pass")]
    assert ("own",) in reference.states and reference.totals[
        ("own",)
    ] < 1e-5 * reference.totals[()]
    assert_scores(
        fit_suffix_tree(table(spark, train_rows)).score(table(spark, rows)).collect(),
        reference,
        rows,
    )


@pytest.mark.parametrize("broadcast_share", [0.05, 1.0])
def test_scores_are_independent_of_broadcast_share(spark, broadcast_share):
    train_rows = (
        [(1000 + n, make_context_dependent_text(n)) for n in range(150)]
        + make_edge_case_rows()[:20]
        + make_edge_case_rows()[-8:]
    )
    model = fit_suffix_tree(table(spark, train_rows), broadcast_share=broadcast_share)
    reference = ReferenceTree([text for _, text in train_rows])
    rows = make_edge_case_rows() + train_rows[:20]
    assert model.tree.retained.sum() < len(reference.states)
    assert_scores(
        model.score(table(spark, rows, clashing=True)).collect(), reference, rows
    )


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir, sample_rows
):
    held_out_ids = {
        doc_id for doc_id, _ in sample_rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scored_rows = queries.language_model_scores(spark, data_dir).collect()
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    assert_scores(
        scored_rows,
        ReferenceTree(
            [text for doc_id, text in sample_rows if doc_id not in held_out_ids]
        ),
        sample_rows,
    )
    assert sum(
        row.score > row.base_score for row in scored_rows if row.held_out
    ) > 0.8 * len(held_out_ids)


def test_shuffle_payloads_encode_frequent_words_compactly():
    rng = random.Random(3)
    vocabulary = [f"word{n}" for n in range(5000)]
    texts = pa.array([" ".join(rng.choices(vocabulary, k=300)) for _ in range(100)])
    frequent_hashes = np.append(np.uint64(0), tokenize_texts(texts).hashes)
    payloads = Wave(0, 16, 4, np.ones(len(frequent_hashes), bool)).parcels(
        pd.Index(frequent_hashes), texts
    )["parcel"]
    assert sum(map(len, payloads)) < 160_000
    occurrences, _ = rare_contexts.unpack_occurrences(
        pa.chunked_array([payloads]), 4, frequent_hashes
    )
    assert (
        len(occurrences) > 9000
        and np.isin(occurrences["word"], frequent_hashes[1:]).all()
    )


def test_building_shuffle_payloads_takes_less_cpu_time_than_building_vocabulary():
    rng = random.Random(3)
    texts = pa.array(
        [" ".join(f"w{rng.randrange(10**6)}" for _ in range(300)) for _ in range(1000)]
    )
    frequent_hashes = pd.Index(
        np.append(np.uint64(0), tokenize_texts(texts[:30]).hashes)
    )
    shuffle_pass = Wave(0, 16, 4, np.ones(len(frequent_hashes), bool))

    def measure_cpu_time(func):
        return min(timeit.repeat(func, timer=time.thread_time, number=1, repeat=7))

    vocabulary_cpu_time = measure_cpu_time(
        lambda: words.hash_strings(words.split_words(texts).vocabulary)
    )
    assert (
        measure_cpu_time(lambda: shuffle_pass.parcels(frequent_hashes, texts))
        < vocabulary_cpu_time
    )


def test_token_hashes_match_only_when_lowercased_tokens_match():
    # Synthetic words of every length that differ by a single character, including control characters.
    chars = "aAzZ@[`{.\x00\x08\x0e\x1f\x7féÉ \t\r"
    texts = [None, "", "x" * 400_000, "x" * 400_001, *("\x00" * n for n in range(20))]
    texts += [
        f"{'q' * i}{char}{'Q' * (size - i)}"
        for size in range(34)
        for i in range(size + 1)
        for char in chars
    ]
    texts += [
        first * 8 + second * 8 + third * 8
        for first in "ab"
        for second in "ab"
        for third in "ab"
    ]
    actual = tokenize_texts(pa.array(["before", *texts])[1:])
    expected = [[*split_lowercase_words(text), ""] for text in texts]
    assert (
        np.diff(actual.bounds).tolist() == list(map(len, expected))
        and actual.hashes.all()
    )
    tokens = [token for text in expected for token in text]
    assert (
        len(set(zip(tokens, actual.codes.tolist())))
        == len(set(tokens))
        == len(actual.hashes)
    )


@pytest.mark.parametrize("offset", [0, 2**64 - 100])
def test_argsort_is_stable_for_small_and_large_keys(offset):
    keys = np.random.default_rng(3).integers(
        100, size=5000, dtype=np.uint64
    ) + np.uint64(offset)
    assert (
        token_shards.stable_argsort(keys).tolist()
        == np.argsort(keys, stable=True).tolist()
    )


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_index_handles_slot_collisions(size):
    hashes = np.append(
        np.arange(50, dtype=np.uint64),
        words.splitmix64_finalize(np.arange(1, 9000, dtype=np.uint64)),
    )
    indices = token_shards.HashIndex(hashes[:size]).get_indexer(hashes)
    assert indices.tolist() == [*range(size), *[-1] * (len(hashes) - size)]


@pytest.mark.parametrize("max_depth", [0, 1, 6])
def test_matches_reference_at_non_default_depths(spark, max_depth):
    train_rows = [(1000 + n, make_context_dependent_text(n)) for n in range(60)] + [
        (1, None),
        (2, "goal"),
    ]
    model = fit_suffix_tree(
        table(spark, train_rows), max_depth=max_depth, broadcast_share=0.05
    )
    reference = ReferenceTree([text for _, text in train_rows], max_depth)
    rows = train_rows[-9:] + [(3, make_context_dependent_text(99))]
    assert_scores(model.score(table(spark, rows)).collect(), reference, rows)


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_gain_serialization_is_compact_and_lossless(size):
    rng = np.random.default_rng(3)
    gains = np.empty(size, rare_contexts.GAIN_DTYPE)
    gains["key"], gains["gain"] = rng.integers(
        2**64, size=size, dtype=np.uint64
    ), rng.integers(-(2**34), 2**34, size)
    payload = rare_contexts.pack_gains(gains)
    assert len(payload) < 100 + 11.5 * size
    assert sorted(
        rare_contexts.unpack_gains(pa.chunked_array([[payload]])).tolist()
    ) == sorted(gains.tolist())


def test_handles_empty_training_and_scoring_input(spark, no_docs):
    model = fit_suffix_tree(no_docs)
    assert [
        tuple(row) for row in model.score(table(spark, [(1, "a b")])).collect()
    ] == [(1, 3, 0, 0, 0.0, 0.0)]
    assert fit_suffix_tree(table(spark, [(1, "a b")])).score(no_docs).collect() == []
