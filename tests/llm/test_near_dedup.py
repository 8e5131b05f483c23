"""Tests for MinHash signatures, connected components and near-duplicate clustering."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from matchform.llm import minhash, queries
from matchform.llm.components import connected_components
from matchform.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    to_multiset,
    split_lowercase_words,
    make_edge_case_rows,
    make_sentence,
    table,
)

DEDUP_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_components(rows):
    shingle_sets = [frozenset(map(hash, shingles(text))) for _, text in rows]
    components = [[n] for n in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            components[i] is not components[j]
            and 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right)) > 0
        ):
            if 7 * len(left & right) >= 3 * (len(left) + len(right)):
                merged = components[i] + components[j]
                for member in merged:
                    components[member] = merged
    return components


def expected_dedup_rows(rows):
    component_ids = [
        min((rows[n][0] for n in component if rows[n][0] is not None), default=None)
        for component in brute_force_components(rows)
    ]
    return Counter(
        (doc_id, len(shingles(text)), component_id, doc_id == component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    )


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def test_edge_cases_match_brute_force(odd_docs):
    assert to_multiset(
        cluster_near_duplicates(odd_docs).collect(), *DEDUP_COLUMNS
    ) == expected_dedup_rows(make_edge_case_rows())


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = make_edge_case_rows() + [
        (None, make_sentence(11, 111) + " more"),
        (99, make_sentence(11, 111).upper()),
    ]
    docs_df = table(spark, rows, clashing=True)
    deduped_df = drop_near_duplicates(docs_df)
    canonical_indices = {
        min(component, key=lambda n: (rows[n][0] is None, rows[n][0] or 0, n))
        for component in brute_force_components(rows)
    }
    assert deduped_df.columns == docs_df.columns and to_multiset(
        deduped_df.collect(), "doc_id", "text"
    ) == Counter(rows[n] for n in canonical_indices)


def test_transitive_matches_shared_passages_and_threshold_boundary(spark, splitting):
    words = make_sentence(1, 400, 10**6).split()
    passage = make_sentence(2, 60)
    texts = [" ".join(words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [
        " ".join(words[301:375]),
        *(apply_random_edits(make_sentence(3, 100), n, 1 + n % 5) for n in range(60)),
    ]
    texts += [f"{passage} {make_sentence(100 + n, 5 + n)}" for n in range(40)]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    clustered_rows = cluster_near_duplicates(table(spark, rows)).collect()
    assert to_multiset(clustered_rows, *DEDUP_COLUMNS) == expected_dedup_rows(rows)
    component_ids = {row.doc_id: row.component_id for row in clustered_rows}
    assert (
        len({component_ids[doc_id] for doc_id, _ in rows[:30]}) == 1
        and component_ids[rows[30][0]] == rows[30][0]
    )


def test_finds_similar_pairs_not_covered_by_star_edges(spark):
    # With one single-row LSH band, all texts whose minimum-hash shingle is in the passage share their only bucket.
    passage = make_sentence(1, 150)
    single_band_config = SimilarityConfig(bands=1, rows_per_band=1)
    rows = [
        (n, f"{passage} {make_sentence(10 + n // 2, 60)} end{n}") for n in range(24)
    ]
    assert to_multiset(
        cluster_near_duplicates(table(spark, rows), single_band_config).collect(),
        *DEDUP_COLUMNS,
    ) == expected_dedup_rows(rows)


def test_query_matches_brute_force(spark, data_dir, sample_rows):
    assert to_multiset(
        queries.near_duplicates(spark, data_dir).collect(), *DEDUP_COLUMNS
    ) == expected_dedup_rows(sample_rows)


@pytest.mark.parametrize("union", [8, 80, 4000])
def test_densified_signatures_estimate_jaccard_similarity(union):
    union_hashes = np.random.default_rng(0).integers(0, 2**64, (300, union), np.uint64)
    set_size = union * 7 // 8
    left_signatures, right_signatures = (
        minhash.signatures(
            np.sort(shingle_sets).ravel(), np.arange(301) * set_size, 128
        )
        for shingle_sets in (union_hashes[:, :set_size], union_hashes[:, -set_size:])
    )
    assert (left_signatures == right_signatures).mean() == pytest.approx(0.75, abs=0.01)
    assert (
        (left_signatures == right_signatures)
        .reshape(300, 32, 4)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(300, 600)]
    component_rows = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(
        Counter((row.component, row.node <= 200) for row in component_rows).values()
    ) == [201, 301]
    assert len({row.component for row in component_rows}) == 2


def test_handles_empty_input(no_docs):
    assert cluster_near_duplicates(no_docs).isEmpty()
