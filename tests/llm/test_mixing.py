"""Tests for source mixing targets and Pareto order sampling."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from matchform.llm import queries
from matchform.llm.mixing import mix_sources, plan_mix
from tests.llm.corpora import (
    WORD,
    to_multiset,
    make_edge_case_rows,
    make_sentence,
    table,
)


def expected_source_targets(sizes):
    weights = {
        name: 1 + i % 3
        for i, name in enumerate(
            sorted(sizes, key=lambda source: (source is None, source))
        )
    }
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if size_per_weight * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: size_per_weight * weights[name] for name in uncapped}
        capped |= newly_capped


def assert_meets_targets(plan_rows, input_rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in input_rows:
        sizes[source] += len(WORD.findall(text or ""))
    assert to_multiset(plan_rows, "doc_id", "size") == Counter(
        (row[0], len(WORD.findall(row[1] or ""))) for row in input_rows
    )
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for source, target in expected_source_targets(sizes).items():
        source_rows, rate = rows_by_source[source], target / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.copies in ((math.floor(rate), math.ceil(rate)) if row["size"] else (0,))
            for row in source_rows
        )
        assert abs(
            sum(row.copies * row["size"] for row in source_rows) - target
        ) <= max(row["size"] for row in source_rows)


def test_query_meets_source_targets(spark, data_dir, sample_docs):
    plan_rows = queries.source_mix(spark, data_dir).collect()
    assert_meets_targets(
        plan_rows, [(doc["doc_id"], doc["text"], doc["source"]) for doc in sample_docs]
    )
    assert all(row.taken == row.copies * row["size"] for row in plan_rows)


def test_meets_targets_with_edge_cases_and_capped_sources(spark, splitting):
    sources = ["b", None, "", "é", "Z", "-", "😀", "￿"]
    rows = [(*row, sources[i % 8]) for i, row in enumerate(make_edge_case_rows())] + [
        (300, None, "wordless")
    ]
    plan_rows = plan_mix(table(spark, rows, clashing=True), (1, 2, 3)).collect()
    assert_meets_targets(plan_rows, rows)
    assert {row["row"] for row in plan_rows} == {"mine"} and max(
        row.copies for row in plan_rows
    ) == 3


def test_samples_lowest_pareto_ranks_regardless_of_partitioning(spark):
    docs_df = table(
        spark,
        [
            (n, make_sentence(n, 10), "web" if n < 400 else "unlisted")
            for n in range(410)
        ],
    )
    priority = expr("if(doc_id % 2 = 0, 4, 1)")
    uniform = expr(
        f"(shiftrightunsigned(xxhash64(7L, doc_id, text), 12) + 0.5D) / {2**52}"
    )
    ranks = {}
    for doc_id, weight, u in (
        docs_df.filter("source = 'web'").select("doc_id", priority, uniform).collect()
    ):
        inclusion_prob = 100 * weight / 1000
        ranks[doc_id] = u / (1 - u) / (inclusion_prob / (1 - inclusion_prob))
    sampled_ids = sorted(ranks, key=ranks.get)[:100]
    mixed_df = mix_sources(
        docs_df.repartition(5),
        {"web": 1},
        total_share=500 / 410,
        priority=priority,
        seed=7,
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        [*ranks, *sampled_ids]
    )
    assert 70 <= sum(doc_id % 2 == 0 for doc_id in sampled_ids) <= 90


def test_handles_empty_input_and_rejects_negative_weights(no_docs):
    assert mix_sources(no_docs, (1, 2, 3)).isEmpty()
    with pytest.raises(ValueError):
        plan_mix(no_docs, {"web": -1})
