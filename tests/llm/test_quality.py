"""Tests for line-level filters and document quality metrics."""

from collections import Counter

from matchform.llm import queries
from matchform.llm.quality import evaluate_quality, filter_by_quality
from tests.llm.corpora import (
    WORD,
    to_multiset,
    make_edge_case_rows,
    make_sentence,
    table,
)

QUALITY_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_quality_row(doc_id, text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force_on_edge_cases(odd_docs):
    quality_rows = evaluate_quality(odd_docs).collect()
    assert to_multiset(quality_rows, *QUALITY_COLUMNS) == Counter(
        expected_quality_row(*row) for row in make_edge_case_rows()
    )
    assert all(
        row["kept"] is (not row["base_failed"]) and row["lines"] == row["row"] == "mine"
        for row in quality_rows
    )


def test_applies_each_line_filter_and_rejects_heavily_filtered_documents(spark):
    valid_line = make_sentence(1, 60)
    rule_by_line = {
        "Home | News | Sport | Contact.": "navigation",
        "  Skip to content ": "navigation",
        "© 2020 Nobody. All rights reserved.": "boilerplate",
        "cheap shoes best price buy now": "no_sentence_end",
        "win$$$ big### now%%% yes.": "symbol_heavy",
        "BUY!! NOW!!": "shouting",
    }
    rows = [
        (1, "\n".join([valid_line, "", *rule_by_line, "日本語の文です。"])),
        (2, "\n".join([make_sentence(2, 12), *rule_by_line])),
    ]
    docs_df = table(spark, [*rows, (3, "a b " * 9 + "c.")])
    valid_doc, noisy_doc, repetitive_doc = (
        evaluate_quality(docs_df).orderBy("doc_id").collect()
    )
    assert [tuple(line) for line in valid_doc.removed_lines] == list(
        enumerate(rule_by_line.values(), start=2)
    )
    assert (
        not noisy_doc.kept and not noisy_doc.base_failed and noisy_doc.lost_share > 0.5
    )
    assert (
        not repetitive_doc.kept
        and repetitive_doc.n_repeat_words == 18
        and repetitive_doc.lost_share == 0
    )
    assert [tuple(row) for row in filter_by_quality(docs_df).collect()] == [
        (1, f"{valid_line}\n\n日本語の文です。", None)
    ]


def test_query_matches_expected_metrics_and_quality_labels(
    spark, data_dir, sample_rows, sample_labels
):
    quality_rows = queries.quality_verdicts(spark, data_dir).collect()
    assert to_multiset(quality_rows, *QUALITY_COLUMNS) == Counter(
        expected_quality_row(*row) for row in sample_rows
    )
    labeled_rows = [
        row
        for row in quality_rows
        if row.doc_id in sample_labels and not row.base_failed
    ]
    assert (
        sum(
            row.kept != bool(sample_labels[row.doc_id]["quality"])
            for row in labeled_rows
        )
        <= len(labeled_rows) // 100
    )


def test_filter_evaluates_udf_once_without_shuffle(odd_docs):
    plan = filter_by_quality(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_input(no_docs):
    assert (
        evaluate_quality(no_docs).isEmpty()
        and filter_by_quality(no_docs).columns == no_docs.columns
    )
