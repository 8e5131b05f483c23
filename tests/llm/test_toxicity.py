"""Tests for the character n-gram toxicity classifier."""

import math
import zlib

import numpy as np
import pytest

from matchform.llm import queries, toxicity
from matchform.llm.toxicity import _compute_log_count_ratios, fit_toxicity
from tests.llm.corpora import make_edge_case_rows, make_sentence, table


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_log_count_ratios_match_hand_computed_values(spark):
    # Each text is one n-gram. A quarter of the texts are toxic, so the 4 pseudo-counts split into 1 toxic and 3 clean.
    examples_df = spark.createDataFrame(
        [("x", 1)] * 2 + [("x", 0)] + [("y", 0)] * 5, "text string, label int"
    )
    _, log_ratios = _compute_log_count_ratios(examples_df, smoothing=4, min_evidence=0)
    assert np.exp(np.sort(log_ratios)) == pytest.approx(
        [(1 / 4) / (8 / 12), (3 / 4) / (4 / 12)]
    )


def test_detects_unseen_spellings_at_any_position_and_scores_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "_MAX_BROADCAST_LABELS", 0)
    # "zorgbat" is a synthetic placeholder for an insult.
    rows = [
        (1000 + n, make_sentence(n, 30) + " zorgbat" * (n % 4 == 0)) for n in range(160)
    ]
    labels = [(doc_id, int("zorg" in text)) for doc_id, text in rows]
    labels += [
        (1000, 0),
        (1001, None),
        (1002, 7),
        (None, 1),
        (0, 0),
        (1, 0),
        (99_999, 1),
    ]
    model = fit_toxicity(
        table(spark, rows + make_edge_case_rows(), clashing=True),
        make_labels_df(spark, labels),
    )
    toxic_rows = [
        (5000, "You ZORGBATS!"),
        (5001, make_sentence(500, 200_000) + "\nzorgbat"),
    ]
    scored_rows = model.score(
        table(spark, make_edge_case_rows() + toxic_rows, clashing=True)
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) + 2 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.predicted} == {5000, 5001}
    assert all(
        row.score == pytest.approx(1 / (1 + math.exp(-model.intercept)))
        for row in scored_rows
        if not row.text
    )


def test_distinct_words_sharing_a_stem_outweigh_one_repeated_word(spark):
    # Synthetic data: "zorg" is the stem of some insults, and also of harmless words that occur once per text.
    suffixes = ["a", "e", "i", "o", "u"]
    phrases = [
        " ".join(f"zorg{suffixes[(n + k) % 5]}" for k in range((3, 1, 0, 0)[n % 4]))
        for n in range(200)
    ]
    train_df = table(
        spark,
        [(n, f"{make_sentence(n, 30)} {phrase}") for n, phrase in enumerate(phrases)],
    )
    model = fit_toxicity(
        train_df, make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    )
    test_df = table(spark, [(1, "zorga zorgi zorgu"), (2, "zorga zorga zorga")])
    assert dict(model.score(test_df).select("doc_id", "predicted").collect()) == {
        1: 1,
        2: 0,
    }


def test_single_class_or_empty_training_set_uses_smoothed_prior(spark, no_docs):
    docs_df = table(spark, [(1, "some text"), (2, "more text")])
    single_class_model = fit_toxicity(docs_df, make_labels_df(spark, [(1, 0), (2, 0)]))
    assert [
        row.score for row in single_class_model.score(docs_df).collect()
    ] == pytest.approx([0.25, 0.25])
    untrained_model = fit_toxicity(no_docs, make_labels_df(spark, []))
    assert (
        untrained_model.intercept == 0
        and untrained_model.score(no_docs).collect() == []
    )


def test_toxicity_scores_holdout_accuracy(spark, data_dir, sample_labels):
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
    holdout_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in sample_labels
    ]
    assert (
        np.mean(
            [
                row.predicted == sample_labels[row.doc_id]["toxic"]
                for row in holdout_rows
            ]
        )
        >= 0.94
    )
