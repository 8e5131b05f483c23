"""Tests for line- and passage-level deduplication."""

import random
from collections import Counter

from matchform.llm import queries
from matchform.llm.line_dedup import DedupUnitConfig, remove_duplicate_spans
from tests.llm.corpora import (
    WORD,
    to_multiset,
    make_edge_case_rows,
    make_sentence,
    table,
)


def remove_spans(text, spans):
    removed_offsets = {
        offset for span in spans for offset in range(span.start, span.end)
    }
    return "".join(
        char for offset, char in enumerate(text) if offset not in removed_offsets
    )


def hash_word_windows(text, window_size):
    words = [word.strip(".,!*#$%&|").lower() for word in WORD.findall(text)]
    return [
        hash(tuple(words[start : start + window_size]))
        for start in range(len(words) - window_size + 1)
    ]


def test_line_only_dedup_matches_brute_force(spark, sample_rows):
    rows = sample_rows[:300]
    seen = set()
    expected = {}
    for doc_id, text in sorted(rows):
        expected[doc_id] = ""
        for line in text.splitlines(keepends=True):
            n_words = len(WORD.findall(line))
            key = tuple(hash_word_windows(line, n_words))
            expected[doc_id] += "" if n_words >= 3 and key in seen else line
            seen.add(key)
    deduped_df = remove_duplicate_spans(
        table(spark, rows), DedupUnitConfig(min_line_words=3, passage_words=None)
    )
    assert {row.doc_id: row.text for row in deduped_df.collect()} == expected


def test_span_offsets_normalization_and_passages_within_lines(spark):
    line = make_sentence(1, 22)
    passage = make_sentence(2, 50)
    texts = {
        1: f"Hello there.\n{line}\n{passage}",
        2: f"😀 é.\n  {line.upper().replace(' ', ',  ')}\nHello there.",
        3: f"{make_sentence(3, 30)} {passage} {make_sentence(4, 30)}",
        4: f"{make_sentence(5, 20)}\n{make_sentence(5, 20)}\nend",
        None: line,
    }
    rows_by_id = {
        row.doc_id: row
        for row in remove_duplicate_spans(table(spark, list(texts.items()))).collect()
    }
    assert all(
        row.text == remove_spans(texts[doc_id], row.removed_spans)
        for doc_id, row in rows_by_id.items()
    )
    assert [rows_by_id[doc_id].text for doc_id in (1, 2, None)] == [
        texts[1],
        "😀 é.\nHello there.",
        "",
    ]
    assert [tuple(span) for span in rows_by_id[2].removed_spans] == [
        (5, len(texts[2]) - 12, 1, 13)
    ]
    (span,) = rows_by_id[3].removed_spans
    assert (
        texts[3][span.start : span.end] in passage
        and len(texts[3][span.start : span.end].split()) >= 25
    )
    assert rows_by_id[4].text == f"{make_sentence(5, 20)}\nend"


def test_passage_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    source_words = make_sentence(0, 200).split() + ["olé", "olá"] * 40
    texts = [f"{make_sentence(1, 9)} {' '.join(source_words[:150])}"]
    for n in range(1, 40):
        start = rng.randrange(0, 230, 23)
        texts.append(
            " ".join(
                [
                    *[f"é{n}"] * (n % 3),
                    *source_words[start : start + rng.randrange(40, 120)],
                    f"end{n}",
                ]
            )
        )
    seen, expected = {}, {}
    for doc_id, text in enumerate(texts):
        word_offsets = [word.span() for word in WORD.finditer(text)]
        spans = expected.setdefault(doc_id, [])
        for i, key in enumerate(hash_word_windows(text, 50)):
            start = word_offsets[i][0]
            end = word_offsets[i + 49][1]
            if key not in seen:
                seen[key] = doc_id, start
            elif spans and start <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([start, end, *seen[key]])
    deduped_rows = remove_duplicate_spans(
        table(spark, list(enumerate(texts)))
    ).collect()
    assert {
        row.doc_id: [list(span) for span in row.removed_spans] for row in deduped_rows
    } == expected


def test_removes_short_lines_only_within_duplicate_blocks(spark):
    lines = [
        make_sentence(n, n_words) + "\n" for n, n_words in enumerate([8, 8, 8, 2, 1])
    ]
    block = "".join([*lines[:2], "\n", *lines[2:]])
    unique_line = make_sentence(9, 25) + "\n"
    texts = [
        block,
        f"Before\n{block}After",
        lines[0] + unique_line + lines[2],
        "".join(lines[:2]),
        "".join(lines[2:]),
    ]
    deduped_rows = remove_duplicate_spans(
        table(spark, list(enumerate(texts)))
    ).collect()
    assert {row.doc_id: row.text for row in deduped_rows} == dict(enumerate(texts)) | {
        1: "Before\nAfter"
    }


def test_removes_only_later_duplicates_from_edge_cases(odd_docs):
    duplicates = {(201, make_sentence(3, 39)), (None, make_sentence(4, 48))}
    expected = Counter(
        (row[0], "", len(row[1])) if row in duplicates else (*row, 0)
        for row in make_edge_case_rows()
    )
    deduped_rows = remove_duplicate_spans(odd_docs).collect()
    assert to_multiset(deduped_rows, "doc_id", "text", "removed_chars") == expected
    assert all(
        row["spans"] == row["start"] == row["row"] == "mine" for row in deduped_rows
    )


def test_query_removes_long_duplicates_and_preserves_unique_documents(
    spark, data_dir, sample_rows
):
    removed_chars = {
        row.doc_id: row.removed_chars
        for row in queries.repeated_passages(spark, data_dir).collect()
    }
    seen_by_window_size = {20: set(), 50: set()}
    for doc_id, text in sorted(sample_rows):
        has_duplicates = {}
        for window_size, seen in seen_by_window_size.items():
            doc_hashes = hash_word_windows(text, window_size)
            previous_count = len(seen)
            seen.update(doc_hashes)
            has_duplicates[window_size] = len(seen) < previous_count + len(doc_hashes)
        assert has_duplicates[50] <= (removed_chars[doc_id] > 0) <= has_duplicates[20]


def test_handles_empty_input(no_docs):
    assert remove_duplicate_spans(no_docs).isEmpty()
