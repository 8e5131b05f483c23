"""Tests for streaming exact deduplication."""

from collections import Counter, defaultdict

from pyspark.sql.functions import length

from matchform.llm import queries
from matchform.llm.exact_dedup import ExactDeduplicator
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import to_multiset, make_edge_case_rows, table

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def expected_dedup_rows(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        ids_by_text[text or ""].append(doc_id)
    return Counter(
        (member_id, ids[0], len(ids), rank == 0)
        for ids in ids_by_text.values()
        for rank, member_id in enumerate(ids)
    )


class LengthHasher(ExactDeduplicator):
    """Deduplicator that forces hash collisions between texts of equal length."""

    def digest(self):
        return length("text").cast("string").cast("binary")


def test_edge_cases_match_brute_force_and_keep_one_row_per_text(odd_docs):
    deduplicator = ExactDeduplicator.over(odd_docs)
    assert "odd-documents" in deduplicator.source
    assert to_multiset(
        deduplicator.decisions().collect(), *DEDUP_COLUMNS
    ) == expected_dedup_rows(make_edge_case_rows())
    deduped_df = deduplicator.kept_rows()
    assert deduped_df.columns == odd_docs.columns
    assert sorted(row.text or "" for row in deduped_df.collect()) == sorted(
        {text or "" for _, text in make_edge_case_rows()}
    )


def test_state_persists_across_runs_and_byte_comparison_resolves_hash_collisions(
    spark, tmp_path
):
    source_path = str(tmp_path / "my docs")
    written_rows = []
    for batches in (
        [[(5, "aa"), (1, "bb"), (2, "aa")]],
        [[(9, "bb"), (3, "aa")], [(4, "cc"), (7, "x"), (8, "aa")]],
    ):
        for rows in batches:
            table(spark, rows).coalesce(1).write.mode("append").parquet(source_path)
            written_rows += rows
        deduplicator = LengthHasher(
            spark,
            source_path,
            table(spark, []).schema,
            str(tmp_path / "state"),
            files_per_batch=1,
        ).advance()
        assert to_multiset(
            deduplicator.decisions().collect(), *DEDUP_COLUMNS
        ) == expected_dedup_rows(written_rows)
    assert len(list((tmp_path / "state/arrivals").iterdir())) == 3
    assert any((tmp_path / "state/checkpoint/state").rglob("*.sst"))


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, data_dir),
        run_sql(queries.EXACT_DUPLICATES_SQL, data_dir),
    )


def test_handles_empty_input(no_docs):
    deduplicator = ExactDeduplicator.over(no_docs)
    assert deduplicator.decisions().isEmpty() and deduplicator.kept_rows().isEmpty()
