"""End-to-end tests for the corpus pipeline."""

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from matchform.llm.queries import WORD_TOKENIZER
from matchform.llm.tokenizing import get_tokenizer_path
from matchform.workspace import materialize
from tests.llm.corpora import make_edge_case_rows, make_sentence, table


def test_applies_every_stage(spark, tmp_path):
    rows = [(n, make_sentence(n, 100), "a" if n < 9 else "b") for n in range(12)]
    rows += [
        (20, "too short.", "a"),
        (21, make_sentence(9, 100) + "\nHome | News | Sport", "b"),
        (22, None, None),
    ]
    rows += [(23, make_sentence(10, 100) + " Edited.", "b")]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copy_counts = Counter(row.doc_id for row in encoded_rows)
    assert sorted(copy_counts[doc_id] for doc_id in (10, 11, 21)) == [2, 3, 3]
    assert (
        sorted(copy_counts[doc_id] for doc_id in range(9)) == [0] * 5 + [1] * 4
        and len(encoded_rows) == 12
    )
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    assert all(
        row.ids
        == reference_tokenizer.encode(
            make_sentence({21: 9}.get(row.doc_id, row.doc_id), 100)
        ).ids
        for row in encoded_rows
    )


def test_stages_preserve_input_columns_on_edge_cases(spark):
    docs_df = table(spark, make_edge_case_rows(), clashing=True).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, ""), "stage")
        assert docs_df.dtypes == input_dtypes
    rows = docs_df.collect()
    assert len(rows) == len({row.text for row in rows}) == 16
    assert all(
        row["size"] == row["kept"] == row["a.b"] == "mine"
        and row.n_chars == len(row.text)
        for row in rows
    )
    assert corpus_pipeline.encode(spark, docs_df, "").count() == 16


def test_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
