"""Predefined corpus queries. Each takes a SparkSession and a directory with the `documents` and `labels` tables.

Constants ending in _SQL are DuckDB equivalents of some queries, written against views named after the tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from matchform.llm.bpe_trie import BytePairCodec
from matchform.llm.exact_dedup import ExactDeduplicator
from matchform.llm.joins import select_texts
from matchform.llm.line_dedup import remove_duplicate_spans
from matchform.llm.mixing import plan_mix
from matchform.llm.near_dedup import cluster_near_duplicates
from matchform.llm.quality import MEASURES, evaluate_quality
from matchform.llm.suffix_tree import fit_suffix_tree
from matchform.llm.token_store import read_tokens, write_tokens
from matchform.llm.tokenizing import get_tokenizer_path
from matchform.llm.toxicity import fit_toxicity
from matchform.sources.tables import read_table
from matchform.workspace import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)
END_ID = 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a suffix tree and its unigram root, with a one-seventh holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    scores = fit_suffix_tree(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's BPE token count, with digests of its token IDs and of the decoded text."""
    return with_token_digests(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    ).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's toxicity probability using a classifier trained with a third of the labels held out."""
    docs = select_texts(read_table(spark, data_dir, "documents"))
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    planned = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that occur in an earlier document, and report the removed spans."""
    cleaned = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select("doc_id", "removed_chars", "removed_spans", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and `kept` flag, at 75% Jaccard similarity of 5-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, its failing lines, and its `kept` flag."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select("doc_id", *MEASURES)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest `doc_id` in each group as kept."""
    decisions = ExactDeduplicator.over(
        read_table(spark, data_dir, "documents")
    ).decisions()
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
    )
    return read_tokens(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def with_token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each text's token `ids`, token count, and SHA-256 of the space-joined decimal IDs and the decoded text."""
    codec = BytePairCodec(docs.sparkSession, tokenizer_path)
    encoded = select_texts(docs).select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(trip.ids)) AS n_tokens",
        "sha2(array_join(cast(trip.ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
        "trip.ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. A null ID is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""
