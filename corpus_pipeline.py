"""Build a tokenized training mix from raw documents: quality filtering, exact and near dedup, mixing, encoding.

Each stage takes a session, the previous stage's output and the data directory. All stages but the last return the
`documents` schema. See each operator's documentation for how it handles edge cases.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from matchform.llm.exact_dedup import ExactDeduplicator
from matchform.llm.mixing import mix_sources
from matchform.llm.near_dedup import drop_near_duplicates
from matchform.llm.quality import filter_by_quality
from matchform.llm.queries import SOURCE_WEIGHTS, WORD_TOKENIZER, with_token_digests
from matchform.llm.tokenizing import get_tokenizer_path
from matchform.sources.tables import read_table
from matchform.workspace import materialize_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents and lines that fail the quality rules, and recompute `n_chars` if present."""
    filtered = filter_by_quality(docs)
    return (
        filtered.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else filtered
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest `doc_id`."""
    return ExactDeduplicator.over(docs).kept_rows()


def drop_near_duplicate_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each cluster of near-duplicate texts."""
    return drop_near_duplicates(docs)


def apply_source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights at the same total word count."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token `ids`, token count, and digests of the ids and the decoded text."""
    return with_token_digests(docs, get_tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicate_docs),
    ("source_mixing", apply_source_mixing),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each intermediate result as Parquet."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in intermediate_stages:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
