"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Each feature is an n-gram's sublinear term frequency (TF) times its toxic-to-clean log-count ratio. TF is
log2(1 + number of distinct words containing the n-gram), so several insults outweigh one accidental match. A logistic
regression is fitted on the scaled features, so the most discriminative n-grams are regularised the least.
N-grams are extracted within lowercased words and hashed into a fixed number of buckets to bound the model size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import StructType

from matchform.functions.sql import literal, to_aliased_columns
from matchform.llm import words
from matchform.llm.joins import bloom_filter_rows, select_texts
from matchform.session import estimate_size_bytes
from matchform.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    temporary_scratch,
)

# Short n-grams generalise to unseen spellings; long ones distinguish a stem from its common syllables.
NGRAM_LENGTHS = (3, 4, 5, 6, 8)
BUCKET_BITS = 22

_BLOCK_BYTES = 2**19
_MAX_BROADCAST_LABELS = 1_000_000

# Each regression task sends a full gradient on every iteration, so use a few large partitions.
_STORED_BYTES_PER_GRADIENT = 48 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the selected n-gram buckets in ascending order, their log-odds weights and an intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add `score` (the toxicity probability) and `predicted` (1 if `score >= threshold`, otherwise 0).

        Uses only `text`, with no truncation or shuffle. Null or empty texts are scored from the intercept alone.
        """
        shared = docs.sparkSession.sparkContext.broadcast(
            (_build_bucket_index(self.buckets), self.weights, self.intercept)
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            bucket_index, weights, intercept = shared.value
            rows, features, term_freqs = _extract_features(texts, bucket_index)
            log_odds = intercept + np.bincount(
                rows, term_freqs * weights[features], len(texts)
            )
            return pa.array(np.exp(-np.logaddexp(0.0, -log_odds)))

        score = words.make_text_udf(predict_proba, "double", _BLOCK_BYTES)(
            col("text").cast("string")
        )
        return docs.withColumn("score", score).withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    smoothing: float = 4.0,
    min_evidence: float = 10.83,
    penalty: float = 0.2,
    max_regression_rows: int = 500_000,
) -> ToxicityModel:
    """Fit a classifier on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    `smoothing` is a pseudocount per n-gram, split between the classes in proportion to their sizes. An n-gram is
    selected if the G-test statistic of its class counts is at least `min_evidence`; the default corresponds to
    p = 0.001. `penalty` is the L2 regularisation strength relative to the summed loss. Counts use all labelled texts;
    if there are more than `max_regression_rows`, the regression is fitted on a seeded sample of about that size.

    Other labels and null ids are ignored, conflicting labels resolve to toxic, and duplicate documents are kept.
    If a class is missing or no feature is selected, the model always predicts the smoothed toxic class prior.
    """
    spark = docs.sparkSession
    words.limit_arrow_batches(spark)
    with temporary_scratch(spark):
        count_exprs = {"all": "count(*)", "toxic": "count_if(label = 1)"}
        examples, counts = materialize_with_metrics(
            _join_labels(docs, labels), "examples", count_exprs
        )
        buckets, ratios = _compute_log_count_ratios(examples, smoothing, min_evidence)
        if not len(buckets):
            return ToxicityModel(
                buckets,
                ratios,
                math.log((counts["toxic"] + 1) / (counts["all"] - counts["toxic"] + 1)),
            )

        shared = spark.sparkContext.broadcast((_build_bucket_index(buckets), ratios))
        schema = StructType().add("label", "integer").add("features", VectorUDT())
        sample_size = min(max_regression_rows, counts["all"])
        sample = examples.sample(sample_size / counts["all"], seed=0)
        vectors = materialize(
            sample.mapInArrow(partial(_build_scaled_vectors, shared), schema), "vectors"
        )
        shared.destroy()
        regression = LogisticRegression(
            regParam=penalty / sample_size, standardization=False, maxIter=60, tol=1e-5
        )
        model = regression.fit(
            vectors.coalesce(
                1 + estimate_size_bytes(vectors) // _STORED_BYTES_PER_GRADIENT
            )
        )
        return ToxicityModel(
            buckets, model.coefficients.toArray() * ratios, model.intercept
        )


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join texts to labels. Broadcast small label sets; otherwise Bloom-filter the texts to reduce the shuffle."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    doc_labels = valid_labels.groupBy(expr("bigint(doc_id) AS doc_id")).agg(
        expr("max(int(toxic)) AS label")
    )
    doc_labels, n_labels = materialize_with_count(doc_labels, "labels")
    if n_labels <= _MAX_BROADCAST_LABELS:
        return (
            select_texts(docs)
            .join(broadcast(doc_labels), "doc_id")
            .select("text", "label")
        )
    return (
        bloom_filter_rows(select_texts(docs), doc_labels, ["doc_id"])
        .join(doc_labels, "doc_id")
        .select("text", "label")
    )


def _compute_log_count_ratios(
    examples: DataFrame, smoothing: float, min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    counts = examples.mapInArrow(
        _count_document_frequencies, "bucket int, clean long, toxic long"
    ).groupBy("bucket")
    sum_exprs = {"clean": "sum(clean)", "toxic": "sum(toxic)"}
    counts, totals = materialize_with_metrics(
        counts.agg(*to_aliased_columns(sum_exprs)), "ngram-counts", sum_exprs
    )
    if not all(totals.values()):
        return np.zeros(0, np.int32), np.zeros(0)
    shares = {
        name: literal(total / sum(totals.values())) for name, total in totals.items()
    }
    rates = {
        name: f"({name} / {share} + {literal(float(smoothing))})"
        for name, share in shares.items()
    }
    g_terms = (
        f"if({name} = 0, 0, {name} * ln({name} / ((clean + toxic) * {share})))"
        for name, share in shares.items()
    )
    selected = counts.filter(f"2 * ({' + '.join(g_terms)}) >= {min_evidence}")
    table = (
        selected.selectExpr(
            "bucket", f"ln({rates['toxic']} / {rates['clean']}) AS ratio"
        )
        .toArrow()
        .sort_by("bucket")
    )
    return table["bucket"].to_numpy(), table["ratio"].to_numpy()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents containing each bucket within one partition."""
    counts = np.zeros(2 << BUCKET_BITS, np.int64)
    for block in words.iter_text_blocks(batches, _BLOCK_BYTES):
        rows, buckets, _ = _extract_features(block["text"])
        np.add.at(counts, 2 * buckets + block["label"].to_numpy()[rows], 1)
    clean, toxic = counts[0::2], counts[1::2]
    seen_buckets = np.flatnonzero(np.logical_or(clean, toxic)).astype(np.int32)
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "clean": clean[seen_buckets],
            "toxic": toxic[seen_buckets],
        }
    )


def _build_scaled_vectors(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bucket_index, ratios = shared.value
    for block in words.iter_text_blocks(batches, _BLOCK_BYTES):
        rows, features, term_freqs = _extract_features(block["text"], bucket_index)
        bounds = np.searchsorted(rows, np.arange(len(block) + 1))
        sparse_type = np.zeros(len(block), np.int8)
        size = np.full(len(block), len(ratios), np.int32)
        entries = [
            words.to_list_array(arr, bounds)
            for arr in (features.astype(np.int32), term_freqs * ratios[features])
        ]
        vectors = pa.StructArray.from_arrays(
            [sparse_type, size, *entries], VectorUDT.sqlType().names
        )
        yield pa.record_batch({"label": block["label"], "features": vectors})


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    """Build a lookup array from hash bucket to its position in `buckets`, or -1 if absent."""
    bucket_index = np.full(1 << BUCKET_BITS, -1, np.int32)
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


def _extract_features(
    texts: pa.Array, columns: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, feature indices and sublinear term frequencies in sorted, deduplicated COO format.

    Feature indices are hash buckets, remapped through the `columns` lookup array if it is given.
    """
    vocabulary, codes, bounds = words.split_words(pc.utf8_lower(texts))
    row_word_pairs, _ = _count_values((words.get_row_indices(bounds) << 32) | codes)
    word_features = _extract_word_features(vocabulary.view(pa.string()), columns).take(
        row_word_pairs & 0xFFFFFFFF
    )
    rows = np.repeat(row_word_pairs >> 32, word_features.value_lengths().to_numpy())
    row_feature_pairs, n_words = _count_values(
        (rows << 32) | word_features.flatten().to_numpy()
    )
    return row_feature_pairs >> 32, row_feature_pairs & 0xFFFFFFFF, np.log2(1 + n_words)


def _extract_word_features(
    vocabulary: pa.Array, columns: np.ndarray | None
) -> pa.Array:
    """Return a list of hashed character n-gram features per word, padding each word with a space on both sides."""
    padded = pc.binary_join_element_wise(" ", vocabulary, " ", "")
    code_points = np.frombuffer(
        words.get_text_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    bounds = words.lengths_to_bounds(pc.utf8_length(padded).to_numpy())
    hashes = np.zeros(len(code_points), np.uint64)
    features = np.empty((len(NGRAM_LENGTHS), len(code_points)), np.int32)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        shifted = code_points[length - 1 :]
        hashes[: len(shifted)] += shifted
        hashes *= words.HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            features[NGRAM_LENGTHS.index(length)] = hashes >> (64 - BUCKET_BITS)
    n_remaining = words.count_remaining_items(bounds)
    features = features.T[n_remaining[:, None] >= NGRAM_LENGTHS]
    bounds = words.lengths_to_bounds(
        np.searchsorted(NGRAM_LENGTHS, n_remaining, "right")
    )[bounds]
    if columns is None:
        return words.to_list_array(features, bounds)
    features = columns[features]
    selected_indices = np.flatnonzero(features >= 0)
    return words.to_list_array(
        features[selected_indices], np.searchsorted(selected_indices, bounds)
    )


def _count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values.sort()
    run_bounds = words.find_run_bounds(values)
    return values[run_bounds[:-1]], np.diff(run_bounds)
