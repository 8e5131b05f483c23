"""Hash-based line deduplication across a corpus, keeping the first occurrence of each line.

Texts are split into units, each unit is normalised and hashed, and the digests are grouped across the corpus.
Only digests and offsets are shuffled, followed by the texts that have spans to remove.

The basic unit is a line. Line matching misses passages pasted into the middle of a line, so every sliding window of
words is also a unit. To avoid a digest per window, each window gets a minimizer (`seed`): its half-length n-gram with
the smallest hash, which is the same in every copy. Consecutive windows sharing a minimizer form a segment and are
compared as one. Windows are compared individually only when segments share a minimizer but differ in content.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_list, xxhash64

from matchform.functions.sql import to_aliased_columns, over
from matchform.llm import words
from matchform.llm.joins import (
    bloom_left_join,
    bloom_filter_rows,
    select_texts,
    unpack_row,
    pack_row,
)
from matchform.session import session_defaults
from matchform.workspace import materialize, materialize_result

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SPANS_TYPE = (
    "array<struct<start: int, end: int, first_doc_id: bigint, first_start: int>>"
)
_UNITS_SCHEMA = "doc_id long, text_hash long, start int, end int, is_line boolean, seed long, high long, low long"
_CONTENT_KEY = ["is_line", "seed", "high", "low"]
_OCCURRENCE_ORDER = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash, start)"
_PUNCTUATION = string.punctuation + "‘’“”«»–—…"

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class DedupUnitConfig:
    """Configures the units of text that are compared during deduplication.

    A duplicate line or run of consecutive lines is removed if it has at least `min_line_words` words. Shorter lines
    are not removed on their own, since headings, greetings and short answers repeat legitimately. Any duplicate
    passage of `passage_words` words is removed in full, regardless of line boundaries. If `passage_words` is None,
    only individual whole lines are compared.

    Units match if their words are equal after NFKC normalisation, lowercasing and trimming punctuation.
    """

    min_line_words: int = 20
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.min_line_words < 1 or (
            self.passage_words is not None and self.passage_words < 2
        ):
            raise ValueError("A line needs at least one word, and a passage two")

    def digests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the document key, code point offsets, seed and 128-bit digest of each line and segment in a partition.

        If the input has a `contested` column of segment start offsets, yield those segments' windows instead.
        """
        for block in words.iter_text_blocks(batches):
            data, text_bounds = words.get_text_bytes(block["text"])
            (vocabulary, codes, word_bounds), byte_starts, byte_ends = (
                words.locate_words(data, text_bounds)
            )
            normalised = pc.utf8_lower(
                pc.utf8_normalize(vocabulary.view(pa.string()), "NFKC")
            )
            word_hashes = words.hash_strings(pc.utf8_trim(normalised, _PUNCTUATION))[
                codes
            ]

            continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
            char_bounds = text_bounds - np.searchsorted(
                continuation_offsets, text_bounds
            )
            line_bounds = np.union1d(text_bounds, np.flatnonzero(data == ord("\n")) + 1)
            line_word_bounds = np.searchsorted(byte_starts, line_bounds)
            passage_starts, passage_ends, seeds = self._stretches(
                word_hashes, word_bounds
            )
            if "contested" in block.schema.names:
                start_lists = block["contested"]
                start_lines = np.zeros(0, np.int64)
                end_lines = np.zeros(0, np.int64)
                target_starts = (
                    np.repeat(char_bounds[:-1], start_lists.value_lengths().to_numpy())
                    + start_lists.flatten().to_numpy()
                )
                is_target = np.isin(
                    byte_starts[passage_starts]
                    - np.searchsorted(
                        continuation_offsets, byte_starts[passage_starts]
                    ),
                    target_starts,
                )
                window_counts = (
                    passage_ends - passage_starts - self.passage_words + 1
                ) * is_target
                passage_ends = np.repeat(
                    passage_ends + 1, window_counts
                ) - words.count_remaining_items(words.lengths_to_bounds(window_counts))
                passage_starts = passage_ends - self.passage_words
                seeds = np.repeat(seeds, window_counts)
            else:
                start_lines, end_lines = self._line_runs(line_word_bounds, word_bounds)
            unit_starts = np.append(line_word_bounds[start_lines], passage_starts)
            unit_ends = np.append(line_word_bounds[end_lines], passage_ends)
            byte_spans = np.append(
                line_bounds[start_lines], byte_starts[passage_starts]
            ), np.append(line_bounds[end_lines], byte_ends[passage_ends - 1])

            doc_indices = np.searchsorted(word_bounds, unit_starts, "right") - 1
            doc_offsets, (char_starts, char_ends) = char_bounds[doc_indices], (
                offsets - np.searchsorted(continuation_offsets, offsets)
                for offsets in byte_spans
            )
            units = map(
                memoryview(word_hashes).__getitem__,
                map(slice, unit_starts.tolist(), unit_ends.tolist()),
            )
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, units)), np.int64
            )
            yield pa.record_batch(
                {name: block[name].take(doc_indices) for name in _DOCUMENT_KEY}
                | {
                    "start": (char_starts - doc_offsets).astype(np.int32),
                    "end": (char_ends - doc_offsets).astype(np.int32),
                }
                | {
                    "is_line": np.arange(len(unit_starts)) < len(start_lines),
                    "seed": np.append(digests[: 2 * len(start_lines) : 2], seeds),
                }
                | {"high": digests[0::2], "low": digests[1::2]}
            )

    def _line_runs(
        self, line_word_bounds: np.ndarray, word_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the line bounds of the shortest runs reaching `min_line_words` that start or end at each line.

        Together these cover every longer run. A line that meets the minimum is a run by itself.
        """
        lines = np.flatnonzero(
            np.diff(line_word_bounds)
            >= (1 if self.passage_words else self.min_line_words)
        )
        word_starts = line_word_bounds[lines]
        word_ends = line_word_bounds[lines + 1]
        indices = np.arange(len(lines))
        first = np.append(
            indices,
            np.searchsorted(word_starts, word_ends - self.min_line_words, "right") - 1,
        )
        last = np.append(
            np.searchsorted(word_ends, word_starts + self.min_line_words), indices
        )
        line_docs = np.append(np.searchsorted(word_bounds, word_starts, "right"), -1)
        first, last = np.divmod(
            np.unique(
                (first * len(line_docs) + last)[line_docs[first] == line_docs[last]]
            ),
            len(line_docs),
        )
        return lines[first], lines[last] + 1

    def _stretches(
        self, word_hashes: np.ndarray, word_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start and end word offsets and minimizer. Every window is in exactly one segment."""
        if self.passage_words is None or not len(word_hashes):
            return (np.zeros(0, np.int64),) * 3
        ngram_size = self.passage_words // 2
        ngram_hashes = words.hash_windows(word_hashes, ngram_size)
        max_offset = self.passage_words - ngram_size
        minimizers = ngram_hashes.copy()
        minimizer_offsets = np.zeros(len(ngram_hashes), np.int32)
        for offset in range(1, max_offset + 1):
            np.putmask(
                minimizer_offsets[:-offset],
                ngram_hashes[offset:] < minimizers[:-offset],
                offset,
            )
            np.minimum(
                minimizers[:-offset], ngram_hashes[offset:], out=minimizers[:-offset]
            )
        window_starts = np.flatnonzero(
            words.count_remaining_items(word_bounds) >= self.passage_words
        )
        run_bounds = words.find_run_bounds(
            window_starts + minimizer_offsets[window_starts]
        )
        segment_starts = window_starts[run_bounds[:-1]]
        return (
            segment_starts,
            window_starts[run_bounds[1:] - 1] + self.passage_words,
            minimizers[segment_starts].view(np.int64),
        )


def remove_duplicate_spans(
    docs: DataFrame, config: DedupUnitConfig = DedupUnitConfig()
) -> DataFrame:
    """Remove duplicate units from `text` and add `removed_chars` and `removed_spans`, keeping every row.

    The first occurrence in the smallest `doc_id` (nulls last) is kept; rows sharing a `doc_id` are ordered by text
    hash. Rows with the same `doc_id` and text count as one document and get the same result. Lines are removed with
    their line breaks. Null text stays null, and text that is removed entirely becomes an empty string.

    `removed_spans` lists the removed spans, merged and sorted. Each has `start` and `end` code point offsets into
    the original text, plus the `first_doc_id` and `first_start` of the kept occurrence of its first unit.
    """
    words.limit_arrow_batches(docs.sparkSession)
    keyed_docs = select_texts(docs, pack_row()).withColumn(
        "text_hash", xxhash64("text")
    )
    with session_defaults(docs.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        spans_to_remove = materialize_result(
            docs.sparkSession,
            lambda: _find_spans_to_remove(keyed_docs, config),
            "removals",
        )
    joined = bloom_left_join(keyed_docs.drop("text"), spans_to_remove, _DOCUMENT_KEY)
    joined = joined.withColumn(
        "rest", _remove_spans(F.expr("if(spans IS NULL, NULL, row.text)"), col("spans"))
    )
    spans_expr = f"coalesce(spans, cast(array() AS {_SPANS_TYPE}))"
    output_exprs = {
        "text": "coalesce(rest, row.text)",
        "removed_chars": f"aggregate({spans_expr}, 0L, (total, span) -> total + span.end - span.start)",
        "removed_spans": spans_expr,
    }
    return unpack_row(
        joined, {name: F.expr(expr) for name, expr in output_exprs.items()}
    )


def _find_spans_to_remove(docs: DataFrame, config: DedupUnitConfig) -> DataFrame:
    """Return the merged `spans` to remove for each document that has any."""
    units = materialize(
        docs.select(*_DOCUMENT_KEY, "text").mapInArrow(config.digests, _UNITS_SCHEMA),
        "units",
    )
    # Most units are unique, so filter them out by seed count before shuffling the wider rows.
    shared_seeds = materialize(
        units.groupBy("seed").count().filter("count > 1").select("seed"), "shared-seeds"
    )
    candidates = materialize(
        bloom_filter_rows(units, shared_seeds, ["seed"]), "suspects"
    )
    first_occurrences = _first_occurrences(candidates)
    duplicates = _later_occurrences(candidates, first_occurrences)
    if config.passage_words is not None:
        duplicate_windows = materialize_result(
            docs.sparkSession,
            lambda: _find_duplicate_windows(docs, config, first_occurrences),
            "later-windows",
        )
        # A segment's first occurrence may itself start with a duplicate window, so point to that window's kept copy.
        redirects = duplicate_windows.selectExpr(
            "is_line", "seed", f"{_OCCURRENCE_ORDER} AS first", "first AS kept"
        )
        first_occurrences = materialize(
            first_occurrences.join(redirects, ["is_line", "seed", "first"], "left"),
            "kept",
        )
        duplicates = _later_occurrences(candidates, first_occurrences).withColumn(
            "first", coalesce("kept", "first")
        )
        duplicates = duplicates.select(*duplicate_windows.columns).union(
            duplicate_windows
        )

    order_columns = ["start", "end", "first"]
    previous_max_end = f"max(end) {over(_DOCUMENT_KEY, order_columns, 'UNBOUNDED PRECEDING AND 1 PRECEDING')}"
    span_aggs = {
        "start": "min(start)",
        "end": "max(end)",
        "first": "min(struct(start, first)).first",
    }
    span_expr = (
        "struct(start, end, first.doc_id AS first_doc_id, first.start AS first_start)"
    )
    return (
        duplicates.select(*_DOCUMENT_KEY, *order_columns)
        .distinct()
        .selectExpr("*", f"if(start <= {previous_max_end}, 0, 1) AS opens")
        .selectExpr("*", f"sum(opens) {over(_DOCUMENT_KEY, order_columns)} AS span")
        .groupBy(*_DOCUMENT_KEY, "span")
        .agg(*to_aliased_columns(span_aggs))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.expr(f"sort_array(collect_list({span_expr})) AS spans"))
    )


def _find_duplicate_windows(
    docs: DataFrame, config: DedupUnitConfig, first_occurrences: DataFrame
) -> DataFrame:
    """Find duplicate windows among the segments in `first_occurrences`. Later copies of a segment are removed whole."""
    segments = first_occurrences.filter("NOT is_line").select("seed", "first.*")
    shared_seeds = materialize(
        segments.groupBy("seed").count().filter("count > 1").select("seed"),
        "contested-seeds",
    )
    segment_starts = (
        segments.join(shared_seeds, "seed")
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_list("start").alias("contested"))
    )
    texts = bloom_left_join(
        docs.select(*_DOCUMENT_KEY, "text"),
        materialize(segment_starts, "contested"),
        _DOCUMENT_KEY,
    )
    windows = materialize(
        texts.filter("contested IS NOT NULL").mapInArrow(config.digests, _UNITS_SCHEMA),
        "windows",
    )
    return _later_occurrences(windows, _first_occurrences(windows)).drop("high", "low")


def _first_occurrences(units: DataFrame) -> DataFrame:
    return materialize(
        units.groupBy(*_CONTENT_KEY).agg(F.expr(f"min({_OCCURRENCE_ORDER}) AS first")),
        "earliest",
    )


def _later_occurrences(units: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    return units.join(first_occurrences, _CONTENT_KEY).filter(
        f"{_OCCURRENCE_ORDER} != first"
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove `spans` from `text` with a UDF, since Spark's substring would rescan from the start for every span."""

    def strip_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        cleaned_texts = [
            text
            and "".join(
                text[start:stop]
                for start, stop in zip([0, *span_ends], [*span_starts, None])
            )
            for text, span_starts, span_ends in zip(
                texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
            )
        ]
        return pa.array(cleaned_texts, pa.string())

    return arrow_udf(strip_spans, "string").asNondeterministic()(
        text, spans["start"], spans["end"]
    )
