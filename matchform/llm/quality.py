"""Quality filtering: remove non-prose lines first, then reject documents that lost too much text.

All computation is row-local, with no shuffle. The line rules are SQL; only the word counts go through Arrow.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from matchform.functions.sql import literal
from matchform.llm import words
from matchform.llm.joins import select_texts, unpack_row, pack_row

REPEAT_WINDOW = 5

# Java regular expressions used by the line rules.
_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]?(\s|$)|[。！？؟।]"""
_MENU_SEPARATOR = r" [|»›>•·] "
_MENU_ITEM = (
    r"(?i)^\W*(home|menu|search|log ?(in|out)|sign ?(in|up|out)|register|next( page)?|previous( page)?|back to top"
    r"|read more|skip to (main )?content|contact us|about us|share( this)?)\W*$"
)
_NOTICE = (
    r"(?i)all rights reserved|privacy policy|terms of (use|service)|cookie policy|uses? (of )?cookies"
    r"|enable javascript|subscribe to our|lorem ipsum"
)

# SQL predicates that are true when a `line` fails. A line is reported under the first rule that it fails.
LINE_RULES = {
    "navigation": (
        f"regexp_count(line, {literal(_MENU_SEPARATOR)}) >= greatest(2, length(line) / 30)"
        f" OR length(line) <= 40 AND line RLIKE {literal(_MENU_ITEM)}"
    ),
    "boilerplate": f"length(line) <= 160 AND line RLIKE {literal(_NOTICE)}",
    "no_sentence_end": f"line NOT RLIKE {literal(_SENTENCE_END)}",
    "symbol_heavy": f"regexp_count(line, {literal(_SYMBOL)}) >= greatest(3, length(line) / 10)",
    "shouting": f"line NOT RLIKE {literal(r'[\p{Ll}\p{Lo}]')} AND (length(line) >= 40 OR contains(line, '!!'))",
}

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "lost_share",
    "removed_lines",
)


def evaluate_quality(
    docs: DataFrame,
    *,
    line_rules: Mapping[str, str] = LINE_RULES,
    max_lost_share: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add `cleaned_text`, a pass/fail flag and the underlying quality metrics to each document.

    - `removed_lines`: the zero-based index and failed rule of each removed line. Lines without words never fail.
    - `lost_share`: the fraction of characters removed with those lines; 0 for an empty text.
    - `n_words`, `word_chars`, `n_symbols`: counts of words, code points in words, and `#*$%&|<>` characters.
    - `n_dup_lines`: the number of lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by a repeated 5-gram.
    - `base_failed`: fewer than `min_words` words, or more than `max_repeat_percent` of them repeated.
    - `kept`: not `base_failed`, and `lost_share` is at most `max_lost_share`.

    Counts are computed on the original text. A null or empty text has all-zero metrics and is rejected. Rows are
    evaluated independently, so duplicate rows get the same result.
    """
    evaluated = _with_quality_metrics(
        docs, line_rules, max_lost_share, min_words, max_repeat_percent
    )
    return unpack_row(
        evaluated, {name: col(name) for name in (*MEASURES, "cleaned_text")}
    )


def filter_by_quality(
    docs: DataFrame,
    *,
    line_rules: Mapping[str, str] = LINE_RULES,
    max_lost_share: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with the input schema and failing lines removed from `text`."""
    evaluated = _with_quality_metrics(
        docs, line_rules, max_lost_share, min_words, max_repeat_percent
    )
    return unpack_row(evaluated.filter("kept"), {"text": col("cleaned_text")})


def _with_quality_metrics(
    docs: DataFrame,
    line_rules: Mapping[str, str],
    max_lost_share: float,
    min_words: int,
    max_repeat_percent: int,
) -> DataFrame:
    has_word = f"line RLIKE {literal(words.WORD_PATTERN)}"
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(rule)}"
        for rule, condition in line_rules.items()
    )
    line_result = f"struct(number, line, CASE WHEN NOT {has_word} THEN string(NULL) {when_clauses} END AS rule)"
    evaluated_lines = rf"transform(split(text, '\n'), (line, number) -> {line_result})"
    return (
        select_texts(docs, pack_row())
        .withColumn("counts", _word_counts("text"))
        # A generator is evaluated once per row, whereas a column expression is inlined into the filters that use it.
        .selectExpr("*", "counts.*", f"explode(array({evaluated_lines})) AS lines")
        .selectExpr(
            "*",
            f"filter(lines.line, line -> {has_word}) AS worded",
            r"array_join(filter(lines, it -> it.rule IS NULL).line, '\n') AS cleaned_text",
        )
        .selectExpr(
            "*",
            f"bigint(regexp_count(text, {literal(_SYMBOL)})) AS n_symbols",
            "bigint(size(worded) - size(array_distinct(worded))) AS n_dup_lines",
            f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words AS base_failed",
            "(length(text) - length(cleaned_text)) / greatest(length(text), 1) AS lost_share",
            "transform(filter(lines, it -> it.rule IS NOT NULL), it -> struct(it.number, it.rule)) AS removed_lines",
        )
        .withColumn("kept", ~col("base_failed") & (col("lost_share") <= max_lost_share))
    )


def _word_counts(text_col: str) -> Column:
    def count_words(texts: pa.Array) -> pa.Array:
        vocabulary, codes, bounds = words.split_words(texts)
        word_lengths = pc.utf8_length(vocabulary.view(pa.string())).to_numpy()[codes]
        counts = [
            np.diff(bounds),
            words.row_sums(word_lengths, bounds),
            words.row_sums(_repeated_word_mask(codes, bounds), bounds),
        ]
        return pa.StructArray.from_arrays(
            counts, ["n_words", "word_chars", "n_repeat_words"]
        )

    return words.make_text_udf(
        count_words,
        "n_words long, word_chars long, n_repeat_words long",
        block_bytes=2**18,
    )(text_col)


def _repeated_word_mask(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of words covered by an n-gram that repeats within its text. N-grams are compared word by word."""
    starts = np.flatnonzero(words.count_remaining_items(bounds) >= REPEAT_WINDOW)
    columns = [
        words.get_row_indices(bounds)[starts],
        *(codes[starts + shift] for shift in range(REPEAT_WINDOW)),
    ]
    ngrams = np.stack(columns, axis=1, dtype=np.int32).ravel()
    ngram_ids = (
        words.to_binary_array(ngrams, np.arange(len(starts) + 1) * len(columns))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated
