"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only built-in functions.

If a source's target is 2.3 times its size, every document gets two guaranteed copies and a sample supplies the
remaining 0.3. The sample is stratified by length with a fixed sample size per stratum, so the sampled word count
stays close to the target for any draw. Within a stratum, a document with inclusion probability p and uniform
random value u is ranked by (u / (1 - u)) / (p / (1 - p)), and the lowest ranks are selected.

Document text is never shuffled: the plan is computed from document sizes and reduces to one cutoff rank per stratum.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from matchform.functions.sql import (
    case_when,
    literal,
    to_aliased_columns,
    over,
    require_columns,
)
from matchform.llm.joins import select_texts, unpack_row, pack_row
from matchform.llm.words import WORD_PATTERN
from matchform.operators.running import add_row_numbers, running_totals
from matchform.workspace import materialize, materialize_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]

_STRATUM = ["source_key", "length_class"]
_CLASSES_PER_DOUBLING = 2
_MAX_BROADCAST_BYTES = 32 * 2**20

_INCLUSION_PROBABILITY = "(draws * priority / priorities)"
_RANK = f"uniform / (1 - uniform) * try_divide(1 - {_INCLUSION_PROBABILITY}, {_INCLUSION_PROBABILITY})"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` in words, its `source_size` and `target`, and its number of `copies` in the mix.

    `weights` is either a mapping from `source` to weight, where unlisted sources get 0, or a sequence assigned
    round-robin to the sources in code-point order. Null counts as a separate source and sorts last. The word budget,
    `total_share` of all words, is split into targets by weight. Each target is capped at `max_copies` times its
    source's size, and the excess is redistributed to the other sources by weight.

    Within a stratum, a document's probability of getting the extra copy is proportional to `priority`, which defaults
    to its size. Null or non-positive priorities are sampled last. Documents without words get no copies. Sampling
    depends only on `seed`, `doc_id` and `text`, so rows with the same ID and text are selected together or not at all.
    """
    require_columns(docs, ["source"], "document table")
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or total_share < 0 or max_copies < 1:
        raise ValueError(
            "Weights must be given and, like the total share, not be negative; max_copies is at least 1"
        )
    sized_docs = _with_document_sizes(docs, priority, seed)
    doc_stats = materialize(
        sized_docs.select(*_STRATUM, "size", "priority", "uniform"), "document-sizes"
    )
    agg_exprs = {
        "n": "count(*)",
        "words": "sum(size)",
        "priorities": "double(sum(decimal_priority))",
    }
    agg_exprs["words_per_draw"] = (
        "double(sum(decimal_priority * size)) / double(sum(decimal_priority))"
    )
    # Sum as decimals so that the totals, and therefore the ranks, do not depend on row order.
    decimal_stats = doc_stats.withColumn(
        "decimal_priority", col("priority").cast("decimal(24, 9)")
    )
    strata = materialize(
        decimal_stats.groupBy(*_STRATUM).agg(*to_aliased_columns(agg_exprs)), "strata"
    )
    allocations = _broadcast_if_small(
        _allocate_samples(
            strata, _compute_source_targets(strata, weights, total_share, max_copies)
        )
    )
    plan = _broadcast_if_small(
        allocations.join(
            _cutoff_ranks(doc_stats.join(allocations, _STRATUM)), _STRATUM, "left"
        )
    )
    copies = expr(f"int(if(size = 0, 0, whole_copies + if({_RANK} <= cutoff, 1, 0)))")
    new_columns = {name: col(name) for name in ("size", "source_size", "target")} | {
        "copies": copies
    }
    return unpack_row(sized_docs.join(plan, _STRATUM, "left"), new_columns)


def mix_sources(
    docs: DataFrame, weights: Weights, *, priority: Column | None = None, **options
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated the number of times assigned by `plan_mix`."""
    priority_cols = [] if priority is None else [priority.alias("priority")]
    packed = select_texts(
        docs, col("source"), pack_row().alias("original"), *priority_cols
    )
    planned = plan_mix(
        packed, weights, priority=col("priority") if priority_cols else None, **options
    )
    return planned.selectExpr("inline(array_repeat(original, copies))")


def _with_document_sizes(
    docs: DataFrame, priority: Column | None, seed: int
) -> DataFrame:
    priority_cols = [] if priority is None else [priority.cast("double").alias("given")]
    return (
        select_texts(
            docs,
            col("source").cast("string").alias("source"),
            pack_row(),
            *priority_cols,
        )
        .selectExpr("*", f"bigint(regexp_count(text, {literal(WORD_PATTERN)})) AS size")
        .selectExpr(
            "*",
            "coalesce(concat('+', source), '-') AS source_key",
            f"if(size = 0, -1, floor({_CLASSES_PER_DOUBLING} * log2(size))) AS length_class",
            f"least(greatest({'nanvl(given, 0D)' if priority_cols else 'double(size)'}, 1e-6), 1e12) AS priority",
            f"(shiftrightunsigned(xxhash64({seed}L, doc_id, text), 12) + 0.5D) / {2**52} AS uniform",
        )
    )


def _compute_source_targets(
    strata: DataFrame, weights: Weights, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size and target word count by water-filling.

    Sources reach their cap in order of capacity per unit weight. For each source, assuming all earlier ones are
    capped gives a fill level of remaining words per remaining weight. The highest such level exhausts the budget.
    """
    sources = strata.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    if isinstance(weights, Mapping):
        weights_by_key = {
            "-" if name is None else f"+{name}": literal(float(weight))
            for name, weight in weights.items()
        }
        weight_expr = f"coalesce({case_when('source_key', weights_by_key)}, 0D)"
    else:
        sources = add_row_numbers(sources, [], ["source_key"], "turn")
        weight_expr = f"{literal(map(float, weights))}[(turn - 1) % {len(weights)}]"
    sources = sources.selectExpr(
        "source_key",
        "source_size",
        f"{weight_expr} weight",
        f"{max_copies} * source_size room",
    )
    metric_exprs = {
        "words": "coalesce(sum(source_size), 0)",
        "weight": "coalesce(sum(weight), 0D)",
    }
    sources, totals = materialize_with_metrics(sources, "sources", metric_exprs)
    cumulative = running_totals(
        sources.filter("weight > 0"),
        [],
        ["room / weight", "source_key"],
        {"rooms": "room", "weights": "weight"},
    )
    remaining_words = (
        f"{literal(float(total_share * totals['words']))} - (rooms - room)"
    )
    remaining_weight = (
        f"greatest({literal(totals['weight'])} - (weights - weight), weight)"
    )
    fill_level = cumulative.selectExpr(
        f"coalesce(max(({remaining_words}) / {remaining_weight}), 0D)"
    ).first()[0]
    return sources.selectExpr(
        "source_key",
        "source_size",
        f"least(double(room), {literal(fill_level)} * weight) AS target",
    )


def _allocate_samples(strata: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the guaranteed copy count and the sample size for each stratum.

    A source has at most 64 strata, processed from longest documents to shortest. Each stratum's share of the
    remaining word budget is rounded to whole documents, and the rounding error carries over to the next.
    """
    word_budget = "(so_far.owed + extra_share * it.words)"
    draws = f"if(it.words = 0, 0L, least(greatest(floor({word_budget} / it.words_per_draw + 0.5D), 0L), it.n))"
    merge_expr = f"struct({word_budget} - {draws} * it.words_per_draw AS owed, array_append(so_far.draws, {draws}) AS draws)"
    initial_value = "struct(0D AS owed, cast(array() AS array<bigint>) AS draws)"
    longest_first = "sort_array(collect_list(struct(length_class, n, words, priorities, words_per_draw)), false)"
    return (
        strata.groupBy("source_key")
        .agg(expr(f"{longest_first} AS strata"))
        .join(targets, "source_key")
        .selectExpr("*", "coalesce(try_divide(target, source_size), 0D) AS rate")
        .selectExpr(
            "*", "floor(rate) AS whole_copies", "rate - floor(rate) AS extra_share"
        )
        .selectExpr(
            "*",
            f"aggregate(strata, {initial_value}, (so_far, it) -> {merge_expr}).draws AS draws",
        )
        .selectExpr(
            "source_key",
            "source_size",
            "target",
            "whole_copies",
            "inline(arrays_zip(strata, draws))",
        )
        .selectExpr(
            "* EXCEPT (strata)", "strata.length_class", "strata.n", "strata.priorities"
        )
    )


def _cutoff_ranks(doc_stats: DataFrame) -> DataFrame:
    """Return the rank of the last sampled document in each stratum.

    To avoid sorting a whole stratum, its n ranks are counted into a histogram of about sqrt(n) bins, and only the
    bin containing the cutoff is sorted.
    """
    odds = "greatest(rank, 0D) * draws / (n - draws + 1)"
    binned = (
        doc_stats.filter("draws > 0")
        .selectExpr(*_STRATUM, "draws", "n", f"{_RANK} AS rank")
        .selectExpr(
            *_STRATUM,
            "draws",
            "rank",
            f"floor(sqrt(n) * (1 - 1 / (1 + {odds}))) AS bin",
        )
    )
    cutoff_bins = (
        binned.groupBy(*_STRATUM, "draws", "bin")
        .count()
        .selectExpr(
            "*", f"draws + count - sum(count) {over(_STRATUM, ['bin'])} AS wanted"
        )
        .filter("wanted BETWEEN 1 AND count")
        .select(*_STRATUM, "bin", "wanted")
    )
    return (
        binned.join(_broadcast_if_small(cutoff_bins), [*_STRATUM, "bin"])
        .groupBy(*_STRATUM, "wanted", "rank")
        .count()
        .selectExpr("*", f"sum(count) {over(_STRATUM, ['rank'])} AS reached")
        .filter("reached >= wanted")
        .groupBy(*_STRATUM)
        .agg(F.min("rank").alias("cutoff"))
    )


def _broadcast_if_small(strata: DataFrame) -> DataFrame:
    """Materialize a strata table and broadcast it if small enough. Otherwise, AQE splits the skewed strata."""
    materialized, metrics = materialize_with_metrics(
        strata, "strata", {"bytes": "coalesce(sum(octet_length(source_key) + 100), 0)"}
    )
    return (
        broadcast(materialized)
        if metrics["bytes"] <= _MAX_BROADCAST_BYTES
        else materialized
    )
