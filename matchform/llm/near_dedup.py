"""Cluster near-duplicates with MinHash LSH, avoiding all-pairs comparison within a bucket.

1. Identical texts are collapsed into one node with one sketch.
2. Each bucket generates a star graph of candidate edges from one centre to every other member. This gives at most
   one edge per node and band, regardless of bucket size.
3. Candidate edges are verified against the full shingle sets, and the verified edges form connected components.
4. A star can miss two similar members that both differ from its centre. If they end up in different components,
   an exact prefix filter finds any edges between those components.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    monotonically_increasing_id,
)

from matchform.functions.sql import to_aliased_columns, over
from matchform.llm import minhash
from matchform.llm.components import connected_components, relabel
from matchform.llm.joins import (
    ROW,
    bloom_left_join,
    bloom_filter_rows,
    text_digest,
    select_texts,
    pack_row,
)
from matchform.operators.skew import skew_join
from matchform.workspace import materialize, materialize_with_count, materialize_result


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings.

    Texts match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `percent` percent.
    With 32 bands of 4 rows, a pair at exactly 75% shares no bucket about five times in a million.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                "The percentage must be from 1 to 100, and the other settings at least 1"
            )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest `doc_id` in the document's connected component, and `kept` is true when the two
    are equal. Null texts and texts without words match nothing. A cluster's ID is null only if it has no non-null
    `doc_id`. Rows that share a `doc_id` are clustered by their own texts, and duplicate rows get the same result.
    """
    sketches = _compute_sketches(docs, similarity)
    clusters = materialize_result(
        docs.sparkSession,
        lambda: _assign_clusters(docs, sketches, similarity),
        "classes",
    )
    return (
        skew_join(sketches.drop("buckets"), clusters, ["digest"], "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep a row with the smallest `doc_id` from each cluster, preserving the input schema.

    Exactly one row per cluster is returned, even if the input contains duplicate rows.
    """
    spark = docs.sparkSession
    clusters = materialize_result(
        spark,
        lambda: _assign_clusters(docs, _compute_sketches(docs, similarity), similarity),
        "classes",
    )
    rows = select_texts(docs, pack_row()).select(
        "doc_id", text_digest().alias("digest"), ROW
    )
    singletons = bloom_left_join(
        rows, clusters.select("digest", "stays"), ["digest"]
    ).filter("stays IS NULL")
    canonical_keys = clusters.filter("stays").selectExpr(
        "digest", "component_id AS doc_id"
    )
    rows_by_digest = bloom_filter_rows(
        rows, canonical_keys, ["digest", "doc_id"]
    ).groupBy("digest")
    deduplicated = rows_by_digest.agg(
        expr(f"min_by({ROW}, struct(doc_id IS NULL, doc_id)) AS {ROW}")
    )
    return (
        singletons.select(ROW)
        .union(deduplicated.join(canonical_keys, "digest", "left_semi").select(ROW))
        .select(f"{ROW}.*")
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = minhash.sketch(
        "text", similarity.shingle_words, similarity.bands, similarity.rows_per_band
    )
    sketches = select_texts(docs).select(
        "doc_id", text_digest().alias("digest"), sketch.alias("sketch")
    )
    return materialize(sketches.select("doc_id", "digest", "sketch.*"), "sketches")


def _assign_clusters(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `digest`, `component_id` and the canonical flag `stays` for each text with an exact or near duplicate."""
    distinct_texts = sketches.filter("n_shingles > 0").groupBy(
        "digest", col("n_shingles").alias("size"), "buckets"
    )
    distinct_texts = distinct_texts.agg(
        *to_aliased_columns({"doc_id": "min(doc_id)", "copies": "count(*)"})
    )
    # Materialize the generated node IDs so that a task retry cannot change them later.
    nodes = materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    members = _shared_buckets(nodes)
    star_edges = _star_candidates(members)
    shingle_sets = _shingle_sets(
        docs, nodes.join(members, "node", "left_semi"), similarity
    )
    size_filter = f"100 * least(size, centre_size) >= {similarity.percent} * greatest(size, centre_size)"
    components = connected_components(
        _verify_candidates(
            star_edges.filter(size_filter), "centre", shingle_sets, similarity
        )
    )

    unresolved, n_unresolved = materialize_with_count(
        _unresolved_nodes(star_edges, components), "unsettled"
    )
    labelled = _with_component_labels(nodes.drop("buckets"), components)
    if n_unresolved:
        edges = _verify_candidates(
            _prefix_candidates(unresolved, shingle_sets, similarity),
            "other",
            shingle_sets,
            similarity,
        )
        for endpoint in ("a", "b"):
            endpoint_labels = unresolved.selectExpr(f"node AS {endpoint}", "component")
            edges = (
                edges.join(endpoint_labels, endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        labelled = relabel(labelled, connected_components(edges))

    labelled = materialize(labelled, "labelled")
    canonical_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, digest))"
    clusters = (
        labelled.groupBy("component")
        .agg(*to_aliased_columns({"first": canonical_expr, "rows": "sum(copies)"}))
        .filter("rows > 1")
    )
    return skew_join(
        labelled, materialize(clusters, "groups"), ["component"]
    ).selectExpr(
        "digest", "first.doc_id AS component_id", "digest = first.digest AS stays"
    )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets. `company` is a node's collision count across all its buckets."""
    members = nodes.selectExpr("node", "size", "explode(buckets) AS bucket")
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    members = bloom_filter_rows(members, shared_buckets, ["bucket"]).join(
        shared_buckets, "bucket"
    )
    return materialize(
        members.selectExpr(
            "bucket", "node", "size", f"sum(count - 1) {over(['node'])} company"
        ),
        "members",
    )


def _star_candidates(members: DataFrame) -> DataFrame:
    """Pair each bucket's `centre` with its other members.

    The centre is the member with the most bucket collisions. It tends to be the original that the others were
    derived from, and to be the same in every band.
    """
    centres = members.groupBy("bucket").agg(
        expr("max(struct(company, -size, node, size)) AS centre")
    )
    centres = materialize(
        centres.selectExpr(
            "bucket", "centre.node AS centre", "centre.size AS centre_size"
        ),
        "centres",
    )
    return materialize(
        skew_join(members.drop("company"), centres, ["bucket"]).filter(
            "node != centre"
        ),
        "spokes",
    )


def _shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute full shingle sets for the given nodes only, using one copy of each text."""
    candidates = materialize(nodes.select("digest", "node"), "candidates")
    candidate_docs = bloom_filter_rows(
        select_texts(docs).withColumn("digest", text_digest()), candidates, ["digest"]
    )
    texts = (
        candidate_docs.groupBy("digest")
        .agg(first("text").alias("text"))
        .join(candidates, "digest")
    )
    return materialize(
        texts.select(
            "node",
            minhash.shingle_set("text", similarity.shingle_words).alias("shingles"),
        ),
        "sets",
    )


def _verify_candidates(
    candidates: DataFrame,
    other_col: str,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the distinct pairs of `node` and `other_col` that meet the Jaccard threshold, as edges (`a`, `b`)."""
    return (
        candidates.selectExpr(
            f"least(node, {other_col}) AS a", f"greatest(node, {other_col}) AS b"
        )
        .distinct()
        .join(shingle_sets.toDF("a", "a_set"), "a")
        .join(shingle_sets.toDF("b", "b_set"), "b")
        .filter(
            f"{100 + similarity.percent}L * size(array_intersect(a_set, b_set))"
            f" >= {similarity.percent}L * (size(a_set) + size(b_set))"
        )
        .select("a", "b")
    )


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _unresolved_nodes(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the non-centre nodes of each bucket in which those nodes span multiple components."""
    labelled = _with_component_labels(star_edges, components)
    split_buckets = (
        labelled.groupBy("bucket")
        .agg(expr("min(component) != max(component) AS divided"))
        .filter("divided")
    )
    unresolved = labelled.join(
        materialize(split_buckets, "buckets"), "bucket", "left_semi"
    )
    return unresolved.select("node", "size", "component").distinct()


def _prefix_candidates(
    nodes: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate cross-component candidate pairs (`node`, `other`) by prefix filtering, with no false negatives.

    Each set is ordered rarest shingle first. The overlap of two sets is limited to the shingles from their first
    common one onward, which bounds the size of a matching set. That bound is the shingle's `reach` in the set.
    Common passages sort last, where the bound is too low to generate pairs. Shingles are joined to components
    before individual nodes, so no pairs are generated within a component either.
    """
    postings = nodes.join(shingle_sets, "node").selectExpr(
        "node", "size", "component", "explode(shingles) AS shingle"
    )
    agg_exprs = {"holders": "count(*)", "crosses": "min(component) != max(component)"}
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(*to_aliased_columns(agg_exprs))
        .filter("crosses"),
        "shingles",
    )
    max_overlap = f"row_number() {over(['node'], ['holders DESC', 'shingle'])}"
    max_match_size = (
        f"({100 + similarity.percent}L * {max_overlap}) DIV {similarity.percent} - size"
    )
    prefixes = (
        bloom_filter_rows(postings, shared_shingles, ["shingle"])
        .join(shared_shingles, "shingle")
        .selectExpr(
            "shingle", "component", "node", "size", f"{max_match_size} AS reach"
        )
        .filter(f"100 * reach >= {similarity.percent} * size")
    )
    prefixes = materialize(prefixes, "prefixes")
    other_prefixes = prefixes.toDF(
        "shingle", "other_component", "other", "other_size", "other_reach"
    )
    component_bounds = other_prefixes.groupBy("shingle", "other_component").agg(
        *to_aliased_columns(
            {"smallest": "min(other_size)", "farthest": "max(other_reach)"}
        )
    )
    return (
        prefixes.filter("reach >= size")
        .join(component_bounds, "shingle")
        .filter(
            "component != other_component AND smallest <= reach AND size <= farthest"
        )
        .join(other_prefixes, ["shingle", "other_component"])
        .filter("other_size BETWEEN size AND reach AND size <= other_reach")
    )
