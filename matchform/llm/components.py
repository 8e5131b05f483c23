"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from matchform.operators.skew import skew_join
from matchform.session import get_parallelism
from matchform.workspace import materialize, materialize_with_count, materialize_result

_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, identified by one of its member nodes.

    The graph is contracted until no edges remain. Each iteration merges every node into the node with the smallest
    hash within two hops, using a new hash salt. A star collapses in one iteration and a chain shrinks by a constant
    factor, so the iteration count is logarithmic in the longest path. Each iteration is materialized to truncate
    the lineage.
    """
    return materialize_result(
        edges.sparkSession, lambda: _contract(edges), "components"
    )


def _contract(edges: DataFrame) -> DataFrame:
    edges, num_edges = materialize_with_count(edges.select("a", "b"), "edges")
    labels = edges.selectExpr("a AS node", "b AS component")
    num_partitions = get_parallelism(edges.sparkSession, num_edges // _EDGES_PER_TASK)
    mappings = []
    while num_edges:
        mappings.append(_merge_step(edges, len(mappings), num_partitions))
        for endpoint in ("a", "b"):
            edges = (
                skew_join(edges, mappings[-1].toDF(endpoint, "merged"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        contracted_edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, num_edges = materialize_with_count(
            contracted_edges.coalesce(num_partitions), "edges"
        )
    labels = mappings.pop() if mappings else labels
    for mapping in reversed(mappings):
        labels = relabel(mapping, labels)
    return labels.coalesce(num_partitions)


def relabel(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap each `component` in `labels` using a node-to-component `mapping`, leaving unmatched values unchanged."""
    joined = skew_join(
        labels,
        mapping.selectExpr("node AS component", "component AS merged"),
        ["component"],
        "left",
    )
    return joined.withColumn("component", coalesce("merged", "component")).select(
        *labels.columns
    )


def _merge_step(edges: DataFrame, iteration: int, num_partitions: int) -> DataFrame:
    def min_by_hash(column: str) -> Column:
        return min_by(column, xxhash64(lit(iteration), column)).alias("component")

    directed_edges = edges.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    one_hop = (
        directed_edges.selectExpr("other", "explode(array(node, other)) AS near")
        .groupBy("other")
        .agg(min_by_hash("near"))
    )
    two_hops = skew_join(
        directed_edges,
        materialize(one_hop.coalesce(num_partitions), "nearest"),
        ["other"],
    ).groupBy("node")
    return materialize(
        two_hops.agg(min_by_hash("component")).coalesce(num_partitions), "merges"
    )
