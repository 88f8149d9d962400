"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.llm.frames import with_lookup_value
from velocensus.operators.areas import lowest_connected
from velocensus.storage.scratch import materialize, materialize_with_metrics

# One task solves a graph of this many edges in less time than a distributed pass takes to start.
EDGES_PER_TASK = 500_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, parent`` rows mapping each non-root node to its component's minimum node.

    ``input_edges`` has two node id columns. Each iteration is materialised, the edge count never
    grows, and the number of iterations is logarithmic in the length of the longest chain. A node's
    neighbours are only ever aggregated, so its degree is unlimited. Once few enough edges remain,
    a single task finishes the computation.
    """
    oriented = input_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    edges, metrics = materialize_with_metrics(
        oriented.filter("node != parent"), count=F.count("*")
    )
    while metrics["count"] > EDGES_PER_TASK:
        if _is_star_forest(edges):
            return edges
        contracted = _small_star(_large_star(edges)).distinct()
        edges, metrics = materialize_with_metrics(contracted, count=F.count("*"))

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            yield from lowest_connected(
                pa.Table.from_batches(edge_batches)
            ).to_batches()

    roots = (
        edges.toDF("one", "other")
        .repartition(1)
        .mapInArrow(find_roots, "node long, root long")
    )
    return materialize(roots.toDF("node", "parent").filter("node != parent"))


def _with_min_parent(edges: DataFrame, key_col: str) -> DataFrame:
    min_parents = edges.groupBy(F.col("node").alias("key")).agg(
        F.min("parent").alias("value")
    )
    return with_lookup_value(edges, F.col(key_col), min_parents, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    return _with_min_parent(edges, "parent").selectExpr(
        "node", "nvl(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    return _with_min_parent(edges, "node").selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    has_extra_edges = F.expr("any(is_child) AND count(*) > 1").alias("tangled")
    return endpoints.groupBy("id").agg(has_extra_edges).filter("tangled").count() == 0
