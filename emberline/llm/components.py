"""Connected components via distributed union-find, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.joins import lookup_join
from emberline.llm.staging import save


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges ``node, other`` to one edge from each node to the smallest node in its component.

    That node, the root, has no row of its own. In each iteration, every node takes its smallest neighbour as parent.
    The edge to the parent is redirected to the grandparent, which halves the paths (find), and any other edge is
    replaced by one between the parents of its endpoints (union). The edge count never exceeds that of the input,
    and each iteration is materialized, so losing an executor recomputes at most the current iteration.
    """
    edges = save(_orient_edges(edges, F.col("node"), F.col("other")))
    while True:
        parents = save(edges.groupBy("node").agg(F.min("other").alias("parent")))
        other_parents = parents.select(
            F.col("node").alias("other"), F.col("parent").alias("other_parent")
        )
        edges_with_parents = lookup_join(
            lookup_join(edges, parents, "node"), other_parents, "other", "left"
        )
        is_parent_edge = F.col("other") == F.col("parent")
        if edges_with_parents.filter(
            ~is_parent_edge | F.isnotnull("other_parent")
        ).isEmpty():
            return edges
        new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        edges = save(
            _orient_edges(
                edges_with_parents, new_src, F.coalesce("other_parent", "other")
            )
        )


def with_root(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``. An isolated node is its own root."""
    joined = lookup_join(
        rows, components.withColumnRenamed("other", "root"), "node", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "node"))


def linked_nodes(edges: DataFrame) -> DataFrame:
    """Return both endpoints of each edge in a single ``node`` column."""
    return edges.select(F.explode(F.array("node", "other")).alias("node"))


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient each edge from its larger node to its smaller, dropping self-loops and duplicates."""
    oriented = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    )
    return oriented.filter(F.col("node") != F.col("other")).distinct()
