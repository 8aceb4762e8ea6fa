"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wearcast.operators.joins import join_with_hot_keys
from wearcast.session import materialize

EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to the ``root`` of its connected component.

    Each iteration orders the nodes randomly and contracts each into the minimum of itself and its
    neighbours (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). This
    removes a constant fraction of the nodes, so the iteration count is logarithmic even for a long
    chain. No task collects a whole neighbourhood or component, and each iteration is materialised
    to shared storage. While the edge count exceeds ``links_per_task``, every join detects and
    salts hot keys.
    """
    edges = materialize(edges.select("a", "b"), "links")
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    iterations = []
    while num_edges := edges.count():
        num_tasks = max(parallelism, num_edges // links_per_task)
        salted = num_edges > links_per_task
        parents = materialize(
            _choose_parents(edges, len(iterations)).coalesce(num_tasks), "parents"
        )
        edges = materialize(
            _contract_edges(edges, parents, salted).coalesce(num_tasks), "links"
        )
        iterations.append((parents, salted))

    if not iterations:
        return edges.toDF("node", "root")
    roots, _ = iterations.pop()
    for parents, salted in reversed(iterations):
        roots = materialize(_relabel(parents, "root", roots, salted), "roots")
    return roots


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(
                xxhash64(endpoint, lit(seed)).alias("order"), col(endpoint).alias("end")
            )
            for endpoint in ("a", "b")
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["end"].alias("root"))


def _contract_edges(edges: DataFrame, parents: DataFrame, salted: bool) -> DataFrame:
    a_relabelled = _relabel(edges, "a", parents, salted)
    if salted:
        # Materialise so that hot key detection on the other endpoint does not recompute this join.
        a_relabelled = materialize(a_relabelled, "half-moved-links")
    relabelled = _relabel(a_relabelled, "b", parents, salted).filter(
        col("a") != col("b")
    )
    return relabelled.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel(
    df: DataFrame, node_col: str, parents: DataFrame, salted: bool
) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmatched nodes unchanged."""
    roots = parents.toDF(node_col, "replacement")
    joined = (
        join_with_hot_keys(df, roots, node_col)
        if salted
        else df.join(roots, node_col, "left")
    )
    return joined.withColumn(node_col, coalesce("replacement", node_col)).select(
        *df.columns
    )
