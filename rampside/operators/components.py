"""Connected components of an undirected graph given as an edge list.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is roughly logarithmic in the longest path, and the edge
count never exceeds that of the input. Each step is a `min` aggregate and a salted join, so no
single task processes all the neighbours of a high-degree node.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampside.operators.joins import find_hot_keys, salted_join
from rampside.sources.workspace import materialize


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label every `node` that has an edge with `root`, the smallest node in its component.

    `edges` must come from `to_undirected_edges`. Each value of `keys` is a separate graph.
    """
    while not _has_converged(edges, keys):
        hot_nodes = find_hot_keys(symmetrize_edges(edges, keys), "node")
        edges = materialize(
            _small_star(_large_star(edges, keys, hot_nodes), keys, hot_nodes)
        )
    roots = edges.selectExpr(*keys, "low AS node", "low AS root").distinct()
    return edges.selectExpr(*keys, "high AS node", "low AS root").unionByName(roots)


def to_undirected_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Normalize (`a`, `b`) edges to (`high`, `low`), dropping self-loops and duplicates."""
    normalized_df = edges.filter("a != b").selectExpr(
        *keys, "greatest(a, b) high", "least(a, b) low"
    )
    return normalized_df.distinct()


def symmetrize_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each edge from `to_undirected_edges` in both directions, as `node` and `neighbour`."""
    return edges.selectExpr(
        *keys, "stack(2, high, low, low, high) AS (node, neighbour)"
    )


def _get_min_neighbours(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.groupBy("high", *keys).agg(F.expr("min(low) AS smallest"))


def _large_star(edges: DataFrame, keys: Sequence[str], hot_nodes: list) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges, keys).withColumnRenamed("high", "low")
    joined_df = salted_join(edges, min_neighbours, ["low", *keys], "left", hot_nodes)
    return joined_df.selectExpr(
        *keys, "high", "coalesce(smallest, low) AS low"
    ).distinct()


def _small_star(edges: DataFrame, keys: Sequence[str], hot_nodes: list) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = salted_join(
        edges, _get_min_neighbours(edges, keys), ["high", *keys], hot=hot_nodes
    )
    return joined_df.selectExpr(
        *keys, "if(low = smallest, high, low) high", "smallest low"
    ).distinct()


def _has_converged(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        symmetrize_edges(edges, keys)
        .groupBy(*keys, "node")
        .agg(
            F.expr("count(*) AS degree"), F.expr("bool_or(neighbour < node) AS is_leaf")
        )
    )
    return degrees.filter("is_leaf AND degree > 1").isEmpty()
