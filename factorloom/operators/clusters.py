"""Connected components of the graph of correlated pairs.

This is the alternating large-star and small-star algorithm of Kiveris et al., *Connected Components
in MapReduce and Beyond* (2014). The number of iterations grows logarithmically with path length,
and it aggregates minima instead of collecting neighbours, so it scales to high-degree nodes.
"""

from pyspark.sql import DataFrame

from factorloom.operators.frames import aggregate
from factorloom.operators.joins import salted_join
from factorloom.workspace import materialize

_BIDIRECTIONAL_EDGES_SQL = "stack(2, node, parent, parent, node) AS (node, neighbour)"


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood's minimum. ``parent`` is an edge's smaller endpoint."""
    min_parents = aggregate(edges, ["node"], "min(parent) AS least").withColumnRenamed(
        "node", "parent"
    )
    joined = salted_join(
        edges, min_parents, ["parent"], "left", spread_by=["node"], salts=1
    )
    return joined.selectExpr("node", "coalesce(least, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = aggregate(edges, ["node"], "min(parent) AS least")
    joined = salted_join(edges, min_parents, ["node"], spread_by=["parent"], salts=1)
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    degrees = aggregate(
        edges.selectExpr(_BIDIRECTIONAL_EDGES_SQL),
        ["node"],
        "count(*) AS degree",
        "min(neighbour) AS least",
    )
    return degrees.where("least < node AND degree > 1").isEmpty()


def as_stars(edges: DataFrame) -> DataFrame:
    """Connect each node to its component's minimum. Expects materialized, distinct edges with ``parent < node``."""
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "stars")
    return edges


def cluster_codes(codes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each distinct code with its ``cluster`` (the smallest code in its component), cluster size and degree."""
    edges = materialize(
        pairs.selectExpr(
            "greatest(code_a, code_b) AS node", "least(code_a, code_b) AS parent"
        ),
        "links",
    )
    degrees = aggregate(
        edges.selectExpr("explode(array(node, parent)) AS code"),
        ["code"],
        "count(*) AS links",
    )
    members = as_stars(edges).selectExpr("node AS code", "parent AS cluster")
    cluster_sizes = aggregate(members, ["cluster"], "count(*) + 1 AS cluster_size")
    assignments = (
        codes.select("code")
        .distinct()
        .join(members, "code", "left")
        .join(degrees, "code", "left")
        .selectExpr(
            "code", "coalesce(cluster, code) AS cluster", "coalesce(links, 0) AS links"
        )
    )
    return salted_join(
        assignments, cluster_sizes, ["cluster"], "left", spread_by=["code"]
    ).selectExpr(
        "code", "cluster", "coalesce(cluster_size, 1) AS cluster_size", "links"
    )
