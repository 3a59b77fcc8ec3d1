"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.llm.tables import Stage


def contract_to_stars(edges: DataFrame, materialize: Stage) -> DataFrame:
    """Contract edges (`high`, `low`), where `high` > `low`, to one edge from each node to its component's minimum id.

    Root nodes have no row of their own. Neighbourhoods are only aggregated with `min`, so high-degree nodes are safe.
    """
    while not _is_star_forest(edges):
        min_neighbours = _find_min_neighbours(
            edges.union(edges.select("low", "high")), "low"
        )
        edges = materialize(
            edges.join(min_neighbours, "low").select(
                "high", F.least("low", "least").alias("low")
            )
        )
        min_neighbours = _find_min_neighbours(edges, "high")
        small_star_edges = edges.join(min_neighbours, "high").selectExpr(
            "if(low > least, low, high) AS high", "least AS low"
        )
        edges = materialize(small_star_edges.distinct())
    return edges


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the minimum `low` as `least` for each `high`, which is renamed to `node_col`.

    Deriving the join key from an aggregate forces this side to be reshuffled, which Spark needs to split a skewed join.
    """
    edges_by_node = edges.toDF("key", "other").groupBy("key")
    return edges_by_node.agg(
        F.min("key").alias(node_col), F.min("other").alias("least")
    ).drop("key")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").count() == 0
