"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from passerby.operators.joins import join_lookup
from passerby.runtime import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to another by ``edges`` (``node``, ``other``).

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours, then
    merges nodes with the same target. This removes a constant fraction of the nodes regardless of graph
    topology, so even long chains converge in a logarithmic number of iterations. The first iteration orders
    by node ID instead, which immediately resolves any component whose nodes are all adjacent to its smallest.
    """
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    remaining_edges = _drop_self_loops(symmetric_edges)
    nodes = remaining_edges.select("node", col("node").alias("other")).distinct()
    contractions: list[DataFrame] = []
    while not remaining_edges.isEmpty():
        contraction = _pick_contraction_targets(remaining_edges, seed=len(contractions))
        remaining_edges = _drop_self_loops(
            _relabel_nodes(
                _relabel_nodes(remaining_edges, contraction).toDF("other", "node"),
                contraction,
            )
        )
        contractions.append(contraction)
    return materialise(
        reduce(_relabel_nodes, contractions, nodes).toDF("node", "component")
    )


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return materialise(edges.filter("node <> other").distinct())


def _pick_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    if seed == 0:
        return edges.groupBy("node").agg(expr("least(node, min(other)) AS target"))
    node_priority, neighbour_priority = (
        f"struct(xxhash64({endpoint}, {seed}) AS priority, {endpoint} AS target)"
        for endpoint in ("node", "other")
    )
    return edges.groupBy("node").agg(
        expr(f"least({node_priority}, min({neighbour_priority})).target AS target")
    )


def _relabel_nodes(pairs: DataFrame, moves: DataFrame) -> DataFrame:
    """Replace each ``other`` in ``pairs`` with its target in ``moves``, leaving unmatched values unchanged."""
    joined = join_lookup(
        pairs, moves.toDF("other", "target"), ["other"], "left", ["node"]
    )
    return joined.selectExpr("node", "coalesce(target, other) AS other")
