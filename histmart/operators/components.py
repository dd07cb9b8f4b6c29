"""Connected components by randomised contraction.

In each iteration, every node merges into the member of its closed neighbourhood with the smallest hash.
The graph shrinks by a constant factor regardless of its shape, so long chains take a logarithmic number
of iterations and the total work is linear (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.operators.skew import lookup_join
from histmart.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``edges`` (node, neighbour) with its component's representative node.

    Returns (node, component). Nodes that only have self-loops are omitted.
    """
    symmetric_edges_sql = "inline(array(struct(node, neighbour), struct(neighbour as node, node as neighbour)))"
    edges = stage(
        edges.filter("node != neighbour").selectExpr(symmetric_edges_sql).distinct()
    )
    mappings = []
    while not edges.isEmpty():
        mappings.append(stage(_choose_representatives(edges, seed=len(mappings))))
        edges = stage(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final_component")
        labels = lookup_join(mapping, final_labels, ["component"]).selectExpr(
            "node", "coalesce(final_component, component) as component"
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_sql, neighbour_sql = (
        f"struct(xxhash64({seed}, {column}) as draw, {column} as target)"
        for column in edges.columns
    )
    return edges.groupBy("node").agg(
        F.expr(f"min(least({node_sql}, {neighbour_sql})).target").alias("component")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    edges = lookup_join(
        edges, representatives.toDF("node", "source"), ["node"], "inner"
    )
    edges = lookup_join(
        edges, representatives.toDF("neighbour", "target"), ["neighbour"], "inner"
    )
    return (
        edges.filter("source != target")
        .selectExpr("source as node", "target as neighbour")
        .distinct()
    )
