"""Connected components by randomised contraction.

Implements the algorithm of Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration merges every node into its lowest-ranked neighbour and rewrites the edges between the
merged groups, until no edges remain. With a random ranking the graph shrinks by a constant factor,
so even a long chain needs only a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.joins import lookup_join
from tillstone.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, identified by its smallest node."""
    edges = materialize(edges.toDF("one", "other"))
    hub_mappings = []
    while not edges.isEmpty():
        hub_mappings.append(materialize(_choose_hubs(edges, len(hub_mappings))))
        edges = materialize(_contract_edges(edges, hub_mappings[-1]))
    labels = (hub_mappings[-1] if hub_mappings else edges).toDF("node", "component")
    for hubs in reversed(hub_mappings[:-1]):
        labelled = lookup_join(
            hubs, labels.withColumnRenamed("node", "hub"), "hub", "left"
        )
        labels = materialize(
            labelled.selectExpr("node", "coalesce(component, hub) AS component")
        )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup_join(labels, min_nodes, "component").selectExpr(
        "node", "smallest AS component"
    )


def _node_rank_sql(node: str, iteration: int) -> str:
    """Return SQL for a node's rank: the node itself at first, then a seeded hash.

    Each ranking is used for two iterations, which is enough to collapse any star graph.
    """
    return node if iteration < 2 else f"xxhash64({iteration // 2}, {node})"


def _choose_hubs(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to its hub: the lowest-ranked of itself and its neighbours in this iteration."""
    candidates = edges.selectExpr(
        "explode(array(one, other)) AS node",
        f"if({_node_rank_sql('one', iteration)} < {_node_rank_sql('other', iteration)}, one, other) AS hub",
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(hub, {_node_rank_sql('hub', iteration)}) AS hub")
    )


def _contract_edges(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        edges = lookup_join(edges, hubs.toDF(endpoint, f"{endpoint}_hub"), endpoint)
    return (
        edges.filter("one_hub != other_hub")
        .selectExpr(
            "least(one_hub, other_hub) AS one", "greatest(one_hub, other_hub) AS other"
        )
        .distinct()
    )
