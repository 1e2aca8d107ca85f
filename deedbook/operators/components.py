"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration relabels every node with the lowest-hashing node among itself and its neighbours. The hash
seed changes per iteration, so the graph shrinks by a constant factor on average regardless of topology.
A chain of n nodes needs about log n iterations, whereas min-label propagation would need n.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.operators.sizing import broadcast_if_small
from deedbook.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``node``, ``neighbour``) with its ``component``.

    The label is one of the component's own nodes. Nodes whose only edge is a self-loop are excluded.
    """
    mappings = []
    edges = _materialize_edges(edges)
    while not edges.isEmpty():
        mappings.append(
            materialize(_label_by_min_hash(edges, seed=len(mappings)), "leaders")
        )
        labels = broadcast_if_small(mappings[-1])
        edges = _materialize_edges(
            remap_values(remap_values(edges, "node", labels), "neighbour", labels)
        )

    # Compose the mappings in reverse, so that each join is only as large as that iteration's mapping.
    components = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = remap_values(mapping, "component", components)
    return components.select("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        "least(node, neighbour) AS node",
        "greatest(node, neighbour) AS neighbour",
    )
    return materialize(
        edges.filter("node != neighbour").selectExpr(*endpoints).distinct(), "edges"
    )


def _label_by_min_hash(edges: DataFrame, seed: int) -> DataFrame:
    """Set the ``component`` of each ``node`` to the lowest-hashing node among itself and its neighbours."""

    def seeded_hash(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    label = F.when(
        seeded_hash("node") < seeded_hash("neighbour"), F.col("node")
    ).otherwise(F.col("neighbour"))
    endpoints = edges.select(
        F.explode(F.array("node", "neighbour")).alias("member"), label.alias("leader")
    )
    return (
        endpoints.groupBy("member")
        .agg(F.min_by("leader", seeded_hash("leader")))
        .toDF("node", "component")
    )


def remap_values(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values of ``column`` using the (old, new) pairs in ``mapping``, keeping unmapped values."""
    joined = rows.join(mapping.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(
        *rows.columns
    )
