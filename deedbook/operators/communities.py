"""Agglomerative community detection on weighted graphs, using the modularity null model (Newman, 2004)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.operators.components import connected_components, remap_values
from deedbook.operators.sizing import materialize_lookup
from deedbook.sources.scratch import materialize

# An edge must exceed its expected weight by at least this fraction of the community's internal weight.
_MIN_AFFINITY = 0.15
# A merge partner's minimum lift (observed / expected weight) and minimum weight relative to the source community.
# These prevent hub nodes from merging unrelated communities.
_LEAST_LIFT, _LEAST_PARTNER = 1.5, 0.25


def communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``community`` and compute its ``surplus`` and ``loyalty`` scores.

    ``edges`` is a materialized table of ``node``, ``neighbour`` and ``weight`` with both directions of each edge.
    Each iteration merges every community with its most significant neighbour, so few iterations are needed.
    Surplus is a node's intra-community weight minus the expected weight. Loyalty is 0 if that weight is at
    chance level, and 1 if the node has no edges to other communities.
    """
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    members = edges.select("node", F.col("node").alias("community")).distinct()
    community_edges = edges
    while not (
        merge_pairs := materialize(
            _find_merge_partners(community_edges, total_weight), "partners"
        )
    ).isEmpty():
        mapping = materialize_lookup(connected_components(merge_pairs), "merged-groups")
        members = materialize(
            remap_values(members, "community", mapping), "communities"
        )
        community_edges = remap_values(
            remap_values(community_edges, "node", mapping), "neighbour", mapping
        )
        community_edges = materialize(
            community_edges.groupBy("node", "neighbour").agg(
                F.sum("weight").alias("weight")
            ),
            "ties",
        )

    members = materialize_lookup(members, "communities")
    labelled_edges = edges.join(members, "node").join(
        members.toDF("neighbour", "other"), "neighbour"
    )
    internal_weight = F.expr("sum(IF(community = other, weight, 0))").alias("inside")
    nodes = labelled_edges.groupBy("node", "community").agg(
        internal_weight, F.sum("weight").alias("degree")
    )
    nodes = nodes.join(
        _compute_community_weights(community_edges, total_weight).selectExpr(
            "node AS community", "share"
        ),
        "community",
    )
    return nodes.selectExpr(
        "node",
        "community",
        "inside - degree * share AS surplus",
        "coalesce(try_divide(inside - degree * share, degree * (1 - share)), 1) AS loyalty",
    )


def _compute_community_weights(edges: DataFrame, total_weight: int) -> DataFrame:
    """Compute each community's ``share`` of the total weight and its internal weight (``inward``)."""
    internal_weight = F.expr("sum(IF(node = neighbour, weight, 0))").alias("inward")
    return materialize_lookup(
        edges.groupBy("node").agg(
            (F.sum("weight") / total_weight).alias("share"), internal_weight
        ),
        "groups",
    )


def _find_merge_partners(edges: DataFrame, total_weight: int) -> DataFrame:
    community_weights = _compute_community_weights(edges, total_weight)
    neighbour_shares = community_weights.selectExpr(
        "node AS neighbour", "share AS other"
    )
    edge_stats = (
        edges.filter("node != neighbour")
        .join(community_weights, "node")
        .join(neighbour_shares, "neighbour")
    )
    weight = F.col("weight")
    expected = F.col("share") * F.col("other") * total_weight
    candidates = edge_stats.filter(
        (weight > _LEAST_LIFT * expected)
        & (F.col("other") >= _LEAST_PARTNER * F.col("share"))
    )
    candidates = candidates.filter(weight - expected >= _MIN_AFFINITY * F.col("inward"))
    # Rank by z-score, so that noise on a frequent node does not outweigh a rare node's real association.
    z_score = F.round((weight - expected) / F.sqrt(expected), 9)
    return candidates.groupBy("node").agg(
        F.max_by("neighbour", F.struct(z_score, "neighbour")).alias("neighbour")
    )
