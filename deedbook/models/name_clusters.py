"""Cluster misspelt names that cleaning misses and reports would count as separate projects or markets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.hashing import fingerprint
from deedbook.operators.components import connected_components
from deedbook.operators.sizing import materialize_lookup
from deedbook.sources.scratch import materialize


def project_name_clusters(sales: DataFrame) -> DataFrame:
    """Cluster project names within each market and builder. See ``name_clusters``."""
    return name_clusters(sales, "project_name", within=("micro_market", "builder"))


def market_name_clusters(sales: DataFrame) -> DataFrame:
    """Cluster market names. See ``name_clusters``."""
    return name_clusters(sales, "micro_market")


def name_clusters(
    sales: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return each name in ``column`` with its unit count, canonical (most frequent) name and cluster size.

    Two names in the same ``within`` group are linked if their Levenshtein distance is at most 1, ignoring
    case and leading or trailing spaces. Clusters are the connected components of the resulting graph.
    """
    name_counts = (
        sales.dropna(subset=column)
        .groupBy(*within, column)
        .agg(F.count("*").alias("units"))
        .withColumn("plain", F.lower(F.trim(column)))
        .transform(materialize, "names")
    )
    node = F.struct(*fingerprint(*within, "plain"))
    edges = _links(
        name_counts.select(*within, "plain").distinct().withColumn("node", node), within
    )
    members = (
        name_counts.withColumn("node", node)
        .join(
            materialize_lookup(connected_components(edges), "linked-names"),
            "node",
            "left",
        )
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min_by(column, F.struct(-F.col("units"), column)).alias("most_used"),
        F.count("*").alias("size"),
    )
    return members.join(
        materialize_lookup(clusters.filter("size > 1"), "name-clusters"),
        "component",
        "left",
    ).select(
        *within,
        column,
        "units",
        F.coalesce("most_used", column).alias("canonical_name"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def _links(names: DataFrame, within: Sequence[str]) -> DataFrame:
    """Build enough edges to connect each cluster, without pairwise name comparisons.

    Each name is exploded into the original (``gap`` 0) and all its single-character deletions. Among
    matching variants, an original name is one insertion away from all the others, and names with the same
    gap differ by one substitution. Chaining these gives the same components as linking every pair.
    """
    variant = F.expr("IF(gap = 0, plain, overlay(plain, '', gap, 1))")
    variants = names.withColumn(
        "gap", F.explode(F.expr("sequence(0, length(plain))"))
    ).withColumn("rest", variant)
    variants = variants.select("node", "gap", *fingerprint(*within, "rest"))
    variant_window = Window.partitionBy("fingerprint_0", "fingerprint_1").orderBy("gap")
    running_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    deletion_match = F.when(
        F.first("gap").over(running_window) == 0, F.first("node").over(running_window)
    )
    substitution_match = F.when(
        F.lag("gap").over(variant_window) == F.col("gap"),
        F.lag("node").over(variant_window),
    )
    return variants.select(
        "node", F.coalesce(deletion_match, substitution_match).alias("neighbour")
    )
