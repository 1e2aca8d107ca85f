"""Similarity join entry points: similar pairs, connected components and near-duplicate removal.

All three read ``doc_id`` and the full text. Texts that are null or have no words match nothing, not even each other.
Identical texts are compared once regardless of their ids. Intermediate tables are written to the shared directory.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.jaccard import candidates
from deedbook.llm.jaccard.orders import GlobalOrders, with_prefixes
from deedbook.llm.jaccard.shingles import Similarity
from deedbook.llm.jaccard.verification import apply_prefix_filters, verify_links
from deedbook.llm.support.columns import text_id, sanitize_text
from deedbook.operators.components import connected_components
from deedbook.operators.sizing import materialize_lookup, broadcast_if_small
from deedbook.sources.scratch import materialize


class Pairs(NamedTuple):
    """``links`` pairs distinct texts (``text_id``, ``other_text_id``); ``members`` maps each row to its ``text_id``."""

    links: DataFrame
    members: DataFrame


def similar_pairs(docs: DataFrame, similarity: Similarity = Similarity()) -> Pairs:
    """Return each similar pair of distinct texts exactly once.

    A cluster of n near-duplicates produces O(n^2) pairs. Use ``similarity_classes`` if only the clusters are needed.
    """
    index = _PrefixIndex(docs, similarity)
    links = index.open_links(index.followers, every_link=True)
    pair_cols = F.least("node", "neighbour").alias("text_id"), F.greatest(
        "node", "neighbour"
    ).alias("other_text_id")
    return Pairs(
        links.select(*pair_cols).distinct(), index.profiles.select("doc_id", "text_id")
    )


def similarity_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    A connected component's id is its smallest ``doc_id``, and is null only if all of its ids are null.
    Duplicate rows are preserved, other columns are ignored, and empty input produces an empty result.
    """
    index = _PrefixIndex(docs, similarity)
    return index.profiles.join(
        broadcast_if_small(_cluster_texts(index)), "text_id", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first_id", "doc_id").alias("component_id"),
        F.coalesce("rows", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping all columns of the row with the smallest ``doc_id`` in each cluster.

    Null ids sort last, ties are broken by text hash, and only one copy of a duplicate row is kept.
    """
    clustered = _cluster_texts(_PrefixIndex(docs, similarity))

    def to_lookup(df: DataFrame) -> DataFrame:
        return broadcast_if_small(df).alias("grouped")

    docs = docs.alias("docs")
    same_text = text_id("docs.text") == F.col("grouped.text_id")
    same_row = same_text & F.col("docs.doc_id").eqNullSafe(F.col("grouped.first_id"))
    canonical = docs.join(
        to_lookup(clustered.filter("stays")), same_row, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return docs.join(to_lookup(clustered), same_text, "left_anti").union(canonical)


class _PrefixIndex:
    """An inverted index over the prefixes of a table's texts, used to find similar pairs."""

    def __init__(self, docs: DataFrame, similarity: Similarity) -> None:
        self._similarity = similarity
        self._texts = docs.select(
            "doc_id", text_id().alias("text_id"), sanitize_text().alias("text")
        )
        orders = GlobalOrders.count(self._texts, similarity)
        self.profiles = materialize(
            with_prefixes(self._texts, orders, similarity), "prefixes"
        )
        self.postings = candidates.find_shared_postings(
            self.profiles, orders.heavy_token, similarity
        )
        self.followers = candidates.followers(self.postings, similarity).withColumn(
            "settled", F.lit(False)
        )

    def links_with_leaders(self) -> DataFrame:
        # Each cell is compared with a single text, so small cells improve parallelism at no extra cost.
        cells = candidates.assign_cells(
            self.followers, self._similarity.crowd, self._similarity.cell_shingles
        )
        return self._links(candidates.build_leader_slots(cells), every_link=True)

    def open_links(self, followers: DataFrame, every_link: bool = False) -> DataFrame:
        cells = candidates.assign_cells(
            followers, self._similarity.cell_texts, self._similarity.cell_shingles
        )
        return self._links(
            candidates.build_candidate_slots(self.postings, cells), every_link
        )

    def _links(self, slots: DataFrame, every_link: bool) -> DataFrame:
        slots = apply_prefix_filters(slots, self.profiles, self._similarity)
        return verify_links(slots, self._texts, self._similarity, every_link)


def _cluster_texts(index: _PrefixIndex) -> DataFrame:
    """Return each text in a multi-row cluster with its ``first_id`` and ``rows``. ``stays`` flags the canonical text.

    Followers are compared with their leader first. Those that match are connected through it and skip pairwise
    comparison, so a near-duplicate cluster has linear rather than quadratic cost. The remaining candidates are
    compared afterwards.
    """
    leader_links = index.links_with_leaders()

    linked = leader_links.select(
        candidates.text_join_key("node"),
        candidates.text_join_key("neighbour"),
        F.lit(True),
    )
    linked = broadcast_if_small(linked.toDF("leader", "key", "linked"))
    followers = index.followers.join(linked, ["leader", "key"], "left")
    followers = followers.withColumn(
        "settled", F.coalesce("linked", F.col("key") == F.col("leader"))
    )
    remaining_links = index.open_links(followers)
    components = connected_components(leader_links.union(remaining_links)).toDF(
        "text_id", "component"
    )

    agg_exprs = F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    texts = (
        index.profiles.filter("size > 0")
        .groupBy("text_id")
        .agg(*agg_exprs)
        .join(components, "text_id", "left")
    )
    texts = texts.filter("copies > 1 OR component IS NOT NULL")
    texts = materialize(
        texts.withColumn("component", F.coalesce("component", "text_id")),
        "linked-texts",
    )
    canonical = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")).alias(
        "first"
    )
    clusters = materialize_lookup(
        texts.groupBy("component").agg(canonical, F.sum("copies").alias("rows")),
        "classes",
    )
    clustered = texts.join(clusters, "component").selectExpr(
        "text_id",
        "first.doc_id AS first_id",
        "rows",
        "text_id = first.text_id AS stays",
    )
    return materialize(clustered, "grouped-texts")
