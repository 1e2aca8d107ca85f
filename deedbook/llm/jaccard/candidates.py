"""Generate similarity join candidates as pairs of cells, so that no group is expanded into all its text pairs.

A *posting* records that the text identified by ``key`` has ``token`` in its first prefix. Texts that share a
high-frequency token are assigned a *leader*. A leader's followers form a *family*, which is split into *cells* of
bounded size. Every other text is a singleton family and cell. A family is *settled* if it is known to be connected
and needs no internal comparisons. A *slot* assigns a text to one side of a comparison between two cells.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.llm.jaccard.shingles import Similarity
from deedbook.operators.sizing import materialize_lookup
from deedbook.sources.scratch import materialize


def text_join_key(text_id: str = "text_id") -> Column:
    """Return a compact join key for a text. A hash collision only causes texts to be fetched and compared together."""
    return F.xxhash64(text_id)


def find_shared_postings(
    profiles: DataFrame, heavy_token: int, similarity: Similarity
) -> DataFrame:
    """Return distinct postings, dropping rare tokens that are not shared with another text of compatible size.

    ``reach`` is the largest set size the text could match if this were the first shared token, so it combines the
    length and positional filters. Potentially hot tokens skip the check and are distributed by text, with exact
    duplicates removed before that shuffle.
    """
    size, percent = F.col("size"), similarity.percent
    max_match_size = F.floor(
        ((size - F.col("place")) * (100 + percent) - percent * size) / percent
    )
    postings = profiles.select(
        text_join_key().alias("key"),
        "size",
        F.posexplode("prefix_0").alias("place", "token"),
    )
    postings = postings.select("token", "key", "size", max_match_size.alias("reach"))

    token_window = Window.partitionBy("token")
    rare = postings.filter(F.col("token") < heavy_token)
    rare = rare.withColumn(
        "shared", F.min("key").over(token_window) != F.max("key").over(token_window)
    )
    rare = (
        rare.filter("shared")
        .distinct()
        .withColumn(
            "shared",
            _has_compatible_predecessor(F.asc) | _has_compatible_predecessor(F.desc),
        )
    )
    frequent = postings.filter(F.col("token") >= heavy_token)
    return materialize(
        rare.filter("shared").drop("shared").unionByName(frequent.distinct()),
        "postings",
    )


def followers(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign a ``leader`` to each text that has a high-frequency token.

    The leader is the member of the text's largest posting list that has the fewest rarer shingles.
    """
    centrality = F.struct(F.col("reach") / F.col("size"), "key")
    counts = postings.groupBy("token").agg(
        F.count("*").alias("texts"), F.max_by("key", centrality).alias("leader")
    )
    frequent = postings.join(
        materialize_lookup(counts.filter(F.col("texts") > similarity.crowd), "crowds"),
        "token",
    )
    leader = F.max_by("leader", F.struct("texts", "token"))
    return materialize(
        frequent.groupBy("key").agg(
            leader.alias("leader"), F.max("size").alias("size")
        ),
        "followers",
    )


def assign_cells(
    members: DataFrame, texts_per_cell: int, shingles_per_cell: int
) -> DataFrame:
    """Add ``family`` and ``cell`` to followers that have a ``settled`` column. The limits bound average cell size."""
    members = members.withColumn("family", F.xxhash64("leader", "settled"))
    num_cells = F.greatest(
        F.count("*") / texts_per_cell, F.sum("size") / shingles_per_cell
    )
    cell_counts = materialize_lookup(
        members.groupBy("family").agg(F.ceil(num_cells).alias("parts")), "family-sizes"
    )
    return members.join(cell_counts, "family").withColumn(
        "cell", F.xxhash64("family", F.pmod("key", "parts"))
    )


def build_leader_slots(cells: DataFrame) -> DataFrame:
    """Build slots that compare each cell with only its leader, at a cost linear in the family size."""
    sides = F.posexplode(F.array("leader", "key")).alias("side", "key")
    return cells.select(
        F.col("leader").alias("left"), F.col("cell").alias("right"), sides
    ).distinct()


def build_candidate_slots(postings: DataFrame, cells: DataFrame) -> DataFrame:
    """Build slots for all size-compatible cell pairs that share a token, except pairs within a settled family."""
    cells = materialize_lookup(
        cells.select("key", "family", "settled", "cell"), "cells"
    )
    singleton_defaults = {
        "family": F.coalesce("family", "key"),
        "cell": F.coalesce("cell", "key"),
    }
    assigned = (
        postings.join(cells, "key", "left")
        .withColumns(singleton_defaults)
        .fillna({"settled": True})
    )
    bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    cell_postings = materialize(
        assigned.groupBy("token", "family", "settled", "cell").agg(*bounds),
        "cell-postings",
    )
    family_postings = materialize(
        cell_postings.groupBy("token", "family").agg(*bounds), "family-postings"
    )

    # Join at the family level first to avoid generating any cell pairs within a large settled family.
    left = cell_postings.toDF(
        "token", "left_family", "left_settled", "left", "left_size", "left_reach"
    )
    size_filter = "left_reach >= size AND reach >= left_size"
    pairs = (
        left.join(family_postings, "token")
        .filter(
            f"{size_filter} AND (left_family < family OR left_family = family AND NOT left_settled)"
        )
        .drop("size", "reach")
        .join(cell_postings, ["token", "family"])
        .filter(f"{size_filter} AND (left_family != family OR left <= cell)")
        .select("left", F.col("cell").alias("right"))
        .distinct()
    )
    sides = pairs.select(
        "*", F.posexplode(F.array("left", "right")).alias("side", "cell")
    )
    return sides.join(cells, "cell", "left").select(
        "left", "right", "side", F.coalesce("key", "cell").alias("key")
    )


def _has_compatible_predecessor(sort_order: Callable[[str], Column]) -> Column:
    """Return a predicate that is false only if no earlier posting of the token, in size order, is size-compatible."""
    token_window = Window.partitionBy("token").orderBy(
        sort_order("size"), sort_order("key")
    )
    preceding = token_window.rowsBetween(Window.unboundedPreceding, -1)
    return (F.max("reach").over(preceding) >= F.col("size")) & (
        F.min("size").over(preceding) <= F.col("reach")
    )
