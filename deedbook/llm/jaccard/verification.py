"""Candidate verification: prefix filters under the remaining orderings, then exact comparison of the full texts."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.jaccard.candidates import text_join_key
from deedbook.llm.jaccard.shingles import Similarity, iter_shingle_sets
from deedbook.llm.support.tasks import Batches
from deedbook.operators.membership import bloom_filter_by_keys
from deedbook.sources.scratch import materialize


def apply_prefix_filters(
    slots: DataFrame, profiles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the slots whose text also shares a prefix token with the opposite side under every remaining ordering."""
    prefix_columns = [f"prefix_{order}" for order in range(1, similarity.orders)]

    def get_matching_keys(side: str, other_side: str) -> Column:
        def overlaps_other_side(text: Column) -> Column:
            return reduce(
                and_,
                (
                    F.arrays_overlap(text[name], F.flatten(F.col(other_side)[name]))
                    for name in prefix_columns
                ),
            )

        return F.filter(side, overlaps_other_side)["key"]

    sides = F.posexplode(
        F.array(
            get_matching_keys("lefts", "rights"), get_matching_keys("rights", "lefts")
        )
    ).alias("side", "keys")
    filtered_df = _gathered(slots, profiles.select("text_id", *prefix_columns)).select(
        "left", "right", sides
    )
    return filtered_df.select("left", "right", "side", F.explode("keys").alias("key"))


def verify_links(
    slots: DataFrame, texts: DataFrame, similarity: Similarity, every_link: bool
) -> DataFrame:
    """Return the edges (``node``, ``neighbour``) between the IDs of similar texts on opposite sides of a comparison.

    Unless ``every_link`` is set, each comparison emits only a star graph for each connected component.
    """

    def verify_partition(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = iter_shingle_sets(batch["texts"].flatten(), similarity.width)
            edges = []
            for ids, n_left in zip(
                batch["ids"].to_pylist(), batch["n_left"].to_pylist()
            ):
                both_sides = list(islice(shingle_sets, len(ids)))
                adjacency = similarity.links(both_sides[:n_left], both_sides[n_left:])
                pairs = (
                    (np.argwhere(adjacency) + [0, n_left]).tolist()
                    if every_link
                    else _iter_star_edges(adjacency)
                )
                edges += [
                    {"node": ids[a], "neighbour": ids[b]}
                    for a, b in pairs
                    if ids[a] != ids[b]
                ]
                if len(edges) >= batch.num_rows:
                    yield pa.RecordBatch.from_pylist(edges)
                    edges = []
            if edges:
                yield pa.RecordBatch.from_pylist(edges)

    both_sides = F.concat("lefts", "rights")
    comparisons = _gathered(slots, texts.select("text_id", "text")).filter(
        "size(lefts) > 0 AND size(rights) > 0"
    )
    comparisons = comparisons.select(
        both_sides["text_id"], both_sides["text"], F.size("lefts")
    ).toDF("ids", "texts", "n_left")
    return materialize(
        comparisons.mapInArrow(verify_partition, "node binary, neighbour binary").hint(
            "rebalance"
        ),
        "links",
    )


def _gathered(slots: DataFrame, rows: DataFrame) -> DataFrame:
    """Collect the ``rows`` on the two sides of each comparison into ``lefts`` and ``rights``, deduplicated by text."""
    slots = materialize(slots, "slots")
    rows = bloom_filter_by_keys(rows.withColumn("key", text_join_key()), slots, "key")
    # Duplicates are merged map-side, and the aggregation's shuffle already partitions the texts by the join key.
    rows = rows.groupBy("key").agg(
        F.collect_set(F.struct(*rows.columns)).alias("members")
    )
    sides = [
        F.flatten(F.collect_list(F.when(F.col("side") == side, F.col("members"))))
        for side in (0, 1)
    ]
    return (
        slots.join(rows, "key")
        .groupBy("left", "right")
        .agg(*sides)
        .toDF("left", "right", "lefts", "rights")
    )


def _iter_star_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield edges from the first row of each connected component to its members. Columns are numbered after rows."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = int(unvisited.argmax())
        columns = adjacency[root]
        while True:
            rows = adjacency[:, columns].any(axis=1)
            reachable_columns = adjacency[rows].any(axis=0)
            if reachable_columns.sum() == columns.sum():
                break
            columns = reachable_columns
        unvisited &= ~rows
        yield from (
            (root, member)
            for member in np.flatnonzero(np.concatenate([rows, columns])).tolist()
        )
