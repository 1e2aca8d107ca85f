"""Global shingle orderings for prefix filtering, and the prefix of each text under each ordering.

Similar sets have overlapping prefixes under any ordering (Rong et al., 2013), so correctness only requires that all
texts use the same one. A selective ordering puts rare shingles first. Frequencies are estimated over the whole corpus
with a fixed number of hashed counters: collisions overestimate frequencies but never cause false negatives.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedbook.llm.jaccard.shingles import Similarity, distinct_shingles
from deedbook.llm.support.arrays import blocks, to_list_array, mix64
from deedbook.llm.support.tasks import Batches, make_arrow_udf, sum_over_partitions

# A token is a shingle's sort key in an ordering: its frequency level followed by 55 hash bits.
_HASH_BITS = 55
_LEVELS_PER_DOUBLING = 8
_HEAVY_MARGIN = 256


class GlobalOrders(NamedTuple):
    """Frequency ``levels``, one per counter. In the first ordering, tokens below ``heavy_token`` are provably rare."""

    levels: np.ndarray
    common_level: int
    heavy_token: int

    @classmethod
    def count(cls, texts: DataFrame, similarity: Similarity) -> GlobalOrders:
        """Estimate the document frequency of every shingle in a single pass."""
        num_counters = similarity.counters

        def count_partition(batches: Batches) -> np.ndarray:
            counts = np.zeros(num_counters, np.uint32)
            for batch in batches:
                for _, block in blocks(batch["text"]):
                    np.add.at(
                        counts,
                        _counter_index(
                            distinct_shingles(block, similarity.width)[0], num_counters
                        ),
                        np.uint32(1),
                    )
            return counts

        counts = sum_over_partitions(
            texts.select("text"), count_partition, (num_counters,)
        )
        min_count = counts.min()
        median_count = np.median(counts)

        def to_level(count):
            return np.minimum(
                _LEVELS_PER_DOUBLING * np.log2(1 + count - min_count, dtype=np.float32),
                255,
            ).astype(np.uint8)

        heavy_token = int(to_level(2 * median_count + _HEAVY_MARGIN)) << _HASH_BITS
        levels = np.concatenate(
            [to_level(chunk) for chunk in np.array_split(counts, 64)]
        )
        return cls(
            levels, int(to_level(median_count + 1)) + _LEVELS_PER_DOUBLING, heavy_token
        )

    def tokens(self, shingles: np.ndarray, num_orders: int) -> list[np.ndarray]:
        """Return the sort keys of the shingles under each ordering.

        The first ordering sorts strictly by frequency. The others only put common shingles last and permute the
        rest independently, so a shingle shared by chance rarely passes every filter.
        """
        fine_levels = self.levels[_counter_index(shingles, len(self.levels))].astype(
            np.int64
        )
        coarse_levels = np.maximum(fine_levels - self.common_level, 0)
        return [
            (coarse_levels if order else fine_levels) << _HASH_BITS
            | (mix64(shingles + order) >> 64 - _HASH_BITS).view(np.int64)
            for order in range(num_orders)
        ]


def with_prefixes(
    texts: DataFrame, orders: GlobalOrders, similarity: Similarity
) -> DataFrame:
    """Replace ``text`` with its shingle set ``size`` and one prefix per ordering: ``prefix_0``, ``prefix_1``, etc.

    Only the first prefix supplies join keys, so 32-bit tokens are enough for the others.
    """
    broadcast_orders = texts.sparkSession.sparkContext.broadcast(orders)
    dtypes = [np.int64, *[np.int32] * (similarity.orders - 1)]
    prefix_fields = {
        f"prefix_{order}": pa.list_(pa.from_numpy_dtype(dtype))
        for order, dtype in enumerate(dtypes)
    }
    profile_type = pa.struct({"size": pa.int64(), **prefix_fields})

    def profile_block(block: pa.Array) -> pa.Array:
        shingles, offsets = distinct_shingles(block, similarity.width)
        sizes = np.diff(offsets)
        slices = list(
            zip(
                offsets[:-1].tolist(),
                offsets[1:].tolist(),
                similarity.prefix_lengths(sizes).tolist(),
            )
        )
        prefixes = [
            to_list_array(
                [
                    np.sort(tokens[start:end])[:prefix_length]
                    for start, end, prefix_length in slices
                ],
                dtype,
            )
            for tokens, dtype in zip(
                broadcast_orders.value.tokens(shingles, similarity.orders), dtypes
            )
        ]
        return pa.StructArray.from_arrays([sizes, *prefixes], type=profile_type)

    def profile_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([profile_block(block) for _, block in blocks(batch)])

    other_columns = [column for column in texts.columns if column != "text"]
    profiles_df = texts.select(
        *other_columns,
        make_arrow_udf(texts.sparkSession, profile_batch, profile_type)("text").alias(
            "profile"
        ),
    )
    return profiles_df.select(*other_columns, "profile.*")


def _counter_index(shingles: np.ndarray, num_counters: int) -> np.ndarray:
    return ((shingles >> 32) * num_counters >> 32).view(np.int64)
