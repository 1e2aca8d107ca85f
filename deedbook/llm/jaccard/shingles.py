"""Text shingling and exact Jaccard comparison of shingle sets."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from deedbook.llm.support.arrays import (
    blocks,
    lengths_to_offsets,
    tokenize_whitespace,
    hash_word_ngrams,
)

_COLUMNS_PER_PRODUCT = 8192


@dataclass(frozen=True)
class Similarity:
    """Similarity join settings. Two texts are linked if their shingles' Jaccard similarity is at least ``percent``.

    A shingle is the 64-bit hash of ``width`` consecutive words, or of all the words of a shorter text. Words are
    split on ASCII whitespace, with A to Z lowercased. The other fields affect performance only: ``orders`` is the
    number of global orderings, ``counters`` the number of shingle frequency counters, ``crowd`` the text count above
    which a prefix token is a hot key, and the ``cell_*`` fields set the mean size of the cells a hot key is split into.
    """

    width: int = 5
    percent: int = 80
    orders: int = 3
    counters: int = 1 << 22
    crowd: int = 32
    cell_texts: int = 256
    cell_shingles: int = 1 << 17

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100 or self.orders < 2:
            raise ValueError(
                "A similarity needs a width of 1 or more, 1 to 100 percent and at least two orders"
            )

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length per set size that guarantees linked sets share a prefix token in any ordering."""
        return np.minimum(sizes, sizes - (sizes * self.percent + 99) // 100 + 1)

    def links(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of the ``left`` and ``right`` set pairs that meet the Jaccard threshold."""
        intersection_sizes = _intersection_sizes(left, right)
        size_sums = np.add.outer(
            [len(shingles) for shingles in left], [len(shingles) for shingles in right]
        )
        return 100 * intersection_sizes >= self.percent * (
            size_sums - intersection_sizes
        )


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated shingles of each text as a flat array and its offsets."""
    shingles, offsets = hash_word_ngrams(tokenize_whitespace(texts), width)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = _differs_from_previous(shingles)
    is_first_occurrence[offsets[offsets < len(shingles)]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield one array of sorted, deduplicated shingles per text."""
    for _, block in blocks(texts):
        shingles, offsets = distinct_shingles(block, width)
        yield from (shingles[start:end] for start, end in pairwise(offsets.tolist()))


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the shingles common to both sides."""
    merged = np.sort(np.concatenate([_union(left), _union(right)]))
    common = merged[~_differs_from_previous(merged)]
    if len(left) == len(right) == 1:
        return np.array([[len(common)]])
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMNS_PER_PRODUCT):
        columns = common[start : start + _COLUMNS_PER_PRODUCT]
        sizes += (
            _build_incidence_matrix(left, columns)
            @ _build_incidence_matrix(right, columns).T
        ).astype(np.int64)
    return sizes


def _union(sets: list[np.ndarray]) -> np.ndarray:
    if len(sets) == 1:
        return sets[0]
    merged = np.sort(np.concatenate(sets))
    return merged[_differs_from_previous(merged)]


def _build_incidence_matrix(sets: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(sets), len(columns)), np.float32)
    for row, shingles in zip(matrix, sets):
        shingles_in_range = shingles[
            shingles.searchsorted(columns[0]) : shingles.searchsorted(
                columns[-1], "right"
            )
        ]
        indices = columns.searchsorted(shingles_in_range)
        row[indices[columns[indices] == shingles_in_range]] = 1
    return matrix


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
