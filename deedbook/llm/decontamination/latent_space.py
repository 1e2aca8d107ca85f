"""Randomized SVD (Halko, Martinsson and Tropp, 2011) of the TF-IDF matrix of all passages.

The matrix has one L2-normalized row per corpus or benchmark passage. The benchmark gets the same total weight as
the corpus, so the leading components are those that distinguish its items. Only benchmark terms get a column:
other terms increase a passage's norm but cannot contribute to its dot product with an item.

The matrix is never materialized. In each pass, every task multiplies its passages by a thin broadcast basis, and
the partial products are summed on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from deedbook.llm.decontamination.passages import NUM_TERMS, split_passages
from deedbook.llm.support.arrays import blocks, lengths_to_offsets
from deedbook.llm.support.tasks import Batches, sum_over_partitions

_OVERSAMPLING = 16
_GATHER_BATCH_SIZE = 512


class TermMatrix(NamedTuple):
    """An implicit TF-IDF matrix: each term's ``idf`` and its index in ``vocabulary`` (-1 if absent)."""

    idf: np.ndarray
    columns: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def over(cls, terms: np.ndarray, counts: np.ndarray) -> TermMatrix:
        """Build a matrix with one column per distinct term, with IDF based on ``count_passage_frequencies``."""
        idf = (1 + np.log((1 + counts[0]) / (1 + counts))).astype(np.float32)
        idf[0] = 0
        vocabulary = np.unique(terms[terms > 0])
        columns = np.full(NUM_TERMS, -1, np.int32)
        columns[vocabulary] = np.arange(len(vocabulary))
        return cls(idf, columns, vocabulary)

    def weighted(self, basis: np.ndarray) -> np.ndarray:
        """Return ``basis`` with each term's row scaled by its IDF."""
        return np.ascontiguousarray(basis * self.idf[self.vocabulary, None], np.float32)

    def project(self, terms: np.ndarray, weighted_basis: np.ndarray) -> np.ndarray:
        """Project the passages' normalized TF-IDF rows onto the basis."""
        columns = self.columns.take(terms)
        projected = np.zeros((len(terms), weighted_basis.shape[1]), np.float32)
        _add_segment_sums(
            projected,
            weighted_basis,
            columns[columns >= 0],
            np.count_nonzero(columns >= 0, axis=1),
        )
        projected *= self.inverse_lengths(terms)
        return projected

    def add_back_projection(
        self, total: np.ndarray, terms: np.ndarray, projected: np.ndarray
    ) -> None:
        """Add the product of the transposed rows and ``projected`` to ``total``; IDF weights are applied later."""
        columns = self.columns.take(terms).ravel()
        in_vocab = np.flatnonzero(columns >= 0)
        row_ids = (
            np.sort(
                columns[in_vocab].astype(np.int64) << 32 | in_vocab // terms.shape[1]
            )
            & 0xFFFFFFFF
        )
        _add_segment_sums(
            total,
            projected * self.inverse_lengths(terms),
            row_ids,
            np.bincount(columns[in_vocab]),
        )

    def inverse_lengths(self, terms: np.ndarray) -> np.ndarray:
        """Return the inverse L2 norms of the passages' rows as a column vector."""
        weights = self.idf.take(terms)
        return 1 / np.sqrt(np.einsum("ij,ij->i", weights, weights))[:, None]


def compute_right_singular_vectors(
    corpus: DataFrame,
    num_passages: int,
    benchmark: np.ndarray,
    matrix: TermMatrix,
    rank: int,
    power_passes: int,
) -> np.ndarray:
    """Return up to ``rank`` orthonormal columns, leading vector first, using ``power_passes + 1`` corpus passes."""

    def aggregate_rows(
        basis: np.ndarray, add_fn: Callable, num_rows: int
    ) -> np.ndarray:
        weighted = matrix.weighted(basis)
        benchmark_sum = np.zeros((num_rows, basis.shape[1]), np.float32)
        add_fn(matrix, benchmark_sum, benchmark, matrix.project(benchmark, weighted))
        return _aggregate_corpus(corpus, matrix, weighted, add_fn, num_rows) / max(
            num_passages, 1
        ) + benchmark_sum / len(benchmark)

    vocab_size = len(matrix.vocabulary)
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal(
            (vocab_size, min(vocab_size, rank + _OVERSAMPLING))
        )
    )[0]
    for _ in range(power_passes):
        product = aggregate_rows(basis, TermMatrix.add_back_projection, vocab_size)
        basis = np.linalg.qr(product * matrix.idf[matrix.vocabulary, None])[0]
    _, eigenvectors = np.linalg.eigh(
        aggregate_rows(basis, _add_covariance, basis.shape[1])
    )
    return basis @ eigenvectors[:, ::-1][:, :rank]


def _add_covariance(
    matrix: TermMatrix, total: np.ndarray, terms: np.ndarray, projected: np.ndarray
) -> None:
    total += projected.T @ projected


def _aggregate_corpus(
    corpus: DataFrame,
    matrix: TermMatrix,
    weighted: np.ndarray,
    add_fn: Callable,
    num_rows: int,
) -> np.ndarray:
    """Aggregate all corpus passages and their projections with ``add_fn``."""
    broadcast_model = corpus.sparkSession.sparkContext.broadcast((matrix, weighted))
    shape = (num_rows, weighted.shape[1])

    def aggregate_partition(batches: Batches) -> np.ndarray:
        (term_matrix, basis), total = broadcast_model.value, np.zeros(shape, np.float32)
        for batch in batches:
            for _, block in blocks(batch["codes"]):
                terms = split_passages(block.to_pylist()).terms
                add_fn(term_matrix, total, terms, term_matrix.project(terms, basis))
        return total

    corpus_sum = sum_over_partitions(corpus.select("codes"), aggregate_partition, shape)
    broadcast_model.unpersist()
    return corpus_sum


def _add_segment_sums(
    total: np.ndarray, values: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> None:
    """Add to ``total[i]`` the rows of ``values`` selected by the i-th segment of ``indices``.

    This is equivalent to adding the product of a sparse binary matrix and ``values``.
    """
    offsets = lengths_to_offsets(lengths)
    for length in np.flatnonzero(np.bincount(lengths)[1:]) + 1:
        segments = np.flatnonzero(lengths == length)
        batch_size = max(_GATHER_BATCH_SIZE // length, 1)
        row_ids = indices[offsets[segments] + np.arange(length)[:, None]]
        for i in range(0, len(segments), batch_size):
            total[segments[i : i + batch_size]] += values.take(
                row_ids[:, i : i + batch_size], axis=0
            ).sum(axis=0)
