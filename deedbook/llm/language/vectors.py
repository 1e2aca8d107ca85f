"""TF-IDF vectorization of full texts using hashed character n-grams."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from deedbook.llm.support.arrays import blocks, casefold_characters

_FEATURE_BITS = 14
NUM_FEATURES = 1 << _FEATURE_BITS
MAX_NGRAM_SIZE = 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ROWS_PER_BLOCK = 24
_CHARS_PER_BATCH = 1 << 16


def count_ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's row offset, its 1- to 4-gram counts per text, and its letter count per text.

    Letters are lowercased. Each run of non-letters collapses to one separator, so digits and symbols have no weight.
    """
    for row_offset, block in blocks(texts, _ROWS_PER_BLOCK):
        chars, offsets = casefold_characters(block, "L")
        counts = np.zeros((len(block), NUM_FEATURES), np.float32)
        letter_counts = np.zeros(len(block), np.int64)
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            text_chars = chars[start - 1 : end]
            keep_mask = text_chars != 0
            letter_counts[row] = np.count_nonzero(keep_mask)
            keep_mask[1:] |= keep_mask[:-1].copy()
            keep_mask[0] = True
            for features in _hash_ngrams(text_chars[keep_mask]):
                counts[row] += np.bincount(features, minlength=NUM_FEATURES)
        # The separator unigram hashes to 0 and carries no information about the language.
        counts[:, 0] = 0
        yield row_offset, counts, letter_counts


def to_tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalized TF-IDF rows, all zero for texts without n-grams. Square-root TF dampens repeated words."""
    return l2_normalize(np.sqrt(counts) * idf)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[:, None]
    )


def _hash_ngrams(chars: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(chars), _CHARS_PER_BATCH):
        chunk = chars[start : start + _CHARS_PER_BATCH + MAX_NGRAM_SIZE]
        ngram_hashes = [chunk * _HASH_MULTIPLIER]
        for offset in range(1, MAX_NGRAM_SIZE):
            prefix_hashes = ngram_hashes[-1][:-1]
            ngram_hashes.append(
                ((prefix_hashes ^ (prefix_hashes >> 15)) + chunk[offset:] + offset)
                * _HASH_MULTIPLIER
            )
        yield np.concatenate(
            [hashes[:_CHARS_PER_BATCH] for hashes in ngram_hashes]
        ) >> 32 - _FEATURE_BITS
