"""Encode texts as hashed word codes and split them into passages, each represented as a set of terms."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedbook.llm.support.arrays import (
    blocks,
    lengths_to_offsets,
    tokenize_alphanumeric,
    ranges,
)
from deedbook.llm.support.tasks import Batches, sum_over_partitions

PASSAGE_WORDS = 32
# Words are hashed into this many terms. Term 0 is reserved for padding.
NUM_TERMS = 1 << 20


class Passages(NamedTuple):
    """Parallel arrays of each passage's source text index, starting word offset and zero-padded distinct terms."""

    owners: np.ndarray
    starts: np.ndarray
    terms: np.ndarray


def word_codes(texts: pa.Array) -> pa.Array:
    """Encode each text as one 4-byte hash per word, ignoring case, punctuation and whitespace."""
    encoded = []
    for _, block in blocks(texts):
        words = tokenize_alphanumeric(block)
        encoded += [
            codes.tobytes()
            for codes in np.split(words.hashes.astype(np.uint32), words.bounds[1:-1])
        ]
    return pa.array(encoded, pa.binary())


def split_passages(encoded: list[bytes], stride: int = PASSAGE_WORDS) -> Passages:
    """Split each text into passages ``stride`` words apart, aligning the last to the end to cover every word."""
    word_counts = np.array([len(codes) // 4 for codes in encoded], np.int64)
    last_starts = np.maximum(word_counts - PASSAGE_WORDS, 0)
    num_passages = -(-last_starts // stride) + (word_counts > 0)
    text_indices = np.repeat(np.arange(len(word_counts)), num_passages)
    starts = np.minimum(ranges(0, num_passages) * stride, last_starts[text_indices])

    codes = np.frombuffer(b"".join([*encoded, bytes(4 * PASSAGE_WORDS)]), np.uint32)
    all_terms = np.maximum(codes & NUM_TERMS - 1, 1).view(np.int32)
    terms = np.lib.stride_tricks.sliding_window_view(all_terms, PASSAGE_WORDS)[
        lengths_to_offsets(word_counts)[text_indices] + starts
    ]
    terms *= np.arange(PASSAGE_WORDS) < word_counts[text_indices, None]
    terms.sort(axis=1)
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    return Passages(text_indices, starts, terms)


def count_passage_frequencies(corpus: DataFrame) -> np.ndarray:
    """Count the corpus passages that contain each term. Index 0 holds the total number of passages."""

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(NUM_TERMS, np.uint32)
        num_passages = 0
        for batch in batches:
            for _, block in blocks(batch["codes"]):
                terms = split_passages(block.to_pylist()).terms
                np.add.at(counts, terms.ravel(), np.uint32(1))
                num_passages += len(terms)
        counts[0] = num_passages
        return counts

    return sum_over_partitions(corpus.select("codes"), count_partition, (NUM_TERMS,))
