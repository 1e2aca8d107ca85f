"""An inverted index of the templates' winnowed fingerprints (Schleimer, Wilkerson and Aiken, 2003)."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from deedbook.llm.support.arrays import (
    TokenizedTexts,
    tokenize_alphanumeric,
    ranges,
    hash_word_ngrams,
)

# Sharing NGRAM_SIZE + WINDOW_SIZE - 1 consecutive words with a template guarantees a fingerprint hit.
NGRAM_SIZE = 3
WINDOW_SIZE = 4
# Limit the index size because it is broadcast to every executor.
MAX_WORDS = 2_000_000

_FILTER_BITS = 20
_MIN_HIT_RATIO = 0.1
_MAX_INSERTION_LENGTH = 32


class Candidate(NamedTuple):
    """A candidate match whose hits place the start of ``template`` at word offsets ``low`` to ``high`` of ``text``."""

    text: int
    template: int
    low: int
    high: int


def winnow(ngram_hashes: np.ndarray, window_size: int = WINDOW_SIZE) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, taking the rightmost on ties."""
    windows = np.lib.stride_tricks.sliding_window_view(
        ngram_hashes, min(window_size, len(ngram_hashes))
    )
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


class FingerprintIndex:
    """Inverted index from fingerprints to template positions. ``words`` holds the word hashes of each template."""

    def __init__(self, templates: Sequence[str]) -> None:
        tokens = tokenize_alphanumeric(pa.array(templates, pa.string()))
        self._lengths = np.diff(tokens.bounds)
        if (
            not templates
            or self._lengths.min() < NGRAM_SIZE
            or self._lengths.sum() > MAX_WORDS
        ):
            raise ValueError(
                f"There must be templates, each of {NGRAM_SIZE} words or more, with at most {MAX_WORDS} in all"
            )
        self.words = np.split(tokens.hashes, tokens.bounds[1:-1])

        ngram_hashes, offsets = hash_word_ngrams(tokens, NGRAM_SIZE)
        positions_by_template = [
            winnow(hashes) for hashes in np.split(ngram_hashes, offsets[1:-1])
        ]
        self._sizes = np.array([len(positions) for positions in positions_by_template])
        template_ids = np.repeat(np.arange(len(positions_by_template)), self._sizes)
        positions = np.concatenate(positions_by_template)
        fingerprints = ngram_hashes[offsets[template_ids] + positions]
        order = np.argsort(fingerprints, kind="stable")
        self._prints = fingerprints[order]
        self._owners = template_ids[order]
        self._places = positions[order]
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[_filter_index(fingerprints)] = True

    def candidates(self, tokens: TokenizedTexts) -> Iterator[Candidate]:
        """Look up every n-gram and yield a candidate wherever a template has enough hits on nearby diagonals."""
        ngram_hashes, offsets = hash_word_ngrams(tokens, NGRAM_SIZE)
        probes = np.flatnonzero(self._filter[_filter_index(ngram_hashes)])
        posting_starts = self._prints.searchsorted(ngram_hashes[probes])
        posting_counts = (
            self._prints.searchsorted(ngram_hashes[probes], "right") - posting_starts
        )
        postings = ranges(posting_starts, posting_counts)
        probes = np.repeat(probes, posting_counts)
        if not len(postings):
            return

        text_ids = offsets.searchsorted(probes, "right") - 1
        hits = np.stack(
            [
                probes - offsets[text_ids] - self._places[postings],
                self._owners[postings],
                text_ids,
            ]
        )
        diagonals, template_ids, text_ids = hits[:, np.lexsort(hits)]
        exceeds_max_gap = np.diff(diagonals) > np.minimum(
            self._lengths[template_ids[1:]] // 2, _MAX_INSERTION_LENGTH
        )
        starts = np.flatnonzero(
            np.r_[
                True,
                exceeds_max_gap
                | (np.diff(template_ids) != 0)
                | (np.diff(text_ids) != 0),
            ]
        )
        ends = np.r_[starts[1:], len(text_ids)]
        has_enough_hits = (
            ends - starts >= _MIN_HIT_RATIO * self._sizes[template_ids[starts]]
        )
        hit_groups = np.stack(
            [
                text_ids[starts],
                template_ids[starts],
                diagonals[starts],
                diagonals[ends - 1],
            ],
            axis=1,
        )
        yield from map(Candidate._make, hit_groups[has_enough_hits].tolist())


def _filter_index(ngram_hashes: np.ndarray) -> np.ndarray:
    return (ngram_hashes >> 64 - _FILTER_BITS).view(np.int64)
