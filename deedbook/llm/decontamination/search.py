"""Task-local contamination search: exact matches, plus latent-space candidates verified by word order and answer."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from deedbook.llm.decontamination.latent_space import TermMatrix
from deedbook.llm.decontamination.passages import (
    PASSAGE_WORDS,
    Passages,
    split_passages,
)
from deedbook.llm.decontamination.quotations import Phrase, PhraseIndex

# Longer items are split into overlapping chunks of this many words, since a text may quote only one chunk.
PART_WORDS = 96

_SCORE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Search:
    """Leak detection thresholds and parameters for fitting the latent space.

    A passage is a candidate if its cosine similarity to an item passage is at least ``min_cosine``. If its norm is
    the larger of the two, the dot product is normalized using only the item passage's norm, so that surrounding
    words do not dilute a short or widely quoted item. A candidate is a leak if a text window 1.5 times the item's
    length contains ``min_share`` of the item's words in order, or ``min_share_with_answer`` with the answer nearby.

    An exact match of an item, or of ``min_run`` consecutive words of it, is a leak regardless of score and overlap.
    Matches of fewer than ``min_words`` words are indistinguishable from chance, so shorter items are never detected.
    Each chunk of a long item is treated as a separate item.
    """

    min_cosine: float = 0.3
    min_share: float = 0.6
    min_share_with_answer: float = 0.4
    min_words: int = 6
    rank: int = 256
    power_passes: int = 1
    min_run: int = 13


class Leak(NamedTuple):
    """A match whose window starts at ``first_word`` and contains ``lcs_share`` of the item's words in order."""

    item_id: int | None
    lcs_share: float
    answer_found: bool
    cosine: float
    first_word: int


@dataclass(frozen=True)
class Item:
    """A benchmark item and its answer, encoded as word codes. ``answer`` is empty if the item has none."""

    item_id: int | None
    codes: bytes
    answer: bytes

    def __len__(self) -> int:
        return len(self.codes) // 4

    def parts(self) -> list["Item"]:
        """Split into chunks of at most ``PART_WORDS`` words with 50% overlap. Only the last keeps the answer."""
        last = max(len(self) - PART_WORDS, 0)
        chunks = (
            self.codes[4 * start : 4 * (start + PART_WORDS)]
            for start in range(0, last, PART_WORDS // 2)
        )
        return [
            *(Item(self.item_id, codes, b"") for codes in chunks),
            replace(self, codes=self.codes[4 * last :]),
        ]

    def runs(self, n: int) -> dict[bytes, int]:
        """Map each distinct word n-gram to a start offset. An item shorter than ``n`` is returned whole."""
        return {
            self.codes[4 * start : 4 * (start + n)]: start
            for start in range(max(len(self) - n, 0) + 1)
        }

    def common_subsequence(self, words: Sequence[int]) -> int:
        """Return the length of the longest common subsequence with ``words`` (bit-parallel; Hyyrö, 2004)."""
        full_mask = (1 << len(self)) - 1
        unmatched = full_mask
        for position_mask in filter(None, map(self._places.get, words)):
            matched = unmatched & position_mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        return len(self) - unmatched.bit_count()

    @cached_property
    def _places(self) -> dict[int, int]:
        position_masks: dict[int, int] = defaultdict(int)
        for position, code in enumerate(memoryview(self.codes).cast("I")):
            position_masks[code] |= 1 << position
        return position_masks


class BenchmarkIndex:
    """An index over a bounded batch of benchmark items, with their passages projected into a latent space."""

    def __init__(
        self,
        items: list[Item],
        passages: Passages,
        matrix: TermMatrix,
        basis: np.ndarray,
        search: Search,
    ):
        self._items = items
        self._pieces = passages
        self._matrix = matrix
        self._search = search
        self._basis = matrix.weighted(basis)
        vectors = matrix.project(passages.terms, self._basis)
        # Scale so that an exact copy scores 1, however much the projection shrinks the passage's norm.
        self._queries = (
            vectors / np.maximum((vectors * vectors).sum(axis=1, keepdims=True), 1e-12)
        ).T.copy()
        if len(vectors) <= 2 * basis.shape[1]:
            # With few passages, multiplying them into the basis once is cheaper than a second matmul per text.
            self._basis = self._basis @ self._queries
            self._queries = None
        self._inverse_lengths = matrix.inverse_lengths(passages.terms).ravel()
        self._phrases = PhraseIndex(
            Phrase(codes, item_idx, start)
            for item_idx, item in enumerate(items)
            if len(item) >= search.min_words
            for codes, start in item.runs(max(search.min_run, search.min_words)).items()
        )

    def leaks(self, encoded_texts: list[bytes]) -> list[list[Leak]]:
        """Return the best match for each leaked item, per text."""
        best: list[dict[int | None, Leak]] = [{} for _ in encoded_texts]

        def update_best(i: int, leak: Leak | None) -> None:
            if leak:
                best[i][leak.item_id] = max(leak, best[i].get(leak.item_id, leak))

        for i, item_idx, start, cosine in self.candidates(encoded_texts):
            update_best(
                i,
                self._confirmed(encoded_texts[i], self._items[item_idx], start, cosine),
            )
        for i, item_idx, pos in self._quotations(encoded_texts):
            codes = encoded_texts[i]
            item = self._items[item_idx]
            if item.item_id not in best[i] or best[i][item.item_id].lcs_share < 1:
                update_best(
                    i,
                    self._confirmed(
                        codes,
                        item,
                        pos,
                        self._best_cosine(codes, item_idx, pos),
                        quoted=True,
                    ),
                )
        return [list(leaks_by_item.values()) for leaks_by_item in best]

    def candidates(
        self, encoded_texts: list[bytes]
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, estimated start word, cosine), scoring passages with 50% overlap."""
        passages = split_passages(encoded_texts, PASSAGE_WORDS // 2)
        batch_size = max(
            _SCORE_BATCH_SIZE // max(self._basis.shape[1], len(self._pieces.terms)), 1
        )
        for offset in range(0, len(passages.terms), batch_size):
            terms = passages.terms[offset : offset + batch_size]
            cosines = self._cosines(terms)
            rows, cols = self._close_pairs(cosines, self._matrix.inverse_lengths(terms))
            starts = passages.starts[offset + rows] - self._pieces.starts[cols]
            matches = (
                passages.owners[offset + rows],
                self._pieces.owners[cols],
                starts,
                cosines[rows, cols],
            )
            yield from zip(*(column.tolist() for column in matches))

    def _cosines(self, terms: np.ndarray) -> np.ndarray:
        """Return the similarity matrix, with one row per input passage and one column per benchmark passage."""
        projected = self._matrix.project(terms, self._basis)
        return projected if self._queries is None else projected @ self._queries

    def _close_pairs(
        self, cosines: np.ndarray, inverse_norms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of candidate pairs.

        The benchmark passage with the smallest norm has the lowest threshold; prefiltering on it prunes most pairs.
        """

        def get_threshold(
            text_inverse_norms: np.ndarray, item_inverse_norms: np.ndarray
        ) -> np.ndarray:
            return self._search.min_cosine * np.minimum(
                text_inverse_norms / item_inverse_norms, 1
            )

        flat_indices = np.flatnonzero(
            cosines >= get_threshold(inverse_norms, self._inverse_lengths.max())
        )
        rows, cols = np.divmod(flat_indices, cosines.shape[1])
        is_candidate = cosines[rows, cols] >= get_threshold(
            inverse_norms[rows, 0], self._inverse_lengths[cols]
        )
        return rows[is_candidate], cols[is_candidate]

    def _quotations(self, encoded_texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, estimated start word) per exact match not covered by the previous check."""
        last_start: dict[tuple[int, int], int] = {}
        for text_idx, position, phrase in self._phrases.occurrences(encoded_texts):
            pair = (text_idx, phrase.item)
            start = position - phrase.start
            if pair not in last_start or abs(start - last_start[pair]) > PASSAGE_WORDS:
                last_start[pair] = start
                yield text_idx, phrase.item, start

    def _best_cosine(self, codes: bytes, item_idx: int, start: int) -> float:
        """Return the highest passage similarity between an item and the equal-length text window at ``start``."""
        terms = split_passages(
            [codes[4 * max(start, 0) : 4 * (start + len(self._items[item_idx]))]]
        ).terms
        col_start, col_end = self._pieces.owners.searchsorted([item_idx, item_idx + 1])
        return float(self._cosines(terms)[:, col_start:col_end].max(initial=0))

    def _confirmed(
        self, codes: bytes, item: Item, start: int, cosine: float, quoted: bool = False
    ) -> Leak | None:
        margin = PASSAGE_WORDS + len(item) // 2
        context_start = max(start - margin, 0)
        context = codes[
            4 * context_start : 4 * (start + len(item) + margin) + len(item.answer)
        ]
        answer_found = bool(item.answer) and item.answer in context
        share = (
            self._search.min_share_with_answer
            if answer_found
            else self._search.min_share
        )
        min_lcs = 0 if quoted else max(share * len(item), self._search.min_words)
        words = memoryview(context).cast("I")
        if item.common_subsequence(words) < min_lcs:
            return None

        # Use a sliding window, since frequent words would align by chance across the full context.
        window_size = len(item) * 3 // 2
        step = len(item) // 8 + 1
        offsets = range(0, max(len(words) - window_size, 0) + step, step)
        lcs, offset = max(
            (item.common_subsequence(words[i : i + window_size]), i) for i in offsets
        )
        if lcs < min_lcs:
            return None
        return Leak(
            item.item_id,
            lcs / len(item),
            answer_found,
            round(min(cosine, 1.0), 3),
            context_start + offset,
        )
