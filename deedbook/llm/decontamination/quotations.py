"""Exact phrase matching, which finds verbatim quotations regardless of surrounding text or term frequency."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from deedbook.llm.support.arrays import lengths_to_offsets

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_FILTER_BITS = 20


class Phrase(NamedTuple):
    """Consecutive word codes, with the index of their source item and their starting word offset."""

    codes: bytes
    item: int
    start: int


class PhraseIndex:
    """An index of phrases by their first n words, where n is the length of the shortest phrase."""

    def __init__(self, phrases: Iterable[Phrase]):
        phrases = list(phrases)
        self._width = min((len(phrase.codes) // 4 for phrase in phrases), default=1)
        self._by_opening: dict[bytes, list[Phrase]] = defaultdict(list)
        for phrase in phrases:
            self._by_opening[phrase.codes[: 4 * self._width]].append(phrase)
        self._openings = np.sort(self._hashes(self._by_opening)[:: self._width])
        self._sieve = np.zeros(1 << _FILTER_BITS, bool)
        self._sieve[self._openings >> 32 - _FILTER_BITS] = True

    def occurrences(self, encoded: list[bytes]) -> Iterator[tuple[int, int, Phrase]]:
        """Yield (text index, word offset, phrase) per match, prefiltering by hash before comparing exactly."""
        hashes = self._hashes(encoded)
        offsets = lengths_to_offsets([len(codes) // 4 for codes in encoded])
        hits = np.flatnonzero(self._sieve.take(hashes >> 32 - _FILTER_BITS))
        hits = hits[
            self._openings.take(self._openings.searchsorted(hashes[hits]), mode="clip")
            == hashes[hits]
        ]
        text_indices = offsets.searchsorted(hits, "right") - 1
        for text_index, start in zip(
            text_indices.tolist(), (hits - offsets[text_indices]).tolist()
        ):
            for phrase in self._by_opening.get(
                encoded[text_index][4 * start : 4 * (start + self._width)], ()
            ):
                if encoded[text_index].startswith(phrase.codes, 4 * start):
                    yield text_index, start, phrase

    def _hashes(self, encoded: Iterable[bytes]) -> np.ndarray:
        """Hash the n-gram starting at each word of the concatenated texts."""
        codes = np.frombuffer(b"".join([*encoded, bytes(4 * self._width)]), np.uint32)
        hashes = codes[: -self._width].copy()
        for offset in range(1, self._width):
            hashes *= _HASH_MULTIPLIER
            hashes += codes[offset : offset - self._width]
        return hashes
