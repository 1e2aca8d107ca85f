"""An array-backed cache of visited transducer arcs, for vectorized encoding of many pieces at once."""

from array import array

import numpy as np
import pyarrow as pa

from deedbook.llm.bpe.transducer import END, START_STATE, Transducer
from deedbook.llm.support.arrays import lengths_to_offsets, ranges

_ALPHABET_SIZE = END + 1
_MOST_RECENT = 1000


class ArcTable:
    """An arc cache that resets once it exceeds ``most_states``, bounding memory without affecting results."""

    def __init__(self, transducer: Transducer, most_states: int = 250_000) -> None:
        self._transducer = transducer
        self._most_states = most_states
        self._forget()

    def encode(self, pieces: list[bytes]) -> pa.ListArray:
        """Return the token ids of each piece. Pieces advance in lockstep, so their lengths should be similar."""
        if len(self._states) > self._most_states:
            self._forget()
        if len(self._recent) > _MOST_RECENT:
            self._sort_in_recent_arcs()
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        offsets = lengths_to_offsets(lengths + 1)
        symbols = np.full(offsets[-1], END)
        symbols[ranges(offsets[:-1], lengths)] = np.frombuffer(
            b"".join(pieces), np.uint8
        )

        arcs = np.empty((len(symbols), 3), np.int32)
        positions = offsets[:-1]
        states = np.zeros(len(pieces), np.int64)
        while len(positions):
            arcs[positions] = self._arcs_for(
                states * _ALPHABET_SIZE + symbols[positions]
            )
            positions = positions[symbols[positions] != END]
            positions, states = positions + 1, arcs[positions, 0].astype(np.int64)

        _, starts, counts = arcs.T
        tokens = np.frombuffer(self._emitted, np.int32)[ranges(starts, counts)]
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(counts)[offsets], pa.int32()), tokens
        )

    def _arcs_for(self, keys: np.ndarray) -> np.ndarray:
        """Return the next state, offset into ``_emitted`` and token count for each (state, symbol) key."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        positions = self._keys.searchsorted(unique_keys)
        arc_ids = self._arc_numbers[positions]
        is_missing = self._keys[positions] != unique_keys
        arc_ids[is_missing] = [
            self._recent_arc(key) for key in unique_keys[is_missing].tolist()
        ]
        return (
            np.frombuffer(self._arcs, np.int32)
            .reshape(-1, 3)
            .take(arc_ids[inverse], axis=0)
        )

    def _recent_arc(self, key: int) -> int:
        if key not in self._recent:
            self._recent[key] = self._new_arc(*divmod(key, _ALPHABET_SIZE))
        return self._recent[key]

    def _sort_in_recent_arcs(self) -> None:
        keys, arc_ids = np.array(sorted(self._recent.items())).T
        positions = self._keys.searchsorted(keys)
        self._keys = np.insert(self._keys, positions, keys)
        self._arc_numbers = np.insert(self._arc_numbers, positions, arc_ids)
        self._recent.clear()

    def _new_arc(self, state_id: int, symbol: int) -> int:
        target, emitted = self._transducer.step(self._states[state_id], symbol)
        target_id = self._state_numbers.setdefault(target, len(self._states))
        if target_id == len(self._states):
            self._states.append(target)
        self._arcs.extend((target_id, len(self._emitted), len(emitted)))
        self._emitted.extend(emitted)
        return len(self._arcs) // 3 - 1

    def _forget(self) -> None:
        self._states, self._state_numbers = [START_STATE], {START_STATE: 0}
        self._arcs, self._emitted = array("i"), array("i")
        self._recent: dict[int, int] = {}
        # The sorted keys end in a sentinel, so searchsorted always returns a valid index.
        self._keys, self._arc_numbers = np.array([np.iinfo(np.int64).max]), np.zeros(
            1, np.int32
        )
