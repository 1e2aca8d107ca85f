"""BPE merges as a lazily determinized finite-state transducer from bytes to tokens.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in isolation,
yields that same pair (Berglund, Martens and van der Merwe, 2024). This defines a nondeterministic transducer: it
reads a token's bytes, hypothesizes a token boundary, and accepts it if the token may follow the previous one.

A deterministic state is the set of active hypotheses. Their common token prefix is emitted, so a state holds
only the undecided bytes. This lookahead is bounded by the vocabulary, regardless of input length.
"""

import marshal
from collections.abc import Iterable
from functools import lru_cache, partial

# Completed tokens that have not been emitted yet, and the byte prefix of the next token.
Hypothesis = tuple[tuple[int, ...], bytes]

# End-of-piece marker.
END = 256


def _serialize_state(hypotheses: Iterable[Hypothesis]) -> bytes:
    """Serialize a state compactly. Marshal version 2 always produces identical bytes for equal values."""
    return marshal.dumps(tuple(hypotheses), 2)


START_STATE = _serialize_state([((), b"")])


class Transducer:
    """A BPE transducer for ``ranks``, which must contain all 256 single-byte tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        by_rank = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._is_stable = lru_cache(1 << 16)(
            partial(_is_canonical_encoding, ranks, by_rank)
        )

    def step(self, state: bytes, symbol: int) -> tuple[bytes, tuple[int, ...]]:
        """Consume ``symbol`` and return the next state and the emitted tokens."""
        hypotheses = marshal.loads(state)
        if symbol == END:
            return START_STATE, hypotheses[-1][0]
        active = self._advanced(hypotheses, bytes([symbol]))
        first, last = min(active)[0], max(active)[0]
        common_len = 0
        while common_len < len(first) and first[common_len] == last[common_len]:
            common_len += 1
        return (
            _serialize_state(
                [(tokens[common_len:], prefix) for tokens, prefix in active]
            ),
            first[:common_len],
        )

    def encode(self, piece: bytes) -> list[int]:
        """Encode a piece of any length in a single pass over its bytes."""
        step = lru_cache(1 << 15)(self.step)
        state = START_STATE
        tokens = []
        for byte in piece:
            state, emitted = step(state, byte)
            tokens += emitted
        return [*tokens, *step(state, END)[1]]

    def _advanced(
        self, hypotheses: tuple[Hypothesis, ...], byte: bytes
    ) -> list[Hypothesis]:
        """Return the hypotheses that ``byte`` extends, followed by the only one in which it ends a token."""
        active = [
            (tokens, extended)
            for tokens, prefix in hypotheses
            if (extended := prefix + byte) in self._beginnings
        ]
        for tokens, prefix in active:
            token = self._ranks.get(prefix)
            if token is not None and self._is_stable(*tokens[-1:], token):
                return [*active, ((*tokens, token), b"")]
        raise ValueError(f"The vocabulary has no token for the byte {byte!r}")


def _is_canonical_encoding(
    ranks: dict[bytes, int], by_rank: dict[int, bytes], *tokens: int
) -> bool:
    """Return whether merging the bytes of one or two tokens, lowest rank first, reproduces those tokens."""
    token_bytes = [by_rank[token] for token in tokens]
    joined = b"".join(token_bytes)
    parts = [joined[i : i + 1] for i in range(len(joined))]
    get_rank, no_merge = ranks.get, float("inf")
    pair_ranks = [get_rank(joined[i : i + 2], no_merge) for i in range(len(joined) - 1)]
    while pair_ranks and (min_rank := min(pair_ranks)) != no_merge:
        i = pair_ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pair_ranks[i]
        for j in range(max(i - 1, 0), min(i + 1, len(pair_ranks))):
            pair_ranks[j] = get_rank(parts[j] + parts[j + 1], no_merge)
    return parts == token_bytes
