"""Incremental UTF-8 decoding, needed because a token may end in the middle of a character."""

_ACCEPT_STATE: tuple[range, ...] = ()
_CONTINUATION_BYTES = range(0x80, 0xC0)

# Well-formed sequences per the Unicode standard: lead bytes and the valid range of each continuation byte.
_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_EXPECTED_CONTINUATIONS = {
    byte: expected for lead_bytes, expected in _SEQUENCES for byte in lead_bytes
}
_MAX_INCOMPLETE_BYTES = 3


class Utf8StreamDecoder:
    """Emits each character as soon as it is complete. Invalid bytes are replaced with U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by ``data``, buffering any incomplete trailing sequence."""
        data = self._held + data
        complete_len = len(data) - _count_incomplete_bytes(data)
        self._held = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD if the stream ends mid-character and an empty string otherwise."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")


def _count_incomplete_bytes(data: bytes) -> int:
    """Count the trailing bytes of ``data`` that form an incomplete character.

    A state machine tracks the expected continuation bytes. A lead byte resets it from any state, so only the
    last three bytes need to be checked.
    """
    expected, count = _ACCEPT_STATE, 0
    for byte in data[-_MAX_INCOMPLETE_BYTES:]:
        if expected and byte in expected[0]:
            expected, count = expected[1:], count + 1
        else:
            expected = _EXPECTED_CONTINUATIONS.get(byte, _ACCEPT_STATE)
            count = 1
    return count if expected else 0
