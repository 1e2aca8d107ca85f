"""Regex generators for candidate secrets."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "password", "token")
BEFORE_CHARS, AFTER_CHARS = 32, 16


class Finding(NamedTuple):
    """A potential secret and its surrounding context."""

    before: str
    value: str
    after: str


class Candidate(NamedTuple):
    """A finding with its row index and text offsets. ``base`` marks a rule-based detection."""

    row: int
    kind: str
    start: int
    end: int
    base: bool
    finding: Finding


class _CandidateGenerator(NamedTuple):
    """Extracts values from the capture group of ``pattern``, using ``sign`` as a cheap regex prefilter."""

    kind: str
    sign: str
    pattern: str
    accepts: Callable[[str], object] = bool


_SECRET_ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_SECRET_NAME_PREFIX = r"""(?i)(?:pass|pwd|secret|token|key|auth|credential)\w{0,16}["']?(?: {0,4}(?::=|=>|[:=]) {0,4}| is )["']?"""
_DIGIT_OR_MIXED_CASE = "[0-9]|[a-z][A-Z]"

_GENERATORS = (
    _CandidateGenerator(
        "assign", _SECRET_ASSIGNMENT, _SECRET_ASSIGNMENT, lambda value: len(value) >= 8
    ),
    _CandidateGenerator("access", "AKIA", "(AKIA[A-Z0-9]{12,})"),
    _CandidateGenerator("hex", "[0-9a-f]{32}", "([0-9a-f]{32,})"),
    _CandidateGenerator(
        "key",
        "PRIVATE KEY-----",
        r"BEGIN [A-Z ]{0,16}PRIVATE KEY-----\s*+((?:\s*+[A-Za-z0-9+/=\\]++)++)",
    ),
    _CandidateGenerator(
        "password", _SECRET_NAME_PREFIX, _SECRET_NAME_PREFIX + r"""([^\s"',;]{6,})"""
    ),
    _CandidateGenerator("password", "://", r"://[^\s/:@]++:([^\s/@]++)@"),
    _CandidateGenerator(
        "token",
        _DIGIT_OR_MIXED_CASE,
        r"(?<![\w+/-])([\w+/-]{16,}+(?:\.[\w-]{8,}+)*+={0,2})",
        lambda value: not value.isdigit() and re.search(_DIGIT_OR_MIXED_CASE, value),
    ),
)


def candidates(texts: pa.Array) -> Iterator[Candidate]:
    """Yield each pattern's leftmost matches in each full text. Base spans cover the whole match, others the value."""
    for generator in _GENERATORS:
        pattern = re.compile(generator.pattern, re.ASCII)
        is_base = generator.kind in BASE_KINDS
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, generator.sign)
        ).tolist():
            text = texts[row].as_py()
            for match in pattern.finditer(text):
                if generator.accepts(match[1]):
                    start, end = match.span(1)
                    before = text[max(start - BEFORE_CHARS, 0) : start]
                    after = text[end : end + AFTER_CHARS]
                    finding = Finding(before, match[1], after)
                    yield Candidate(
                        row,
                        generator.kind,
                        match.start() if is_base else start,
                        end,
                        is_base,
                        finding,
                    )
