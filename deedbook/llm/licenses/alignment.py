"""Banded word-level local alignment (Smith and Waterman, 1981)."""

from collections.abc import Sequence
from typing import NamedTuple

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """A local alignment in which ``matched`` template words appear in order within ``text[start:end]``."""

    score: int
    matched: int
    start: int
    end: int


def banded_alignment(
    template: Sequence[int], text: Sequence[int], low: int, high: int
) -> Alignment:
    """Return the best alignment that pairs template word ``i`` only with text words ``i + low`` to ``i + high``."""
    empty_cell, band_width = (0, 0, 0), high - low + 1
    best = Alignment(0, 0, 0, 0)
    previous_row = [empty_cell] * (band_width + 1)
    for template_pos, word in enumerate(template):
        # Each cell holds the score, match count and start position of the best alignment ending there.
        current_row = [empty_cell] * (band_width + 1)
        for text_pos in range(
            max(template_pos + low, 0), min(template_pos + high + 1, len(text))
        ):
            band_pos = text_pos - template_pos - low
            score, matched, start = previous_row[band_pos]
            if word == text[text_pos]:
                diagonal_move = score + MATCH, matched + 1, start if score else text_pos
            else:
                diagonal_move = score + MISMATCH, matched, start
            score, matched, start = max(
                previous_row[band_pos + 1], current_row[band_pos - 1]
            )
            cell = max(diagonal_move, (score + GAP, matched, start))
            if cell[0] > 0:
                current_row[band_pos] = cell
            if cell[0] > best.score:
                best = Alignment(*cell, text_pos + 1)
        previous_row = current_row
    return best
