"""The Hilbert curve in any number of dimensions (Skilling, 2004)."""

from collections.abc import Sequence

import numpy as np


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Return the Hilbert index of each point, given one array of ``bits``-bit coordinates per dimension."""
    axes = [np.array(axis, np.int64) for axis in coordinates]

    # From the coarsest level down, undo the reflections and swaps that orient each subcube.
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_bits_mask * (1 - is_reflected)
            axes[0] ^= swap_mask | low_bits_mask * is_reflected
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the index.
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
