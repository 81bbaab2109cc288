"""Locality-preserving Hilbert curve keys: points with nearby keys are close in space."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `points`, given `bits` bits per coordinate.

    Follows Skilling, "Programming the Hilbert curve" (2004). Keys have at most 63 bits.
    """
    if points.shape[1] * bits > 63:
        raise ValueError(
            "A key has room for 63 bits; use fewer dimensions or a coarser grid."
        )
    axes = points.T.astype(np.int64, order="C")

    # Undo each sub-cube's reflection or axis swap, from the coarsest level to the finest.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the Hilbert index.
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
