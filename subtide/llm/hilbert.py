"""Shifted Hilbert curves for ordering projected vectors (Liao, Lopez and Leutenegger, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 62


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved axis bits now form the Gray-coded key; decode it to binary.
    keys, parity = np.zeros((2, len(coordinates)), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


@dataclass(frozen=True)
class HilbertCurve:
    """A vector ordering defined by a randomly shifted Hilbert curve.

    Vectors are projected, quantile-normalized to the unit cube, and shifted within a cube of twice the side length.
    Nearby vectors that fall across a coarse cell boundary on one curve stay close on most other curves.
    """

    directions: np.ndarray
    quantiles: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, dimensions: int, rng: np.random.Generator
    ) -> HilbertCurve:
        """Fit a curve using a random projection biased towards the sample's high-variance directions."""
        centred = sample - sample.mean(axis=0)
        random_directions = rng.normal(
            size=(sample.shape[1], min(dimensions, sample.shape[1]))
        )
        directions, _ = np.linalg.qr(centred.T @ (centred @ random_directions))
        quantiles = np.quantile(sample @ directions, np.linspace(0, 1, 65), axis=0).T
        return cls(directions, quantiles, rng.random(len(quantiles)))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each vector."""
        levels = np.linspace(0, 1, self.quantiles.shape[1])
        scaled = [
            np.interp(axis, edges, levels)
            for axis, edges in zip((vectors @ self.directions).T, self.quantiles)
        ]
        bits = min(_KEY_BITS // len(self.shift), 31)
        return hilbert_keys(
            ((np.column_stack(scaled) + self.shift) * 2 ** (bits - 1)).astype(np.int64),
            bits,
        )
