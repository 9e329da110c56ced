"""Compact sketches of unit vectors, used to filter out most pairs that are too distant to match.

A sketch is the vector, or a random projection of it, quantized to one byte per dimension. It
approximately preserves distances, which are unaffected by a component common to all vectors.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SKETCH_LENGTHS = (64, 128, 256, 512)

# Maximum probability that the filter rejects a matching pair.
_FALSE_NEGATIVE_RATE = 1e-6
# Use a longer sketch if more than this fraction of the sampled pairs are false positives.
_FALSE_POSITIVE_RATE = 1e-4
# Quantization steps for a component of typical magnitude; values that overflow a byte are clipped.
_STEPS = 32


class Sketcher(NamedTuple):
    """Builds sketches of up to ``length`` dimensions and compares them at a cosine ``threshold``.

    An extra trailing byte flags whether the vector was projected.
    """

    length: int
    threshold: float
    seed: int

    @classmethod
    def fit(
        cls, sample: Sequence[np.ndarray], threshold: float, seed: int
    ) -> "Sketcher":
        """Pick the shortest sketch length that meets the false positive target, else the longest.

        Pairs are compared within each matrix of unit vectors in ``sample``.
        """
        num_pairs = sum(len(vectors) ** 2 for vectors in sample)
        for length in SKETCH_LENGTHS:
            sketcher = cls(length, threshold, seed)
            if (
                sum(map(sketcher._false_passes, sample))
                <= _FALSE_POSITIVE_RATE * num_pairs
            ):
                break
        return sketcher

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Return one int8 sketch row per unit vector."""
        dim = vectors.shape[1]
        if is_projected := dim > self.length:
            rng = np.random.default_rng([self.seed, dim, self.length])
            vectors = vectors @ rng.normal(
                scale=self.length**-0.5, size=(dim, self.length)
            )
        quantized = np.rint(_STEPS * math.sqrt(vectors.shape[1]) * vectors).clip(
            -127, 127
        )
        return np.column_stack([quantized, np.full(len(vectors), is_projected)]).astype(
            np.int8
        )

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of the (left, right) sketch pairs that are candidate matches.

        Clipping only reduces distances, and rounding adds at most one quantization step to each
        difference. The increase from projection is bounded using Laurent and Massart (2000).
        """
        length = left.shape[1] - 1
        tail = -math.log(_FALSE_NEGATIVE_RATE) / length if left[:, -1].any() else 0
        max_distance = math.sqrt(
            (2 - 2 * self.threshold) * (1 + 2 * math.sqrt(tail) + 2 * tail)
        )
        squared_radius = length * (_STEPS * max_distance + 1) ** 2
        left = left.astype(np.float32)
        right = right.astype(np.float32)
        products = left @ right.T
        products -= np.square(right).sum(axis=1) / 2
        return (
            products
            >= (np.square(left).sum(axis=1, keepdims=True) - squared_radius) / 2
        )

    def _false_passes(self, vectors: np.ndarray) -> int:
        sketches = self.sketch(vectors)
        return np.count_nonzero(
            self.near(sketches, sketches) & (vectors @ vectors.T < self.threshold)
        )
