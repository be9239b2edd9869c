"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Each register holds the minimum of one exponential variable per element, quantized to a power of ``BASE`` so that
it fits in 16 bits. The sketch of a union is the register-wise maximum, and the fraction of equal registers in
two sketches approximates the Jaccard similarity of their sets.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from signalbox.llm.words import GOLDEN_RATIO, mix64

BASE = 1.001
RATE = 20

_SEARCH_GRID = np.linspace(0, 1, 9)
_SEARCH_PASSES = 3


def compute_sketches(sets: Sequence[np.ndarray], nb_registers: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes; an empty set gives all zeros.

    Each element seeds an ascending sequence of exponentially spaced points, each assigned to a random register.
    Sampling stops once a point can't lower any register, so the elements of a large set draw only one point each.
    """
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    last_points = np.zeros(len(elements))
    minima = np.full((len(sets), nb_registers), np.inf)
    nb_draws = 0
    while len(elements):
        draw_indices = np.arange(
            nb_draws + 1, nb_draws + nb_draws // 3 + 2, dtype=np.uint64
        )
        random_bits = mix64(elements + draw_indices[:, None] * GOLDEN_RATIO).view(
            np.uint32
        )
        points = last_points - np.cumsum(
            np.log((random_bits[:, ::2] + 0.5) / 2**32), axis=0
        )
        registers = random_bits[:, 1::2].astype(np.int64) * nb_registers >> 32
        np.minimum.at(
            minima.ravel(), (set_ids * nb_registers + registers).ravel(), points.ravel()
        )
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        nb_draws += len(draw_indices)
    levels = np.floor(1 - np.log(minima / (nb_registers * RATE)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(np.uint16).max).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_keys(sketches: np.ndarray, nb_bands: int) -> np.ndarray:
    """Compute one 64-bit LSH key per sketch and band of registers. Different bands have different keys."""
    nb_sketches, nb_registers = sketches.shape
    register_hashes = mix64(
        sketches + (np.arange(1, nb_registers + 1, dtype=np.uint64) << 16)
    )
    return (
        register_hashes.reshape(nb_sketches, nb_registers // nb_bands, nb_bands)
        .sum(axis=1)
        .view(np.int64)
    )


def estimate_jaccard(
    sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Find the maximum-likelihood Jaccard similarity of a non-empty set to each of several others, to within 0.004.

    The joint likelihood combines the counts of greater, smaller and equal registers with the set sizes,
    which is more precise than counting only the equal registers.
    """
    nb_greater = (sketch > others).sum(axis=1)[:, None]
    nb_smaller = (sketch < others).sum(axis=1)[:, None]
    size_fraction = (size / (size + other_sizes))[:, None]

    def prob_greater(fraction: np.ndarray, similarity: np.ndarray) -> np.ndarray:
        return np.maximum(
            -np.log1p((similarity * (1 - fraction) - fraction) * (1 - 1 / BASE))
            / np.log(BASE),
            1e-12,
        )

    max_similarity = (np.minimum(size, other_sizes) / np.maximum(size, other_sizes))[
        :, None
    ]
    low = np.zeros_like(max_similarity)
    high = max_similarity
    for _ in range(_SEARCH_PASSES):
        grid = low + (high - low) * _SEARCH_GRID
        p_greater = prob_greater(size_fraction, grid)
        p_smaller = prob_greater(1 - size_fraction, grid)
        log_likelihood = nb_greater * np.log(p_greater) + nb_smaller * np.log(p_smaller)
        log_likelihood += (len(sketch) - nb_greater - nb_smaller) * np.log(
            np.maximum(1 - p_greater - p_smaller, 1e-12)
        )
        best = np.take_along_axis(grid, log_likelihood.argmax(axis=1)[:, None], axis=1)
        step = (high - low) * _SEARCH_GRID[1]
        low = np.maximum(best - step, 0)
        high = np.minimum(best + step, max_similarity)
    return best[:, 0]
