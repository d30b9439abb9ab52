"""SetSketch registers: small mergeable summaries of sets.

A register holds the smallest of exponentially distributed hash values over the
set's items, rounded to an exponentially spaced scale and cut off at both ends.
Equal registers are about as likely as the two sets are similar, so groups of
registers serve as bucket keys; the numbers of larger, smaller and equal
registers give a likelihood for the similarity of two sets whose sizes are known.
The register-wise maximum of two sketches is the sketch of the union.
"""

from __future__ import annotations

import numpy as np

BASE = 1.001
RATE = 20.0
TOP = 65_534
_MULTIPLIERS = np.random.default_rng(99_991).integers(1, 2**31, 1024, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_CHUNK = 1 << 15


def lowest_values(hashes: np.ndarray, bounds: np.ndarray, n_registers: int) -> np.ndarray:
    """The smallest of each of ``n_registers`` 32-bit hash functions over the
    items of many sets. Items of set ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``,
    repeats allowed; no set may be empty."""
    items = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.empty((len(bounds) - 1, n_registers), dtype=np.uint32)
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _CHUNK, side="right")) - 1)
        part = items[bounds[first] : bounds[last]]
        starts = bounds[first:last] - bounds[first]
        for i in range(n_registers):
            lowest[first:last, i] = np.minimum.reduceat(part * _MULTIPLIERS[i], starts)
        first = last
    return lowest


def registers(hashes: np.ndarray, bounds: np.ndarray, n_registers: int) -> np.ndarray:
    """The sketches of many sets, given as for ``lowest_values``."""
    lowest = lowest_values(hashes, bounds, n_registers)
    exponential = -np.log1p(-(lowest + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP + 1).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The registers of the union of two sets."""
    return np.maximum(left, right)


def _share(x: np.ndarray) -> np.ndarray:
    return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)


def likeliest_similarity(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray, steps: int = 100
) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sets, to 1/``steps``.

    ``left`` and ``right`` hold one row of registers per pair.
    """
    larger = (left > right).sum(axis=1)[:, None]
    smaller = (left < right).sum(axis=1)[:, None]
    equal = left.shape[1] - larger - smaller
    u = (left_size / (left_size + right_size))[:, None]
    v = 1 - u
    similarity = np.arange(steps + 1)[None, :] / steps * np.minimum(u / v, v / u)
    above, below = _share(np.maximum(u - v * similarity, 0)), _share(np.maximum(v - u * similarity, 0))
    tiny = 1e-12
    score = larger * np.log(above + tiny) + smaller * np.log(below + tiny)
    score = score + equal * np.log(np.maximum(1 - above - below, tiny))
    return np.take_along_axis(similarity, score.argmax(axis=1)[:, None], axis=1)[:, 0]
