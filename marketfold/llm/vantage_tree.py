"""Vantage-point trees: search by distance alone.

Every inner node keeps one point and the median distance of the node's members from
it; nearer members go to one side, the rest to the other. By the triangle
inequality a query needs a side only if the sphere around it, as wide as its best
finds so far, reaches over the border. With a ``pruning`` factor above one, a side
is left out although the sphere reaches a little over it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 512
#: Candidates for a vantage point, and points on which they are tried.
_TRIED, _TRIED_ON = 8, 256


@dataclass
class _Node:
    point: np.ndarray
    border: float
    near: _Node | int
    far: _Node | int


def distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    """How far each of ``points`` is from ``point``."""
    return np.sqrt(np.maximum(0, (points**2).sum(axis=1) - 2 * (points @ point) + point @ point))


class VantageTree:
    """A tree over ``points``; ``leaves`` holds the members' positions by leaf.
    Points that cannot be told apart stay in one leaf, whatever their number."""

    def __init__(self, points: np.ndarray, leaf_points: int = LEAF_POINTS):
        self.leaves: list[np.ndarray] = []
        self._random = np.random.default_rng(len(points))
        self._root = self._grow(points, np.arange(len(points)), leaf_points)

    def _grow(self, points: np.ndarray, members: np.ndarray, leaf_points: int) -> _Node | int:
        if len(members) > leaf_points:
            point = self._vantage_point(points, members)
            away = distances(points[members], point)
            border = float(np.median(away))
            near = away <= border
            if near.all():
                near = away < border
            if near.any():
                # The border lies half-way to the nearest member beyond it.
                border = float(away[near].max() + away[~near].min()) / 2
                near_side = self._grow(points, members[near], leaf_points)
                return _Node(point, border, near_side, self._grow(points, members[~near], leaf_points))
        self.leaves.append(members)
        return len(self.leaves) - 1

    def _vantage_point(self, points: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Of a few members, the one whose distances from others vary most."""
        tried = points[self._random.choice(members, _TRIED)]
        others = points[self._random.choice(members, _TRIED_ON)]
        spread = [distances(others, point).var() for point in tried]
        return tried[int(np.argmax(spread))]

    def home(self, points: np.ndarray) -> np.ndarray:
        """The leaf on whose side of every border each point lies."""
        leaf = np.empty(len(points), dtype=np.int64)
        stack: list[tuple[_Node | int, np.ndarray]] = [(self._root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaf[rows] = node
                continue
            near = distances(points[rows], node.point) <= node.border
            stack += [(node.near, rows[near]), (node.far, rows[~near])]
        return leaf

    def reached(self, queries: np.ndarray, reach: np.ndarray, pruning: float) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves with the queries that need them. ``reach`` holds how far each
        query's sphere reaches and may shrink while this is read."""
        stack: list[tuple[_Node | int, np.ndarray, np.ndarray]] = [
            (self._root, np.arange(len(queries)), np.zeros(len(queries)))
        ]
        while stack:
            node, rows, over = stack.pop()
            open_ = over * pruning <= reach[rows]
            rows, over = rows[open_], over[open_]
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            past = distances(queries[rows], node.point) - node.border
            stack.append((node.far, rows, np.maximum(over, -past)))
            stack.append((node.near, rows, np.maximum(over, past)))
