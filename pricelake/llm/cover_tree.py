"""A cover tree for largest-inner-product searches that are limited to windows of scores.

Points get one more component that makes their norms equal. On the sphere they then lie on, the
inner product with a query falls as the angle grows, so the angle that a node's points keep from
its centre bounds their scores from both sides.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

_SLACK = 1e-7
# Queries that walk a tree together.
_TOGETHER = 256


@dataclass
class Window:
    """The first ``k`` points by (score, smaller id) whose score lies from ``low`` to ``high``."""

    low: float
    high: float
    k: int

    def __post_init__(self) -> None:
        self.scores = np.empty(0)
        self.ids = np.empty(0, np.int64)
        self.least = self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.high)
        if fits.any():
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            first = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[first], ids[first]
            if len(first) == self.k:
                self.least = max(self.low, float(self.scores[-1]))


@dataclass
class CoverTree:
    """Points in an order where the children of each lie together, from ``first`` to ``last``.

    ``spread`` is the largest angle between a point and any point below it, ``norm`` the common
    norm of the lengthened points.
    """

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    first: np.ndarray
    last: np.ndarray
    spread: np.ndarray
    norm: float

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> CoverTree:
        """Level by level: every child covers half the distance of its parent, and children keep
        that distance from each other. Each point stands in the tree once."""
        squares = (points * points).sum(axis=1)
        norm = float(np.sqrt(squares.max()))
        sphere = np.column_stack([points, np.sqrt(squares.max() - squares)]) / (norm or 1.0)
        n = len(points)
        order, first, last, spread = [0], np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
        level = [(0, np.arange(1, n), 2.0)]
        while level:
            following = []
            for place, below, reach in level:
                if not len(below):
                    continue
                cosines = sphere[below] @ sphere[order[place]]
                spread[place] = np.arccos(np.clip(cosines.min(), -1, 1))
                first[place] = len(order)
                # Distances below the smallest steps no longer tell points apart.
                reach = reach / 2 if reach > 1e-6 else 0.0
                while len(below):
                    centre, below = below[0], below[1:]
                    near = sphere[below] @ sphere[centre] >= 1 - reach * reach / 2 if reach else np.zeros(len(below), bool)
                    following.append((len(order), below[near], reach))
                    order.append(centre)
                    below = below[~near]
                last[place] = len(order)
            level = following
        return cls(ids[order], labels[order], points[order], first, last, spread, norm)

    def search(self, query: np.ndarray, label: int, same: bool, skip: int, windows: list[Window]) -> None:
        """Fill ``windows`` with points whose label equals ``label``, or differs from it if not ``same``.

        The node that may hold the highest score is opened first. Nodes whose scores all lie outside
        every window, or below what the windows already hold, are never opened. ``skip`` is an id to leave out.
        """
        scale = float(np.linalg.norm(query)) * self.norm

        def offer(a: int, b: int) -> None:
            scores = self.points[a:b] @ query
            fits = ((self.labels[a:b] == label) == same) & (self.ids[a:b] != skip)
            for window in windows:
                window.offer(scores[fits], self.ids[a:b][fits])
            inner = np.flatnonzero(self.last[a:b] > self.first[a:b])
            if len(inner):
                angle = np.arccos(np.clip(scores[inner] / (scale or 1.0), -1, 1))
                spread = self.spread[a:b][inner]
                high = scale * (np.cos(np.maximum(angle - spread, 0)) + _SLACK)
                low = scale * (np.cos(np.minimum(angle + spread, np.pi)) - _SLACK)
                for node in zip(-high, low, inner + a):
                    heapq.heappush(nodes, node)

        nodes: list[tuple[float, float, int]] = []
        offer(0, 1)
        while nodes:
            high, low, place = heapq.heappop(nodes)
            if all(-high < w.least for w in windows):
                break
            if any(-high >= w.least and low <= w.high for w in windows):
                offer(self.first[place], self.last[place])

    def search_many(self, queries: np.ndarray, labels: np.ndarray, same: bool, skip: np.ndarray,
                    low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``search`` for many queries at once, each with a row of window bounds in ``low`` and ``high``.

        Returns query, window, id and score of every point found. The tree is walked level by level, for
        queries near the same centre together, so that scores come from products of whole matrices.
        """
        top = slice(self.first[0], max(self.last[0], 1))
        nearest = np.argsort((queries @ self.points[top].T).argmax(axis=1), kind="stable")
        found = []
        for at in range(0, len(queries), _TOGETHER):
            part = nearest[at : at + _TOGETHER]
            query, *rest = self._walk(queries[part], labels[part, None], same, skip[part, None], low[part], high[part], k)
            found.append((part[query], *rest))
        return tuple(np.concatenate(column) for column in zip(*found))

    def _walk(self, queries, labels, same, skip, low, high, k):
        scale = np.linalg.norm(queries, axis=1, keepdims=True) * self.norm
        windows = range(low.shape[1])
        best = np.full((*low.shape, k), -np.inf)
        least, levels, places = low, [], np.zeros(1, np.int64)
        while len(places):
            products = queries @ self.points[places].T
            fits = ((self.labels[places] == labels) == same) & (self.ids[places] != skip)
            scores = np.where(fits, products, -np.inf)
            levels.append((places, scores))
            for w in windows:
                inside = np.where(scores <= high[:, w, None], scores, -np.inf)
                best[:, w] = np.partition(np.concatenate([best[:, w], inside], axis=1), -k, axis=1)[:, -k:]
            least = np.maximum(low, best.min(axis=2))
            inner = np.flatnonzero(self.last[places] > self.first[places])
            nodes = places[inner]
            # Cosines of the angle less and plus the spread.
            cosine = np.clip(products[:, inner] / np.where(scale > 0, scale, 1.0), -1, 1)
            along, across = cosine * np.cos(self.spread[nodes]), np.sqrt(1 - cosine * cosine) * np.sin(self.spread[nodes])
            most = scale * (np.where(cosine >= np.cos(self.spread[nodes]), 1.0, along + across) + _SLACK)
            fewest = scale * (np.where(cosine <= -np.cos(self.spread[nodes]), -1.0, along - across) - _SLACK)
            opened = np.zeros(len(nodes), bool)
            for w in windows:
                opened |= ((most >= least[:, w, None]) & (fewest <= high[:, w, None])).any(axis=0)
            first, size = self.first[nodes[opened]], (self.last - self.first)[nodes[opened]]
            places = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        found = []
        for places, scores in levels:
            for w in windows:
                row, column = np.nonzero((scores >= least[:, w, None]) & (scores <= high[:, w, None]) & (scores > -np.inf))
                found.append((row, np.full(len(row), w), self.ids[places[column]], scores[row, column]))
        row, window, ids, scores = (np.concatenate(column) for column in zip(*found))
        order = np.lexsort((ids, -scores, window, row))
        group = (row * len(windows) + window)[order]
        first = order[np.arange(len(group)) - np.searchsorted(group, group) < k]
        return row[first], window[first], ids[first], scores[first]
