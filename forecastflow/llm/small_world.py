"""Hierarchical navigable small-world graphs in numpy, searched for many queries at a time.

Nearness is the inner product. Vectors of unequal length get one more
component that brings all of them to the same length; queries have zero there,
so their inner products don't change, while nodes that are near each other
point the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS = 16            # chosen neighbours of a node; with links back it keeps up to twice as many
CANDIDATES = 48       # nearest nodes among which neighbours are chosen
LAYER_SHARE = 16      # one node in so many also lies in the layer above
TOP_NODES = 64        # a layer this small is the top one
BLOCK = 512


def flat_neighbours(points: np.ndarray) -> np.ndarray:
    """A row of neighbour indices per point, padded with the point itself.

    Neighbours are taken from the nearest points, first those that no chosen
    neighbour is nearer to than the point itself, so links lead in different directions.
    """
    n, edges = len(points), []
    k = min(CANDIDATES, n - 1)
    for start in range(0, n, BLOCK):
        rows = np.arange(start, min(start + BLOCK, n))
        near = points[rows] @ points.T
        near[np.arange(len(rows)), rows] = -np.inf
        found = np.argpartition(-near, k - 1, axis=1)[:, :k]
        scores = np.take_along_axis(near, found, axis=1)
        order = np.argsort(-scores, axis=1, kind="stable")
        found, scores = np.take_along_axis(found, order, axis=1), np.take_along_axis(scores, order, axis=1)
        between = np.matmul(points[found], points[found].transpose(0, 2, 1))
        chosen = np.zeros(found.shape, dtype=bool)
        for i in range(k):
            chosen[:, i] = ~(chosen[:, :i] & (between[:, i, :i] > scores[:, i, None])).any(axis=1)
        first = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
        edges.append((np.repeat(rows, first.shape[1]), np.take_along_axis(found, first, axis=1).ravel(),
                      np.take_along_axis(scores, first, axis=1).ravel()))
    a, b, score = map(np.concatenate, zip(*edges))
    a, b, score = np.append(a, b), np.append(b, a), np.append(score, score)
    _, once = np.unique(a * n + b, return_index=True)
    a, b, score = a[once], b[once], score[once]
    order = np.lexsort((-score, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    kept = place < 2 * LINKS
    result = np.repeat(np.arange(n, dtype=np.int32)[:, None], 2 * LINKS, axis=1)
    result[a[kept], place[kept]] = b[kept]
    return result


@dataclass
class SmallWorld:
    """``layers`` has (nodes, neighbours) from the base up; neighbours count positions among a layer's nodes."""

    points: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, vectors: np.ndarray) -> SmallWorld:
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        extra = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
        points = np.column_stack([vectors, extra]).astype(np.float32)
        random, nodes, layers = np.random.default_rng(0), np.arange(len(points)), []
        while len(nodes) > TOP_NODES:
            layers.append((nodes, flat_neighbours(points[nodes])))
            nodes = np.sort(random.choice(nodes, len(nodes) // LAYER_SHARE + 1, replace=False))
        return cls(points, [*layers, (nodes, np.zeros((len(nodes), 0), dtype=np.int32))])

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` near points for every query, nearest first; -1 where there are fewer."""
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        top, _ = self.layers[-1]
        found = top[np.argsort(-(queries @ self.points[top].T), axis=1)]
        for depth, (nodes, neighbours) in reversed(list(enumerate(self.layers[:-1]))):
            near = np.where(found[:, :8] < 0, found[:, :1], found[:, :8])
            at = self.descend(queries, self.points[nodes], neighbours, np.searchsorted(nodes, near), width if depth == 0 else 8)
            found = np.where(at < 0, -1, nodes[at])
        return np.pad(found[:, :width], ((0, 0), (0, max(0, width - found.shape[1]))), constant_values=-1)

    @staticmethod
    def descend(queries: np.ndarray, points: np.ndarray, neighbours: np.ndarray, enter: np.ndarray, width: int) -> np.ndarray:
        """Best-first search of one layer: expand the nearest unexpanded nodes until the best ``width`` all are.

        Where fewer nodes can be reached, the row ends in -1.
        """
        rows = np.arange(len(queries))[:, None]
        score = lambda rows, nodes: np.einsum("qd,qkd->qk", queries[rows[:, 0]], points[nodes])
        width = min(width, len(points))
        best = np.zeros((len(queries), width), dtype=np.int64)
        scores = np.full(best.shape, -np.inf, dtype=np.float32)
        expanded = np.ones(best.shape, dtype=bool)
        enter = np.sort(enter[:, :width], axis=1)
        once = np.diff(enter, axis=1, prepend=-1) != 0
        best[:, :enter.shape[1]], expanded[:, :enter.shape[1]] = enter, ~once
        scores[:, :enter.shape[1]] = np.where(once, score(rows, enter), -np.inf)
        seen = np.zeros((len(queries), len(points)), dtype=bool)
        seen[rows, enter] = True
        active = rows
        while len(active):
            at = active[:, 0]
            open_scores = np.where(expanded[at], -np.inf, scores[at])
            next_ones = np.argsort(-open_scores, axis=1)[:, :4]
            waiting = np.take_along_axis(open_scores, next_ones, axis=1) > -np.inf
            going = waiting[:, 0]
            active, next_ones, waiting = active[going], next_ones[going], waiting[going]
            if not len(active):
                break
            at = active[:, 0]
            expanded[active, next_ones] |= waiting
            nodes = neighbours[best[active, next_ones]].reshape(len(active), -1)
            nodes = np.sort(nodes, axis=1)
            new = ~seen[active, nodes]
            new[:, 1:] &= nodes[:, 1:] != nodes[:, :-1]
            seen[active, nodes] = True
            all_scores = np.concatenate([scores[at], np.where(new, score(active, nodes), -np.inf)], axis=1)
            kept = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
            best[at] = np.take_along_axis(np.concatenate([best[at], nodes], axis=1), kept, axis=1)
            expanded[at] = np.take_along_axis(np.concatenate([expanded[at], ~new], axis=1), kept, axis=1)
            scores[at] = np.take_along_axis(all_scores, kept, axis=1)
        order = np.argsort(-scores, axis=1, kind="stable")
        return np.take_along_axis(np.where(scores > -np.inf, best, -1), order, axis=1)
