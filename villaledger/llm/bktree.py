"""Burkhard-Keller trees over 64-bit fingerprints, many trees at a time.

A node's children are keyed by their Hamming distance to it.  A search for
fingerprints within a radius r of a query at distance d from a node needs to
follow only the edges d-r to d+r.  All trees of a batch are grown and searched
level by level in numpy: a node's number is its place in ``points``, and the
edges of all nodes lie in one sorted array.
"""

from __future__ import annotations

import numpy as np

EDGES = 65  # distances 0 to 64
QUERIES = 2048  # searched at a time, which bounds the frontier


class Forest:
    def __init__(self, tree: np.ndarray, prints: np.ndarray):
        """``tree`` numbers each fingerprint's tree from 0; no tree holds a
        fingerprint twice."""
        self.prints, self.tree = prints, tree
        rest, slot = np.arange(len(prints)), tree.astype(np.int64)
        points, slots, nodes = [], [], 0
        while len(rest):
            order = np.argsort(slot, kind="stable")
            rest, slot = rest[order], slot[order]
            first = np.ones(len(slot), bool)
            first[1:] = slot[1:] != slot[:-1]
            points.append(rest[first])
            slots.append(slot[first])
            node = np.cumsum(first) - 1
            below = ~first
            parent = points[-1][node[below]]
            rest, node = rest[below], node[below] + nodes
            slot = node * EDGES + np.bitwise_count(prints[rest] ^ prints[parent])
            nodes += len(points[-1])
        self.trees = len(points[0]) if points else 0
        self.points = np.concatenate(points) if points else np.empty(0, int)
        self.slots = np.concatenate(slots[1:]) if len(slots) > 1 else np.empty(0, np.int64)

    def near(self, queries: np.ndarray, radius: int):
        """Yield (query, found) index arrays: pairs within ``radius`` in the same tree."""
        for start in range(0, len(queries), QUERIES):
            query = queries[start:start + QUERIES]
            node = self.tree[query].astype(np.int64)
            while len(query):
                point = self.points[node]
                gap = np.bitwise_count(self.prints[query] ^ self.prints[point]).astype(np.int64)
                hit = gap <= radius
                yield query[hit], point[hit]
                low = np.searchsorted(self.slots, node * EDGES + np.maximum(gap - radius, 0))
                high = np.searchsorted(self.slots, node * EDGES + np.minimum(gap + radius, 64), "right")
                n = high - low
                query = np.repeat(query, n)
                node = np.repeat(low - np.cumsum(n) + n, n) + np.arange(len(query)) + self.trees


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that ``a[i]`` and ``b[i]`` are in; a group's label is its smallest index."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = label[label]
            if (up == label).all():
                break
            label = up


def spanning_links(tree: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``radius`` in each tree: each
    fingerprint with its group's first, so a dense group gives as many links
    as members, not as pairs."""
    forest, label = Forest(tree, prints), np.arange(len(prints))
    for query, found in forest.near(np.arange(len(prints)), radius):
        label = join_labels(label, query, found)
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return prints[linked], prints[label[linked]]
