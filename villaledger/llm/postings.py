"""Balanced posting lists of vectors, chosen through a graph over their centroids."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GRAPH_EDGES = 16
ENTRIES = 32
COPIES, BOUNDARY = 4, 1.1  # a vector also joins up to 3 more lists that are at most 1.1 times as far
BALANCE = 0.1
CELLS = 1 << 19  # centroids compared at a time


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * a @ b.T, 0))


@dataclass
class PostingLists:
    centroids: np.ndarray  # (lists, dimensions), unit length
    edges: np.ndarray  # (lists, nearest other lists)
    ratio: float = 1.0  # a search opens lists up to so many times as far as the nearest
    beam: int = 8

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, k: int, recall: float = 0.98, seed: int = 0) -> PostingLists:
        """Centroids by k-means whose full clusters repel, and the pruning ratio that finds
        ``recall`` of the ``k`` nearest neighbours within ``sample``."""
        rng, sample = np.random.default_rng(seed), unit(sample)
        lists = min(lists, len(sample))
        centroids, sizes = sample[rng.choice(len(sample), lists, replace=False)], np.ones(lists)
        for _ in range(12):
            cost = _distances(sample, centroids) ** 2 + BALANCE * (sizes / sizes.mean() - 1)
            own = cost.argmin(1)
            sizes = np.bincount(own, minlength=lists)
            sums = np.zeros_like(centroids)
            np.add.at(sums, own, sample)
            norm = np.linalg.norm(sums, axis=1, keepdims=True)
            centroids = np.where(norm > 1e-9, sums / np.maximum(norm, 1e-9), centroids)
        between = _distances(centroids, centroids)
        np.fill_diagonal(between, np.inf)
        index = cls(centroids, np.argsort(between, axis=1)[:, :min(GRAPH_EDGES, lists - 1)])

        probes = rng.choice(len(sample), min(500, len(sample)), replace=False)
        near = _distances(sample[probes], sample)
        near[np.arange(len(probes)), probes] = np.inf
        found = np.argsort(near, axis=1)[:, :min(k, len(sample) - 1)]
        to_list = _distances(sample[probes], centroids)
        relative = to_list / np.maximum(to_list.min(1, keepdims=True), 1e-9)
        of = index.assign(sample[found.ravel()])
        rank = np.repeat(np.arange(len(probes)), found.shape[1])
        needed = [relative[q, own].min() for q, own in zip(rank, of)]
        index.ratio = float(np.quantile(needed, recall)) + 1e-6 if needed else 1.0
        index.beam = min(lists, max(8, int((relative <= index.ratio).sum(1).max() * 1.1) + 1))
        return index

    def _nearest(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(list numbers, distances) of about the ``beam`` nearest centroids, nearest first.

        Starts at a few entry points and moves to the best neighbours in the
        graph until none is nearer.
        """
        count, n = len(self.centroids), len(vectors)
        entries = np.linspace(0, count - 1, min(count, max(beam, ENTRIES))).astype(int)
        gap = _distances(vectors, self.centroids[entries])
        order = np.argsort(gap, axis=1)[:, :beam]
        best, gap = entries[order], np.take_along_axis(gap, order, 1)
        while beam < count:
            around = np.sort(np.hstack([best, self.edges[best].reshape(n, -1)]), axis=1)
            dots = np.einsum("nd,nmd->nm", vectors, self.centroids[around])
            new_gap = np.sqrt(np.maximum(2 - 2 * dots, 0))
            new_gap[:, 1:][around[:, 1:] == around[:, :-1]] = np.inf
            order = np.argsort(new_gap, axis=1)[:, :beam]
            around, new_gap = np.take_along_axis(around, order, 1), np.take_along_axis(new_gap, order, 1)
            done = new_gap.sum() >= gap.sum() - 1e-9
            best, gap = around, new_gap
            if done:
                break
        return best, gap

    def _within(self, vectors: np.ndarray, ratio: float, beam: int) -> list[np.ndarray]:
        beam, out = min(beam, len(self.centroids)), []
        step = max(1, CELLS // (beam * (GRAPH_EDGES + 1)))
        for at in range(0, len(vectors), step):
            best, gap = self._nearest(vectors[at:at + step], beam)
            out += [b[g <= max(g[0] * ratio, 1e-6)] for b, g in zip(best, gap)]
        return out

    def assign(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The lists that hold each (unit) vector: the nearest, and others almost as near."""
        return [x[:COPIES] for x in self._within(vectors, BOUNDARY, 2 * COPIES)]

    def search(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The lists to open for each (unit) vector."""
        return self._within(vectors, self.ratio, self.beam)
