"""A directed graph over vectors in which greedy steps lead close to any query.

Vectors are inserted in batches. Each is searched for in the graph so far; of what the
search finds, an edge to a vector is kept only if no kept neighbour is much closer
to it. That leaves short edges in all directions and some long ones. A search
expands the nearest vectors of a beam until none of the beam is unexpanded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Unexpanded vectors of the beam whose neighbours are looked at in one step.
EXPANDED = 4
# Values that one step may hold per array.
STEP_VALUES = 1 << 24


def _blocks(rows: int, values_per_row: int) -> Iterator[slice]:
    size = max(STEP_VALUES // max(values_per_row, 1), 1)
    for start in range(0, rows, size):
        yield slice(start, min(start + size, rows))


class VectorGraph:
    """The graph over the rows of ``vectors``, which must be distinct.

    ``degree`` edges stay when the edges of a vector are pruned; half as many again may gather in between.
    ``beam`` is how many vectors a search keeps while the graph is built. An edge goes if a kept
    neighbour is ``relax`` times closer to its end than its start is.
    """

    def __init__(self, vectors: np.ndarray, degree: int = 32, beam: int = 32, relax: float = 1.1):
        # Scaled, so that squares stay finite in single precision.
        self._scale = max(float(np.abs(vectors).max(initial=0)), np.finfo(float).tiny)
        self._points = (vectors / self._scale).astype(np.float32)
        self._squares = np.einsum("nd,nd->n", self._points, self._points)
        self._degree, self._relax = degree, np.float32(relax**2)
        rows = len(vectors)
        self._edges = np.full((rows, degree + degree // 2), -1, np.int32)
        self._sizes = np.zeros(rows, np.int64)
        centre = self._points.mean(axis=0)
        self._entry = int((self._squares - 2 * self._points @ centre).argmin())
        order = np.random.default_rng(rows).permutation(rows)
        order = order[order != self._entry]
        done = 0
        while done < len(order):
            # Vectors of one batch do not see each other, so batches stay small beside what is there.
            size = min(done + 1, max(rows // 32, 64))
            self._insert(order[done : done + size], beam)
            done += size

    def _distances(self, squares: np.ndarray, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Squared distances of each point to its own row of ``others``; infinite where that is -1."""
        products = np.matmul(self._points[others], points[:, :, None])[:, :, 0]
        found = np.maximum(squares[:, None] + self._squares[others] - 2 * products, 0)
        found[others < 0] = np.inf
        return found

    def _insert(self, batch: np.ndarray, beam: int) -> None:
        near, _ = self._search(self._points[batch], beam)
        kept, distances = self._prune(batch, near)
        self._store(batch, kept)
        real = kept >= 0
        self._link(np.repeat(batch, real.sum(axis=1)), kept[real], distances[real])

    def _store(self, owners: np.ndarray, kept: np.ndarray) -> None:
        self._edges[owners] = -1
        self._edges[owners, : kept.shape[1]] = kept
        self._sizes[owners] = (kept >= 0).sum(axis=1)

    def _link(self, sources: np.ndarray, targets: np.ndarray, distances: np.ndarray) -> None:
        """Add an edge from each target back to its source; where too many meet, the nearest are looked at."""
        order = np.lexsort((distances, targets))
        sources, targets = sources[order], targets[order]
        first = np.flatnonzero(np.append(True, targets[1:] != targets[:-1]))
        counts = np.diff(np.append(first, len(targets)))
        place = np.arange(len(targets)) - np.repeat(first, counts)
        owners = targets[first]
        crowded = self._sizes[owners] + counts > self._edges.shape[1]
        fits = ~np.repeat(crowded, counts)
        self._edges[targets[fits], self._sizes[targets[fits]] + place[fits]] = sources[fits]
        self._sizes[owners[~crowded]] += counts[~crowded]
        if crowded.any():
            added = np.full((int(crowded.sum()), self._degree), -1, np.int32)
            taken = ~fits & (place < self._degree)
            added[(np.cumsum(crowded) - 1)[np.repeat(np.arange(len(first)), counts)[taken]], place[taken]] = sources[taken]
            owners = owners[crowded]
            kept, _ = self._prune(owners, np.concatenate([self._edges[owners], added], axis=1))
            self._store(owners, kept)

    def _prune(self, owners: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Diverse near ones among each owner's ``others`` (-1: none), nearest first, with their squared distances."""
        kept = np.full((len(owners), self._degree), -1, np.int32)
        lengths = np.full(kept.shape, np.inf, np.float32)
        for rows in _blocks(len(owners), others.shape[1] * max(self._points.shape[1], others.shape[1])):
            own = owners[rows]
            distances = self._distances(self._squares[own], self._points[own], others[rows])
            order = np.argsort(distances, axis=1)
            near, distances = np.take_along_axis(others[rows], order, 1), np.take_along_axis(distances, order, 1)
            points, squares = self._points[near], self._squares[near]
            apart = squares[:, :, None] + squares[:, None, :] - 2 * np.matmul(points, points.transpose(0, 2, 1))
            hidden = self._relax * apart <= distances[:, None, :]
            alive, count = near >= 0, np.zeros(len(own), np.int64)
            for k in range(near.shape[1]):
                taken = np.flatnonzero(alive[:, k] & (count < self._degree))
                kept[rows.start + taken, count[taken]] = near[taken, k]
                lengths[rows.start + taken, count[taken]] = distances[taken, k]
                count[taken] += 1
                alive[taken] &= ~hidden[taken, k]
        return kept, lengths

    def _search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """For each point the ``beam`` nearest rows found (-1: none) and their squared distances, nearest first."""
        found = np.full((len(points), beam), -1, np.int32)
        distances = np.full(found.shape, np.inf, np.float32)
        for rows in _blocks(len(points), max(len(self._points), EXPANDED * self._edges.shape[1] * points.shape[1])):
            found[rows], distances[rows] = self._search_block(points[rows], beam)
        return found, distances

    def _search_block(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        squares = np.einsum("nd,nd->n", points, points)
        ids = np.full((len(points), beam), -1, np.int32)
        distances = np.full(ids.shape, np.inf, np.float32)
        waiting = np.zeros(ids.shape, bool)
        seen = np.zeros((len(points), len(self._points) + 1), bool)
        # The last column stands for missing neighbours, which have the number -1.
        seen[:, [self._entry, -1]] = True
        ids[:, 0], waiting[:, 0] = self._entry, True
        distances[:, :1] = self._distances(squares, points, ids[:, :1])
        active = np.arange(len(points))
        while len(active):
            now = np.argsort(~waiting[active], axis=1, kind="stable")[:, :EXPANDED]
            rows = active[:, None]
            near = np.where(waiting[rows, now][:, :, None], self._edges[ids[rows, now]], -1).reshape(len(active), -1)
            waiting[rows, now] = False
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows, near]] = -1
            seen[rows, near] = True
            # Only columns that still hold a new neighbour for some point are compared.
            near = -np.sort(-near, axis=1)[:, : max(int((near >= 0).sum(axis=1).max()), 1)]
            new = self._distances(squares[active], points[active], near)
            all_distances = np.concatenate([distances[active], new], axis=1)
            best = np.argsort(all_distances, axis=1)[:, :beam]
            ids[active] = np.take_along_axis(np.concatenate([ids[active], near], axis=1), best, 1)
            distances[active] = np.take_along_axis(all_distances, best, 1)
            waiting[active] = np.take_along_axis(np.concatenate([waiting[active], near >= 0], axis=1), best, 1)
            active = active[waiting[active].any(axis=1)]
        return ids, distances

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The numbers of up to ``beam`` rows near each query (-1: none); all rows, if there are no more than that."""
        if len(self._points) <= beam:
            return np.tile(np.arange(len(self._points)), (len(queries), 1))
        return self._search((queries / self._scale).astype(np.float32), beam)[0]
