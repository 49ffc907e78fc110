"""Hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

from __future__ import annotations

import numpy as np

# Links that a node makes, and the most that it keeps; the bottom layer keeps more.
LINKS = 16
KEPT = 32
# Beam width while the graph is built.
BUILD_BEAM = 48
# Each layer holds this part of the layer below.
THINNING = 16
# Nodes of the top layer, which is compared in full.
TOP = 256
# Nodes or queries handled at a time, and beam members followed in each step.
BATCH = 512
STEP = 4


class SmallWorld:
    """Layer ``l`` links the first ``sizes[l]`` vectors; the vectors should be in random order."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors.astype(np.float32)
        self.sizes = [len(vectors)]
        while self.sizes[-1] > TOP:
            self.sizes.append(max(TOP, self.sizes[-1] // THINNING))
        self.links: list[np.ndarray] = [np.zeros((0, KEPT), dtype=np.int64)] * len(self.sizes)
        for layer in range(len(self.sizes) - 2, -1, -1):
            self._build(layer)

    def _build(self, layer: int) -> None:
        links = np.full((self.sizes[layer], KEPT), -1, dtype=np.int64)
        self.links[layer] = links
        done = min(TOP, self.sizes[layer])
        self._connect(layer, np.arange(done), np.tile(np.arange(done), (done, 1)))
        while done < self.sizes[layer]:
            new = np.arange(done, min(done + min(done, BATCH), self.sizes[layer]))
            found, _ = self._search_layer(layer, self.vectors[new], self._enter(self.vectors[new], layer), BUILD_BEAM)
            # Nodes that are added together also see each other.
            self._connect(layer, new, np.concatenate([found, np.tile(new, (len(new), 1))], axis=1))
            done = int(new[-1]) + 1

    def _connect(self, layer: int, nodes: np.ndarray, near: np.ndarray) -> None:
        links = self.links[layer]
        chosen = self._spread(nodes, near, LINKS)
        links[nodes, :LINKS] = chosen
        source, target = np.repeat(nodes, LINKS), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        heads, counts = np.unique(target, return_counts=True)
        back = np.full((len(heads), counts.max(initial=0)), -1, dtype=np.int64)
        first = np.cumsum(counts) - counts
        back[np.repeat(np.arange(len(heads)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
        for at in range(0, len(heads), BATCH):
            some = heads[at : at + BATCH]
            links[some] = self._spread(some, np.concatenate([links[some], back[at : at + BATCH]], axis=1), KEPT)

    def _spread(self, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """For each node, near ones that aren't closer to another chosen one, then the nearest of the rest."""
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[near == nodes[:, None]] = -1
        closeness = np.where(near >= 0, np.einsum("nkd,nd->nk", self.vectors[near], self.vectors[nodes]), -2)
        order = np.argsort(-closeness, axis=1)[:, : 2 * KEPT]
        near, closeness = np.take_along_axis(near, order, 1), np.take_along_axis(closeness, order, 1)
        among = self.vectors[near] @ self.vectors[near].transpose(0, 2, 1)
        chosen = np.zeros(near.shape, dtype=bool)
        for at in range(near.shape[1]):
            hidden = (chosen & (among[:, at] > closeness[:, at, None])).any(axis=1)
            chosen[:, at] = ~hidden & (near[:, at] >= 0)
        rank = np.where(near < 0, 3, np.where(chosen, 1, 2))
        best = np.take_along_axis(near, np.argsort(rank, axis=1, kind="stable"), 1)[:, :most]
        return np.pad(best, ((0, 0), (0, most - best.shape[1])), constant_values=-1)

    def _enter(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """Entry points for a layer: the nearest of the top layer, followed down."""
        near = np.argmax(queries @ self.vectors[: min(TOP, self.sizes[-1])].T, axis=1)[:, None]
        for above in range(len(self.sizes) - 2, layer, -1):
            near = self._search_layer(above, queries, near, STEP)[0][:, :1]
        return near

    def _search_layer(
        self, layer: int, queries: np.ndarray, entry: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes that are found for each query, nearest first; -1 fills up."""
        count = len(queries)
        nodes = np.full((count, beam), -1, dtype=np.int64)
        close = np.full((count, beam), -2, dtype=np.float32)
        nodes[:, : entry.shape[1]] = entry
        close[:, : entry.shape[1]] = np.einsum("nkd,nd->nk", self.vectors[entry], queries)
        followed = nodes < 0
        active = np.arange(count)
        while len(active):
            ahead = np.argsort(followed[active], axis=1, kind="stable")[:, :STEP]
            rows = active[:, None]
            at = np.where(followed[rows, ahead], -1, nodes[rows, ahead])
            followed[rows, ahead] = True
            new = np.where(at[:, :, None] >= 0, self.links[layer][at], -1).reshape(len(active), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            closeness = np.einsum("nkd,nd->nk", self.vectors[new], queries[active])
            closeness[(new < 0) | (closeness <= close[active, -1:])] = -2
            both = np.concatenate([nodes[active], np.where(closeness > -2, new, -1)], axis=1)
            sims = np.concatenate([close[active], closeness], axis=1)
            old = np.concatenate([followed[active], closeness == -2], axis=1)
            # A node that is in the beam already comes first among equal ones and stays.
            order = np.lexsort((~old, both), axis=1)
            twice = np.take_along_axis(both, order, 1)
            repeated = np.zeros(both.shape, dtype=bool)
            np.put_along_axis(
                repeated, order[:, 1:], (twice[:, 1:] == twice[:, :-1]) & (twice[:, 1:] >= 0), axis=1
            )
            sims[repeated], both[repeated], old[repeated] = -2, -1, True
            order = np.argsort(-sims, axis=1, kind="stable")[:, :beam]
            nodes[active] = np.take_along_axis(both, order, 1)
            close[active] = np.take_along_axis(sims, order, 1)
            followed[active] = np.take_along_axis(old, order, 1)
            active = active[~followed[active].all(axis=1)]
        return nodes, close

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes that a search with this beam width finds for each query, and their cosines."""
        queries = queries.astype(np.float32)
        beam = min(beam, self.sizes[0])
        if len(self.sizes) == 1:
            close = queries @ self.vectors.T
            nodes = np.argsort(-close, axis=1)[:, :beam]
            return nodes, np.take_along_axis(close, nodes, 1)
        return self._search_layer(0, queries, self._enter(queries, 0), beam)
