"""A hierarchical navigable small-world graph over vectors in memory.

Every node is a unit vector linked to near ones. Upper layers hold fewer and
fewer of the nodes: layer l has the first n / SPREAD**l. A search walks down from the
top layer, where links reach far, and keeps the `width` best nodes it meets; in the
bottom layer those are the result.

Links lie in one flat array per layer, one row per node and -1 where it has fewer
links. Nodes are added in batches that at most double a layer, and all steps work on a
batch of nodes or queries at a time.
"""

from __future__ import annotations

import numpy as np

LINKS = 24  # that a node chooses
ROOM = 2 * LINKS  # for those that others add
SPREAD = 16
BUILD_WIDTH = 64
BATCH = 512
EXPANDED = 4  # nodes whose links are followed at a time, per query


def best_of(score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest of each row, largest first."""
    k = min(k, score.shape[1])
    top = np.argpartition(-score, k - 1, axis=1)[:, :k]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(score, top, 1), axis=1, kind="stable"), 1)


def layer_sizes(nodes: int) -> list[int]:
    """Nodes per layer, bottom first."""
    sizes = [nodes]
    while sizes[-1] > SPREAD * SPREAD:
        sizes.append(-(-sizes[-1] // SPREAD))
    return sizes


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The `width` best nodes found for each query from its `start` nodes (-1:
    none) along `links`, best first, and their similarities."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column takes the -1
    seen[rows, start] = True
    near = np.where(start >= 0, np.einsum("qsd,qd->qs", vectors[start], queries), -np.inf)
    pad = max(0, width - start.shape[1])
    found = np.pad(start, ((0, 0), (0, pad)), constant_values=-1)
    near = np.pad(near, ((0, 0), (0, pad)), constant_values=-np.inf)
    waiting = found >= 0
    while True:
        active = np.flatnonzero(waiting.any(axis=1))
        if not len(active):
            order = best_of(near, width)
            return np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        at, own = active[:, None], np.arange(len(active))[:, None]
        pick = best_of(np.where(waiting[active], near[active], -np.inf), EXPANDED)
        nodes = np.where(waiting[at, pick], found[at, pick], -1)
        waiting[at, pick] = False
        ahead = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), -1)
        ahead.sort(axis=1)
        ahead[:, 1:][ahead[:, 1:] == ahead[:, :-1]] = -1
        ahead[seen[at, ahead]] = -1
        seen[at, ahead] = True
        closeness = np.full(ahead.shape, -np.inf, np.float32)
        q, a = np.nonzero(ahead >= 0)
        closeness[q, a] = np.einsum("ij,ij->i", vectors[ahead[q, a]], queries[active[q]])
        both = np.concatenate([near[active], closeness], axis=1)
        kept = np.argpartition(-both, width - 1, axis=1)[:, :width]
        near[active] = both[own, kept]
        found[active] = np.concatenate([found[active], ahead], axis=1)[own, kept]
        waiting[active] = np.concatenate([waiting[active], ahead >= 0], axis=1)[own, kept]


def spread_links(vectors: np.ndarray, options: np.ndarray, near: np.ndarray, count: int = LINKS) -> np.ndarray:
    """Up to `count` links for each node out of its `options`, which are sorted
    by similarity to it. Those that are nearer to the node than to any link chosen
    before come first, so that links lead in all directions; the nearest others fill up."""
    real = options >= 0
    between = vectors[options] @ vectors[options].transpose(0, 2, 1)
    chosen = np.zeros(options.shape, bool)
    for c in range(options.shape[1]):
        hidden = (chosen & (between[:, c] > near[:, c, None])).any(axis=1)
        chosen[:, c] = real[:, c] & ~hidden
    order = np.argsort(np.where(chosen, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :count]
    picked = np.take_along_axis(options, order, 1)
    return np.pad(picked, ((0, 0), (0, count - picked.shape[1])), constant_values=-1)


class NeighbourGraph:
    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers  # bottom layer first

    @classmethod
    def build(cls, vectors: np.ndarray) -> NeighbourGraph:
        graph = cls(vectors, [])
        for size in reversed(layer_sizes(len(vectors))):
            links = np.full((size, ROOM), -1, np.int32)
            done = 0
            while done < size:
                new = np.arange(done, min(size, done + max(LINKS, min(done, BATCH))))
                graph._add(links, new)
                done = new[-1] + 1
            graph.layers.insert(0, links)
        return graph

    def _entries(self, queries: np.ndarray, layers: list[np.ndarray], width: int) -> np.ndarray:
        """Where a search enters the layer below `layers`."""
        first = len(layers[-1]) if layers else len(self.vectors)
        start = np.broadcast_to(np.arange(min(first, width)), (len(queries), min(first, width)))
        for links in reversed(layers):
            start, _ = walk(self.vectors, links, queries, start, min(width, len(links)))
        return start

    def _add(self, links: np.ndarray, new: np.ndarray) -> None:
        """Link the nodes `new` with those before them and with each other."""
        mine = self.vectors[new]
        beside = mine @ mine.T
        np.fill_diagonal(beside, -np.inf)
        order = best_of(beside, LINKS)
        options, near = new[order], np.take_along_axis(beside, order, 1)
        options = np.where(np.isfinite(near), options, -1)
        if new[0]:
            start = self._entries(mine, self.layers, LINKS // 4)
            start = np.sort(np.where(start < new[0], start, 0), axis=1)
            start[:, 1:][start[:, 1:] == start[:, :-1]] = -1
            before, closeness = walk(self.vectors, links[: new[0]], mine, start, BUILD_WIDTH)
            options, near = np.concatenate([before, options], axis=1), np.concatenate([closeness, near], axis=1)
            order = best_of(near, BUILD_WIDTH)
            options, near = np.take_along_axis(options, order, 1), np.take_along_axis(near, order, 1)
        links[new, :LINKS] = spread_links(self.vectors, options, near)
        self._link_back(links, new)

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """The other direction of the links of `new`. A node without room left chooses anew."""
        node, slot = np.nonzero(links[new] >= 0)
        source, target = new[node], links[new[node], slot].astype(np.int64)
        touched = np.unique(target)
        held, slot = np.nonzero(links[touched] >= 0)
        pairs = np.concatenate([target, touched[held]]) * len(links) + np.concatenate([source, links[touched[held], slot]])
        edges = np.stack(np.divmod(np.unique(pairs), len(links)), axis=1)
        near = np.einsum("ij,ij->i", self.vectors[edges[:, 0]], self.vectors[edges[:, 1]])
        order = np.lexsort((-near, edges[:, 0]))
        edges, near = edges[order], near[order]
        row = np.searchsorted(touched, edges[:, 0])
        place = np.arange(len(edges)) - np.searchsorted(edges[:, 0], touched)[row]
        fits = place < ROOM + LINKS
        options = np.full((len(touched), ROOM + LINKS), -1)
        closeness = np.full(options.shape, -np.inf, np.float32)
        options[row[fits], place[fits]], closeness[row[fits], place[fits]] = edges[fits, 1], near[fits]
        full = np.flatnonzero(options[:, ROOM] >= 0)
        links[touched] = options[:, :ROOM]
        links[touched[full], LINKS:] = -1
        for i in range(0, len(full), BATCH):
            part = full[i : i + BATCH]
            links[touched[part], :LINKS] = spread_links(self.vectors, options[part], closeness[part])

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """The `width` best nodes found for each query, best first, -1 for none."""
        found = [np.zeros((0, min(width, len(self.vectors))), np.int64)]
        for i in range(0, len(queries), BATCH):
            part = queries[i : i + BATCH]
            if len(self.vectors) <= width:  # the search would keep every node
                start = np.broadcast_to(np.arange(len(self.vectors)), (len(part), len(self.vectors)))
            else:
                start = self._entries(part, self.layers[1:], LINKS // 4)
            found.append(walk(self.vectors, self.layers[0], part, start, min(width, len(self.vectors)))[0])
        return np.concatenate(found)
