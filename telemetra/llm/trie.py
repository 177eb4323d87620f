"""Similar sets among those of one task, found by walking a prefix tree.

Sets are laid out in one global order of their elements, most frequent first,
and stored in a tree in which equal beginnings share a path.  All query sets
walk the tree together, level by level: an overlap counted at a node holds for
every set below it, and a subtree is left as soon as the elements that remain
on both sides can't reach the required overlap any more.
"""

from __future__ import annotations

import numpy as np

#: Two sets are linked if 100 * intersection >= PERCENT * union.
PERCENT = 80


def enough(overlap: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Whether sets of two sizes with this overlap are similar enough."""
    return 100 * overlap >= percent * (one + other - overlap)


class Forest:
    """Joins disjoint sets of row numbers."""

    def __init__(self, size: int) -> None:
        self.parents = np.arange(size)

    def join(self, one: int, other: int) -> None:
        one, other = self.root(one), self.root(other)
        self.parents[max(one, other)] = min(one, other)

    def root(self, row: int) -> int:
        while self.parents[row] != row:
            self.parents[row] = self.parents[self.parents[row]]
            row = self.parents[row]
        return row

    def roots(self) -> np.ndarray:
        while not np.array_equal(up := self.parents[self.parents], self.parents):
            self.parents = up
        return self.parents


class PrefixTree:
    """The sets of several trees over one numbering of their elements.

    ``trees`` names the tree that holds each set.
    """

    def __init__(self, sets: list[np.ndarray], trees: np.ndarray) -> None:
        self.sizes = np.array([len(s) for s in sets])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        _, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Elements of a single set overlap with nothing: they only count as length.
        order = np.argsort(-counts, kind="stable")
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        self.width = int((counts > 1).sum())
        shared = counts[numbers] > 1
        owners, elements = owners[shared], places[numbers[shared]]
        by_owner = np.lexsort((elements, owners))
        self.elements = elements[by_owner]
        self.bounds = np.searchsorted(owners[by_owner], np.arange(len(sets) + 1))
        self.trees = trees
        self._grow()

    def _grow(self) -> None:
        """Levels of the tree, down to where a path holds a single set.

        Per level: each node's parent, element, greatest number of elements
        still to come and smallest set.  ``ends`` lists the sets that leave the
        shared paths at each level, with their node.
        """
        lengths = np.diff(self.bounds)
        self.roots, nodes = np.unique(self.trees, return_inverse=True)
        rows = np.arange(len(lengths))
        self.levels, self.ends, depth = [], [], 0
        while True:
            alone = np.bincount(nodes)[nodes] == 1
            done = alone | (lengths[rows] == depth)
            ending = rows[done][np.argsort(nodes[done], kind="stable")]
            self.ends.append((ending, np.sort(nodes[done])))
            rows, nodes = rows[~done], nodes[~done]
            if not len(rows):
                return
            elements = self.elements[self.bounds[rows] + depth]
            keys, children = np.unique(nodes * max(self.width, 1) + elements, return_inverse=True)
            depth += 1
            rest = np.zeros(len(keys), dtype=np.int64)
            np.maximum.at(rest, children, lengths[rows] - depth)
            smallest = np.full(len(keys), np.iinfo(np.int64).max)
            np.minimum.at(smallest, children, self.sizes[rows])
            self.levels.append((keys // max(self.width, 1), keys % max(self.width, 1), rest, smallest))
            nodes = children

    def link(self, queries: np.ndarray, percent: int = PERCENT, at_once: int = 64) -> np.ndarray:
        """Component of every set, as its smallest row, by the links that exist.

        ``queries`` names the tree that each set is looked up in, or -1.
        Links inside a component that is already known are not looked for.
        """
        forest = Forest(len(self.sizes))
        asking = np.flatnonzero(queries >= 0)
        asking = asking[np.argsort(queries[asking], kind="stable")]
        for start in range(0, len(asking), at_once):
            rows = asking[start : start + at_once]
            member = np.zeros((len(rows), self.width + 1), dtype=bool)
            for place, row in enumerate(rows):
                member[place, self.elements[self.bounds[row] : self.bounds[row + 1]]] = True
            places, found = self._walk(rows, queries[rows], member, percent)
            components = forest.roots()
            new = components[rows[places]] != components[found]
            places, found = self._verified(places[new], found[new], rows, member, percent)
            pairs = np.unique(np.stack([rows[places], components[found]], axis=1), axis=0)
            for one, other in pairs:
                forest.join(int(one), int(other))
        return forest.roots()

    def _walk(self, rows, trees, member, percent):
        """Pairs of (place in ``rows``, set) that the length bounds let pass."""
        lengths = member.sum(axis=1)
        nodes = np.searchsorted(self.roots, trees)
        known = self.roots[np.minimum(nodes, len(self.roots) - 1)] == trees
        places, nodes = np.flatnonzero(known), nodes[known]
        overlap = np.zeros(len(places), dtype=np.int64)
        pairs = []
        for depth in range(len(self.levels) + 1):
            ending, at = self.ends[depth]
            which, slots = _matches(at, nodes)
            pairs.append((places[which], ending[slots]))
            if depth == len(self.levels):
                break
            parents, elements, rest, smallest = self.levels[depth]
            which, children = _matches(parents, nodes)
            places, nodes = places[which], children
            overlap = overlap[which] + member[places, elements[nodes]]
            best = overlap + np.minimum(rest[nodes], lengths[places] - overlap)
            alive = enough(best, self.sizes[rows[places]], np.maximum(smallest[nodes], best), percent)
            places, nodes, overlap = places[alive], nodes[alive], overlap[alive]
        return np.concatenate([p for p, _ in pairs]), np.concatenate([f for _, f in pairs])

    def _verified(self, places, found, rows, member, percent):
        """The pairs whose whole sets are similar enough."""
        shared = np.diff(self.bounds)
        best = np.minimum(shared[rows[places]], shared[found])
        able = enough(best, self.sizes[rows[places]], self.sizes[found], percent)
        places, found = places[able], found[able]
        good = np.zeros(len(places), dtype=bool)
        start, sums = 0, np.cumsum(shared[found])
        while start < len(places):  # a bounded number of elements at a time
            end = max(start + 1, int(np.searchsorted(sums, (sums[start - 1] if start else 0) + (1 << 20))))
            counts = shared[found[start:end]]
            offsets = np.cumsum(counts) - counts
            spots = np.arange(counts.sum()) - np.repeat(offsets - self.bounds[found[start:end]], counts)
            hits = member[np.repeat(places[start:end], counts), self.elements[spots]]
            totals = np.concatenate([[0], np.cumsum(hits)])
            overlap = totals[offsets + counts] - totals[offsets]
            good[start:end] = enough(overlap, self.sizes[rows[places[start:end]]], self.sizes[found[start:end]], percent)
            start = end
        return places[good], found[good]


def _matches(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j) with wanted[i] == ordered[j]; ``ordered`` is sorted."""
    first, last = np.searchsorted(ordered, wanted), np.searchsorted(ordered, wanted, "right")
    counts = last - first
    which = np.repeat(np.arange(len(wanted)), counts)
    return which, np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first, counts)
