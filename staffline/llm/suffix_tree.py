"""Suffix trees over sequences of numbers, and the longest common extension of two positions."""

from __future__ import annotations

from array import array

import numpy as np

BLOCK = 16


class SuffixTree:
    """Ukkonen's tree of ``symbols``, whose last one must occur nowhere else.

    ``parent``, ``first`` and ``child`` list the edges by the symbol they begin
    with. ``depth`` is the length of the text that leads to an inner node and
    ``suffix`` where the suffix of a leaf begins, -1 for inner nodes. Memory is
    about 0.4 KB a symbol while the tree is built.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        text = symbols.tolist()
        size, width = len(text), int(symbols.max()) + 1
        edges: dict[int, int] = {}
        start, end, link, depth, suffix = (array("i", [value]) for value in (0, 0, 0, 0, -1))
        node = along = beside = waiting = 0  # the active node, length and edge, and the suffixes not yet in the tree
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not along:
                    beside = i
                key = node * width + text[beside]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(start)
                    parent = node
                else:
                    begin = start[child]
                    length = end[child] - begin
                    if along >= length:
                        node, along, beside = child, along - length, beside + length
                        continue
                    if text[begin + along] == symbol:
                        if unlinked:
                            link[unlinked] = node
                        along += 1
                        break
                    parent = edges[key] = len(start)
                    start.append(begin)
                    end.append(begin + along)
                    link.append(0)
                    depth.append(waiting - 1)
                    suffix.append(-1)
                    start[child] = begin + along
                    edges[parent * width + text[begin + along]] = child
                    edges[parent * width + symbol] = len(start)
                if unlinked:
                    link[unlinked] = parent
                unlinked = 0 if child is None else parent
                start.append(i)
                end.append(size)
                link.append(0)
                depth.append(0)
                suffix.append(i - waiting + 1)
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    beside = i - waiting + 1
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        self.size = size
        self.parent, self.first = np.divmod(keys, width)
        self.child = np.fromiter(edges.values(), np.int64, len(edges))
        self.depth, self.suffix = np.array(depth), np.array(suffix)

    def tour(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Visit the leaves with each node's edges in ascending ``order`` (one value an edge).

        Returns the place of every suffix in the tour, and for each place the
        depth of the node at which the tour turned on its way from the leaf before.
        """
        later_first = np.lexsort((-order, self.parent))
        children = self.child[later_first].tolist()
        cuts = np.searchsorted(self.parent[later_first], np.arange(len(self.suffix) + 1)).tolist()
        visited, stack = [], [0]
        while stack:
            node = stack.pop()
            visited.append(node)
            stack += children[cuts[node] : cuts[node + 1]]
        seen = np.array(visited)
        leaves = np.flatnonzero(self.suffix[seen] >= 0)
        place = np.empty(self.size, np.int64)
        place[self.suffix[seen[leaves]]] = np.arange(self.size)
        above = np.zeros(len(self.suffix), np.int64)
        above[self.child] = self.parent
        turns = np.zeros(self.size, np.int64)
        turns[1:] = self.depth[above[seen[leaves[:-1] + 1]]]
        return place, turns


class RangeMinimum:
    """Minima of any ranges of ``values``, each in constant time.

    Blocks keep the table of powers of two small; a range is the end of one
    block, whole blocks and the beginning of another.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.blocks = np.full((-(-len(values) // BLOCK), BLOCK), np.iinfo(np.int64).max)
        self.blocks.reshape(-1)[: len(values)] = values
        self.up_to = np.minimum.accumulate(self.blocks, axis=1).reshape(-1)
        self.onward = np.minimum.accumulate(self.blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        self.powers = [self.blocks.min(axis=1)]
        while len(self.powers[-1]) > (step := 1 << (len(self.powers) - 1)):
            self.powers.append(np.minimum(self.powers[-1][:-step], self.powers[-1][step:]))

    def of(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The least value from each ``low`` to each ``high``, both included."""
        left, right = low // BLOCK, high // BLOCK
        least = np.minimum(self.onward[low], self.up_to[high])
        between = right - left - 1
        level = np.frexp(np.maximum(between, 1))[1] - 1
        for k in np.unique(level[between > 0]):
            at = np.flatnonzero((between > 0) & (level == k))
            whole = np.minimum(self.powers[k][left[at] + 1], self.powers[k][right[at] - (1 << k)])
            least[at] = np.minimum(least[at], whole)
        same = np.flatnonzero(left == right)
        inside = np.arange(BLOCK)
        out = (inside < (low[same] % BLOCK)[:, None]) | (inside > (high[same] % BLOCK)[:, None])
        least[same] = np.where(out, np.iinfo(np.int64).max, self.blocks[left[same]]).min(axis=1)
        return least


class Extensions:
    """How far the texts from two positions agree, by the lowest node above both leaves."""

    def __init__(self, tree: SuffixTree, order: np.ndarray) -> None:
        self.place, turns = tree.tour(order)
        self.least = RangeMinimum(turns)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the common prefix of the suffixes at ``a`` and ``b``, which differ."""
        a, b = self.place[a], self.place[b]
        return self.least.of(np.minimum(a, b) + 1, np.maximum(a, b))
