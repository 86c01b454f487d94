"""Choose splits from histograms that Spark aggregates over all blocks, for many trees per pass."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import batched
from operator import attrgetter

import numpy as np

from muster.models.trees import ALL_ROWS, Path, Tree, build_path_matrix

# Histogram statistic indices. The row count is omitted when the Hessian (curvature) can replace it.
GRADIENT, CURVATURE, ROWS = 0, 1, -1

# Gains below this fraction of the parent's score are treated as rounding error.
GAIN_TOLERANCE = 1e-12

# Avoids division by zero when scoring an empty child.
MIN_WEIGHT = 1e-100

ROOT: Path = (ALL_ROWS,)
TREES_PER_SEARCH = 12


@dataclass(frozen=True)
class SplitRule:
    """The split criterion and stopping conditions for tree growth.

    With ``G`` the summed gradient, a split maximises the increase in ``G**2 / (weight + l2)``, where
    the weight is the statistic selected by ``weigh_by``. The leaf value is ``-G / (hessian + l2)``.
    """

    max_depth: float = math.inf
    max_leaves: float = math.inf
    min_rows: int = 1
    min_curvature: float = 0.0
    l2: float = 0.0
    weigh_by: int = CURVATURE

    @property
    def counts_rows(self) -> bool:
        return self.min_rows > 0 or self.weigh_by == ROWS

    def gains(self, left_sums: np.ndarray) -> np.ndarray:
        """Return the gain per node and candidate split, or 0 where a child would be too small."""
        child_sums = np.empty(
            (left_sums.shape[1], 2, len(left_sums), left_sums.shape[2])
        )
        child_sums[:, 0] = left_sums.swapaxes(0, 1)
        np.subtract(
            child_sums[:, 0, :, ALL_ROWS, None], child_sums[:, 0], out=child_sums[:, 1]
        )
        is_valid = (child_sums[ROWS] >= self.min_rows) & (
            child_sums[CURVATURE] >= self.min_curvature
        )
        scores = child_sums[GRADIENT] ** 2 / np.maximum(
            child_sums[self.weigh_by] + self.l2, MIN_WEIGHT
        )
        parent_scores = scores[0, :, ALL_ROWS, None] * (1 + GAIN_TOLERANCE)
        return (scores[0] + scores[1] - parent_scores) * (is_valid[0] & is_valid[1])

    def leaf_value(self, totals: Sequence[float]) -> float:
        weight = totals[CURVATURE] + self.l2
        return -totals[GRADIENT] / weight if weight > 0 else 0.0


@dataclass(slots=True, eq=False)
class Node:
    """A tree node with its summed statistics. Children are set once a valid split is found.

    ``histogram`` holds the sum of each statistic over the rows left of each candidate split.
    """

    path: Path
    totals: list[float]
    histogram: np.ndarray | None = None
    negated_gain: float = 0.0
    smaller: "Node | None" = None
    larger: "Node | None" = None


class GrowingTree:
    """A tree built incrementally by requesting node histograms and splitting on the results.

    ``allowed_cuts`` takes the number of new nodes and returns a mask of the splits each may use.
    """

    def __init__(
        self, rule: SplitRule, allowed_cuts: Callable[[int], np.ndarray]
    ) -> None:
        self.rule = rule
        self.allowed_cuts = allowed_cuts
        self._root = Node(ROOT, [0.0, 0.0])
        self._taken: list[Node] = []
        self._needed = [ROOT]
        self.start_over()

    def start_over(self) -> None:
        """Discard all histograms and request those needed by the current structure in one batch."""
        self.wanted = self._needed
        self._nodes: dict[Path, Node] = {}

    def record(self, histograms: Iterator[np.ndarray]) -> list[Node]:
        """Store the histograms for ``wanted`` and return those nodes and their siblings."""
        new_nodes = []
        for path in self.wanted:
            node = self._node(path)
            node.histogram = next(histograms)
            new_nodes.append(node)
            if parent_path := path[:-1]:
                sibling = self._node((*parent_path, ~path[-1]))
                sibling.histogram = self._nodes[parent_path].histogram - node.histogram
                new_nodes.append(sibling)
        return new_nodes

    def grow(self, nodes: Sequence[Node], best_splits: Iterator[tuple]) -> None:
        """Record each node's best split, gain, and node and child totals, then grow best-first."""
        for node, (split, gain, totals, left_totals, right_totals) in zip(
            nodes, best_splits
        ):
            node.totals = totals
            if gain > 0:
                left = self._node((*node.path, split))
                right = self._node((*node.path, ~split))
                left.totals, right.totals, node.negated_gain = (
                    left_totals,
                    right_totals,
                    -gain,
                )
                left_is_smaller = left_totals[ROWS] <= right_totals[ROWS]
                node.smaller, node.larger = (
                    (left, right) if left_is_smaller else (right, left)
                )
        self._root = self._nodes[ROOT]
        self._take_best_first()

    def as_tree(self, shrinkage: float = 1.0) -> Tree:
        children = (
            child for node in self._taken for child in (node.smaller, node.larger)
        )
        leaves = sorted(
            {self._root, *children}.difference(self._taken), key=attrgetter("path")
        )
        values = [shrinkage * self.rule.leaf_value(leaf.totals) for leaf in leaves]
        return Tree(build_path_matrix([leaf.path for leaf in leaves]), np.array(values))

    def _node(self, path: Path) -> Node:
        return self._nodes.get(path) or self._nodes.setdefault(path, Node(path, []))

    def _take_best_first(self) -> None:
        """Select known splits best-first up to the leaf limit and request their child histograms.

        Children with pending histograms may later displace a split. Once none are pending, the tree
        matches one grown a split at a time, but costs one pass per level instead of one per leaf.
        """
        remaining_splits = self.rule.max_leaves - 1
        max_depth = self.rule.max_depth
        selected, required = [], []
        frontier = [(0.0, ROOT, self._root)] if self._root.smaller else []
        while frontier and remaining_splits > 0:
            _, path, node = heappop(frontier)
            selected.append(node)
            remaining_splits -= 1
            if remaining_splits and len(path) < max_depth:
                required.append(node.smaller)
                for child in (node.smaller, node.larger):
                    if child.smaller:
                        heappush(frontier, (child.negated_gain, child.path, child))
        self._taken, self._needed = selected, [ROOT, *[node.path for node in required]]
        self.wanted = [node.path for node in required if node.histogram is None]


def grow_one_pass(
    trees: Sequence[GrowingTree],
    measure: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> None:
    """Compute the requested histograms for all trees and grow each tree as far as they allow.

    ``measure(owners, paths)`` runs one Spark job; ``owners`` holds the tree index of each path.
    """
    owners = np.arange(len(trees)).repeat([len(tree.wanted) for tree in trees])
    histograms = iter(
        measure(
            owners, build_path_matrix([path for tree in trees for path in tree.wanted])
        )
    )
    by_rule = defaultdict(list)
    for tree in trees:
        if tree.wanted:
            by_rule[tree.rule].append((tree, tree.record(histograms)))
    for rule, tree_nodes in by_rule.items():
        for batch in batched(tree_nodes, TREES_PER_SEARCH):
            best_splits = _find_best_splits(rule, batch)
            for tree, nodes in batch:
                tree.grow(nodes, best_splits)


def _find_best_splits(
    rule: SplitRule, batch: Sequence[tuple[GrowingTree, list[Node]]]
) -> Iterator[tuple]:
    """Find the best allowed split for each new node of each tree."""
    histograms = np.array([node.histogram for _, nodes in batch for node in nodes])
    gains, start = rule.gains(histograms), 0
    for tree, nodes in batch:
        gains[start : start + len(nodes)] *= tree.allowed_cuts(len(nodes))
        start += len(nodes)
    node_indices = np.arange(len(gains))
    splits = gains.argmax(axis=1)
    totals = histograms[:, :, ALL_ROWS]
    left_totals = histograms[node_indices, :, splits]
    columns = (
        splits,
        gains[node_indices, splits],
        totals,
        left_totals,
        totals - left_totals,
    )
    return zip(*(column.tolist() for column in columns))
