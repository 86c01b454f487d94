"""Cache per-cell log odds for boosting runs and compute gradient and Hessian histograms."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import cache, lru_cache, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np

from muster.models.base import HeldOutFolds
from muster.models.cells import CellBlock, Cells, select_cell_values
from muster.models.sampling import CountSampler, random_levels
from muster.models.trees import Tree, sum_tree_predictions

# Log odds are clipped at this limit before exponentiation.
MAX_LOG_ODDS = 30.0

# Refreshing the cached log odds takes about as long as evaluating this many trees in a task.
REPLAYS_PER_UPDATE = 400

# Small enough that the intermediate arrays of the derivative computation fit in the CPU cache.
CELLS_PER_SLICE = 8_192


class SampleSpec(NamedTuple):
    """Row sampling parameters for one tree. Trees with equal specs share a sample."""

    held_out: HeldOutFolds
    share: float
    seed: int
    tree_no: int


class BlockSampler:
    """Samples rows from one block, reusing intermediate results across consecutive samples."""

    def __init__(self, cells: CellBlock) -> None:
        self._counts = get_counts = lru_cache(1)(cells.training_counts)
        self._urns = lru_cache(1)(lambda held_out: CountSampler(get_counts(held_out)))
        self._levels = cache(partial(random_levels, cells.keys))

    def of(self, spec: SampleSpec) -> np.ndarray:
        """Return sampled counts per cell, with all rows at index 0 and positives at index 1."""
        if spec.share < 1:
            levels = self._levels(spec.seed, spec.tree_no)
            sampled_counts = self._urns(spec.held_out).thinned(levels, spec.share)
        else:
            sampled_counts = self._counts(spec.held_out).astype(float)
        sampled_counts[0] += sampled_counts[1]
        return sampled_counts


class TreeInputs(NamedTuple):
    """A tree's training inputs: its sample, and the run's finished and draft trees that score it."""

    run: int
    finished: Sequence[Tree]
    drafts: Sequence[Tree]
    draw: SampleSpec


class ScoredBlock(NamedTuple):
    """A block of cells with the log odds of each unfinished run."""

    cells: CellBlock
    log_odds: Mapping[int, float | np.ndarray]


class GradientAggregator(AbstractContextManager):
    """Sums the derivatives of the log loss over the cells, one Spark job at a time.

    Trees added since the log odds were cached are sent with each job and re-evaluated in its
    tasks. The cache is refreshed once that cumulative cost reaches the cost of a refresh.
    """

    def __init__(
        self,
        cells: Cells,
        initial_log_odds: Sequence[float],
        counts_rows: Sequence[bool],
    ) -> None:
        """Initialize each run with its starting log odds and whether its splits need row counts."""
        self._counts_rows = counts_rows
        self._node_bytes = (3 if any(counts_rows) else 2) * cells.cuts.thresholds.nbytes
        to_scored_block = partial(
            ScoredBlock, log_odds=dict(enumerate(initial_log_odds))
        )
        self._blocks = cells.blocks.derive(to_scored_block, by_array=True)
        self._cached_trees = dict.fromkeys(range(len(initial_log_odds)), 0)
        self._replays = 0
        # Quantize derivatives to the smallest unit whose multiples sum exactly as doubles,
        # so that trees do not depend on the order in which Spark merges partial sums.
        self._unit = 2.0 ** (int(cells.totals.sum()).bit_length() - 51)

    def histograms(
        self, inputs: Sequence[TreeInputs], owners: np.ndarray, paths: np.ndarray
    ) -> np.ndarray:
        """Compute the histogram of each path's node, using the inputs of the tree it belongs to."""
        uncached_trees = {
            run: finished[self._cached_trees[run] :] for run, finished, *_ in inputs
        }
        self._replays += sum(map(len, uncached_trees.values()))
        if self._replays >= REPLAYS_PER_UPDATE:
            self._blocks.update(partial(_update_log_odds, uncached_trees))
            self._cached_trees = {run: len(finished) for run, finished, *_ in inputs}
            self._replays, uncached_trees = 0, dict.fromkeys(uncached_trees, ())
        spec_indices = {
            spec: index for index, spec in enumerate({tree.draw for tree in inputs})
        }
        trees = [(tree.run, tree.drafts, spec_indices[tree.draw]) for tree in inputs]
        counts_rows = [self._counts_rows[tree.run] for tree in inputs]
        shared_args = (
            uncached_trees,
            trees,
            list(spec_indices),
            self._unit,
            counts_rows,
        )
        histogram_fn = partial(_compute_histograms, *shared_args, owners, paths)
        return self._blocks.total_of_size(len(paths) * self._node_bytes, histogram_fn)

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.__exit__(*exc_info)


def _update_log_odds(
    trees: Mapping[int, Sequence[Tree]], block: ScoredBlock
) -> ScoredBlock:
    cells, log_odds = block
    return ScoredBlock(
        cells,
        {
            run: sum_tree_predictions(run_trees, cells.sides, log_odds[run])
            for run, run_trees in trees.items()
        },
    )


def _compute_histograms(
    newer: Mapping[int, Sequence[Tree]],
    trees: Sequence[tuple[int, Sequence[Tree], int]],
    draws: Sequence[SampleSpec],
    unit: float,
    counts_rows: bool | Sequence[bool],
    owners: np.ndarray,
    paths: np.ndarray,
    block: ScoredBlock,
) -> np.ndarray:
    """Compute the histograms of the requested nodes over one block.

    ``trees`` holds each growing tree's run, draft trees and index into ``draws``.
    ``counts_rows`` is either a single flag for all trees or one flag per tree.
    """
    cells, counts_rows = block.cells, np.broadcast_to(counts_rows, len(trees))
    get_sample = lru_cache(1)(BlockSampler(cells).of)
    # Sort trees by fold and sample spec, so that only one sample is held in memory at a time.
    sort_keys = [
        (sorted(draws[spec_index].held_out), spec_index) for *_, spec_index in trees
    ]
    order = sorted(range(len(owners)), key=lambda node: sort_keys[owners[node]])

    @lru_cache(1)
    def get_log_odds(run: int) -> np.ndarray:
        return sum_tree_predictions(newer[run], cells.sides, block.log_odds[run])

    def iter_node_stats() -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield each node's cell indices and statistics, tree by tree for CPU cache locality."""
        members = cells.sides.member_numbers(paths[order])
        for tree_index, group in groupby(owners[order].tolist()):
            run, drafts, spec_index = trees[tree_index]
            compute_stats = partial(_compute_derivatives, unit, counts_rows[tree_index])
            inputs = sum_tree_predictions(
                drafts, cells.sides, get_log_odds(run)
            ), *get_sample(draws[spec_index])
            indices_by_node = [next(members) for _ in group]
            if sum(map(len, indices_by_node)) >= cells.size:
                block_stats = compute_stats(*inputs)
                for indices in indices_by_node:
                    yield indices, [
                        select_cell_values(stat, indices) for stat in block_stats
                    ]
            else:
                for indices in indices_by_node:
                    yield indices, compute_stats(
                        *(select_cell_values(values, indices) for values in inputs)
                    )

    return cells.histograms(iter_node_stats())[np.argsort(order)]


def _compute_derivatives(
    unit: float,
    counts_rows: bool,
    log_odds: np.ndarray,
    rows: np.ndarray,
    positives: np.ndarray,
) -> list[np.ndarray]:
    """Return ``gradient + 1j * hessian`` per cell, plus the row counts if ``counts_rows`` is set."""
    grad_hess = np.empty(len(rows), complex)
    # Doubles of this magnitude are ``unit`` apart, so adding and subtracting it rounds to ``unit``.
    rounding_offset = 1.5 * 2**52 * unit
    for start in range(0, len(rows), CELLS_PER_SLICE):
        chunk = slice(start, start + CELLS_PER_SLICE)
        # The exponential is several times faster in single precision.
        p1 = np.exp(
            np.minimum(-log_odds[chunk].astype(np.float32), MAX_LOG_ODDS)
        ).astype(float)
        p1 += 1
        np.divide(1, p1, out=p1)
        expected = rows[chunk] * p1
        rounded = grad_hess[chunk].view(float)
        np.subtract(expected, positives[chunk], out=rounded[::2])
        np.multiply(expected, np.subtract(1, p1, out=p1), out=rounded[1::2])
        rounded += rounding_offset
        rounded -= rounding_offset
    return [grad_hess, rows] if counts_rows else [grad_hess]
