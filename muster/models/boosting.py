"""Three variants of log-loss tree boosting, with many runs sharing every pass over the cells.

A run is one hyperparameter configuration fitted with one set of folds held out. A single Spark job
computes histograms for the next nodes of many runs, so a cross-validated grid search needs no more
sequential jobs than its deepest single fit.
"""

import math
from abc import abstractmethod
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple, Self

import numpy as np

from muster.models.base import Classifier, HeldOutFolds, TrainingSet
from muster.models.cells import NUM_BINS, Cells
from muster.models.gradients import GradientAggregator, SampleSpec, TreeInputs
from muster.models.growth import ROWS, GrowingTree, SplitRule, grow_one_pass
from muster.models.progress import TreeCheckpointStore
from muster.models.trees import BoostedTrees, Tree
from muster.operators.folds import SEED
from muster.runtime.parallel import run_concurrently

# A run group advances one level per pass. Large sets of runs are split into groups at these depths
# so that shallow trees do not wait for the extra passes of deep ones. The groups run concurrently.
MAX_RUNS_OF_ONE_TEAM = 24
TEAM_DEPTHS = (6,)

# Maximum active runs for speculative tree growth, which saves passes but multiplies the computation.
SCOUTS = 6


@dataclass(frozen=True, kw_only=True)
class Booster(Classifier):
    """Base class for boosted tree classifiers.

    Each tree is trained on a random ``row_share`` of the rows and ``feature_share`` of the features.
    """

    trees: int
    learning_rate: float
    row_share: float = 1.0
    feature_share: float = 1.0
    bins: int = NUM_BINS
    seed: int = SEED

    @property
    @abstractmethod
    def split_rule(self) -> SplitRule: ...

    @property
    def cell_bins(self) -> int:
        return self.bins

    def effective(self) -> Self:
        """Normalise hyperparameters that have no effect, so equivalent boosters compare equal."""
        return self

    def of_any_length(self) -> Self:
        """Return the configuration shared by boosters that differ only in tree count."""
        return replace(self.effective(), trees=0)

    def fit_each(
        self, training: TrainingSet, held_out_sets: Sequence[HeldOutFolds]
    ) -> list[BoostedTrees]:
        return fit_boosted_trees(
            training, [Run(self, held_out) for held_out in held_out_sets]
        )


@dataclass(frozen=True, kw_only=True)
class GradientBoosting(Booster):
    """Least-squares splits on the gradient with a Newton step per leaf (Friedman 2002)."""

    trees: int = 200
    learning_rate: float = 0.05
    row_share: float = 0.9
    max_depth: int = 3

    @property
    def split_rule(self) -> SplitRule:
        return SplitRule(max_depth=self.max_depth, weigh_by=ROWS)


@dataclass(frozen=True, kw_only=True)
class DepthwiseBoosting(Booster):
    """Regularised second-order trees grown level by level (Chen and Guestrin 2016)."""

    trees: int = 200
    learning_rate: float = 0.05
    row_share: float = 0.8
    max_depth: int = 4
    l2: float = 1.0
    min_curvature: float = 1.0

    @property
    def split_rule(self) -> SplitRule:
        """A positive ``min_curvature`` already prevents empty children, so row counts are skipped."""
        min_rows = 0 if self.min_curvature > 0 else 1
        return SplitRule(
            self.max_depth, math.inf, min_rows, self.min_curvature, self.l2
        )


@dataclass(frozen=True, kw_only=True)
class LeafwiseBoosting(Booster):
    """Second-order trees grown best leaf first (Ke et al. 2017), always on all rows.

    ``row_share`` has no effect. It is accepted so that several boosters can share a parameter grid.
    """

    trees: int = 100
    learning_rate: float = 0.1
    max_leaves: int = 31
    min_rows: int = 20
    min_curvature: float = 0.001

    @property
    def split_rule(self) -> SplitRule:
        return SplitRule(
            max_leaves=self.max_leaves,
            min_rows=self.min_rows,
            min_curvature=self.min_curvature,
        )

    def effective(self) -> Self:
        return replace(self, row_share=1.0)


class Run(NamedTuple):
    booster: Booster
    held_out: HeldOutFolds


def fit_boosted_trees(
    training: TrainingSet, runs: Sequence[Run], progress_dir: str | None = None
) -> list[BoostedTrees]:
    """Fit all runs together. Runs that differ only in tree count are truncated from one ensemble.

    If ``progress_dir`` is set, trees are checkpointed periodically. A later call with the same data
    and runs resumes from the checkpoint and returns the same models as an uninterrupted call.
    """
    if len({run.booster.bins for run in runs}) != 1:
        raise ValueError(
            "boosters that are fitted together must use the same number of bins"
        )
    cells = training.derived(Cells, runs[0].booster.bins)
    run_keys = [Run(run.booster.of_any_length(), run.held_out) for run in runs]
    max_trees = dict.fromkeys(run_keys, 0)
    for run, key in zip(runs, run_keys, strict=True):
        max_trees[key] = max(max_trees[key], run.booster.trees)
    full_runs = {
        key: Run(replace(key.booster, trees=n), key.held_out)
        for key, n in max_trees.items()
    }
    groups = _group_runs(list(full_runs.values()))
    fit_tasks = [
        partial(_fit_run_group, training, cells, group, progress_dir)
        for group in groups
    ]
    models = dict(
        zip(
            chain(*groups),
            chain(*run_concurrently(training.spark, fit_tasks)),
            strict=True,
        )
    )
    return [
        models[full_runs[key]].cut_off(run.booster.trees)
        for run, key in zip(runs, run_keys)
    ]


def _group_runs(runs: Sequence[Run]) -> list[list[Run]]:
    groups = defaultdict(list)
    depth_thresholds = TEAM_DEPTHS if len(runs) > MAX_RUNS_OF_ONE_TEAM else ()
    for run in runs:
        rule = run.booster.split_rule
        groups[
            bisect_left(depth_thresholds, min(rule.max_depth, rule.max_leaves - 1))
        ].append(run)
    return list(groups.values())


def _fit_run_group(
    training: TrainingSet, cells: Cells, runs: Sequence[Run], progress_dir: str | None
) -> list[BoostedTrees]:
    base_scores = [
        _prior_log_odds(*cells.training_totals(run.held_out)) for run in runs
    ]
    checkpoint_key = (
        cells.digest,
        [(run.booster, sorted(run.held_out)) for run in runs],
    )
    tree_counts = [run.booster.trees for run in runs]
    checkpoints = TreeCheckpointStore(
        training.spark, progress_dir, checkpoint_key, tree_counts
    )
    trees = checkpoints.load(len(runs))
    states = [
        _BoostingRunState(run_index, run, cells, trees[run_index])
        for run_index, run in enumerate(runs)
    ]
    counts_rows = [run.booster.split_rule.counts_rows for run in runs]
    with GradientAggregator(cells, base_scores, counts_rows) as gradients:
        while active := [state for state in states if state.growing]:
            inputs = [tree_inputs for state in active for tree_inputs in state.inputs()]
            growing = [tree for state in active for tree in state.growing]
            grow_one_pass(growing, partial(gradients.histograms, inputs))
            for state in active:
                state.move_on(may_scout=len(active) <= SCOUTS)
            checkpoints.save_if_due(trees)
    return [
        BoostedTrees(cells.cuts, *model)
        for model in zip(base_scores, trees, strict=True)
    ]


def _prior_log_odds(negatives: int, positives: int) -> float:
    return math.log((positives + 0.5) / (negatives + 0.5))


class _BoostingRunState:
    """State of one run: its finished trees, the current tree and an optional speculative next tree.

    The speculative tree grows on the gradients that the unfinished tree would produce. It only
    predicts which nodes the next tree will need, so that histograms for several levels of that tree
    are computed in its first pass. The resulting trees are identical with or without speculation.
    """

    def __init__(
        self, run_index: int, run: Run, cells: Cells, finished: list[Tree]
    ) -> None:
        self._number, self._cells = run_index, cells
        self._booster, self._held_out = run
        self.finished = finished
        self.growing: list[GrowingTree] = []
        self._rule = self._booster.split_rule
        self._draws = []
        self._plant()

    def inputs(self) -> list[TreeInputs]:
        """Return the training inputs for each growing tree."""
        partial_trees = [
            tree.as_tree(self._booster.learning_rate) for tree in self.growing[:-1]
        ]
        return [
            TreeInputs(
                self._number, self.finished, partial_trees[:lookahead], sample_spec
            )
            for lookahead, sample_spec in enumerate(self._draws)
        ]

    def move_on(self, may_scout: bool) -> None:
        """Advance the state for the next pass."""
        for speculative_tree in self.growing[1:]:
            speculative_tree.start_over()
        if not self.growing[0].wanted:
            self.finished.append(
                self.growing.pop(0).as_tree(self._booster.learning_rate)
            )
            self._draws.pop(0)
        if len(self.growing) < (2 if may_scout else 1):
            self._plant()

    def _plant(self) -> None:
        booster = self._booster
        num_features = self._cells.width
        tree_no = len(self.finished) + len(self.growing)
        if tree_no < booster.trees:
            order = _feature_order(booster.seed, tree_no, num_features)
            split_mask = order[self._cells.cuts.features] < max(
                int(booster.feature_share * num_features), 1
            )
            self.growing.append(GrowingTree(self._rule, lambda _: split_mask))
            sample_no = tree_no if booster.row_share < 1 else 0
            self._draws.append(
                SampleSpec(self._held_out, booster.row_share, booster.seed, sample_no)
            )


@lru_cache(1_024)
def _feature_order(seed: int, tree_no: int, width: int) -> np.ndarray:
    return np.random.default_rng([seed, tree_no]).permutation(width)
