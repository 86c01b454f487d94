"""Tests for boosting: parity with a row-wise reference, resuming, cache loss and repartitioning."""

import json
import math
import tracemalloc
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from muster.models import blocks, boosting, cells, gradients, progress
from muster.models.base import NO_FOLDS, TrainingSet
from muster.models.boosting import (
    DepthwiseBoosting,
    GradientBoosting,
    LeafwiseBoosting,
    Run,
    fit_boosted_trees,
)
from muster.models.trees import BoostedTrees, SplitCandidates
from muster.models.validation import predict_out_of_fold, compute_training_curve
from muster.runtime.storage import glob_paths
from tests.support import (
    collect_sorted_by_id,
    disable_partition_coalescing,
    make_noisy_dataset,
    make_training_df,
)

FEATURES, LABELS = make_noisy_dataset(900)
FOLDS = np.arange(900) % 3


@pytest.fixture(scope="module")
def training(spark):
    with TrainingSet(
        make_training_df(spark, FEATURES, LABELS, FOLDS), "y", ["id"], 3
    ) as training_set:
        yield training_set


def reference_boosting(booster, by_rows=False):
    """Return probabilities from exact greedy boosting, without bins, cells or histograms."""
    values = np.nan_to_num(FEATURES, nan=-1)
    l2 = getattr(booster, "l2", 0)
    min_rows = getattr(booster, "min_rows", 1)
    min_hessian = getattr(booster, "min_curvature", 0)
    left_masks = [
        column <= threshold for column in values.T for threshold in np.unique(column)
    ]

    def grow_tree(gradient, hessian):
        def score_node(mask):
            weight = mask.sum() if by_rows else hessian[mask].sum() + l2
            return gradient[mask].sum() ** 2 / weight

        def iter_valid_splits(leaf_index, mask):
            for children in (
                (mask & left_mask, mask & ~left_mask) for left_mask in left_masks
            ):
                if all(
                    child.sum() >= min_rows and hessian[child].sum() >= min_hessian
                    for child in children
                ):
                    yield sum(map(score_node, children)) - score_node(
                        mask
                    ), leaf_index, children

        leaves = [(np.ones(len(LABELS), bool), 0)]
        while len(leaves) < getattr(booster, "max_leaves", math.inf):
            splits = [
                split
                for leaf_index, (mask, depth) in enumerate(leaves)
                if depth < getattr(booster, "max_depth", math.inf)
                for split in iter_valid_splits(leaf_index, mask)
                if split[0] > 1e-9
            ]
            if not splits:
                break
            _, leaf_index, children = max(splits, key=lambda split: split[0])
            _, depth = leaves.pop(leaf_index)
            leaves += [(child, depth + 1) for child in children]
        return sum(
            mask * -(gradient @ mask) / (hessian @ mask + l2) for mask, _ in leaves
        )

    log_odds = np.full(
        len(LABELS), math.log((LABELS.sum() + 0.5) / ((1 - LABELS).sum() + 0.5))
    )
    for _ in range(booster.trees):
        p1 = 1 / (1 + np.exp(-log_odds))
        log_odds += booster.learning_rate * grow_tree(p1 - LABELS, p1 * (1 - p1))
    return 1 / (1 + np.exp(-log_odds))


@pytest.mark.parametrize(
    "booster",
    [
        GradientBoosting(trees=12, learning_rate=0.2, row_share=1.0),
        DepthwiseBoosting(trees=6, learning_rate=0.3, row_share=1.0, min_curvature=4.0),
        LeafwiseBoosting(trees=6, max_leaves=12),
        LeafwiseBoosting(trees=3, max_leaves=2),
    ],
    ids=["gradient", "depthwise", "leafwise", "stumps"],
)
def test_predictions_match_reference(training, booster):
    expected = reference_boosting(
        booster, by_rows=isinstance(booster, GradientBoosting)
    )
    np.testing.assert_allclose(
        collect_sorted_by_id(training.fit(booster).transform(training.rows)), expected
    )


def test_task_count_scales_with_cores():
    assert [cells.block_count(10**6, cores) for cores in (4, 64, 200, 4_000)] == [
        16,
        64,
        200,
        245,
    ]


def test_sampling_depends_on_seed_not_partitioning(spark, training):
    booster = DepthwiseBoosting(trees=4, row_share=0.5, feature_share=0.6)
    expected = training.fit(booster).to_document()
    with disable_partition_coalescing(spark):
        repartitioned_df = training.rows.orderBy(F.desc("id")).repartition(5)
        assert booster.fit(repartitioned_df, "y", ["id"]).to_document() == expected
    for overrides in ({"seed": 1}, {"row_share": 1.0}, {"feature_share": 1.0}):
        assert training.fit(replace(booster, **overrides)).to_document() != expected


def test_features_are_subsampled_per_tree(training):
    model = training.fit(DepthwiseBoosting(trees=8, feature_share=0.4))
    features_per_tree = [
        {model.cuts.features[max(step, ~step)] for step in tree.paths.ravel() if step}
        for tree in model.trees
    ]
    assert max(map(len, features_per_tree)) == 2
    assert len(set.union(*features_per_tree)) > 2


def test_batched_runs_match_individual_runs(training, monkeypatch):
    runs = [
        Run(GradientBoosting(trees=2), NO_FOLDS),
        Run(GradientBoosting(trees=4), NO_FOLDS),
        Run(DepthwiseBoosting(trees=3, max_depth=2), frozenset({1})),
        Run(LeafwiseBoosting(trees=3, max_leaves=5, row_share=0.5), frozenset({0, 2})),
    ]
    expected = [fit_boosted_trees(training, [run])[0].to_document() for run in runs]
    assert [
        model.to_document() for model in fit_boosted_trees(training, runs)
    ] == expected
    monkeypatch.setattr(boosting, "MAX_RUNS_OF_ONE_TEAM", 2)
    monkeypatch.setattr(boosting, "TEAM_DEPTHS", (2, 3))
    monkeypatch.setattr(gradients, "REPLAYS_PER_UPDATE", 3)
    assert [
        model.to_document() for model in fit_boosted_trees(training, runs)
    ] == expected


def test_out_of_fold_predictions_have_no_label_leakage(spark, training):
    booster = DepthwiseBoosting(trees=4)
    flipped_df = make_training_df(
        spark, FEATURES, np.where(FOLDS == 1, 1 - LABELS, LABELS), FOLDS
    )
    with TrainingSet(flipped_df, "y", ["id"], 3) as flipped_training:
        is_unchanged = collect_sorted_by_id(
            predict_out_of_fold(flipped_training, booster)
        ) == collect_sorted_by_id(predict_out_of_fold(training, booster))
    np.testing.assert_array_equal(is_unchanged, FOLDS == 1)


def test_resumed_run_matches_uninterrupted_run(training, tmp_path, monkeypatch):
    runs = [
        Run(DepthwiseBoosting(trees=8, max_depth=2), fold)
        for fold in training.each_fold
    ]
    expected = [model.to_document() for model in fit_boosted_trees(training, runs)]
    original_histograms = gradients.GradientAggregator.histograms
    trained_rounds = set()
    interrupt_rounds = [7]

    def interrupt_once_at_last_tree(self, inputs, *nodes):
        current_round = min(len(run_input.finished) for run_input in inputs)
        if current_round in interrupt_rounds:
            interrupt_rounds.clear()
            raise InterruptedError
        trained_rounds.add(current_round)
        return original_histograms(self, inputs, *nodes)

    monkeypatch.setattr(progress, "SAVE_INTERVAL", 3)
    monkeypatch.setattr(
        gradients.GradientAggregator, "histograms", interrupt_once_at_last_tree
    )
    with pytest.raises(InterruptedError):
        fit_boosted_trees(training, runs, str(tmp_path))
    for unsaved_rounds in ({6, 7}, set()):
        trained_rounds.clear()
        assert [
            model.to_document()
            for model in fit_boosted_trees(training, runs, str(tmp_path))
        ] == expected
        assert trained_rounds == unsaved_rounds


def test_speculative_splits_reduce_passes_without_changing_trees(training, monkeypatch):
    runs = [
        Run(DepthwiseBoosting(trees=8), NO_FOLDS),
        Run(LeafwiseBoosting(trees=8, max_leaves=6), frozenset({0})),
    ]
    with patch.object(
        boosting, "grow_one_pass", wraps=boosting.grow_one_pass
    ) as grow_spy:
        speculative_models = [
            model.to_document() for model in fit_boosted_trees(training, runs)
        ]
        speculative_passes = grow_spy.call_count
        grow_spy.reset_mock()
        monkeypatch.setattr(boosting, "SCOUTS", 0)
        assert [
            model.to_document() for model in fit_boosted_trees(training, runs)
        ] == speculative_models
        assert speculative_passes < grow_spy.call_count


def test_ignores_checkpoint_from_different_dataset(spark, training, tmp_path):
    runs = [Run(GradientBoosting(trees=2), NO_FOLDS)]
    fit_boosted_trees(training, runs, str(tmp_path))
    with TrainingSet(
        make_training_df(spark, FEATURES, 1 - LABELS, FOLDS), "y", ["id"], 3
    ) as flipped_training:
        [resumed], [fresh] = fit_boosted_trees(
            flipped_training, runs, str(tmp_path)
        ), fit_boosted_trees(flipped_training, runs)
    assert resumed.to_document() == fresh.to_document()


def test_cache_eviction_does_not_change_model(spark, training, monkeypatch):
    booster = GradientBoosting(trees=blocks.CHECKPOINT_INTERVAL * 2 + 3, max_depth=2)
    expected = training.fit(booster).to_document()
    original_total = blocks.Blocks.total
    jsc = spark.sparkContext._jsc

    def evict_cache_and_aggregate(self, map_fn):
        for rdd_id in list(jsc.getPersistentRDDs()):
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return original_total(self, map_fn)

    monkeypatch.setattr(gradients, "REPLAYS_PER_UPDATE", 1)
    monkeypatch.setattr(blocks.Blocks, "total", evict_cache_and_aggregate)
    assert (
        fit_boosted_trees(training, [Run(booster, NO_FOLDS)])[0].to_document()
        == expected
    )
    assert glob_paths(spark, f"{spark.sparkContext.getCheckpointDir()}/rdd-*") == []


def test_json_round_trip_preserves_predictions(training):
    model = training.fit(GradientBoosting(trees=5))
    model_json = json.dumps(model.to_document(), allow_nan=False)
    loaded = BoostedTrees.from_document(json.loads(model_json))
    expected, actual = (
        collect_sorted_by_id(ensemble.transform(training.rows))
        for ensemble in (model, loaded)
    )
    np.testing.assert_array_equal(actual, expected)


def test_training_curve_matches_truncated_model_scores(training):
    booster = DepthwiseBoosting(trees=3)
    [model], is_holdout = training.models(booster, [frozenset({2})]), FOLDS == 2
    curve = compute_training_curve(training, booster, fold=2)
    assert [point.trees for point in curve] == [1, 2, 3]
    for num_trees, *scores in curve:
        p1 = collect_sorted_by_id(model.cut_off(num_trees).transform(training.rows))
        loss = -np.log(np.where(LABELS, p1, 1 - p1))
        is_correct = (p1 > 0.5) == LABELS
        assert scores == pytest.approx(
            [
                loss[~is_holdout].mean(),
                loss[is_holdout].mean(),
                is_correct[is_holdout].mean(),
            ]
        )


def test_one_extra_block_does_not_add_task_wave(spark, training, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(cells, "block_count", lambda *_: cores + 1)
    with cells.Cells(training, cells.NUM_BINS) as binned_data:
        assert binned_data.blocks._blocks.getNumPartitions() == cores
        assert binned_data.blocks.total(lambda block: block.counts.sum()) == len(LABELS)


def test_split_evaluation_has_low_memory_overhead():
    splits = SplitCandidates(np.arange(200) % 5, np.arange(200) / 8)
    tracemalloc.start()
    left_masks = splits.goes_left(FEATURES)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 3 * left_masks.nbytes
    np.testing.assert_array_equal(
        left_masks.T, ~(FEATURES[:, splits.features] > splits.thresholds)
    )


def test_log_odds_are_cached_as_one_record_per_run(spark):
    def add_one(block):
        return {run: values + 1 for run, values in block.items()}

    log_odds = {run: np.full(10_000, float(run)) for run in range(20)}
    with blocks.Blocks(
        spark, spark.sparkContext.parallelize([log_odds] * 3, 2), True
    ) as cached:
        cached.update(add_one)
        sums = cached.total(
            lambda block: np.array([values.sum() for values in block.values()])
        )
        assert cached._blocks.map(len).max() == log_odds[0].nbytes
    np.testing.assert_array_equal(sums, 30_000 * np.arange(1, 21))
