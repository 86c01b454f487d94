"""Tests for per-task histogram computation and tree evaluation on a cell block in a boosting pass."""

import tracemalloc
from itertools import combinations
from unittest.mock import patch

import numpy as np

from muster.models import gradients
from muster.models.cells import CellBlock
from muster.models.trees import SplitCandidates, Tree, build_path_matrix

NUM_ROWS = 20_000
RNG = np.random.default_rng(0)
CUTS = SplitCandidates(
    np.append(0, np.arange(4).repeat(29)), np.append(np.inf, np.tile(np.arange(29), 4))
)
GOES_LEFT = CUTS.goes_left(RNG.integers(0, 30, (NUM_ROWS, 4)))
KEYS = RNG.integers(0, 2**64, NUM_ROWS, np.uint64)
BLOCK = CellBlock(KEYS, GOES_LEFT, CUTS, RNG.integers(0, 90, (5, 2, NUM_ROWS)))


def test_large_block_bundles_high_cardinality_features_in_pairs_with_exact_sums():
    paths = build_path_matrix(
        [(0,), (0, 5, ~9), *((0, ~split, 70) for split in range(1, 40))]
    )
    values = np.random.default_rng(1).integers(-99, 99, (3, NUM_ROWS)).astype(float)
    actual = BLOCK.histograms(
        (
            cell_indices,
            [
                values[0, cell_indices] + 1j * values[1, cell_indices],
                values[2, cell_indices],
            ],
        )
        for cell_indices in BLOCK.sides.member_numbers(paths)
    )
    expected = (BLOCK.sides.members(paths)[:, None] * values) @ GOES_LEFT.T
    np.testing.assert_array_equal(actual, expected)
    assert len(BLOCK._bundles) == 2


def compute_root_histograms(sample_specs, needs_row_counts=True):
    runs = range(len(sample_specs))
    scored_block = gradients.ScoredBlock(BLOCK, dict.fromkeys(runs, 0.0))
    inputs = (
        dict.fromkeys(runs, ()),
        [(run, (), run) for run in runs],
        sample_specs,
        2.0**-20,
    )
    root_paths = build_path_matrix([(0,)] * len(runs))
    return gradients._compute_histograms(
        *inputs, needs_row_counts, np.array(runs), root_paths, scored_block
    )


def test_peak_memory_per_pass_does_not_grow_with_run_count():
    def measure_peak_memory(fractions):
        fold_pairs = list(map(frozenset, combinations(range(5), 2)))
        tracemalloc.start()
        compute_root_histograms(
            [
                gradients.SampleSpec(held_out, fraction, 1, 0)
                for fraction in fractions
                for held_out in fold_pairs
            ]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    few_fractions = (0.8, 0.9) * 2
    many_fractions = (0.8, 0.9) * 9
    measure_peak_memory(few_fractions)
    assert measure_peak_memory(many_fractions) < 1.5 * measure_peak_memory(
        few_fractions
    )


def test_batched_samples_hash_cells_once_and_match_individual_runs():
    sample_specs = [
        gradients.SampleSpec(frozenset({fold}), fraction, 1, 7)
        for fraction in (0.5, 0.9)
        for fold in (3, 0, 1)
    ]
    unbatched = np.concatenate(
        [compute_root_histograms([spec]) for spec in sample_specs]
    )
    with patch.object(
        gradients, "random_levels", wraps=gradients.random_levels
    ) as hash_spy:
        np.testing.assert_array_equal(compute_root_histograms(sample_specs), unbatched)
    assert hash_spy.call_count == 1
    expected = [
        spec.share * BLOCK.training_counts(spec.held_out).sum() for spec in sample_specs
    ]
    np.testing.assert_allclose(unbatched[:, -1, 0], expected, rtol=0.005)


def test_row_counts_are_summed_only_for_trees_that_need_them():
    sample_specs = [
        gradients.SampleSpec(frozenset({fold}), 1.0, 1, 0) for fold in (2, 0, 1)
    ]
    expected = compute_root_histograms(sample_specs)
    expected[[0, 2], 2] = expected[[0, 2], 1]
    np.testing.assert_array_equal(
        compute_root_histograms(sample_specs, [False, True, False]), expected
    )


def test_tree_evaluation_unpacks_one_bitset_per_leaf_index_bit():
    paths = [
        (0, *(~ancestor for ancestor in range(1, split)), split)
        for split in range(1, 29)
    ]
    paths = build_path_matrix([*paths, (0, *(~ancestor for ancestor in range(1, 29)))])
    tree = Tree(paths, np.arange(29) / 7)
    with patch.object(np, "unpackbits", wraps=np.unpackbits) as unpack_spy:
        actual = tree.evaluate(BLOCK.sides)
    assert sum(call.args[0].size for call in unpack_spy.mock_calls) == 5 * NUM_ROWS / 8
    np.testing.assert_array_equal(actual, tree.values @ BLOCK.sides.members(paths))
