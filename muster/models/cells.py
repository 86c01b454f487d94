"""Aggregate training rows into the contingency table used by the tree learners.

Rows that fall in the same bin for every feature are indistinguishable to a tree, so one ``groupBy``
aggregates them into a cell with a count per fold and label. The cell count grows more slowly than
the row count and is bounded by the product of the bin counts, but can still be large. All later
passes read the cells, hash-partitioned into blocks, instead of the original rows.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import cached_property, partial
from itertools import batched, chain, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from muster.models.base import FEATURES_COL, HeldOutFolds, TrainingSet
from muster.models.blocks import Blocks, choose_task_count
from muster.models.trees import SplitCandidates, SplitMasks
from muster.operators.quantiles import compute_bin_edges
from muster.operators.scaling import explode_features
from muster.runtime.frames import pack_matrix, to_matrix, unpack_matrix
from muster.runtime.storage import materialize, release

NUM_BINS = 32
MIN_BLOCKS = 2
MIN_CELLS_PER_BLOCK = 4_096
CELLS_PER_BLOCK = 65_536
BLOCKS_PER_TASK = 4
NODES_PER_PRODUCT = 16

# A bundle may exceed BUNDLE_WIDTH codes if it averages at least CELLS_PER_CODE cells per code.
BUNDLE_WIDTH = 128
CELLS_PER_CODE = 20


class FeatureBundle(NamedTuple):
    """Features encoded jointly, so that one sum per code covers all of their candidate splits."""

    codes: np.ndarray
    slots: slice
    cuts: np.ndarray
    goes_left: np.ndarray


class CellBlock:
    """A batch of cells with their hashes (``keys``) and ``counts`` indexed by (fold, label, cell)."""

    def __init__(
        self,
        keys: np.ndarray,
        goes_left: np.ndarray,
        cuts: SplitCandidates,
        counts: np.ndarray,
    ) -> None:
        self.keys = keys
        self.counts = counts.astype(np.min_scalar_type(counts.max()), order="C")
        self.sides = SplitMasks(goes_left)
        self.size = self.sides.size
        self._cut_count = len(goes_left)
        self._bundles = _bundles(goes_left, cuts)
        self._slots = self._bundles[-1].slots.stop

    def training_counts(self, held_out: HeldOutFolds) -> np.ndarray:
        """Return row counts per label and cell, excluding the held-out folds."""
        return np.delete(self.counts, sorted(held_out), axis=0).sum(
            axis=0, dtype=np.int64
        )

    def count_correct(self, fold: int, predicted_positive: np.ndarray) -> int:
        """Count the correctly classified rows in a fold, given one prediction per cell."""
        negatives, positives = self.counts[fold]
        return np.where(predicted_positive, positives, negatives).sum(dtype=np.int64)

    def histograms(
        self, nodes: Iterable[tuple[np.ndarray, Sequence[np.ndarray]]]
    ) -> np.ndarray:
        """Return sums over the cells left of each split, indexed by (node, statistic, split).

        Each node is given as its sorted cell indices and their statistics. The first two statistics
        are packed into a complex number, so summing both costs little more than summing one. The
        third is optional; if only some nodes have it, the others are padded with their second.
        """
        split_sums, stat_counts = [], []
        for batch in batched(starmap(self._sums_by_slot, nodes), NODES_PER_PRODUCT):
            split_sums.append(self._sums_by_cut(np.array(list(chain(*batch)))))
            stat_counts.extend(map(len, batch))
        ends = np.cumsum(stat_counts)
        indices = np.add.outer(ends - stat_counts, np.arange(max(stat_counts)))
        return np.concatenate(split_sums)[np.minimum(indices, ends[:, None] - 1)]

    def _sums_by_slot(
        self, cell_indices: np.ndarray, stats: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        sums = [np.zeros(self._slots, stat.dtype) for stat in stats]
        for bundle in self._bundles:
            slots = select_cell_values(bundle.codes, cell_indices).astype(np.intp)
            for total, stat in zip(sums, stats, strict=True):
                np.add.at(total, slots, stat)
        return [sums[0].real, sums[0].imag, *sums[1:]]

    def _sums_by_cut(self, slot_sums: np.ndarray) -> np.ndarray:
        split_sums = np.empty((len(slot_sums), self._cut_count))
        for bundle, goes_left in zip(self._bundles, self._code_sides, strict=True):
            split_sums[:, bundle.cuts] = slot_sums[:, bundle.slots] @ goes_left
        return split_sums

    @cached_property
    def _code_sides(self) -> list[np.ndarray]:
        """Bundle split masks as doubles, built lazily per task because they are 8x larger."""
        return [bundle.goes_left.astype(float) for bundle in self._bundles]


def select_cell_values(values: np.ndarray, cell_indices: np.ndarray) -> np.ndarray:
    """Select the values for a node's cells, skipping the copy if the node spans the whole block."""
    return (
        values
        if len(cell_indices) == len(values)
        else values.take(cell_indices, mode="wrap")
    )


class Cells(AbstractContextManager):
    """A training set's split candidates and its cells, stored as cached blocks."""

    def __init__(self, training: TrainingSet, num_bins: int) -> None:
        self.width = training.width
        edges = _edges_by_feature(training, num_bins)
        self.cuts = SplitCandidates(
            np.array(
                [
                    0,
                    *(
                        feature
                        for feature, bin_edges in enumerate(edges)
                        for _ in bin_edges[:-1]
                    ),
                ]
            ),
            np.array(
                [math.inf, *(edge for bin_edges in edges for edge in bin_edges[:-1])]
            ),
        )
        self._table = cells_df = materialize(_count_cells(training, edges), "cells")
        num_cells, checksum, *totals = cells_df.agg(
            F.count("*"),
            F.bit_xor(F.xxhash64("bins", "counts")),
            *(F.expr(f"sum(counts[{slot}])") for slot in range(2 * training.folds)),
        ).first()
        self.digest = (edges, checksum)
        self.totals = np.array(totals).reshape(training.folds, 2)
        num_cores = training.spark.sparkContext.defaultParallelism
        num_blocks = block_count(num_cells, num_cores)
        num_tasks = choose_task_count(num_blocks, num_cores, BLOCKS_PER_TASK)
        partitioned_df = cells_df.withColumn("key", F.xxhash64("bins")).repartition(
            num_tasks, "bins"
        )
        build_blocks = partial(
            _build_blocks, edges, self.cuts, math.ceil(num_blocks / num_tasks)
        )
        self.blocks = Blocks.pack(partitioned_df, build_blocks)

    def training_totals(self, held_out: HeldOutFolds) -> np.ndarray:
        """Return row counts per label, excluding the held-out folds."""
        return np.delete(self.totals, sorted(held_out), axis=0).sum(axis=0)

    def __exit__(self, *exc_info: object) -> None:
        self.blocks.__exit__(*exc_info)
        release(self._table)


def _edges_by_feature(training: TrainingSet, num_bins: int) -> list[list[float]]:
    filled_value = F.coalesce(F.nanvl("value", F.lit(None)), F.lit(-math.inf))
    values_df = explode_features(training.rows, FEATURES_COL).withColumn(
        "value", filled_value
    )
    return list(compute_bin_edges(values_df, ["position"], "value", num_bins).values())


def _count_cells(training: TrainingSet, edges: Sequence[Sequence[float]]) -> DataFrame:
    """Group rows by their feature ``bins`` and compute ``counts`` per fold and label.

    Binning uses a UDF because the SQL equivalent generates a method too large for the JVM to
    compile and runs much slower.
    """

    @F.arrow_udf(BinaryType())
    def bin_features(features: pa.Array) -> pa.Array:
        values = np.fmax(to_matrix(features).T, -math.inf)
        return pack_matrix(
            np.column_stack(list(map(np.searchsorted, edges, values))).astype(np.uint16)
        )

    slot = (2 * F.col("fold") + training.checked_label).alias("slot")
    counts = (
        F.expr(f"count_if(slot = {index})") for index in range(2 * training.folds)
    )
    binned_df = training.rows.select(bin_features(FEATURES_COL).alias("bins"), slot)
    return binned_df.groupBy("bins").agg(F.array(*counts).alias("counts"))


def block_count(num_cells: int, num_cores: int) -> int:
    """Choose one block per core, unless blocks would exceed memory or be too small for a task."""
    parallelism = min(num_cores, math.ceil(num_cells / MIN_CELLS_PER_BLOCK))
    return max(MIN_BLOCKS, parallelism, math.ceil(num_cells / CELLS_PER_BLOCK))


def _build_blocks(
    edges: Sequence[Sequence[float]],
    cuts: SplitCandidates,
    count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[CellBlock]:
    if not (batches := list(batches)):
        return
    partition = pa.Table.from_batches(batches)
    feature_order = np.argsort(list(map(len, edges)), stable=True)[::-1]
    partition = partition.take(
        np.lexsort(unpack_matrix(partition["bins"], np.uint16).T[feature_order])
    )
    block_size = math.ceil(len(partition) / count)
    for start in range(0, len(partition), block_size):
        table = partition.slice(start, block_size)
        values = np.column_stack(
            list(map(np.take, edges, unpack_matrix(table["bins"], np.uint16).T))
        )
        counts = to_matrix(table["counts"]).T.reshape(-1, 2, len(table))
        keys = table["key"].to_numpy().view(np.uint64)
        yield CellBlock(keys, cuts.goes_left(values), cuts, counts)


def _bundles(goes_left: np.ndarray, cuts: SplitCandidates) -> list[FeatureBundle]:
    """Greedily bundle features, least diverse first, while their joint cardinality stays low."""
    bundles = []

    def add_bundle(codes: np.ndarray, split_indices: list[int]) -> None:
        first_indices = np.unique(codes, return_index=True)[1]
        masks = goes_left[split_indices][:, first_indices].T.copy()
        offset = bundles[-1].slots.stop if bundles else 0
        slots = slice(offset, offset + len(masks))
        codes = (codes + offset).astype(np.min_scalar_type(slots.stop))
        bundles.append(FeatureBundle(codes, slots, np.array(split_indices), masks))

    def bin_collision_probability(split_indices: np.ndarray) -> float:
        fractions = np.diff(
            np.sort(goes_left[split_indices].mean(axis=1)), prepend=0, append=1
        )
        return fractions @ fractions

    splits_by_feature = [
        np.flatnonzero(cuts.features == feature) for feature in np.unique(cuts.features)
    ]
    codes, bundled_splits = np.zeros(goes_left.shape[1], np.intp), []
    for split_indices in sorted(
        splits_by_feature, key=bin_collision_probability, reverse=True
    ):
        bins = goes_left[split_indices].sum(axis=0)
        unique_codes, joint_codes = np.unique(
            codes * (len(split_indices) + 1) + bins, return_inverse=True
        )
        if bundled_splits and len(unique_codes) > max(
            BUNDLE_WIDTH, len(codes) / CELLS_PER_CODE
        ):
            add_bundle(codes, bundled_splits)
            joint_codes = np.unique(bins, return_inverse=True)[1]
            bundled_splits = []
        codes, bundled_splits = joint_codes, [*bundled_splits, *split_indices]
    add_bundle(codes, bundled_splits)
    return bundles
