"""Fitted decision trees and the ensemble models that use them for scoring."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.values import sigmoid
from muster.models.base import Model, score_column

# A path lists the conditions that lead to a node: ``c`` for the left branch of split ``c`` and ``~c``
# for its right branch. Every row goes left at split 0, so it is used to start and pad all paths.
Path = tuple[int, ...]
ALL_ROWS = 0

MEMBERSHIP_FLAGS = 2**17


def build_path_matrix(paths: Sequence[Path]) -> np.ndarray:
    depth = max(map(len, paths))
    return np.array(
        [path + (ALL_ROWS,) * (depth - len(path)) for path in paths], np.int32
    )


class SplitMasks:
    """Bitsets recording which branch each row in a batch takes at every candidate split."""

    def __init__(self, goes_left: np.ndarray) -> None:
        self.size = goes_left.shape[1]
        left_bits = np.packbits(goes_left, axis=1)
        self._bits = np.concatenate([left_bits, ~left_bits[::-1]])

    def of_rows(self, row_indices: np.ndarray) -> Self:
        """Return the split masks for the given row indices."""
        goes_left = np.unpackbits(
            self._bits[: len(self._bits) // 2], axis=1, count=self.size
        )
        return type(self)(goes_left.take(row_indices, axis=1))

    def members(self, paths: np.ndarray) -> np.ndarray:
        """Return a (path, row) mask of the rows that satisfy all of each path's conditions."""
        return np.unpackbits(self._member_bits(paths), axis=1, count=self.size).view(
            bool
        )

    def leaf_numbers(self, paths: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, given a tree's leaf paths.

        Each bit of the index is computed as one bitset, so 32 leaves need only five unpacked.
        """
        bits = self._member_bits(paths)
        leaves = np.arange(len(paths))
        leaf_indices = np.zeros(self.size, np.min_scalar_type(len(paths)))
        for bit_position in reversed(range((len(paths) - 1).bit_length())):
            is_set = np.bitwise_or.reduce(
                bits.compress(leaves & (1 << bit_position), axis=0)
            )
            leaf_indices += leaf_indices
            leaf_indices += np.unpackbits(is_set, count=self.size)
        return leaf_indices

    def member_numbers(self, paths: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the indices of the matching rows for each path in order."""
        batch_size = max(MEMBERSHIP_FLAGS // self.size, 1)
        for start in range(0, len(paths), batch_size):
            for mask in self.members(paths[start : start + batch_size]):
                yield mask.nonzero()[0]

    def _member_bits(self, paths: np.ndarray) -> np.ndarray:
        bits = self._bits.take(paths[:, 0], axis=0)
        for conditions in paths.T[1:]:
            bits &= self._bits.take(conditions, axis=0)
        return bits


class SplitCandidates(NamedTuple):
    """All split candidates. A row goes left if its value is missing or at most the threshold."""

    features: np.ndarray
    thresholds: np.ndarray

    def goes_left(self, matrix: np.ndarray) -> np.ndarray:
        """Return a (split, row) mask, evaluating splits one by one to avoid a column copy per split."""
        columns = np.ascontiguousarray(matrix.T)
        masks = np.empty((len(self.features), len(matrix)), bool)
        for mask, feature, threshold in zip(
            masks, self.features, self.thresholds, strict=True
        ):
            np.greater(columns[feature], threshold, out=mask)
        return np.logical_not(masks, out=masks)

    def sides(self, matrix: np.ndarray) -> SplitMasks:
        return SplitMasks(self.goes_left(matrix))


class Tree(NamedTuple):
    """A fitted tree, stored as the path and value of each leaf."""

    paths: np.ndarray
    values: np.ndarray

    def evaluate(self, masks: SplitMasks) -> np.ndarray:
        return self.values.take(masks.leaf_numbers(self.paths), mode="wrap")

    def to_document(self) -> list[Any]:
        return [self.paths.tolist(), self.values.tolist()]

    @classmethod
    def from_document(cls, document: list[Any]) -> Self:
        paths, values = document
        return cls(np.array(paths, np.int32), np.array(values))


def sum_tree_predictions(
    trees: Sequence[Tree], masks: SplitMasks, base_score: float | np.ndarray
) -> np.ndarray:
    total = (
        base_score
        if isinstance(base_score, np.ndarray)
        else np.full(masks.size, base_score)
    )
    for tree in trees:
        predictions = tree.evaluate(masks)
        total = np.add(total, predictions, out=predictions)
    return total


@dataclass(frozen=True, eq=False)
class Forest(Model):
    """A tree ensemble that averages the positive-class fractions stored in its leaves."""

    cuts: SplitCandidates
    trees: Sequence[Tree]

    def p1_of(self, masks: SplitMasks) -> np.ndarray:
        return np.minimum(
            sum_tree_predictions(self.trees, masks, 0.0) / len(self.trees), 1.0
        )

    def _with_probability(self, df: DataFrame) -> DataFrame:
        total = score_column(
            lambda matrix: sum_tree_predictions(
                self.trees, self.cuts.sides(matrix), 0.0
            )
        )
        return df.withColumn("p1", F.least(total / len(self.trees), F.lit(1.0)))


@dataclass(frozen=True, eq=False)
class BoostedTrees(Model):
    """A tree ensemble that adds leaf values to the base score ``start`` to get the log odds of label 1."""

    cuts: SplitCandidates
    start: float
    trees: Sequence[Tree]

    def log_odds(self, masks: SplitMasks) -> np.ndarray:
        return sum_tree_predictions(self.trees, masks, self.start)

    def p1_of(self, masks: SplitMasks) -> np.ndarray:
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-self.log_odds(masks)))

    def cut_off(self, num_trees: int) -> Self:
        """Return a copy of the model truncated to its first ``num_trees`` trees."""
        return replace(self, trees=self.trees[:num_trees])

    def to_document(self) -> dict[str, Any]:
        """Serialize to a JSON-compatible dict. Thresholds are strings because some are infinite."""
        return {
            "cut_features": self.cuts.features.tolist(),
            "cut_thresholds": list(map(repr, self.cuts.thresholds.tolist())),
            "start": self.start,
            "trees": [tree.to_document() for tree in self.trees],
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Self:
        splits = SplitCandidates(
            np.array(document["cut_features"]),
            np.array(document["cut_thresholds"], float),
        )
        return cls(
            splits, document["start"], list(map(Tree.from_document, document["trees"]))
        )

    def _with_probability(self, df: DataFrame) -> DataFrame:
        log_odds = score_column(lambda matrix: self.log_odds(self.cuts.sides(matrix)))
        return df.withColumn("p1", sigmoid(log_odds))
