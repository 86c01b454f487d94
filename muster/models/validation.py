"""Cross-validate classifiers by accuracy on a shared set of folds."""

import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.models.base import Classifier, Model, TrainingSet
from muster.models.boosting import Booster, Run, fit_boosted_trees
from muster.models.cells import CellBlock, Cells
from muster.runtime.frames import union_all
from muster.runtime.parallel import run_concurrently

# Schema of the fields returned by ``FoldScores.summary``.
SCORE_SCHEMA = "fold_scores ARRAY<DOUBLE>, cv_mean DOUBLE, cv_std DOUBLE"


class FoldCount(NamedTuple):
    """Counts of rows, positive labels and correct predictions in one fold."""

    fold: int
    rows: int
    positives: int
    correct: int

    @property
    def accuracy(self) -> Fraction:
        """Accuracy as an exact fraction, so rounding errors cannot break ties between means."""
        return Fraction(self.correct, self.rows)


@dataclass(frozen=True)
class FoldScores:
    """Cross-validation results for the non-empty folds, in fold order."""

    folds: tuple[FoldCount, ...]

    @property
    def accuracies(self) -> list[float]:
        return [float(fold.accuracy) for fold in self.folds]

    @property
    def mean(self) -> float:
        return float(statistics.mean(fold.accuracy for fold in self.folds))

    @property
    def std(self) -> float:
        """The population standard deviation of the fold accuracies."""
        return statistics.pstdev(fold.accuracy for fold in self.folds)

    def summary(self) -> dict[str, object]:
        return {
            "fold_scores": self.accuracies,
            "cv_mean": self.mean,
            "cv_std": self.std,
        }


def predict_out_of_fold(training: TrainingSet, classifier: Classifier) -> DataFrame:
    """Score each training row with the model that was fitted without its fold."""
    models = training.models(classifier, training.each_fold)
    return union_all(
        model.transform(training.rows.filter(F.col("fold") == fold))
        for fold, model in enumerate(models)
    )


def compute_fold_scores(predictions: DataFrame, label: str) -> FoldScores:
    """Compute per-fold scores from out-of-fold predictions."""
    is_correct = F.col("predicted") == F.col(label)
    counts = predictions.groupBy("fold").agg(
        F.count("*"), F.sum(label), F.count_if(is_correct)
    )
    return FoldScores(tuple(FoldCount(*row) for row in sorted(counts.collect())))


def cross_validate(training: TrainingSet, classifier: Classifier) -> FoldScores:
    """Cross-validate a classifier, scoring per cell instead of per row if ``cell_bins`` is set."""
    if classifier.cell_bins is None:
        return compute_fold_scores(
            predict_out_of_fold(training, classifier), training.label
        )
    models = training.models(classifier, training.each_fold)
    cells = training.derived(Cells, classifier.cell_bins)
    correct_by_fold = cells.blocks.total(
        partial(_count_correct_by_fold, models)
    ).tolist()
    folds = enumerate(zip(cells.totals.tolist(), correct_by_fold, strict=True))
    counts = (
        FoldCount(fold, sum(totals), totals[1], correct)
        for fold, (totals, correct) in folds
    )
    return FoldScores(tuple(count for count in counts if count.rows))


def _count_correct_by_fold(models: Sequence[Model], block: CellBlock) -> np.ndarray:
    correct = np.zeros(len(models), np.int64)
    for fold, (model, counts) in enumerate(zip(models, block.counts, strict=True)):
        if len(nonempty_cells := np.flatnonzero(counts.any(axis=0))):
            predicted = model.p1_of(block.sides.of_rows(nonempty_cells)) > 0.5
            correct[fold] = counts[predicted.astype(int), nonempty_cells].sum(
                dtype=np.int64
            )
    return correct


def compare_classifiers(
    training: TrainingSet, classifiers: Mapping[str, Classifier]
) -> dict[str, FoldScores]:
    """Cross-validate classifiers concurrently and return their scores by name."""
    runs = [
        partial(cross_validate, training, classifier)
        for classifier in classifiers.values()
    ]
    return dict(zip(classifiers, run_concurrently(training.spark, runs), strict=True))


def select_best_model[K](scores: Mapping[K, FoldScores]) -> K:
    """Return the key with the highest mean accuracy, taking the first on a tie."""
    return max(scores, key=lambda candidate: scores[candidate].mean)


class CurvePoint(NamedTuple):
    """Mean log losses and held-out accuracy of a boosted model after a given number of trees."""

    trees: int
    train_loss: float
    held_loss: float
    held_accuracy: float


def compute_training_curve(
    training: TrainingSet, booster: Booster, fold: int, progress_dir: str | None = None
) -> list[CurvePoint]:
    """Fit with one fold held out, then evaluate after each tree in one pass over the cells."""
    held_out = training.each_fold[fold]
    [model] = fit_boosted_trees(training, [Run(booster, held_out)], progress_dir)
    cells = training.derived(Cells, booster.bins)

    def sum_metrics_by_tree(block: CellBlock) -> np.ndarray:
        train_counts = block.training_counts(held_out)
        val_counts = block.counts[fold]
        log_odds, sums = model.start, []
        for tree in model.trees:
            log_odds = log_odds + tree.evaluate(block.sides)
            losses = np.logaddexp(0, [log_odds, -log_odds])
            correct = block.count_correct(fold, log_odds > 0)
            sums.append(
                [np.vdot(train_counts, losses), np.vdot(val_counts, losses), correct]
            )
        return np.array(sums)

    num_train = cells.training_totals(held_out).sum()
    num_val = cells.totals[fold].sum()
    means = cells.blocks.total(sum_metrics_by_tree) / [num_train, num_val, num_val]
    return [
        CurvePoint(num_trees, *metrics)
        for num_trees, metrics in enumerate(means.tolist(), 1)
    ]
