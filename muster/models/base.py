"""Base classes for classifiers and models, and their shared training set."""

import threading
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from muster.operators.folds import NUM_FOLDS, SEED, with_stratified_folds
from muster.operators.scaling import Scaler, compute_feature_moments
from muster.runtime.frames import to_matrix
from muster.runtime.shipping import ship_package
from muster.runtime.storage import materialize

FEATURES_COL = "features"

# The folds excluded from a fit.
HeldOutFolds = frozenset[int]
NO_FOLDS: HeldOutFolds = frozenset()


def score_column(score_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Return a column that applies ``score_fn`` to the feature matrix of each Arrow batch."""

    @F.arrow_udf(DoubleType())
    def model_score(features: pa.Array) -> pa.Array:
        return pa.array(score_fn(to_matrix(features)))

    return model_score(FEATURES_COL)


class Model(ABC):
    """A fitted classifier."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``p1``, the probability of label 1, and the 0/1 ``predicted`` label to every row."""
        ship_package(df.sparkSession)
        return self._with_probability(df).withColumn(
            "predicted", self._is_positive().cast("int")
        )

    @abstractmethod
    def _with_probability(self, df: DataFrame) -> DataFrame: ...

    def _is_positive(self) -> Column:
        return F.col("p1") > 0.5


class Classifier(ABC):
    """An estimator defined by its immutable hyperparameters."""

    @property
    def needs_folds(self) -> bool:
        """Whether fitting uses held-out folds internally, even when training on all rows."""
        return False

    @property
    def cell_bins(self) -> int | None:
        """The number of bins per feature if its models use only binned features, otherwise None."""
        return None

    def fit(self, df: DataFrame, label: str, keys: Sequence[str]) -> Model:
        """Fit on all rows, which must have unique ``keys``, a 0/1 ``label`` and ``features``."""
        build_training_set = TrainingSet.with_folds if self.needs_folds else TrainingSet
        with build_training_set(df, label, keys) as training:
            return training.fit(self)

    @abstractmethod
    def fit_each(
        self, training: "TrainingSet", held_out_sets: Sequence[HeldOutFolds]
    ) -> list[Model]:
        """Fit one model per set of held-out folds, on the remaining folds."""


class TrainingSet:
    """Materialized labelled rows with ``ARRAY<DOUBLE>`` ``features``, where null means missing.

    Caches fitted models and the data that learners derive from the rows, so model comparison,
    tuning and voting avoid recomputation. Exiting the ``with`` block releases the derived data;
    models and their predictions remain usable.
    """

    def __init__(
        self, df: DataFrame, label: str, keys: Sequence[str], folds: int = 1
    ) -> None:
        """If ``folds`` is greater than 1, ``df`` must already have a zero-based ``fold`` column."""
        self.spark = df.sparkSession
        self.rows = df if folds > 1 else df.withColumn("fold", F.lit(0))
        self.label = label
        self.keys = tuple(keys)
        self.folds = folds
        first_row = df.select(F.size(FEATURES_COL)).first()
        if first_row is None:
            raise ValueError("there are no labelled rows to learn from")
        self.width: int = first_row[0]
        ship_package(self.spark)
        self._models: dict[tuple[Classifier, HeldOutFolds], Model] = {}
        self._derived: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = defaultdict(threading.Lock)
        self._caches = ExitStack()

    @classmethod
    def with_folds(
        cls,
        df: DataFrame,
        label: str,
        keys: Sequence[str],
        folds: int = NUM_FOLDS,
        seed: int = SEED,
    ) -> Self:
        """Assign stratified folds and materialize rows partitioned by fold for cheap per-fold reads."""
        folds_df = with_stratified_folds(df, keys, label, folds, seed)
        return cls(
            materialize(folds_df, "folds", partition_by="fold"), label, keys, folds
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._caches.close()
        self._derived.clear()

    @property
    def checked_label(self) -> Column:
        """The label column, validated to fail the job on any value other than 0 or 1."""
        label = F.col(self.label)
        label_error = F.raise_error(
            f"{self.label} must be 0 or 1 on every training row"
        )
        return (
            F.when(label.isin(0, 1), label.cast("int"))
            .otherwise(label_error)
            .alias(self.label)
        )

    @property
    def each_fold(self) -> list[HeldOutFolds]:
        if self.folds < 2:
            raise ValueError(
                "this training set has no folds; build it with TrainingSet.with_folds"
            )
        return [frozenset({fold}) for fold in range(self.folds)]

    def fit(self, classifier: Classifier) -> Model:
        """Fit the classifier on all rows."""
        return self.models(classifier, [NO_FOLDS])[0]

    def fit_with_folds(self, classifier: Classifier) -> Model:
        """Like ``fit``, but also fit and cache the cross-validation models in the same passes."""
        return self.models(classifier, [NO_FOLDS, *self.each_fold])[0]

    def models(
        self, classifier: Classifier, held_out_sets: Sequence[HeldOutFolds]
    ) -> list[Model]:
        """Return one model per set of held-out folds, fitting only those not already cached."""
        with self._locks[classifier]:
            distinct = dict.fromkeys(held_out_sets)
            if missing := [
                held_out
                for held_out in distinct
                if (classifier, held_out) not in self._models
            ]:
                fitted = classifier.fit_each(self, missing)
                self.remember(classifier, dict(zip(missing, fitted, strict=True)))
        return [self._models[classifier, held_out] for held_out in held_out_sets]

    def remember(
        self, classifier: Classifier, models: Mapping[HeldOutFolds, Model]
    ) -> None:
        self._models.update(
            {(classifier, held_out): model for held_out, model in models.items()}
        )

    def scaler(self, held_out: HeldOutFolds) -> Scaler:
        """Return a scaler fitted without the held-out folds. All scalers share one pass."""
        moments = self.derived(_moments_by_fold)
        return Scaler.pool(
            (row for row in moments if row.fold not in held_out), self.width
        )

    def derived[T](self, build: Callable[..., T], *args: Hashable) -> T:
        """Return ``build(self, *args)``, cached across all learners and released on exit."""
        key = (build, args)
        with self._locks[key]:
            if key not in self._derived:
                self._derived[key] = result = build(self, *args)
                if isinstance(result, AbstractContextManager):
                    self._caches.enter_context(result)
        return self._derived[key]


def _moments_by_fold(training: TrainingSet) -> list[Row]:
    moments = compute_feature_moments(
        training.rows, FEATURES_COL, by=["fold"]
    ).collect()
    return sorted(moments, key=lambda row: row.fold)
