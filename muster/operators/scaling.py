"""Standardize an array column of features by mean and population standard deviation.

MLlib's ``StandardScaler`` is unsuitable: it uses the sample standard deviation and rejects nulls.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from muster.functions.values import to_double_literal


def explode_features(
    df: DataFrame, features_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode the array column into one ``(position, value)`` row per element."""
    return df.select(*keep, F.posexplode(features_col).alias("position", "value"))


def compute_feature_moments(
    df: DataFrame, features_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute feature moments per group. Any set of groups can be pooled into a scaler."""
    return (
        explode_features(df, features_col, by)
        .groupBy(*by, "position")
        .agg(
            F.count("*").alias("rows"),
            F.count("value").alias("known"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )


@dataclass(frozen=True)
class FeatureStats:
    """Row count, non-null count, mean and population standard deviation of one feature."""

    rows: int
    known: int
    mean: float
    deviation: float

    @classmethod
    def pool(cls, moments: Sequence[Row]) -> Self:
        row_count = sum(part.rows for part in moments)
        parts = [part for part in moments if part.known]
        if not parts:
            return cls(row_count, 0, 0.0, 0.0)
        non_null_count = sum(part.known for part in parts)
        if min(part.low for part in parts) == max(part.high for part in parts):
            return cls(row_count, non_null_count, parts[0].low, 0.0)
        mean = sum(part.known * part.mean for part in parts) / non_null_count
        sum_squares = sum(
            part.known * (part.variance + (part.mean - mean) ** 2) for part in parts
        )
        return cls(
            row_count, non_null_count, mean, (sum_squares / non_null_count) ** 0.5
        )

    @property
    def scale(self) -> float:
        """The scaling divisor: the standard deviation, or 1 for a constant feature."""
        return self.deviation or 1.0

    def scaled(self, value_expr: str) -> Column:
        """Standardize the SQL expression ``value_expr``."""
        centred = f"{value_expr} - {to_double_literal(self.mean)}"
        return F.expr(f"coalesce(({centred}) / {to_double_literal(self.scale)}, 0D)")


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler. Missing values become 0, the mean after scaling."""

    features: tuple[FeatureStats, ...]

    @classmethod
    def fit(cls, df: DataFrame, features_col: str, num_features: int) -> Self:
        return cls.pool(
            compute_feature_moments(df, features_col).collect(), num_features
        )

    @classmethod
    def pool(cls, moments: Iterable[Row], num_features: int) -> Self:
        """Build a scaler by pooling rows from ``compute_feature_moments``."""
        by_position = [[] for _ in range(num_features)]
        for part in moments:
            by_position[part.position].append(part)
        return cls(tuple(map(FeatureStats.pool, by_position)))

    @property
    def scaled_variance(self) -> float:
        """The overall variance of the fitted data after scaling, across all rows and features."""
        non_constant = (stats for stats in self.features if stats.deviation)
        return sum(stats.known / stats.rows for stats in non_constant) / len(
            self.features
        )

    def scaled(self, features_col: str) -> Column:
        """Scale the array column element-wise, avoiding ``transform``, which lacks codegen."""
        return F.array(
            *(
                stats.scaled(f"{features_col}[{i}]")
                for i, stats in enumerate(self.features)
            )
        )

    def scaled_matrix(self, matrix: np.ndarray) -> np.ndarray:
        """Like ``scaled``, but for a NumPy batch inside a task, where NaN marks a missing value."""
        means, scales = self._means_and_scales
        scaled = matrix - means
        scaled /= scales
        scaled[np.isnan(matrix)] = 0.0
        return scaled

    @cached_property
    def _means_and_scales(self) -> np.ndarray:
        return np.array([(stats.mean, stats.scale) for stats in self.features]).T.copy()
