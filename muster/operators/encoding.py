"""One-hot encoding with fixed levels, so all tables get the same features in the same order."""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each encoded row holds one number per level, so cap cardinality to keep free-text columns from
# exhausting memory.
MAX_LEVELS_CONF_KEY = "spark.muster.maxLevels"
MAX_LEVELS = 100_000


def unpivot_levels(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns into one ``(feature, level)`` row per non-null value."""
    return df.unpivot(list(keep), list(columns), "feature", "level").dropna(
        subset="level"
    )


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder with ordered levels per column. Each column's first level is dropped."""

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit an encoder on the distinct non-null values of each column."""
        pairs = (
            unpivot_levels(df, columns)
            .distinct()
            .take(_get_max_levels(df.sparkSession) + 1)
        )
        return cls.of(df.sparkSession, columns, pairs)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        columns: Sequence[str],
        pairs: Collection[tuple[str, str]],
    ) -> Self:
        """Build an encoder from ``(column, level)`` pairs, sorting levels by code point.

        Raises ``ValueError`` rather than truncating if the level limit is exceeded.
        """
        if len(pairs) > _get_max_levels(spark):
            raise ValueError(
                f"{', '.join(columns)} hold more levels than {MAX_LEVELS_CONF_KEY}"
            )
        return cls(
            {
                name: sorted(level for col, level in pairs if col == name)
                for name in columns
            }
        )

    def with_declared(self, levels: Mapping[str, Sequence[str]]) -> Self:
        """Append columns with predefined levels in the given order, even if absent from the data."""
        return type(self)(
            {**self.levels, **{name: list(vals) for name, vals in levels.items()}}
        )

    @property
    def names(self) -> list[str]:
        return [f"{column}_{level}" for column, level in self._indicated()]

    def indicators(self) -> Column:
        """Return a 0/1 array in the order of ``names``; null and unseen values encode as zeros."""
        return F.concat(
            *(_one_hot_encode(name, vals[1:]) for name, vals in self.levels.items())
        )

    @property
    def columns(self) -> list[str]:
        """The source column of each indicator."""
        return [column for column, _ in self._indicated()]

    def _indicated(self) -> list[tuple[str, str]]:
        return [
            (column, level)
            for column, vals in self.levels.items()
            for level in vals[1:]
        ]


def _one_hot_encode(column: str, levels: Sequence[str]) -> Column:
    """Encode by position lookup, so the expression does not grow with the number of levels."""
    level_array = F.from_json(F.lit(json.dumps(levels)), "array<string>")
    position = F.coalesce(
        F.array_position(level_array, F.col(column)).cast("int"), F.lit(0)
    )
    zeros = F.array_repeat(F.lit(0), len(levels))
    # This array is constant, so the slice is the only per-row allocation.
    template = F.concat(zeros, F.array(F.lit(1)), zeros)
    return F.slice(template, len(levels) + 2 - position, len(levels))


def _get_max_levels(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_LEVELS_CONF_KEY, str(MAX_LEVELS)))
