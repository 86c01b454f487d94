"""Build the three numeric feature tables used to train the classifiers."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.operators.encoding import OneHot
from muster.operators.population import split_train_test
from muster.operators.quantiles import exact_medians
from muster.plans.passengers import (
    BIN_LEVELS,
    MedianImputer,
    with_derived_columns,
    with_bins,
    with_ticket_parties,
)
from muster.runtime.storage import materialize, write_json, write_table
from muster.sources.schemas import ID, LABEL


@dataclass(frozen=True)
class FeatureSet:
    """The numeric and one-hot encoded input columns of a model."""

    name: str
    plain: tuple[str, ...]
    categorical: tuple[str, ...]
    levels_from_training_only: bool = False
    binned: bool = False

    @property
    def has_parties(self) -> bool:
        return "ticket_group" in self.plain

    @property
    def level_sources(self) -> list[tuple[str, str]]:
        """Each categorical column, with the SQL predicate for the rows its levels are fitted on."""
        predicate = "is_train" if self.levels_from_training_only else "true"
        return [(name, predicate) for name in self.categorical]


BASIC = FeatureSet(
    "features_basic",
    ("pclass", "is_male", "age", "fare", "family_size", "is_alone", "has_cabin"),
    ("embarked", "title"),
    levels_from_training_only=True,
)
GROUPED = FeatureSet(
    "features_grouped",
    (
        "pclass",
        "is_male",
        "age",
        "fare_per",
        "family_size",
        "is_alone",
        "has_cabin",
        "ticket_group",
    ),
    ("embarked", "title", "deck"),
)
BINNED = replace(GROUPED, name="features_binned", binned=True)
FEATURE_SETS = {
    feature_set.name: feature_set for feature_set in (BASIC, GROUPED, BINNED)
}


@dataclass(frozen=True)
class FeatureEncoder:
    """A feature set with fitted medians and category levels. Fitting never uses the labels."""

    feature_set: FeatureSet
    fills: MedianImputer
    one_hot: OneHot

    @classmethod
    def fit(cls, feature_set: FeatureSet, population: DataFrame) -> Self:
        return cls.fit_each([feature_set], population)[0]

    @classmethod
    def fit_each(
        cls, feature_sets: Sequence[FeatureSet], population: DataFrame
    ) -> list[Self]:
        """Fit one encoder per feature set, computing medians and levels in shared scans.

        Each level is treated as a group with a constant value, so the median scans also find it.
        """
        sources = list(
            dict.fromkeys(source for fs in feature_sets for source in fs.level_sources)
        )
        stack_rows = [
            "'age', title, age",
            "'fare', '', fare",
            *(
                f"'{i}', {name}, if({predicate}, 1D, NULL)"
                for i, (name, predicate) in enumerate(sources)
            ),
        ]
        stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (measure, level, value)"
        unpivoted = with_derived_columns(population).selectExpr(stack_expr)
        medians = exact_medians(unpivoted, ["measure", "level"], "value")
        age_medians = {
            title: age for (measure, title), age in medians.items() if measure == "age"
        }
        imputer = MedianImputer(age_medians, medians.get(("fare", "")))
        observed = [
            (sources[int(measure)], level)
            for measure, level in medians
            if measure.isdigit()
        ]

        def build_encoder(fs: FeatureSet) -> Self:
            levels = [
                (source[0], level)
                for source, level in observed
                if source in fs.level_sources
            ]
            one_hot = OneHot.of(population.sparkSession, fs.categorical, levels)
            return cls(
                fs, imputer, one_hot.with_declared(BIN_LEVELS if fs.binned else {})
            )

        return list(map(build_encoder, feature_sets))

    @property
    def names(self) -> list[str]:
        return [*self.feature_set.plain, *self.one_hot.names]

    @property
    def positions(self) -> dict[str, list[int]]:
        """Indices in ``names`` of each numeric feature and each categorical feature's indicators."""
        source_cols = [*self.feature_set.plain, *self.one_hot.columns]
        features = [*self.feature_set.plain, *self.one_hot.levels]
        return {
            name: [i for i, col in enumerate(source_cols) if col == name]
            for name in features
        }

    def encode(
        self,
        passengers: DataFrame,
        keep: Sequence[str],
        ticket_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Return the ``keep`` columns, the numeric features and the one-hot ``indicators`` array.

        If omitted, ``ticket_counts`` is computed from ``passengers``. Feature sets without ticket
        counts encode each row independently, so they also work on streaming DataFrames.
        """
        return self.indicate(self.categorize(passengers, keep, ticket_counts), keep)

    def categorize(
        self,
        passengers: DataFrame,
        keep: Sequence[str],
        ticket_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Derive features, leaving categorical columns unencoded (first step of ``encode``)."""
        df = _prepare_source_columns(
            passengers, [self.feature_set], self.fills, ticket_counts
        )
        return df.select(
            *dict.fromkeys([*keep, *self.feature_set.plain, *self.one_hot.levels])
        )

    def indicate(self, categorized: DataFrame, keep: Sequence[str]) -> DataFrame:
        """One-hot encode the categorical columns row by row (second step of ``encode``)."""
        indicators = self.one_hot.indicators().alias("indicators")
        return categorized.select(*keep, *self.feature_set.plain, indicators)

    def assemble(self, encoded: DataFrame) -> DataFrame:
        """Assemble the encoded columns into one ``features`` array, in the order of ``names``."""
        features = self.vector(F.col("indicators"))
        return encoded.withColumn("features", features).drop(
            *self.feature_set.plain, "indicators"
        )

    def vector(self, indicators: Column | None = None) -> Column:
        """Build the feature array, encoding the categorical columns if ``indicators`` is omitted."""
        indicators = self.one_hot.indicators() if indicators is None else indicators
        parts = (F.array(*self.feature_set.plain), indicators)
        return F.concat(*(part.cast("array<double>") for part in parts))

    def to_document(self) -> dict[str, Any]:
        return {
            "feature_set": self.feature_set.name,
            "names": self.names,
            "fills": asdict(self.fills),
            "levels": self.one_hot.levels,
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Self:
        feature_set = FEATURE_SETS[document["feature_set"]]
        return cls(
            feature_set, MedianImputer(**document["fills"]), OneHot(document["levels"])
        )


@dataclass(frozen=True)
class FeatureTable:
    """A population's materialized features and the encoder that produced them."""

    encoder: FeatureEncoder
    rows: DataFrame

    @property
    def vectors(self) -> DataFrame:
        return self.encoder.assemble(self.rows)

    def train_and_test(self) -> tuple[DataFrame, DataFrame]:
        return split_train_test(self.vectors, LABEL)


def build_features(
    population: DataFrame,
    feature_set: FeatureSet,
    output: str | None = None,
    keys: Sequence[str] = (ID,),
) -> FeatureTable:
    """Encode a population once for reuse across models.

    If ``output`` is set, writes the ``features`` table to that directory and the ordered feature
    names to ``features.json``. Otherwise the table is materialized in scratch space before one-hot
    encoding, because computing the indicators on read is cheaper than writing them.
    """
    encoder = FeatureEncoder.fit(feature_set, population)
    keep = ["is_train", *keys, LABEL]
    if output is None:
        categorized = materialize(encoder.categorize(population, keep), "features")
        return FeatureTable(encoder, encoder.indicate(categorized, keep))
    encoded = write_table(encoder.encode(population, keep), f"{output}/features")
    write_json(
        encoded.sparkSession, f"{output}/features.json", encoder.to_document(), indent=2
    )
    return FeatureTable(encoder, encoded)


def build_shared_features(
    population: DataFrame, feature_sets: Sequence[FeatureSet]
) -> tuple[list[FeatureEncoder], DataFrame]:
    """Like ``build_features``, but share medians, levels and ticket counts across feature sets.

    Returns the encoders and one materialized table from which each can build its ``vector``.
    """
    encoders = FeatureEncoder.fit_each(feature_sets, population)
    df = _prepare_source_columns(population, feature_sets, encoders[0].fills)
    columns = dict.fromkeys(
        name for fs in feature_sets for name in (*fs.plain, *fs.categorical)
    )
    bin_cols = BIN_LEVELS if any(fs.binned for fs in feature_sets) else ()
    return encoders, materialize(
        df.select("is_train", ID, LABEL, *columns, *bin_cols), "features"
    )


def _prepare_source_columns(
    passengers: DataFrame,
    feature_sets: Sequence[FeatureSet],
    fills: MedianImputer,
    ticket_counts: DataFrame | None = None,
) -> DataFrame:
    df = fills.apply(with_derived_columns(passengers))
    if any(fs.has_parties for fs in feature_sets):
        df = with_ticket_parties(df, ticket_counts)
    return with_bins(df) if any(fs.binned for fs in feature_sets) else df
