"""Passenger preprocessing: field parsing, median imputation, binning and ticket groups."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions import text
from muster.functions.values import LabeledBins, to_indicator, map_values
from muster.operators.lookup import left_join_lookup
from muster.operators.quantiles import approximate_medians, exact_medians
from muster.runtime.parallel import run_concurrently
from muster.sources.schemas import ID

POPULATION_KEY = ("is_train", ID)

# Maps raw titles to title classes. Unlisted titles map to RARE_TITLE.
TITLE_CLASSES = {
    "Mr": "Mr",
    "Miss": "Miss",
    "Mrs": "Mrs",
    "Master": "Master",
    "Mlle": "Miss",
    "Ms": "Miss",
    "Mme": "Mrs",
}
RARE_TITLE = "Rare"

# Defaults for a missing embarkation port and for the deck when the cabin is missing.
DEFAULT_PORT = "S"
UNKNOWN_DECK = "U"

# Bins for family size and age (in years).
FAMILY_RANGES = LabeledBins((0, 1, 4, 20), ("alone", "small", "large"))
AGE_RANGES = LabeledBins(
    (0, 12, 18, 35, 60, 200), ("child", "teen", "adult", "mid", "senior")
)
BIN_LEVELS = {"family_bin": FAMILY_RANGES.names, "age_bin": AGE_RANGES.names}


def family_size() -> Column:
    """Return the number of relatives aboard plus the passenger, as a long to avoid overflow."""
    return F.col("sibsp").cast("long") + F.col("parch") + 1


def with_derived_columns(passengers: DataFrame) -> DataFrame:
    """Add all row-level derived columns. Spark prunes any that are unused."""
    return passengers.withColumns(_parsed_fields()).withColumns(
        _title_and_family_columns()
    )


@cache
def _parsed_fields() -> dict[str, Column]:
    name = F.col("full_name")
    ticket = F.col("ticket")
    cabin = F.col("cabin")
    return {
        "surname": text.extract_surname(name),
        "raw_title": text.extract_title(name),
        "ticket_prefix": text.remove_digits(ticket),
        "ticket_stem": text.extract_number_prefix(ticket),
        "is_male": to_indicator(F.col("sex") == "male"),
        "family_size": family_size().try_cast("int"),
        "is_alone": to_indicator(family_size() == 1),
        "has_cabin": to_indicator(cabin.isNotNull()),
        "deck": text.first_character(cabin, UNKNOWN_DECK),
        "embarked": F.coalesce("embarked", F.lit(DEFAULT_PORT)),
    }


@cache
def _title_and_family_columns() -> dict[str, Column]:
    return {
        "title": F.coalesce(
            map_values(F.col("raw_title"), TITLE_CLASSES), F.lit(RARE_TITLE)
        ),
        "family_key": text.composite_key(
            F.col("surname"), F.col("pclass"), F.col("ticket_stem")
        ),
    }


def median_ages(described: DataFrame) -> dict[str, float]:
    """Return the exact median age of each title class with at least one non-null age."""
    return {
        title: age
        for (title,), age in exact_medians(described, ["title"], "age").items()
    }


def median_fare(passengers: DataFrame) -> float | None:
    return exact_medians(passengers, [], "fare").get(())


def estimate_medians(described: DataFrame) -> DataFrame:
    """Approximate the medians in one scan: ``measure`` 'age' per title and 'fare' under 'all'."""
    unpivoted_df = described.selectExpr(
        "stack(2, 'age', title, age, 'fare', 'all', fare) AS (measure, title, value)"
    )
    return approximate_medians(unpivoted_df, ["measure", "title"], "value")


@dataclass(frozen=True)
class MedianImputer:
    """Imputes nulls with the exact median age per title class and the overall median fare."""

    age_by_title: Mapping[str, float]
    fare: float | None

    @classmethod
    def fit(cls, described: DataFrame) -> Self:
        tasks = [partial(median_ages, described), partial(median_fare, described)]
        return cls(*run_concurrently(described.sparkSession, tasks))

    def apply(self, described: DataFrame) -> DataFrame:
        """Impute null ages and fares. Values remain null if no median is available."""
        return described.withColumns(
            {
                "age": F.coalesce("age", map_values(F.col("title"), self.age_by_title)),
                "fare": F.coalesce("fare", F.lit(self.fare)),
            }
        )


def impute_ages(described: DataFrame) -> DataFrame:
    """Impute null ages with the input's median age per title class."""
    return MedianImputer(median_ages(described), fare=None).apply(described)


def impute_fares(passengers: DataFrame) -> DataFrame:
    """Impute null fares with the input's median fare."""
    return MedianImputer(age_by_title={}, fare=median_fare(passengers)).apply(
        passengers
    )


def with_bins(filled: DataFrame) -> DataFrame:
    return filled.withColumns(
        {
            "family_bin": FAMILY_RANGES.name_of(F.col("family_size")),
            "age_bin": AGE_RANGES.name_of(F.col("age")),
        }
    )


def count_shared_ticket_holders(passengers: DataFrame) -> DataFrame:
    """Count passengers per shared ticket as ``ticket_group``. Most tickets are not shared."""
    counts_df = passengers.groupBy("ticket").agg(F.count("*").alias("ticket_group"))
    return counts_df.filter(F.col("ticket").isNotNull() & (F.col("ticket_group") > 1))


def with_ticket_parties(
    filled: DataFrame, parties: DataFrame | None = None
) -> DataFrame:
    """Add ``ticket_group`` (row count per ticket) and ``fare_per`` (fare per passenger).

    Aggregating and joining back avoids the skew of a window, which would move a large ticket
    group into one partition. Pass precomputed ``count_shared_ticket_holders`` output as
    ``parties`` to skip the aggregation, which also supports streaming input.
    """
    parties = count_shared_ticket_holders(filled) if parties is None else parties
    if filled.isStreaming:
        joined_df = filled.join(parties, "ticket", "left")
    else:
        joined_df = left_join_lookup(filled, parties, "ticket", [ID])
    size = F.when(F.col("ticket").isNotNull(), F.coalesce("ticket_group", F.lit(1)))
    return joined_df.withColumns(
        {"ticket_group": size, "fare_per": F.col("fare") / size}
    )
