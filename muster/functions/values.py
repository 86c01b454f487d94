"""Column expressions for indicators, lookups, binning and proportions."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 otherwise."""
    return is_true(condition).cast("int")


def map_values(key: Column, lookup: Mapping[Any, Any]) -> Column:
    """Look up the key in a small literal map, returning null if it is not found."""
    if not lookup:
        return F.lit(None)
    entries = [F.lit(part) for entry in lookup.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), key)


def to_double_literal(value: float) -> str:
    """Format a double as a SQL expression without losing precision. Supports infinity."""
    return f"double('{value!r}')"


def share(condition: Column) -> Column:
    """Aggregate to the fraction of rows where the condition is true, ignoring nulls."""
    return F.avg(condition.cast("int"))


def majority_vote(positive_votes: Column, total_votes: Column) -> Column:
    """Return 1 for a strict positive majority, otherwise 0, or null if there are no votes."""
    return F.when(total_votes > 0, (2 * positive_votes > total_votes).cast("int"))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


@dataclass(frozen=True)
class LabeledBins:
    """Contiguous labelled bins with exclusive lower bounds and inclusive upper bounds."""

    bounds: tuple[float, ...]
    names: tuple[str, ...]

    def name_of(self, value: Column) -> Column:
        """Return the value's bin label, or null if the value is null or out of range."""
        bin_label = F.when(value <= self.bounds[0], None)
        for upper, name in zip(self.bounds[1:], self.names, strict=True):
            bin_label = bin_label.when(value <= upper, name)
        return bin_label
