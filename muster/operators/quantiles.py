"""Exact medians and quantile edges without sorting values or collecting a group in one task.

Spark's ``median`` keeps all distinct values of a group in one aggregation buffer. Here the first
scan builds a logarithmic histogram with map-side aggregation, and each further scan refines only
the few relevant buckets at about 1,000 times the resolution. This usually takes one or two scans
and at most five, and only bucket counts are shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from statistics import mean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000
MAX_BUCKETS = 1_000_000

# Buckets per natural-log unit in each scan. A final scan groups by exact value.
RESOLUTIONS = (2.0**7, 2.0**17, 2.0**27, 2.0**37)

Group = tuple


class ValueBucket(NamedTuple):
    """The minimum value, maximum value, row count and ID of a histogram bucket."""

    low: float
    high: float
    rows: int
    bucket: int


def compute_value_buckets(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    needs_detail: Callable[[Sequence[ValueBucket]], Iterable[ValueBucket]],
) -> dict[Group, list[ValueBucket]]:
    """Return each group's histogram buckets in ascending order, ignoring null values and keys.

    Buckets selected by ``needs_detail`` are refined until each holds one distinct value. Groups may
    be of any size but must be few: a scan that exceeds ``MAX_BUCKETS`` raises ``ValueError``.
    """
    rows = rows.dropna(subset=[*keys, value])
    log_value = F.log(F.abs(value))
    histograms: dict[Group, list[ValueBucket]] = defaultdict(list)
    for bucket_key in [
        *(F.rint(log_value * scale) for scale in RESOLUTIONS),
        F.col(value),
    ]:
        rows = rows.select(
            *keys, value, F.signum(value).alias("_sign"), bucket_key.alias("_place")
        )
        bucket_id = F.xxhash64(*keys, "_sign", "_place")
        counts = rows.groupBy(*keys, "_sign", "_place").agg(
            F.struct(F.min(value), F.max(value), F.count("*"), bucket_id).alias("span")
        )
        collected = counts.select(*keys, "span").take(MAX_BUCKETS + 1)
        if len(collected) > MAX_BUCKETS:
            raise ValueError(
                f"{', '.join(keys)} make too many groups for exact quantiles"
            )
        new_spans = [(tuple(group), ValueBucket(*span)) for *group, span in collected]
        for group, span in new_spans:
            histograms[group].append(span)
        selected = (
            span
            for spans in histograms.values()
            for span in needs_detail(sorted(spans))
        )
        ids_to_refine = {span.bucket for span in selected if span.low < span.high}
        if not ids_to_refine:
            break
        rows = rows.filter(bucket_id.isin(ids_to_refine))
        for group, span in new_spans:
            if span.bucket in ids_to_refine:
                histograms[group].remove(span)
    return {group: sorted(spans) for group, spans in sorted(histograms.items())}


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value: str
) -> dict[Group, float]:
    """Return the median of each group with non-null values; even counts average the middle two."""
    histograms = compute_value_buckets(
        rows, keys, value, needs_detail=_find_median_buckets
    )
    return {
        group: mean(span.low for span in _find_median_buckets(spans))
        for group, spans in histograms.items()
    }


def approximate_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each group's non-null count (``known``) and single-pass median ``estimate``."""
    return rows.groupBy(*keys).agg(
        F.count(value).alias("known"),
        F.percentile_approx(value, 0.5, SKETCH_ACCURACY).alias("estimate"),
    )


def compute_bin_edges(
    rows: DataFrame, keys: Sequence[str], value: str, max_bins: int
) -> dict[Group, list[float]]:
    """Return the upper edges of up to ``max_bins`` roughly equal-frequency bins per group.

    The maximum is included. A group with at most ``max_bins`` distinct values uses each as an edge.
    Unlike a quantile sketch, the result does not depend on partition merge order.
    """

    def select_buckets_to_refine(spans: Sequence[ValueBucket]) -> list[ValueBucket]:
        total = sum(span.rows for span in spans)
        return [
            span
            for span in spans
            if len(spans) <= max_bins or span.rows * max_bins > 2 * total
        ]

    def get_edges(spans: Sequence[ValueBucket]) -> list[float]:
        return [
            span.high
            for span, start, end, total in _iter_cumulative_counts(spans)
            if len(spans) <= max_bins
            or end * max_bins // total > start * max_bins // total
        ]

    histograms = compute_value_buckets(rows, keys, value, select_buckets_to_refine)
    return {group: get_edges(spans) for group, spans in histograms.items()}


def _iter_cumulative_counts(
    spans: Sequence[ValueBucket],
) -> Iterator[tuple[ValueBucket, int, int, int]]:
    """Yield each bucket, the cumulative row counts at its start and end, and the total count."""
    ends = list(accumulate(span.rows for span in spans))
    return (
        (span, end - span.rows, end, ends[-1])
        for span, end in zip(spans, ends, strict=True)
    )


def _find_median_buckets(spans: Sequence[ValueBucket]) -> list[ValueBucket]:
    cumulative = _iter_cumulative_counts(spans)
    return [
        span for span, start, end, total in cumulative if 2 * start <= total <= 2 * end
    ]
