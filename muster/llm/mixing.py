"""Mix sources to target weights, where a document may belong to several sources.

Word counts are aggregated by source pattern (a document's set of sources), and a min-cost flow
allocates them to the source quotas with minimal repetition. Each pattern's documents then get
cumulative word offsets in a seeded order, repeated once per epoch. Each copy of a document is
assigned to the source whose offset range contains its midpoint.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.documents import (
    SEED,
    WHITE_SPACE,
    row_key,
    select_rows_by_key,
    text_or_empty,
)
from muster.llm.flow import (
    SourcePattern,
    Source,
    allocate_capped_targets,
    solve_min_cost_flow,
)
from muster.operators.running import with_running_totals
from muster.runtime.frames import create_small_dataframe
from muster.runtime.storage import materialize, release

MAX_EPOCHS = 3
MAX_PATTERNS = 200_000

# Weights by source, or a function that computes them from the sources in code point order.
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

QUOTA_SCHEMA = "source STRING, source_size BIGINT, target DOUBLE, routed BIGINT"
SOURCE_RANGE_SCHEMA = (
    "pattern STRING, words BIGINT, stretches ARRAY<STRUCT<source: STRING, end: BIGINT>>"
)


class MixPlan(NamedTuple):
    """A sampling plan with one ``draws`` row per input row and one ``quotas`` row per source.

    ``draws`` has ``row``, ``doc_id``, ``sources``, ``size`` (in words) and ``drawn_for`` (the
    source of each sampled copy). ``quotas`` has ``source``, ``source_size``, ``target`` and the
    ``routed`` word count, which falls short only if overlapping sources request more than exists.
    """

    draws: DataFrame
    quotas: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the planned rows with all their columns, repeated once per sampled copy."""
        copy_counts = self.draws.groupBy("row").agg(
            F.sum(F.size("drawn_for")).alias("copies")
        )
        return select_rows_by_key(docs, copy_counts)


def plan_mix(
    docs: DataFrame,
    sources: Column,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    max_patterns: int = MAX_PATTERNS,
) -> MixPlan:
    """Plan a sample of ``fraction`` of all words, weighted by each document's ``sources`` array.

    A document is sampled at most ``max_epochs`` times, and a source's shortfall is redistributed
    to the others. Documents are never split, so a source's allocation from each pattern may be off
    by up to one document.

    Null is a valid source and sorts last. Documents without words or sources, and sources without
    a weight, are not sampled. Duplicate rows count as separate documents. The flow is solved on
    the driver, so more than ``max_patterns`` distinct source patterns raises ``ValueError``.
    """
    distinct_sources = F.array_sort(F.array_distinct(sources.cast("array<string>")))
    doc_sizes = docs.select(
        row_key(docs).alias("row"),
        F.coalesce(F.to_json(distinct_sources), F.lit("[]")).alias("pattern"),
        F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+"))
        .cast("long")
        .alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    totals = sorted(
        doc_sizes.groupBy("pattern").sum("size").limit(max_patterns + 1).collect()
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"over {max_patterns} sets of sources; merge some or raise max_patterns"
        )
    pattern_sizes = {
        tuple(json.loads(pattern)): word_count for pattern, word_count in totals
    }
    quotas, source_ranges = _solve_allocation(
        pattern_sizes, weights, fraction, max_epochs
    )

    with_sort_key = doc_sizes.withColumn("lot", F.xxhash64(F.lit(seed), "row"))
    offsets = with_running_totals(
        with_sort_key, ["pattern"], ["lot", "row"], end=F.col("size")
    )
    release(doc_sizes)
    spark = docs.sparkSession
    range_lookup = create_small_dataframe(
        spark,
        ((*total, ranges) for total, ranges in zip(totals, source_ranges)),
        SOURCE_RANGE_SCHEMA,
    )
    draws = offsets.join(F.broadcast(range_lookup), "pattern").select(
        "row",
        "row.doc_id",
        F.from_json("pattern", "array<string>").alias("sources"),
        "size",
        _assigned_sources(max_epochs).alias("drawn_for"),
    )
    return MixPlan(
        draws, F.broadcast(create_small_dataframe(spark, quotas, QUOTA_SCHEMA))
    )


def _solve_allocation(
    sizes: Mapping[SourcePattern, int],
    weights: Weights,
    fraction: float,
    max_epochs: int,
) -> tuple[list[tuple], list[list[tuple[Source, int]]]]:
    """Return the ``MixPlan.quotas`` rows and, per pattern, the end offset of each source range."""
    source_sizes: Counter[Source] = Counter()
    for pattern, word_count in sizes.items():
        source_sizes.update(dict.fromkeys(pattern, word_count))
    names = sorted(source_sizes, key=lambda source: (source is None, source))
    source_weights = weights(names) if callable(weights) else weights
    caps = {source: max_epochs * source_sizes[source] for source in names}
    budget = fraction * sum(sizes.values())
    targets = allocate_capped_targets(
        {source: source_weights.get(source, 0) for source in names}, caps, budget
    )
    flow = solve_min_cost_flow(
        sizes, {source: round(target) for source, target in targets.items()}, max_epochs
    )
    quotas = [
        (name, source_sizes[name], float(targets[name]), flow[name].total())
        for name in names
    ]
    end_offsets = (
        accumulate(flow[source][pattern] for source in pattern) for pattern in sizes
    )
    return quotas, [
        list(zip(pattern, ends)) for pattern, ends in zip(sizes, end_offsets)
    ]


def _assigned_sources(max_epochs: int) -> Column:
    def find_source_range(epoch: Column) -> Column:
        twice_midpoint = 2 * (epoch * F.col("words") + F.col("end")) - F.col("size")
        return F.get(F.filter("stretches", lambda r: twice_midpoint < 2 * r.end), 0)

    source_ranges = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)), find_source_range
    )
    return F.filter(source_ranges, lambda r: r.isNotNull() & (F.col("size") > 0))[
        "source"
    ]
