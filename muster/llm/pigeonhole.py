"""Link all 64-bit fingerprints within a Hamming distance using the general pigeonhole principle.

The bits are split into m partitions, each with a threshold of at least -1. If the thresholds sum to
``distance - m + 1``, any two fingerprints within ``distance`` are within the threshold on at least
one partition (Qin et al. 2018). Thresholds are chosen per fingerprint to minimize estimated cost:
a larger search radius where its bit pattern is rare, and -1 (skip the partition) where it is common.
The estimates affect only performance; the search is exact.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm.arrays import run_starts, sum_counts
from muster.llm.components import build_spanning_forest
from muster.operators.lookup import left_join_lookup

BITS = 64
HISTOGRAM_BITS = 16

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 32

TILE_SIZE = 512
TILES_PER_SALT = 2_000
PROBES_PER_STEP = 2**19
LINKS_PER_STEP = 2**19
TILE_SCHEMA = "bucket BIGINT, members ARRAY<BIGINT>, in_all BIGINT, in_any BIGINT"


def find_hamming_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return ``node``, ``parent`` edges that transitively connect all pairs within ``distance``.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values, ideally sorted.
    Bucket members are shuffled in tiles of bounded size. Tile pairs are pruned with a lower bound
    on their distance, computed from the bits that are constant within each tile. Each task reduces
    its verified pairs to a spanning forest.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    values = fingerprints.select("fingerprint")
    plan = values.sparkSession.sparkContext.broadcast(fit_search_plan(values, distance))

    def to_tiles(
        batches: Iterator[pa.RecordBatch], probing: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.value.tiles(
                np.sort(batch["fingerprint"].to_numpy()), probing
            )

    probes = values.mapInArrow(partial(to_tiles, probing=True), TILE_SCHEMA)
    index = values.mapInArrow(partial(to_tiles, probing=False), TILE_SCHEMA)
    index = index.toDF("bucket", "found", "found_in_all", "found_in_any")
    distance_lower_bound = F.expr(
        "bit_count((in_all & ~found_in_any) | (found_in_all & ~in_any))"
    )
    return (
        left_join_lookup(probes, index, "bucket", ["members"], TILES_PER_SALT)
        .filter(
            (distance_lower_bound <= distance)
            & (F.array_min("found") < F.array_max("members"))
        )
        .select("members", "found")
        .repartition("members", "found")
        .mapInArrow(partial(_verify_candidates, distance), "node BIGINT, parent BIGINT")
    )


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and the fixed-size histograms used to estimate candidate counts.

    ``nearby[p][s][d, v]`` is the fraction of all fingerprints whose section ``s`` of partition
    ``p`` differs from the value ``v`` in exactly ``d`` bits.
    """

    distance: int
    size: int
    partitions: Sequence[np.ndarray]
    nearby: Sequence[Sequence[np.ndarray]]

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate search costs, indexed by partition, threshold + 1 and fingerprint."""
        costs = np.zeros((len(self.partitions), self.distance + 2, len(bits)))
        for cost, partition, tables in zip(
            costs, self.partitions, self.nearby, strict=True
        ):
            pmf = np.eye(self.distance + 1, 1)
            for section, table in zip(
                _split_into_sections(partition), tables, strict=True
            ):
                section_pmf = table[:, _project_bits(bits, section)]
                pmf = np.array(
                    [
                        (pmf[: d + 1] * section_pmf[d::-1]).sum(0)
                        for d in range(len(section_pmf))
                    ]
                )
            probes = [
                _hamming_ball_size(len(partition), radius)
                for radius in range(self.distance + 1)
            ]
            cost[1:] = (
                self.size * pmf.cumsum(0)
                + PROBE_COST * np.array(probes, float)[:, None]
            )
        return costs

    def tiles(
        self, fingerprints: np.ndarray, probing: bool
    ) -> Iterator[pa.RecordBatch]:
        """Tile sorted fingerprints by probed bucket if ``probing``, otherwise by index bucket."""
        bits = _bits(fingerprints)
        zero_thresholds = np.zeros((len(self.partitions), len(bits)), int)
        thresholds = (
            allocate_thresholds(self.costs(bits)) if probing else zero_thresholds
        )
        for partition_idx, partition in enumerate(self.partitions):
            buckets = _project_bits(bits, partition) | partition_idx << BITS // 2
            for radius in set(thresholds[partition_idx].tolist()) - {-1}:
                masks = _hamming_ball(len(partition), radius)
                rows = np.flatnonzero(thresholds[partition_idx] == radius)
                num_chunks = min(
                    math.ceil(len(rows) * len(masks) / PROBES_PER_STEP), len(rows)
                )
                for chunk in np.array_split(rows, num_chunks):
                    probe_buckets = (buckets[chunk, None] ^ masks).ravel()
                    yield _build_tiles(
                        probe_buckets, fingerprints[chunk].repeat(len(masks))
                    )


def fit_search_plan(fingerprints: DataFrame, distance: int) -> SearchPlan:
    """Partition the bits and build each partition's histograms over all fingerprints."""

    def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
        bits = _bits(batch["fingerprint"].to_numpy()).astype(float)
        return np.append(bits.T @ bits, len(bits)).astype(np.int64)

    *pair_counts, row_count = sum_counts(
        fingerprints, count_bit_pairs, BITS**2 + 1
    ).tolist()
    cooccurrence = np.reshape(pair_counts, (BITS, BITS)) / max(row_count, 1)
    partitions = group_correlated_bits(
        cooccurrence, choose_partition_count(row_count, distance)
    )
    sections = [
        section
        for partition in partitions
        for section in _split_into_sections(partition)
    ]
    ends = np.cumsum([2 ** len(section) for section in sections])

    def count_section_values(batch: pa.RecordBatch) -> np.ndarray:
        bits = _bits(batch["fingerprint"].to_numpy())
        counts = [
            np.bincount(_project_bits(bits, s), minlength=2 ** len(s)) for s in sections
        ]
        return np.concatenate(counts)

    histograms = iter(
        np.split(
            sum_counts(fingerprints, count_section_values, ends[-1])
            / max(row_count, 1),
            ends,
        )
    )
    distance_tables = [
        [
            _tabulate_by_distance(next(histograms), distance)
            for _ in _split_into_sections(p)
        ]
        for p in partitions
    ]
    return SearchPlan(distance, row_count, partitions, distance_tables)


def choose_partition_count(row_count: int, distance: int) -> int:
    """Choose the bit partition count; larger inputs get fewer, wider ones to keep buckets small."""

    def estimate_uniform_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        radii = ((distance - i) // num_partitions for i in range(num_partitions))
        return sum(_hamming_ball_size(width, radius) for radius in radii) * (
            PROBE_COST + row_count / 2**width
        )

    return min(range(2, max(distance, 1) + 2), key=estimate_uniform_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    """Greedily group correlated bits into partitions, given their pairwise co-occurrence rates.

    This concentrates data skew in a few partitions, which threshold allocation can then skip.
    """
    means = cooccurrence.diagonal()
    std_products = np.sqrt(np.outer(means * (1 - means), means * (1 - means)))
    abs_cov = np.abs(cooccurrence - np.outer(means, means))
    abs_corr = np.divide(
        abs_cov, std_products, out=np.ones_like(std_products), where=std_products > 0
    )
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(num_partitions, 0, -1):
        selected: list[int] = []
        for _ in range(len(unassigned) // remaining):
            scores = abs_corr[np.ix_(unassigned, selected or unassigned)].sum(axis=1)
            selected.append(unassigned.pop(scores.argmax()))
        partitions.append(np.array(selected))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per partition and fingerprint by dynamic programming.

    A threshold of t uses t + 1 units, and an exact search needs ``distance + 1`` units in total.
    """
    num_partitions, num_choices, row_count = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(num_choices)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocation = np.full((num_partitions, row_count), num_choices - 1)
    for i in range(num_partitions - 1, 0, -1):
        allocation[i] = backpointers[i - 1][allocation[0], np.arange(row_count)]
        allocation[0] -= allocation[i]
    return allocation - 1


def _bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _project_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _split_into_sections(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / HISTOGRAM_BITS))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


@cache
def _hamming_ball(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    bit_masks = [1 << bit for bit in range(width)]
    return np.array(
        [sum(masks) for n in range(radius + 1) for masks in combinations(bit_masks, n)]
    )


def _tabulate_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    table = np.zeros((distance + 1, len(histogram)), np.float32)
    table[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        table[1:] += table[:-1, np.arange(len(histogram)) ^ 1 << bit]
    return table


def _build_tiles(buckets: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    buckets, members = buckets[order], members[order]
    starts = run_starts(buckets, np.arange(len(buckets)) // TILE_SIZE)
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "members": pa.ListArray.from_arrays(
                np.append(starts, len(members)), members
            ),
            "in_all": np.bitwise_and.reduceat(members, starts),
            "in_any": np.bitwise_or.reduceat(members, starts),
        }
    )


def _verify_candidates(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_forest_batch(edges: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(build_spanning_forest(np.hstack(edges))), ["node", "parent"]
        )

    edges, buffer_size = [], 0
    for batch in batches:
        for tile_pair in zip(*batch.columns, strict=True):
            probes, candidates = (tile.values.to_numpy() for tile in tile_pair)
            distances = np.bitwise_count((probes[:, None] ^ candidates).view(np.uint64))
            rows, columns = np.nonzero(distances <= distance)
            edges.append(np.array([probes[rows], candidates[columns]]))
            buffer_size += len(rows) + 1
            if buffer_size >= LINKS_PER_STEP:
                yield build_forest_batch(edges)
                edges, buffer_size = [], 0
    if edges:
        yield build_forest_batch(edges)
