"""Allocate words from each set of documents to sources, using only aggregated totals."""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None

# The sources that a document belongs to.
SourcePattern = tuple[Source, ...]


def allocate_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], budget: float
) -> dict[Source, Fraction]:
    """Allocate the budget by weight, redistributing any excess until no cap is exceeded."""
    positive = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    targets = dict.fromkeys(weights, Fraction(0))
    budget_left = Fraction(budget)
    weight_left = sum(positive.values())
    for source in sorted(positive, key=lambda source: caps[source] / positive[source]):
        targets[source] = min(
            budget_left * positive[source] / weight_left, Fraction(caps[source])
        )
        budget_left = budget_left - targets[source]
        weight_left = weight_left - positive[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, Counter[SourcePattern]]:
    """Compute the maximum flow of words from patterns to quotas at minimum repetition cost.

    Uses successive shortest paths. Each pattern supplies its size once per epoch, at a cost that
    increases with the epoch, and has a zero-cost edge to each of its sources. A path's cost is that
    of its first edge, so each epoch's paths are saturated before the next epoch starts, and the
    flow is optimal under any convex per-word cost.
    """
    flow: dict[Source, Counter[SourcePattern]] = defaultdict(Counter)
    demand, supply = dict(quotas), Counter()
    pruned: set[Source] = set()
    for _ in range(max_epochs):
        supply.update(sizes)
        for pattern in sizes:
            while supply[pattern] and (
                path := _find_augmenting_path(pattern, flow, demand, pruned)
            ):
                back_edges = [
                    (supplier, src) for (_, src), (supplier, _) in zip(path, path[1:])
                ]
                destination = path[-1][1]
                residuals = (flow[source][supplier] for supplier, source in back_edges)
                bottleneck = min(supply[pattern], demand[destination], *residuals)
                for supplier, source in path:
                    flow[source][supplier] += bottleneck
                for supplier, source in back_edges:
                    flow[source][supplier] -= bottleneck
                supply[pattern] -= bottleneck
                demand[destination] -= bottleneck
    return flow


def _find_augmenting_path(
    start: SourcePattern,
    flow: Mapping[Source, Counter[SourcePattern]],
    demand: Mapping[Source, int],
    pruned: set[Source],
) -> list[tuple[SourcePattern, Source]]:
    """Search breadth-first for a path from ``start`` to a source with unmet demand.

    Returns the forward edges; flow on each one frees supply in the next edge's pattern. If there is
    no path, the visited sources can never reach unmet demand and are added to ``pruned``.
    """
    parent_pattern: dict[Source, SourcePattern] = {}
    parent_source: dict[SourcePattern, Source] = {start: None}
    queue = deque([start])
    while queue:
        pattern = queue.popleft()
        for source in pattern:
            if source in parent_pattern or source in pruned:
                continue
            parent_pattern[source] = pattern
            if demand[source]:
                path = [(pattern, source)]
                while (supplier := path[-1][0]) != start:
                    path.append(
                        (
                            parent_pattern[parent_source[supplier]],
                            parent_source[supplier],
                        )
                    )
                return path[::-1]
            for supplier, amount in flow[source].items():
                if amount and supplier not in parent_source:
                    parent_source[supplier] = source
                    queue.append(supplier)
    pruned.update(parent_pattern)
    return []
