"""Tests that min-cost flow matches brute force and that sampled documents match the flow."""

from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from muster.llm import queries
from muster.llm.flow import allocate_capped_targets, solve_min_cost_flow
from muster.llm.mixing import plan_mix
from muster.llm.presets import mix_by_source
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import disable_partition_coalescing

PATTERNS = [("a",), ("a", "b"), ("b", None), (None,)]


def compute_objective(usage, sizes):
    """Return the total flow in words and the negated cost. Each word costs its epoch number."""
    cost = sum(
        word // sizes[pattern] + 1
        for pattern, word_count in usage.items()
        for word in range(word_count)
    )
    return sum(usage.values()), -cost


@settings(deadline=None, max_examples=60)
@given(st.tuples(*[st.integers(0, 2)] * 4), st.tuples(*[st.integers(0, 4)] * 3))
def test_solver_finds_min_cost_max_flow(sizes, quotas):
    sizes, quotas = dict(zip(PATTERNS, sizes)), dict(zip(("a", "b", None), quotas))
    arcs = [(pattern, source) for pattern in PATTERNS for source in pattern]

    def get_usage_if_feasible(arc_flows):
        usage, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, arc_flows):
            usage[pattern] += amount
            inflow[source] += amount
        if inflow <= Counter(quotas) and all(
            usage[key] <= 2 * sizes[key] for key in sizes
        ):
            return usage

    candidates = map(
        get_usage_if_feasible,
        product(*(range(quotas[source] + 1) for _, source in arcs)),
    )
    flow = solve_min_cost_flow(sizes, quotas, max_epochs=2)
    actual = get_usage_if_feasible([flow[source][pattern] for pattern, source in arcs])
    assert compute_objective(actual, sizes) == max(
        compute_objective(usage, sizes) for usage in candidates if usage
    )


def test_redistributes_excess_until_targets_are_within_caps():
    targets = allocate_capped_targets(
        {"a": 5, "b": 2, "c": 1, "d": 0}, dict(a=6, b=30, c=900, d=9), 100
    )
    assert targets == {"a": 6, "b": 30, "c": 64, "d": 0}


def test_overlapping_sources_meet_quotas_with_minimal_repetition(spark):
    memberships = ["a"] * 100 + ["a b"] * 100 + ["b"] * 100 + ["c"] * 10
    docs = make_documents_df(
        spark,
        [
            (doc_id, generate_text(10, doc_id), None, sources)
            for doc_id, sources in enumerate(memberships)
        ],
    )
    mix_args = (F.split("source", " "), {"a": 180, "b": 100, "c": 30})
    with disable_partition_coalescing(spark):
        mix = plan_mix(docs, *mix_args)
        draws = mix.draws.collect()
    assert Counter(source for row in draws for source in row.drawn_for) == {
        "a": 180,
        "b": 100,
        "c": 30,
    }
    for row in draws:
        assert set(row.drawn_for) <= set(row.sources)
        assert (
            len(row.drawn_for) == 3 if row.sources == ["c"] else len(row.drawn_for) <= 1
        )
    sampled_ids = to_multiset(mix.apply(docs).select("doc_id"))
    assert sampled_ids == to_multiset(
        (row.doc_id,) for row in draws for _ in row.drawn_for
    )
    assert (
        to_multiset(
            plan_mix(docs.repartition(3), *mix_args).apply(docs).select("doc_id")
        )
        == sampled_ids
    )
    assert (
        to_multiset(plan_mix(docs, *mix_args, seed=1).apply(docs).select("doc_id"))
        != sampled_ids
    )
    with pytest.raises(ValueError, match="max_patterns"):
        plan_mix(docs, *mix_args, max_patterns=3)


def test_source_mix_query_is_within_half_a_document_of_each_target(
    spark, medium_tables
):
    rows = queries.source_mix(spark, medium_tables).toPandas()
    source_stats = rows.groupby("source").agg(
        taken=("taken", "sum"),
        target=("target", "max"),
        size=("size", "sum"),
        most=("size", "max"),
    )
    assert len(rows) == 1_000 and (rows.taken <= 3 * rows["size"]).all()
    assert (rows.source_size == rows.source.map(source_stats["size"])).all()
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.most / 2 + 1
    ).all()
    assert source_stats.target.sum() == pytest.approx(rows["size"].sum())
    assert list(source_stats.target[:4] / source_stats.target.iloc[2]) == pytest.approx(
        [5, 2, 1, 5]
    )


def test_handles_edge_case_rows(odd_docs):
    mix = mix_by_source(odd_docs)
    quotas = mix.quotas.collect()
    assert [row[:2] for row in quotas] == [("books", 131), ("web", 40_162), (None, 40)]
    assert [row.target for row in quotas] == [393, 40_333 - 393 - 120, 120]
    assert mix.draws.count() == len(make_edge_case_rows())
    mixed_df = mix.apply(odd_docs)
    copy_counts = to_multiset(mixed_df.select("doc_id"))
    assert mixed_df.columns == odd_docs.columns
    assert [copy_counts[doc_id,] for doc_id in (2, 3, 4, 5, 6, 7, None)] == [
        3,
        3,
        0,
        0,
        0,
        1,
        6,
    ]


def test_handles_empty_input_empty_text_and_null_source(spark, no_docs):
    assert mix_by_source(no_docs).apply(no_docs).collect() == []
    docs = make_documents_df(spark, [(1, "", None, "a"), (2, "some words", None, None)])
    draws = plan_mix(docs, F.split("source", " "), {"a": 1}).draws
    assert [row.drawn_for for row in draws.collect()] == [[], []]
