"""Test automaton matches against the reference SQL and span offsets against the original text."""

import pytest

from muster.llm import queries, queries_sql
from muster.llm.decontamination import Benchmark, drop_contaminated, find_contamination
from muster.runtime.frames import create_small_dataframe
from tests.llm.corpus import (
    assert_matches_sql,
    to_multiset,
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan

# Synthetic benchmark items and documents.
BENCHMARK_ITEMS = [
    (10, "What is the Ünit of one two three four?", "Forty-two"),
    (9, "unit of nothing", None),
    (9, "unit of nothing", None),
    (2, "?!", ""),
    (None, "no id here", None),
]
TEXTS = [
    "é😀 So: WHAT is... the\nÜnit, of it? (forty two) unit_of_nothing",
    "what is the ünit; fortytwo, forty twos",
    "No ID here",
]


def make_benchmark(spark, items=BENCHMARK_ITEMS, **kwargs):
    items_df = create_small_dataframe(
        spark, items, "item_id BIGINT, question STRING, answer STRING"
    )
    return Benchmark(items_df, ("question", "answer"), **kwargs)


def test_query_matches_sql_without_shuffle(spark, medium_tables):
    result_df = queries.benchmark_leaks(spark, medium_tables)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_LEAKS, medium_tables)
    assert result_df.filter(
        "contaminated"
    ).count() > 0 and "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("room", [2**20, 80], ids=["one automaton", "several automata"])
def test_span_offsets_refer_to_original_text(spark, room):
    benchmark = make_benchmark(spark, window_words=4, max_window_bytes=room)
    rows = (
        find_contamination(make_documents_from_texts(spark, TEXTS), benchmark)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:4] for row in rows] == [(13, 10, ["10", "9"]), (7, 0, []), (3, 3, [])]
    passages = [TEXTS[0][start:end] for start, end in rows[0].spans]
    assert passages == ["WHAT is... the\nÜnit, of", "forty two) unit_of_nothing"]
    assert to_multiset(
        drop_contaminated(make_documents_from_texts(spark, TEXTS), benchmark).select(
            "doc_id"
        )
    ) == to_multiset([(1,)])


def test_handles_edge_case_rows(spark, odd_docs):
    long_text_suffix = " ".join(generate_text(40_000, 2).split()[-10:])
    benchmark = make_benchmark(spark, [(1, generate_text(40, 1), long_text_suffix)])
    result_df = find_contamination(odd_docs, benchmark)
    assert result_df.count() == len(make_edge_case_rows())
    expected_hits = [(1, 40), (2, 40), (3, 40), (7, 10), (10, 40), (None, 40)]
    assert to_multiset(
        result_df.filter("n_hit > 0").select("doc_id", "n_hit")
    ) == to_multiset(expected_hits)
    clean_df = drop_contaminated(odd_docs, benchmark)
    assert get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    assert clean_df.columns == odd_docs.columns and clean_df.count() == len(
        make_edge_case_rows()
    ) - len(expected_hits)


def test_handles_empty_inputs(spark, no_docs):
    assert find_contamination(no_docs, make_benchmark(spark)).collect() == []
    assert drop_contaminated(
        make_documents_from_texts(spark, TEXTS), make_benchmark(spark, [])
    ).count() == len(TEXTS)
