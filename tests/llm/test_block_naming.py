"""Test exact deduplication: block naming groups texts if and only if they are identical."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from muster.llm import block_naming, queries, queries_sql
from muster.llm.block_naming import (
    drop_exact_duplicates,
    find_exact_duplicates,
    remove_whitespace,
)
from tests.llm.corpus import assert_matches_sql, to_multiset, make_documents_from_texts
from tests.support import disable_partition_coalescing, get_physical_plan


def test_query_matches_sql_without_python_udfs(spark, medium_tables, written_plans):
    result_df = queries.exact_duplicate_groups(spark, medium_tables)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATE_GROUPS, medium_tables)
    plans = " ".join([*written_plans, get_physical_plan(result_df)])
    assert written_plans and not any(
        keyword in plans for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


@pytest.mark.parametrize("rows_per_salt", [1_000_000, 20], ids=["unsalted", "salted"])
def test_distinct_short_texts_do_not_collide(spark, monkeypatch, rows_per_salt):
    texts = [
        "".join(chars) for length in range(9) for chars in product("a\0", repeat=length)
    ]
    monkeypatch.setattr(block_naming, "ROWS_PER_SALT", rows_per_salt)
    with disable_partition_coalescing(spark):
        actual = to_multiset(
            find_exact_duplicates(
                make_documents_from_texts(spark, texts * 2),
                F.col("text"),
                block_bytes=2,
            )
        )
    num_texts = len(texts)
    assert actual == to_multiset(
        (doc_id, doc_id % num_texts, 2, doc_id < num_texts)
        for doc_id in range(2 * num_texts)
    )


def test_keeps_longest_text_by_code_points_then_smallest_id(spark):
    docs_df = make_documents_from_texts(spark, ["é b", "éb  ", " é b", "é b", "É b"])
    result_df = find_exact_duplicates(docs_df, remove_whitespace(F.col("text")))
    assert [row.keep_id for row in result_df.orderBy("doc_id").collect()] == [
        1,
        1,
        1,
        3,
        4,
    ]


def test_handles_edge_case_rows(odd_docs):
    content = remove_whitespace(F.col("text"))
    unique_rows = [
        (doc_id, doc_id, 1, True)
        for doc_id in (7, 8, 10, 10, None, -(2**63), 2**63 - 1)
    ]
    duplicate_rows = [(doc_id, 3, 4, doc_id == 3) for doc_id in (1, 2, 3, None)]
    blank_rows = [(doc_id, 6, 3, doc_id == 6) for doc_id in (4, 5, 6)]
    expected = [
        *unique_rows,
        *duplicate_rows,
        *blank_rows,
        (9, 9, 2, True),
        (9, 9, 2, True),
    ]
    assert to_multiset(
        find_exact_duplicates(odd_docs, content, block_bytes=2**15)
    ) == to_multiset(expected)
    deduplicated_df = drop_exact_duplicates(odd_docs, content, block_bytes=2**15)
    assert deduplicated_df.columns == odd_docs.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(3,), (6,), (9,), *(row[:1] for row in unique_rows)]
    )


def test_handles_empty_input(no_docs):
    assert find_exact_duplicates(no_docs, F.col("text")).count() == 0
