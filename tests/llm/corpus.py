"""Small synthetic corpora and test helpers."""

import random
from collections import Counter

import duckdb
import pyarrow as pa

from muster.runtime.frames import create_small_dataframe
from muster.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row copies found more verdict fingerprint name level place size pattern lot rank block "
    "segment doc variant spans kept aside seen _salt _range"
).split()

SYLLABLES = {
    "aa": "ka ti lo mu ne ra si vo".split(),
    "bb": "ber sch ung eit ach zu wer lich".split(),
    "cc": "ая ов ни ст ре по ли ко".split(),
    "dd": "qx wj fy gq xy dj pq yw".split(),
}


def generate_text(num_words, seed, language="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def make_edge_case_rows():
    """Return edge-case document rows.

    Covers nulls in every column; empty, blank and long texts; and duplicate texts, rows and IDs.
    """
    shared_text = generate_text(40, 1)
    return [
        (1, shared_text, "aa", "web"),
        (2, shared_text, "aa", "books"),
        (3, f" {shared_text.replace(' ', '\n')}\t", "aa", None),
        (4, None, None, None),
        (5, "", "aa", "web"),
        (6, " \t\r\n", None, "web"),
        (7, generate_text(40_000, 2), "aa", "web"),
        (8, generate_text(30, 3, "cc") + " 😀 É\x00", "cc", "books"),
        (9, generate_text(25, 4, "bb"), "bb", "web"),
        (9, generate_text(25, 4, "bb"), "bb", "web"),
        (10, generate_text(20, 5), "aa", "web"),
        (10, f"{generate_text(9, 6)} {shared_text}", "aa", "web"),
        (None, generate_text(20, 7), "aa", "books"),
        (None, shared_text, "aa", "books"),
        (-(2**63), "12 34", "bb", "web"),
        (2**63 - 1, "One", "bb", "web"),
    ]


def make_documents_df(spark, rows):
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def make_documents_from_texts(spark, texts):
    return make_documents_df(
        spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(docs_df):
    return docs_df.selectExpr(
        "*", "'x' AS `a.b`", *(f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def assert_matches_sql(result_df, sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = pa.table(connection.sql(sql))
    assert result_df.columns == expected.column_names
    assert to_multiset(result_df) == to_multiset(
        row.values() for row in expected.to_pylist()
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
