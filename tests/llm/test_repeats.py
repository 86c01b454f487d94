"""Tests for prefix-free parsing and substring deduplication against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from muster.llm import queries, repeats
from muster.llm.arrays import chunk_sequences
from muster.llm.prefix_free import PrefixFreeParser
from muster.llm.repeats import remove_repeated_substrings
from tests.llm.corpus import (
    to_multiset,
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
)
from tests.support import disable_partition_coalescing, read_pandas


def reference_remove_repeats(rows, length=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1) if doc_id is not None else ():
            if first_doc_by_window[text[start : start + length]] < doc_id:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def collect_results(docs, length=50):
    rows = remove_repeated_substrings(docs, length).collect()
    return to_multiset(
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


def make_overlapping_texts():
    """Build texts with shared substrings of varying length, a frequent phrase and periodic runs."""
    rng = random.Random(5)
    source = generate_text(900, 5)
    texts = [
        "a" * 49,
        "a" * 50,
        "a" * 70_000,
        "ab" * 200,
        "ba" * 200,
        generate_text(30_000, 6),
    ]
    texts.append(texts[-1][65_400:65_700])
    for index in range(300):
        start = rng.randrange(len(source))
        substring = source[start : start + rng.choice([30, 49, 50, 51, 120])]
        frequent_phrase = "all rights reserved by the very same owner"
        prefix = f"{generate_text(3, index)} {frequent_phrase} {generate_text(2, index % 40)}"
        texts.append(
            f"{prefix}|{substring}|{generate_text(9, 500 + index)}|{substring * (index % 2)}"
        )
    return texts


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab\0", max_size=80), min_size=1, max_size=5), st.integers(2, 40)
)
def test_suffix_order_groups_only_identical_windows(texts, depth):
    parser, texts = PrefixFreeParser(depth), [text.encode() for text in texts]
    ids = np.arange(len(texts))
    for chunk in chunk_sequences(
        (np.frombuffer(text, np.uint8) for text in texts), depth, 10_000
    ):
        parsed = parser.parse(chunk, ids, ids)
        occurrence, lead, group_starts = parser.suffix_order(parsed)
        positions = list(
            zip(parsed["doc"][occurrence], parsed["at"][occurrence] - lead)
        )
        expected_positions = [
            (doc_id, offset)
            for doc_id, text in enumerate(texts)
            for offset in range(len(text) - depth + 1)
        ]
        assert sorted(positions) == expected_positions
        windows = [
            texts[doc_id][offset : offset + depth] for doc_id, offset in positions
        ]
        groups = [
            set(windows[start:end])
            for start, end in zip(group_starts, [*group_starts[1:], None])
        ]
        assert sum(map(len, groups)) == len(groups) == len(set(windows))


def test_repeated_passages_query_matches_reference(spark, small_tables):
    docs = read_pandas(small_tables, "documents")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_remove_repeats(
            zip(docs.doc_id, docs.text)
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, small_tables)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("length", [50, 7])
@pytest.mark.parametrize("per_slot", [2**18, 100], ids=["one slot", "crowded slots"])
def test_overlapping_texts_match_reference(spark, monkeypatch, length, per_slot):
    monkeypatch.setattr(repeats, "WINDOWS_PER_SLOT", per_slot)
    with disable_partition_coalescing(spark):
        actual = collect_results(
            make_documents_from_texts(spark, make_overlapping_texts()).repartition(3),
            length,
        )
    assert actual == to_multiset(
        reference_remove_repeats(enumerate(make_overlapping_texts()), length)
    )


def test_handles_edge_case_rows(odd_docs):
    assert collect_results(odd_docs) == to_multiset(
        reference_remove_repeats(row[:2] for row in make_edge_case_rows())
    )


def test_handles_empty_input_and_texts_shorter_than_window(spark, no_docs):
    assert not collect_results(no_docs)
    assert collect_results(
        make_documents_from_texts(spark, ["ab", "ab"])
    ) == to_multiset((doc_id, 2, (), b"ab") for doc_id in (0, 1))
