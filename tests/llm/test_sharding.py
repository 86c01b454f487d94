"""Tests that shard sizes are exact, each row appears once and the shuffle is uniform."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from muster.llm import queries, sharding
from muster.llm.sharding import (
    destinations,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import to_multiset, make_documents_from_texts
from tests.support import get_physical_plan, read_pandas


def assert_balanced_and_contiguous(rows, num_shards):
    expected = sorted(
        (index % num_shards, index // num_shards) for index in range(len(rows))
    )
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shuffled_shards_query_assigns_every_document(spark, small_tables):
    docs = read_pandas(small_tables, "documents")
    result_df = queries.shuffled_shards(spark, small_tables)
    assert (
        get_physical_plan(result_df).count("Exchange")
        - get_physical_plan(result_df).count("BroadcastEx")
        == 2
    )
    rows = result_df.collect()
    assert_balanced_and_contiguous(rows, 8)
    expected_sizes = {
        doc_id: len(text.encode()) + 1 for doc_id, text in zip(docs.doc_id, docs.text)
    }
    assert {row.doc_id: row.size for row in rows} == expected_sizes


def test_order_depends_on_seed_not_partitioning(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 200)
    docs = make_documents_from_texts(spark, ["same"] * 3_001)
    sharded_df = shuffle_into_shards(docs, 3)
    rows = sharded_df.collect()
    assert_balanced_and_contiguous(rows, 3)
    assert to_multiset(shuffle_into_shards(docs.repartition(5), 3)) == to_multiset(rows)
    assert to_multiset(shuffle_into_shards(docs, 3, seed=1)) != to_multiset(rows)
    assignments = np.array([(row.doc_id, row.shard, row.slot) for row in rows])
    assert np.abs(np.corrcoef(assignments.T)[0, 1:]).max() < 0.06

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(1_001))


def test_row_to_segment_assignment_is_uniform():
    block_sizes = np.array([2, 0, 1, 2])
    segment_sizes = np.array([2, 2, 1])
    assignment_counts = Counter(
        tuple(
            np.concatenate(
                [
                    destinations(block_sizes, segment_sizes, seed, block)
                    for block in range(4)
                ]
            )
        )
        for seed in range(3_000)
    )
    assert len(assignment_counts) == 30 and all(
        sorted(assignment) == [0, 0, 1, 1, 2] for assignment in assignment_counts
    )
    chi_squared = sum((count - 100) ** 2 / 100 for count in assignment_counts.values())
    assert chi_squared < 58


def test_hypergeometric_sampling_handles_large_populations():
    group_sizes = np.array([10**12, 3 * 10**12])
    rng = np.random.default_rng(0)
    samples = np.array(
        [sample_hypergeometric(group_sizes, 2 * 10**12, rng) for _ in range(1_000)]
    )
    expected_std = np.sqrt(2e12 * 0.25 * 0.75 * 0.5)
    assert (samples.sum(axis=1) == 2 * 10**12).all()
    assert samples[:, 0].mean() == pytest.approx(5e11, abs=0.12 * expected_std)
    assert samples[:, 0].std() == pytest.approx(expected_std, rel=0.1)


def test_handles_edge_case_rows(odd_docs):
    docs = odd_docs.selectExpr("*", "7 AS shard", "8 AS slot")
    sharded_df = shuffle_into_shards(docs, 20)
    assert sharded_df.columns == [
        *odd_docs.columns,
        "input_shard",
        "input_slot",
        "shard",
        "slot",
    ]
    assert_balanced_and_contiguous(sharded_df.collect(), 20)
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(docs)


def test_write_does_not_overwrite_existing_directory(odd_docs, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(shuffle_into_shards(odd_docs, 2), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_handles_empty_input(no_docs):
    assert shuffle_into_shards(no_docs, 8).collect() == []
