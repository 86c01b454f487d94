"""End-to-end pipeline tests on a synthetic corpus with injected data quality issues."""

from collections import Counter

import pytest

import corpus_pipeline
from muster.runtime.frames import create_small_dataframe
from muster.runtime.storage import glob_paths, get_shared_dir
from muster.sources.tables import table_path
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(14, 777, "bb")
CLEAN_DOCS = [
    (doc_id, generate_text(400, doc_id, lang), lang, f"source{doc_id % 3}")
    for doc_id, lang in enumerate(["aa", "bb"] * 45)
]
UNKNOWN_LANGUAGE_DOCS = [
    (100, "1 2 3", "aa", "source0"),
    (101, generate_text(80, 1, "dd"), None, "source0"),
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "aa", "source0"),
    (201, CLEAN_DOCS[2][1].upper() + " ka", "aa", "source0"),
]
CONTAMINATED_DOCS = [
    (300, f"{generate_text(50, 300, 'bb')} {BENCHMARK_ITEM}", "bb", "source0")
]


def write_input_dir(spark, tmp_path, docs):
    docs.write.parquet(table_path(tmp_path, "documents"))
    benchmark_df = create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(table_path(tmp_path, "benchmark"))
    return str(tmp_path)


def ids(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    docs = make_documents_df(
        spark,
        [*CLEAN_DOCS, *UNKNOWN_LANGUAGE_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS],
    )
    data_dir = write_input_dir(spark, tmp_path, docs)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(
            spark, stage_outputs[-1] if stage_outputs else docs, data_dir
        ).write.parquet(f"{data_dir}/{name}")
        stage_outputs.append(spark.read.parquet(f"{data_dir}/{name}"))
    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])
    id_counts = list(map(ids, [docs, *stage_outputs]))
    removed_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert removed_ids == [{100, 101}, {200, 201}, {300}]
    source_counts = Counter(doc_id % 3 for doc_id in id_counts[4].elements())
    assert [source_counts[source] for source in range(3)] == pytest.approx(
        [56.25, 22.5, 11.25], abs=0.5
    )
    assert id_counts[5] == id_counts[4]

    scratch_glob = f"{get_shared_dir(spark)}/muster-*/rows"
    initial_dir_count = len(glob_paths(spark, scratch_glob))
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        stage_outputs[-1].collect()
    )
    assert len(glob_paths(spark, scratch_glob)) == initial_dir_count + 1


def test_handles_edge_case_rows(spark, tmp_path):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    sharded_df = corpus_pipeline.run(spark, write_input_dir(spark, tmp_path, docs))
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert ids(sharded_df)[7] == 1 and ids(sharded_df).keys().isdisjoint(
        {2, 3, 4, 5, 6}
    )


def test_handles_empty_input(spark, tmp_path, no_docs):
    assert (
        corpus_pipeline.run(spark, write_input_dir(spark, tmp_path, no_docs)).collect()
        == []
    )
