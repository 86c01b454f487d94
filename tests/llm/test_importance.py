"""Test that importance resampling favours target-like documents in proportion to their weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from muster.llm import queries
from muster.llm.importance import (
    sample_target_docs,
    hash_ngrams,
    importance_resample,
    compute_log_ratios,
)
from muster.llm.presets import read_table
from tests.llm.corpus import (
    to_multiset,
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
)
from tests.support import disable_partition_coalescing, read_pandas


def test_selection_predicts_held_out_labels(spark, medium_tables):
    docs_df, labels_df = (
        read_table(spark, medium_tables, name) for name in ("documents", "labels")
    )
    labels_df = labels_df.withColumn("good", F.expr("quality = 1 AND toxic = 0"))
    target_df = sample_target_docs(docs_df, labels_df.where("good AND doc_id % 3 > 0"))
    [keep_fraction] = labels_df.where("doc_id % 3 > 0").agg(F.avg("quality")).first()
    selection_df = importance_resample(docs_df, target_df, keep_fraction)
    held_out_pdf = selection_df.join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    ).toPandas()
    assert held_out_pdf.kept[held_out_pdf.good].mean() > 0.93
    assert held_out_pdf.kept[held_out_pdf.quality == 0].mean() < 0.2


def test_query_keep_fraction_matches_quality_label_rate(spark, small_tables):
    labels_pdf = read_pandas(small_tables, "labels")
    keep_fraction = labels_pdf.quality.mean()
    result_pdf = queries.quality_selection(spark, small_tables).toPandas()
    assert sorted(result_pdf.doc_id) == sorted(
        read_pandas(small_tables, "documents").doc_id
    )
    assert result_pdf.kept.sum() == round(keep_fraction * len(result_pdf))


def test_samples_in_proportion_to_count_ratio_weights(spark):
    docs_df = make_documents_from_texts(spark, ["red", "Blue"] * 4_000)
    target_df = make_documents_from_texts(spark, ["red"] * 300 + ["blue"] * 100)
    with disable_partition_coalescing(spark):
        selection_df = importance_resample(docs_df, target_df, 0.1, 64)
        result_pdf = selection_df.toPandas().sort_values("doc_id")
    assert sorted(result_pdf["rank"]) == list(range(1, 8_001))
    assert result_pdf.log_weight.iloc[0] - result_pdf.log_weight.iloc[
        1
    ] == pytest.approx(np.log(310 / 110))
    assert result_pdf.kept[::2].sum() / 800 == pytest.approx(0.73, abs=0.045)
    assert to_multiset(
        importance_resample(docs_df.repartition(3), target_df, 0.1, 64)
    ) == to_multiset(selection_df)


def test_ngram_count_and_target_model_normalization():
    assert len(hash_ngrams("Où va-t-il?!".encode(), 64)) == 7 + 6
    raw_counts = np.array([100, 0, 7, 3_000])
    ratios = np.exp(compute_log_ratios(np.array([50, 0, 0, 9]), raw_counts))
    assert np.average(ratios, weights=raw_counts + 0.5) == pytest.approx(1)


def test_handles_edge_case_rows(spark, odd_docs):
    rows = importance_resample(
        odd_docs, make_documents_from_texts(spark, [generate_text(500, 9), None]), 0.5
    ).collect()
    assert sorted(row.rank for row in rows) == list(
        range(1, len(make_edge_case_rows()) + 1)
    )
    assert sum(row.kept for row in rows) == len(make_edge_case_rows()) // 2
    lowest_ranked = sorted(rows, key=lambda row: row.rank)[-3:]
    assert {(row.doc_id, row.log_weight) for row in lowest_ranked} == {
        (4, None),
        (5, None),
        (6, None),
    }


def test_handles_empty_inputs(spark, no_docs):
    docs_df = make_documents_from_texts(spark, ["one two", "three"])
    assert importance_resample(no_docs, docs_df, 0.5).collect() == []
    log_weights = [
        row.log_weight for row in importance_resample(docs_df, no_docs, 0.5).collect()
    ]
    assert log_weights == pytest.approx([0, 0])
