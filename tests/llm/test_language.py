"""Test character models against a Kneser-Ney reference and language ID on unseen texts."""

from collections import Counter

import numpy as np
import pytest
from pandas.testing import assert_frame_equal

from muster.llm import queries
from muster.llm.kneser_ney import (
    ALPHABET_SIZE,
    DISCOUNT,
    DistributedCharacterModels,
    count_ngrams,
    estimate,
    to_normalized_code_points,
)
from muster.llm.language import fit_language_identifier
from muster.runtime.frames import create_small_dataframe
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan, read_pandas

TRAINING_ROWS = [
    (3 * seed + offset, generate_text(60, seed, lang), lang, None)
    for seed in range(60)
    for offset, lang in enumerate(("aa", "bb", "cc"))
]


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(make_documents_df(spark, TRAINING_ROWS))


def trigrams(text):
    padded = f"  {text} "
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(gram[1:] for gram in counts), ngram[1:]
    )
    context_counts = [
        count for gram, count in counts.items() if gram[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - DISCOUNT, 0)
        + DISCOUNT * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_cross_entropy_matches_reference_implementation(spark):
    rows = TRAINING_ROWS[:12]
    models = estimate(
        count_ngrams(make_documents_df(spark, rows).select("lang", "text"), 3), 3
    )
    texts = [generate_text(12, 999), "zzz ка", "a"]
    entropies, lengths = models.cross_entropies(texts, len(texts))
    assert lengths.tolist() == [len(text) + 1 for text in texts]
    for lang, bits in zip(models.languages, entropies, strict=True):
        counts = Counter(
            gram for row in rows if row[2] == lang for gram in trigrams(row[1])
        )
        expected_probs = (
            [reference_probability(counts, gram) for gram in trigrams(text)]
            for text in texts
        )
        np.testing.assert_allclose(
            bits, [-np.log2(probs).mean() for probs in expected_probs]
        )


def test_model_within_size_limit_keeps_rare_ngrams_and_sums_to_one(spark):
    texts = ["ka ka ka"] * 500 + ["kaz quix"]
    rows = [(doc_id, text, "aa", None) for doc_id, text in enumerate(texts)]
    models = estimate(
        count_ngrams(make_documents_df(spark, rows).select("lang", "text"), 3), 3, 450
    )
    observed_ngrams = {
        gram[start:] for text in texts for gram in trigrams(text) for start in range(3)
    }
    assert (
        len(observed_ngrams) == sum(len(table.hashes) for table in models.shares) <= 450
    )
    ngrams = np.column_stack(
        [np.tile([ord("k"), ord("a")], (ALPHABET_SIZE, 1)), np.arange(ALPHABET_SIZE)]
    )
    np.testing.assert_allclose(
        models.probabilities(ngrams.astype(np.uint32)).sum(axis=1), 1
    )


def test_models_over_size_limit_are_distributed_and_sum_to_one(spark):
    models = estimate(
        count_ngrams(make_documents_df(spark, TRAINING_ROWS).select("lang", "text"), 3),
        3,
        450,
    )
    assert isinstance(models, DistributedCharacterModels)
    code_points = [*range(0xD800), *range(0xE000, 2 * ALPHABET_SIZE)][:ALPHABET_SIZE]
    ngrams_df = create_small_dataframe(
        spark, [(f"ka{chr(code_point)}",) for code_point in code_points], "ngram STRING"
    )
    probs = models.probabilities(ngrams_df).toArrow()["chances"].to_pylist()
    np.testing.assert_allclose(np.sum(probs, axis=0), [1, 1, 1])


def test_distributed_identifier_matches_in_memory_identifier(
    spark, identifier, odd_docs, no_docs
):
    distributed_identifier = fit_language_identifier(
        make_documents_df(spark, TRAINING_ROWS), max_entries=450
    )
    np.testing.assert_allclose(distributed_identifier.typical, identifier.typical)
    assert distributed_identifier.tolerance == pytest.approx(identifier.tolerance)
    unseen_rows = [
        (100, generate_text(30, 700, "bb"), None, None),
        (101, generate_text(30, 701, "dd"), None, None),
    ]
    docs_df = make_documents_df(spark, [*make_edge_case_rows(), *unseen_rows])
    actual_pdf, expected_pdf = (
        model.identify(docs_df).orderBy("doc_id", "bits").toPandas()
        for model in (distributed_identifier, identifier)
    )
    assert_frame_equal(actual_pdf, expected_pdf, rtol=1e-9, atol=0)
    assert to_multiset(distributed_identifier.drop_rejected(odd_docs)) == to_multiset(
        identifier.drop_rejected(odd_docs)
    )
    assert distributed_identifier.identify(no_docs).collect() == []


def test_normalizes_and_pads_text():
    assert (
        "".join(map(chr, to_normalized_code_points("  Él, 42 नमस्ते!", 3)))
        == "  él नमस्ते "
    )


def test_query_is_accurate_on_held_out_documents(spark, medium_tables):
    result_df = queries.document_languages(spark, medium_tables)
    assert "Exchange" not in get_physical_plan(result_df)
    result_pdf = result_df.toPandas().merge(read_pandas(medium_tables, "documents"))
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert len(result_pdf) == 1_000 and 200 < len(held_out_pdf) < 300
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.97
    assert result_pdf.score.between(0, 1).all() and result_pdf.rejected.mean() < 0.02


def test_rejects_only_unknown_languages(spark, identifier):
    texts = [
        generate_text(num_words, 500 + num_words, lang)
        for lang in ("bb", "dd")
        for num_words in range(2, 60)
    ]
    rows = (
        identifier.identify(make_documents_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert {(row.lang_pred, row.rejected) for row in rows[:58]} == {("bb", False)}
    assert all(row.rejected and row.lang_pred != "und" for row in rows[58:])


def test_long_text_is_not_truncated(spark, identifier):
    text = f"{generate_text(200_000, 1, 'aa')} {generate_text(300_000, 2, 'cc')}"
    assert (
        identifier.identify(make_documents_from_texts(spark, [text])).first().lang_pred
        == "cc"
    )


def test_handles_edge_case_rows(odd_docs, identifier):
    result_df = fit_language_identifier(odd_docs).identify(odd_docs)
    expected_undetermined = [
        (doc_id, "und", 0.0, None, True) for doc_id in (4, 5, 6, -(2**63))
    ]
    assert to_multiset(result_df.where("lang_pred = 'und'")) == to_multiset(
        expected_undetermined
    )
    assert result_df.count() == len(make_edge_case_rows())
    accepted_df = identifier.drop_rejected(odd_docs)
    assert accepted_df.columns == odd_docs.columns
    assert {1, 2, 3, 7, 8, 9, 10, None} <= {row.doc_id for row in accepted_df.collect()}


def test_handles_empty_inputs(spark, no_docs, identifier):
    assert identifier.identify(no_docs).collect() == []
    untrained_result_df = fit_language_identifier(no_docs).identify(
        make_documents_from_texts(spark, ["words", "1"])
    )
    assert to_multiset(untrained_result_df) == to_multiset(
        [(0, "und", 0.0, None, False), (1, "und", 0.0, None, True)]
    )
