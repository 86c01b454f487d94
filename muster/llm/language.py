"""Identify a text's language by choosing the character model with the lowest cross-entropy.

A text is rejected if that cross-entropy is higher than for nearly all texts in the predicted
language. The rejection threshold is calibrated on held-out labeled texts.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.documents import doc_id, text_or_empty, unique_column_name
from muster.llm.kneser_ney import (
    MAX_ENTRIES,
    ORDER,
    CharacterModels,
    DistributedCharacterModels,
    count_ngrams,
    estimate,
)
from muster.runtime.parallel import run_concurrently
from muster.runtime.shipping import ship_package
from muster.runtime.storage import materialize, release

UNDETERMINED = "und"
FALSE_REJECTION_RATE = 0.002
CALIBRATION_MODULUS = 10

# Lower bound on the rejection tolerance, in bits per character above the language's median.
MIN_TOLERANCE = 1.0

# Text length at which cross-entropy has twice the variance that it has for very long texts.
SHORT_TEXT_LENGTH = 100


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """Language models with their median cross-entropies (``typical``) and a rejection tolerance."""

    models: CharacterModels | DistributedCharacterModels
    typical: np.ndarray
    tolerance: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score``, ``bits`` per character and ``rejected``.

        Predictions use only the text, without truncation. The score, from 0 to 1, is the confidence
        in the best language relative to the others; ties go to the first in code point order. Null
        texts and texts without letters are undetermined, score 0 and are rejected. If no language
        was trained, all other texts are undetermined too, but are not rejected. Every input row
        produces one output row, including duplicates.
        """
        return self.with_verdict(docs.select(doc_id(), "text"), "own").select(
            "doc_id", "own.*"
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, leaving the input columns unchanged."""
        temp_col = unique_column_name(docs, "verdict")
        return (
            self.with_verdict(docs, temp_col)
            .filter(~F.col(temp_col).rejected)
            .drop(temp_col)
        )

    def with_verdict(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add the results of ``identify`` as one struct column."""
        return self.models.with_fit(docs, output_col).withColumn(
            output_col, self._verdict(F.col(output_col))
        )

    def _verdict(self, fit: Column) -> Column:
        languages = F.lit(self.models.languages).cast("array<string>")
        median_bits = F.lit(self.typical.tolist()).cast("array<double>")
        bits = F.when(fit.length > 0, F.array_min(fit.bits))
        best_idx = F.array_position(fit.bits, bits).cast("int") - 1
        # Characters are strongly correlated, so scale the log odds by sqrt(length), not length.
        odds = F.transform(
            fit.bits, lambda x: F.pow(2.0, (bits - x) * F.sqrt(fit.length))
        )
        score = 1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
        threshold = F.get(median_bits, best_idx) + self.tolerance * _tolerance_scale(
            fit.length
        )
        return F.struct(
            F.coalesce(F.get(languages, best_idx), F.lit(UNDETERMINED)).alias(
                "lang_pred"
            ),
            F.when(F.isnull(bits), 0.0).otherwise(score).alias("score"),
            bits.alias("bits"),
            F.when(F.isnull(bits), fit.length == 0)
            .otherwise(bits > threshold)
            .alias("rejected"),
        )


def fit_language_identifier(
    docs: DataFrame,
    order: int = ORDER,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    max_entries: int = MAX_ENTRIES,
) -> LanguageIdentifier:
    """Train a language identifier on the ``text`` of every row with a non-null ``lang``.

    A 10% holdout is selected by text hash, so duplicates stay in the same split, and is scored by
    models trained on the rest. The tolerance is calibrated to reject at most about
    ``false_rejection_rate`` of the holdout. If the holdout is empty, no text is rejected for its
    cross-entropy. The final models are trained on all texts without pruning. Above ``max_entries``
    n-grams, scoring uses joins, which shuffle the texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    is_holdout = F.pmod(F.xxhash64(text_or_empty()), F.lit(CALIBRATION_MODULUS)) == 0
    labeled = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"),
        is_holdout.alias("aside"),
        text_or_empty().alias("text"),
    )
    counts = materialize(count_ngrams(labeled, order), "ngrams")
    jobs = [
        partial(estimate, df, order, max_entries)
        for df in (counts, counts.filter("!aside"))
    ]
    models, calibration_models = run_concurrently(spark, jobs)
    release(counts)

    scores = materialize(
        _score_labeled_language(docs.filter(is_holdout), calibration_models),
        "calibration",
    )
    if isinstance(calibration_models, DistributedCharacterModels):
        release(calibration_models.table)
    medians = scores.groupBy("lang").agg(
        F.percentile_approx("bits", 0.5).alias("typical")
    )
    excess = (F.col("bits") - F.col("typical")) / F.col("spread")
    excess_quantile = F.percentile_approx(excess, 1 - false_rejection_rate)
    [tolerance] = scores.join(F.broadcast(medians), "lang").agg(excess_quantile).first()
    median_by_lang = dict(medians.collect())
    release(scores)

    max_median = max(median_by_lang.values(), default=np.inf)
    median_bits = np.array(
        [median_by_lang.get(lang, max_median) for lang in models.languages]
    )
    return LanguageIdentifier(models, median_bits, max(tolerance or 0, MIN_TOLERANCE))


def _tolerance_scale(length: Column) -> Column:
    return F.sqrt(1 + F.try_divide(F.lit(SHORT_TEXT_LENGTH), length))


def _score_labeled_language(
    docs: DataFrame, models: CharacterModels | DistributedCharacterModels
) -> DataFrame:
    fit_col = unique_column_name(docs, "fit")
    lang = F.col("lang").cast("string")
    lang_idx = (
        F.array_position(F.lit(models.languages).cast("array<string>"), lang).cast(
            "int"
        )
        - 1
    )
    scored = models.with_fit(docs.filter(lang_idx >= 0), fit_col)
    fit = F.col(fit_col)
    metrics = scored.filter(fit.length > 0).select(
        lang, fit.bits[lang_idx], _tolerance_scale(fit.length)
    )
    return metrics.toDF("lang", "bits", "spread")
