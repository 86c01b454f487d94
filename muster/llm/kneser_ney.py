"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman 1998).

Spark counts the n-grams of all texts and derives the continuation counts, without pruning. Models
that fit in memory are stored as sorted hash arrays, which tasks query by binary search. Larger
models stay in a DataFrame and produce the same scores through joins.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.llm.arrays import (
    SequenceChunk,
    factorize,
    each_value,
    hash_rows,
    chunk_sequences,
)
from muster.llm.documents import (
    quoted_col,
    text_bytes,
    text_or_empty,
    unique_column_name,
)
from muster.operators.lookup import left_join_lookup
from muster.runtime.shipping import ship_package
from muster.runtime.storage import materialize, release, scratch_scope

ORDER = 4
DISCOUNT = 0.75
MAX_ENTRIES = 4_000_000

# The order-zero model is a uniform distribution over this many characters.
ALPHABET_SIZE = 2**16

CHUNK_CHARACTERS = 2**20
SPACE = ord(" ")


class HashArray(NamedTuple):
    """A lookup table keyed by sorted n-gram hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)

    @classmethod
    def summing(cls, hashes: np.ndarray, values: np.ndarray) -> Self:
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return cls(unique_hashes, np.bincount(inverse, values))


@dataclass(frozen=True, eq=False)
class CharacterModels:
    """In-memory character models, one per language.

    ``shares`` holds each n-gram's discounted probability given its context, and ``spent`` holds
    their sum per context. The remaining probability mass backs off to the next shorter context.
    """

    order: int
    languages: list[str]
    shares: list[HashArray]
    spent: list[HashArray]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last character | context) for each language and row of code points."""
        probs = np.full((len(self.languages), len(ngrams)), 1 / ALPHABET_SIZE)
        for start in reversed(range(self.order)):
            suffixes, suffix_idx = np.unique(
                hash_rows(ngrams[:, start:]), return_inverse=True
            )
            contexts, context_idx = np.unique(
                hash_rows(ngrams[:, start:-1]), return_inverse=True
            )
            for lang_probs, discounted, mass in zip(
                probs, self.shares, self.spent, strict=True
            ):
                lang_probs *= 1 - mass.get(contexts, 0.0)[context_idx]
                lang_probs += discounted.get(suffixes, 0.0)[suffix_idx]
        return probs

    def cross_entropies(
        self, texts: Iterable[str], num_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by language and text, and each text's normalized length."""
        bits = np.zeros((len(self.languages), num_texts))
        lengths = np.zeros(num_texts, np.int64)
        for chunk in _iter_normalized_chunks(texts, self.order):
            codes, ngrams = _distinct_ngrams(chunk, self.order)
            offsets = np.cumsum(chunk.windows) - chunk.windows
            for total, surprisals in zip(
                bits, -np.log2(self.probabilities(ngrams)), strict=True
            ):
                np.add.at(
                    total, chunk.rows, np.add.reduceat(surprisals.take(codes), offsets)
                )
            np.add.at(lengths, chunk.rows, chunk.windows)
        return bits / np.maximum(lengths, 1), lengths

    def with_fit(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add a struct column with per-language cross-entropy (``bits``) and text ``length``."""
        ship_package(docs.sparkSession)
        broadcast = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("bits ARRAY<DOUBLE>, length BIGINT")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                bits, lengths = broadcast.value.cross_entropies(
                    each_value(texts), len(texts)
                )
                offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(bits)
                bits_by_text = pa.ListArray.from_arrays(offsets, bits.T.ravel())
                yield pa.StructArray.from_arrays(
                    [bits_by_text, lengths], ["bits", "length"]
                )

        # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
        return docs.withColumn(
            output_col, score_batches.asNondeterministic()(text_or_empty())
        )


@dataclass(frozen=True, eq=False)
class DistributedCharacterModels:
    """DataFrame-backed character models that need not fit in a single process's memory.

    For each character sequence (``part``), ``terms`` maps each language to the sequence's
    discounted probability as an n-gram (``share``) and its total mass as a context (``spent``).
    """

    order: int
    languages: list[str]
    table: DataFrame

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return P(last character | context) by language as ``chances``, per distinct ``ngram``."""
        starts = range(self.order, 0, -1)
        suffixes = [F.substring("ngram", start, self.order) for start in starts]
        lookup_keys = F.array_distinct(
            F.array(*suffixes, *map(_ngram_context, suffixes))
        )
        parts = (
            ngrams.select("ngram").distinct().withColumn("part", F.explode(lookup_keys))
        )
        by_part = F.map_from_entries(F.collect_list(F.struct("part", "terms"))).alias(
            "terms"
        )
        joined = (
            left_join_lookup(parts, self.table, "part", ["ngram"])
            .groupBy("ngram")
            .agg(by_part)
        )

        def interpolate(language: Column) -> Column:
            prob = F.lit(1 / ALPHABET_SIZE)
            for suffix in suffixes:
                prob *= 1 - F.coalesce(
                    F.col("terms")[_ngram_context(suffix)][language].spent, F.lit(0.0)
                )
                prob += F.coalesce(F.col("terms")[suffix][language].share, F.lit(0.0))
            return prob

        return joined.select(
            "ngram", F.transform(F.lit(self.languages), interpolate).alias("chances")
        )

    def with_fit(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add the same column as ``CharacterModels.with_fit``, scoring each distinct text once."""
        ship_package(docs.sparkSession)
        digest = F.unhex(F.sha2(text_bytes(), 256))
        texts = docs.select(
            digest.alias("digest"), text_or_empty().alias("text")
        ).distinct()
        length = F.sum("seen")
        surprisals = (-F.log2(F.col("chances")[i]) for i in range(len(self.languages)))
        bits = F.array(
            *(F.sum(F.col("seen") * surprisal) / length for surprisal in surprisals)
        )
        score = F.struct(bits.alias("bits"), length.alias("length")).alias("fit")
        with scratch_scope() as scratch:
            counts = materialize(count_ngrams(texts, self.order), "ngrams")
            with_probs = left_join_lookup(
                counts, self.probabilities(counts), "ngram", ["digest"]
            )
            scores = scratch.keep(
                materialize(with_probs.groupBy("digest").agg(score), "fits")
            )

        key = unique_column_name(docs, f"{output_col}_digest")
        salt_col = unique_column_name(docs, f"{output_col}_spread")
        metadata = F.struct(
            *(quoted_col(name) for name in docs.columns if name != "text")
        )
        keyed = docs.withColumns(
            {key: digest, salt_col: F.xxhash64(F.to_json(metadata))}
        )
        joined = left_join_lookup(
            keyed, scores.toDF(key, output_col), key, [salt_col]
        ).drop(key, salt_col)
        zeros = F.array_repeat(F.lit(0.0), len(self.languages))
        empty_score = F.struct(
            zeros.alias("bits"), F.lit(0).cast("long").alias("length")
        )
        return joined.withColumn(output_col, F.coalesce(output_col, empty_score))


def count_ngrams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """Count occurrences (``seen``) of each ``ngram`` in ``text``, grouped by all other columns."""
    labels = texts.drop("text")
    schema = labels.withColumns(
        {"ngram": F.lit(""), "seen": F.lit(0).cast("long")}
    ).schema
    counts = texts.mapInArrow(
        partial(_count_partition_ngrams, labels.columns, order), schema
    )
    return counts.groupBy(*labels.columns, "ngram").agg(F.sum("seen").alias("seen"))


def estimate(
    counts: DataFrame, order: int = ORDER, max_entries: int = MAX_ENTRIES
) -> CharacterModels | DistributedCharacterModels:
    """Estimate one unpruned model per ``lang`` from n-gram counts.

    The models are held in memory if they have at most ``max_entries`` n-grams in total, and in a
    DataFrame otherwise. This affects scoring performance but not the scores.
    """
    highest_order = counts.groupBy("lang", "ngram").agg(F.sum("seen").alias("seen"))

    # Lower orders use continuation counts (distinct preceding characters) instead of frequencies.
    suffixes = highest_order.withColumn(
        "skip", F.explode(F.sequence(F.lit(0), F.lit(order - 1)))
    )
    suffix = F.substring("ngram", F.col("skip") + 1, order).alias("ngram")
    continuation_count = F.count_distinct(F.substring("ngram", F.col("skip"), 1))
    weighted = suffixes.groupBy("lang", "skip", suffix).agg(
        F.when(F.col("skip") == 0, F.sum("seen"))
        .otherwise(continuation_count)
        .alias("weight"),
    )
    context_window = Window.partitionBy("lang", _ngram_context(F.col("ngram")))
    discounted = (F.col("weight") - DISCOUNT) / F.sum("weight").over(context_window)
    entries = materialize(
        weighted.select("lang", "ngram", discounted.alias("share")), "shares"
    )
    fits_in_memory = entries.count() <= max_entries
    models = (
        _build_local_models(entries.toArrow(), order)
        if fits_in_memory
        else _build_distributed_models(entries, order)
    )
    release(entries)
    return models


def to_normalized_code_points(text: str, order: int = ORDER) -> np.ndarray:
    """Return the code points of lowercased letters and marks, collapsing other runs to one space.

    The result is left-padded with spaces to give the first letter a context. It is empty if the
    text has no letters.
    """
    char_map, is_letter = _build_character_tables()
    code_points = np.frombuffer(f"{text} ".encode("utf-32-le", "replace"), np.uint32)
    if not is_letter.take(code_points).any():
        return code_points[:0]
    normalized = char_map.take(code_points)
    keep_mask = normalized != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return np.concatenate([np.full(order - 1, SPACE, np.uint32), normalized[keep_mask]])


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    char_map = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    is_letter = np.zeros(len(char_map), bool)
    for code, category in enumerate(
        map(unicodedata.category, map(chr, range(len(char_map))))
    ):
        if category[0] in "LM":
            char_map[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category[0] == "L",
            )
    return char_map, is_letter


def _ngram_context(ngram: Column) -> Column:
    return F.left(ngram, F.length(ngram) - 1)


def _iter_normalized_chunks(
    texts: Iterable[str], order: int
) -> Iterator[SequenceChunk]:
    return chunk_sequences(
        (to_normalized_code_points(text, order) for text in texts),
        order,
        CHUNK_CHARACTERS,
    )


def _distinct_ngrams(chunk: SequenceChunk, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's n-gram index and the distinct n-grams as rows of code points."""
    windows = sliding_window_view(chunk.values, order)
    starts = chunk.window_starts()
    codes, unique_indices = factorize(pa.array(hash_rows(windows).take(starts)))
    return codes, windows[starts[unique_indices]]


def _count_partition_ngrams(
    labels: list[str], order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = pa.table(batch.select(labels)).append_column(
            "row", [np.arange(len(batch))]
        )
        groups = indexed.group_by(labels, use_threads=False).aggregate(
            [("row", "list")]
        )
        for group_idx, rows in enumerate(groups["row_list"].to_pylist()):
            chunk_counts = []
            for chunk in _iter_normalized_chunks(
                (batch["text"][row].as_py() for row in rows), order
            ):
                codes, ngrams = _distinct_ngrams(chunk, order)
                ngram_strings = np.ascontiguousarray(ngrams).view(f"U{order}").ravel()
                chunk_counts.append(
                    pa.table({"ngram": ngram_strings, "seen": np.bincount(codes)})
                )
            if chunk_counts:
                by_ngram = pa.concat_tables(chunk_counts).group_by(
                    "ngram", use_threads=False
                )
                totals = by_ngram.aggregate([("seen", "sum")])
                result = groups.select(labels).take(np.full(len(totals), group_idx))
                result = result.append_column("ngram", totals["ngram"])
                yield from result.append_column("seen", totals["seen_sum"]).to_batches()


def _build_local_models(entries: pa.Table, order: int) -> CharacterModels:
    languages = sorted(entries["lang"].unique().to_pylist())
    discounted_probs = []
    context_mass = []
    for language in languages:
        lang_entries = entries.filter(pc.field("lang") == language).sort_by("ngram")
        ngrams = (
            lang_entries["ngram"]
            .to_numpy()
            .astype(f"U{order}")
            .view(np.uint32)
            .reshape(-1, order)
        )
        lengths = np.count_nonzero(ngrams, axis=1)
        ngram_hashes, context_hashes = np.zeros((2, len(ngrams)), np.uint64)
        for length in range(1, order + 1):
            mask = lengths == length
            ngram_hashes[mask] = hash_rows(ngrams[mask, :length])
            context_hashes[mask] = hash_rows(ngrams[mask, : length - 1])
        discounted_probs.append(
            HashArray.summing(ngram_hashes, lang_entries["share"].to_numpy())
        )
        context_mass.append(
            HashArray.summing(context_hashes, lang_entries["share"].to_numpy())
        )
    return CharacterModels(order, languages, discounted_probs, context_mass)


def _build_distributed_models(
    entries: DataFrame, order: int
) -> DistributedCharacterModels:
    languages = sorted(row.lang for row in entries.select("lang").distinct().collect())
    ngrams = entries.select(
        "lang", F.col("ngram").alias("part"), "share", F.lit(0.0).alias("spent")
    )
    contexts = entries.select(
        "lang", _ngram_context(F.col("ngram")), F.lit(0.0), "share"
    )
    sums = F.struct(F.sum("share").alias("share"), F.sum("spent").alias("spent")).alias(
        "sums"
    )
    by_language = ngrams.union(contexts).groupBy("part", "lang").agg(sums)
    terms = F.map_from_entries(F.collect_list(F.struct("lang", "sums"))).alias("terms")
    table = materialize(by_language.groupBy("part").agg(terms), "models")
    return DistributedCharacterModels(order, languages, table)
