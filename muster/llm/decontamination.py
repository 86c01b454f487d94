"""Detect benchmark contamination in documents by n-gram matching (Aho and Corasick 1975).

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An n-gram
(window) is ``window_words`` consecutive words of a question or answer, or all of its words if it
has fewer. One automaton holds all n-grams, and each text is scanned in full in a single pass,
without a shuffle.

Null texts and texts without words neither produce nor match n-grams. An item without an id still
matches words but is not listed. Duplicate items count once, while duplicate documents each get a
result row.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from muster.llm.arrays import each_value
from muster.llm.documents import doc_id, row_key, text_bytes, unique_column_name
from muster.runtime.frames import union_all
from muster.runtime.shipping import ship_package
from muster.runtime.storage import materialize

WINDOW_WORDS = 10

# An automaton uses about 40 bytes of memory per byte of n-gram text.
MAX_WINDOW_BYTES = 4 * 2**20

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else ord(" ")
    for byte in range(256)
).lower()

HIT_TYPE = pa.struct({"word": pa.int32(), "start": pa.int32(), "end": pa.int32()})
MATCH_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "hits": pa.list_(HIT_TYPE), "items": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class Benchmark:
    """Test items with an ``item_id``, whose ``fields`` must be excluded from training data.

    If the n-grams exceed ``max_window_bytes`` in total, they are split across several automata of
    that size. Each requires a separate scan, and the matches are merged with a join.
    """

    items: DataFrame
    fields: Sequence[str] = ("text",)
    window_words: int = WINDOW_WORDS
    max_window_bytes: int = MAX_WINDOW_BYTES


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted string ``item_ids`` and ``spans`` per row.

    A hit is a word inside any matched n-gram. A span is a maximal run of hits, given as code point
    offsets into the original text with an exclusive end.
    """
    scanned_df = _with_benchmark_matches(
        docs.select(doc_id(), "text"), benchmark, "found"
    )
    hits = F.col("found.hits")

    def find_run_boundaries(step: int) -> Column:
        return F.filter(
            hits, lambda hit, i: ~F.get(hits, i + step).word.eqNullSafe(hit.word + step)
        )

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(first.start.alias("start"), last.end.alias("end"))

    return scanned_df.select(
        "doc_id",
        "found.n_words",
        F.size(hits).cast("long").alias("n_hit"),
        F.col("found.items").alias("item_ids"),
        F.zip_with(find_run_boundaries(-1), find_run_boundaries(1), build_span).alias(
            "spans"
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop rows that match any benchmark n-gram, preserving all columns."""
    match_col = unique_column_name(docs, "found")
    return (
        _with_benchmark_matches(docs, benchmark, match_col)
        .where(F.size(f"{match_col}.hits") == 0)
        .drop(match_col)
    )


def _with_benchmark_matches(
    docs: DataFrame, benchmark: Benchmark, match_col: str
) -> DataFrame:
    ship_package(docs.sparkSession)
    first_split, *other_splits = _split_benchmark(benchmark)
    scanned_df = docs.withColumn(match_col, _scan(first_split, benchmark.window_words))
    if not other_splits:
        return scanned_df

    def materialize_matches(split: DataFrame) -> DataFrame:
        matches = docs.select(row_key(docs), _scan(split, benchmark.window_words)).toDF(
            "row", "found"
        )
        return materialize(matches.where(F.size("found.hits") > 0), "leaks")

    join_key = unique_column_name(scanned_df, "row")
    extra_col = unique_column_name(scanned_df, "more")
    extra_matches = (
        union_all(map(materialize_matches, other_splits))
        .groupBy("row")
        .agg(F.collect_list("found"))
    )
    joined_df = scanned_df.withColumn(join_key, row_key(docs)).join(
        extra_matches.toDF(join_key, extra_col), join_key, "left"
    )
    merged_matches = F.col(match_col)
    for field in ("hits", "items"):
        base_values = F.col(match_col)[field]
        all_values = F.sort_array(
            F.array_union(base_values, F.flatten(F.col(extra_col)[field]))
        )
        merged_matches = merged_matches.withField(
            field, F.coalesce(all_values, base_values)
        )
    return joined_df.withColumn(match_col, merged_matches).drop(join_key, extra_col)


def _split_benchmark(benchmark: Benchmark) -> list[DataFrame]:
    """Split the benchmark's questions and answers into one DataFrame per automaton."""
    if benchmark.window_words < 1:
        raise ValueError("a window needs at least one word")
    fields = F.array(
        *(F.col(name).cast("string").cast("binary") for name in benchmark.fields)
    )
    item_id = F.col("item_id").cast("string").alias("item")
    passages = benchmark.items.select(item_id, F.explode(fields).alias("text"))
    passages = passages.where(F.isnotnull("text")).distinct()
    total_bytes = passages.agg(F.sum(F.length("text"))).first()[0] or 1
    num_splits = math.ceil(
        total_bytes * benchmark.window_words / benchmark.max_window_bytes
    )
    return [
        passages.where(F.pmod(F.hash("item", "text"), F.lit(num_splits)) == i)
        for i in range(num_splits)
    ]


def _scan(passages: DataFrame, window_words: int) -> Column:
    passages_bc = passages.sparkSession.sparkContext.broadcast(
        passages.toArrow().to_pydict()
    )

    @F.arrow_udf(from_arrow_type(MATCH_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = WindowMatcher(
            zip(passages_bc.value["item"], passages_bc.value["text"]), window_words
        )
        for texts in batches:
            yield pa.array(map(matcher.scan, each_value(texts)), MATCH_RESULT_TYPE)

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on it.
    return scan.asNondeterministic()(text_bytes())


class WindowMatcher:
    """Aho-Corasick matcher for all n-grams. Words are space-padded so only whole words match."""

    def __init__(
        self, passages: Iterable[tuple[str | None, bytes]], window_words: int
    ) -> None:
        items_by_ngram: dict[str, set[str | None]] = {}
        for item, text in passages:
            words = text.translate(NORMALIZATION_TABLE).split()
            for start in range(max(len(words) - window_words + 1, 1) if words else 0):
                items_by_ngram.setdefault(
                    _join_padded_words(words[start : start + window_words]), set()
                ).add(item)
        self._items = [items - {None} for items in items_by_ngram.values()]
        self._lengths = [ngram.count(" ") - 1 for ngram in items_by_ngram]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, ngram in enumerate(items_by_ngram):
            self._automaton.add_word(ngram, ngram_id)
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int, int]], list[str]]:
        """Return the word count, each hit's word index and original span, and matched item ids."""
        words = text.translate(NORMALIZATION_TABLE).split()
        padded_text = _join_padded_words(words)
        hit_indices = set()
        ngram_ids = set()
        words_seen = 0
        prev_end = 0
        for end, ngram_id in self._automaton.iter(padded_text) if self._items else ():
            words_seen = words_seen + padded_text.count(" ", prev_end, end)
            prev_end = end
            hit_indices.update(range(words_seen - self._lengths[ngram_id], words_seen))
            ngram_ids.add(ngram_id)
        original_words = (
            enumerate(WORD.finditer(text.decode(errors="replace")))
            if hit_indices
            else ()
        )
        hits = [
            (index, *word.span())
            for index, word in original_words
            if index in hit_indices
        ]
        return (
            len(words),
            hits,
            sorted({item for ngram_id in ngram_ids for item in self._items[ngram_id]}),
        )


def _join_padded_words(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "
