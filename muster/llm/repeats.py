"""Remove substrings that already occur in an earlier document, using a sharded suffix array.

Texts are parsed into phrases, and Spark shuffles each phrase to the shard of its closing trigger.
Within a shard, ``prefix_free`` sorts the suffixes, and runs of equal windows give the spans to
remove. Hashes are only used for partitioning. Equality is checked on bytes, so the result is exact.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.llm.arrays import each_value, hash_rows, run_starts, chunk_sequences
from muster.llm.documents import doc_id, text_bytes
from muster.llm.prefix_free import PrefixFreeParser
from muster.runtime.shipping import ship_package
from muster.runtime.storage import materialize

MIN_BYTES = 50
MIN_BYTES_LIMIT = 1_000

# Triggers are hashed into slots. Slots are sorted one at a time and shuffled in shards.
WINDOWS_PER_SLOT = 2**18
SLOTS_PER_SHARD = 16
MAX_SLOTS = 2**26
SKEW_FACTOR = 4

CHUNK_BYTES = 2**16
BUFFER_BYTES = 24 * 2**20
LOCATION_FIELDS = ("doc", "variant", "at")
SPAN_SCHEMA = "doc_id BIGINT, variant BIGINT, start INT, end INT"
CLEANED_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if a substring of ``min_bytes`` that covers it also occurs in a document with
    a smaller id. Spans are maximal, end-exclusive UTF-8 byte ranges and may split a character.
    Null is treated as empty text, and long texts are parsed in chunks without losing any window.
    Rows with the same id are not deduplicated against each other. A row with a null id is left
    intact and does not affect other rows.
    """
    if not 2 <= min_bytes <= MIN_BYTES_LIMIT:
        raise ValueError(f"min_bytes must be from 2 to {MIN_BYTES_LIMIT}")
    ship_package(docs.sparkSession)
    texts = docs.select(doc_id(), text_bytes().alias("text"))
    duplicate_ids_expr = F.count_distinct("doc_id") < F.count("doc_id")
    total_bytes, has_duplicate_ids = texts.agg(
        F.sum(F.length("text")), duplicate_ids_expr
    ).first()
    variant = F.xxhash64("text") if has_duplicate_ids else F.lit(0).cast("long")
    texts = texts.withColumn("variant", variant)

    spans = _find_repeated_spans(
        texts.filter(F.isnotnull("doc_id")),
        PrefixFreeParser(min_bytes),
        total_bytes or 0,
    )
    by_document = spans.repartition("doc_id", "variant").groupBy("doc_id", "variant")
    doc_spans = by_document.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    with _eager_shuffle_cleanup(docs.sparkSession):
        merged_spans = materialize(
            doc_spans.mapInArrow(_merge_spans, doc_spans.schema), "repeats"
        )
    return texts.join(merged_spans, ["doc_id", "variant"], "left").mapInArrow(
        _remove_spans, CLEANED_SCHEMA
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files.

    Shuffled phrases take about twice the space of the text, too much to leave to the ContextCleaner.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _find_repeated_spans(
    texts: DataFrame, parser: PrefixFreeParser, size: int
) -> DataFrame:
    """Return spans whose union covers exactly the repeated windows.

    A first scan finds the slots skewed by a frequent trigger, of which there are at most
    ``MAX_SLOTS / SKEW_FACTOR``. Their windows are partitioned individually, by their full content.
    """
    slots = min(size // WINDOWS_PER_SLOT + 1, MAX_SLOTS)
    partial_counts = texts.mapInArrow(
        partial(_count_windows, parser, slots), "slot INT, windows BIGINT"
    )
    slot_counts = partial_counts.groupBy("slot").agg(F.sum("windows").alias("windows"))
    skewed_df = slot_counts.filter(
        F.col("windows") > SKEW_FACTOR * size / slots
    ).select("slot")
    skewed_slots = texts.sparkSession.sparkContext.broadcast(
        skewed_df.toArrow()["slot"].to_numpy()
    )

    payloads = texts.mapInArrow(
        partial(_pack_shuffle_payloads, parser, slots, skewed_slots),
        "shard BIGINT, text BINARY, fields BINARY",
    )
    shuffled_df = payloads.repartition("shard").sortWithinPartitions("shard")
    return shuffled_df.mapInArrow(
        partial(_process_shuffle_payloads, parser), SPAN_SCHEMA
    )


def _iter_occurrences(
    parser: PrefixFreeParser, slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each buffer's unresolved occurrences and the spans of their later duplicates."""

    def parse_chunks() -> Iterator[np.ndarray]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            variants = batch["variant"].to_numpy()
            texts = (
                np.frombuffer(text, np.uint8) for text in each_value(batch["text"])
            )
            for chunk in chunk_sequences(texts, parser.depth, CHUNK_BYTES):
                yield parser.parse(chunk, doc_ids, variants)

    for unresolved, spans in map(
        partial(_deduplicate_occurrences, parser), _buffer_arrays(parse_chunks())
    ):
        unresolved["slot"] = _hash_to_slots(parser.triggers(unresolved), slots)
        yield unresolved, spans


def _deduplicate_occurrences(
    parser: PrefixFreeParser, found: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    codes, earliest = parser.match(found)
    is_duplicate = found["doc"] > found["doc"][earliest[codes]]
    return found.compress(~is_duplicate), _build_spans(parser, found, is_duplicate)


def _buffer_arrays(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    def flush() -> np.ndarray:
        combined = np.concatenate(buffer)
        buffer.clear()
        return combined

    buffer, buffered_bytes = [], 0
    for part in parts:
        buffer.append(part)
        buffered_bytes += part.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            buffered_bytes = 0
            yield flush()
    if buffer:
        yield flush()


def _hash_to_slots(contents: np.ndarray, slots: int) -> np.ndarray:
    return (hash_rows(contents) >> 32) * slots >> 32


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    return (
        (int(keys[indices[0]]), indices)
        for indices in np.split(order, run_starts(keys[order]))[1:]
    )


def _count_windows(
    parser: PrefixFreeParser, slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slot_counts = pa.table(
        {"slot": pa.array([], pa.int32()), "windows": pa.array([], pa.int64())}
    )
    for occurrences, _ in _iter_occurrences(parser, slots, batches):
        window_counts = parser.window_counts(occurrences).astype(np.int64)
        new_counts = pa.table(
            [occurrences["slot"].copy(), window_counts], slot_counts.column_names
        )
        by_slot = pa.concat_tables([slot_counts, new_counts]).group_by(
            "slot", use_threads=False
        )
        slot_counts = by_slot.aggregate([("windows", "sum")]).rename_columns(
            {"windows_sum": "windows"}
        )
    yield from slot_counts.to_batches()


def _pack_shuffle_payloads(
    parser: PrefixFreeParser,
    slots: int,
    crowded: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one payload per buffer and shard. Already resolved spans use negative shard ids."""

    def build_payloads(
        found: np.ndarray, spans: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        shards = _group_indices_by_key(found["slot"] // SLOTS_PER_SHARD)
        rows = [(shard, *parser.pack(found.take(indices))) for shard, indices in shards]
        if span_bytes := spans.tobytes():
            rows.append((~crc32(span_bytes), b"", span_bytes))
        if rows:
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))), ["shard", "text", "fields"]
            )

    for unresolved, spans in _iter_occurrences(parser, slots, batches):
        is_skewed = np.isin(unresolved["slot"], crowded.value)
        yield from build_payloads(unresolved.compress(~is_skewed), spans)
        skewed_indices = np.flatnonzero(is_skewed)
        step = math.ceil(len(unresolved) / parser.reach)
        for start in range(0, len(skewed_indices), step):
            windows = parser.single_windows(
                unresolved.take(skewed_indices[start : start + step])
            )
            windows["slot"] = _hash_to_slots(windows["text"], slots)
            yield from build_payloads(*_deduplicate_occurrences(parser, windows))


def _process_shuffle_payloads(
    parser: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*map(each_value, batch.columns), strict=True)
    )
    for shard, payloads in groupby(rows, itemgetter(0)):
        if shard < 0:
            span_arrays = (
                np.frombuffer(fields, np.int64).reshape(4, -1)
                for _, _, fields in payloads
            )
        else:
            span_arrays = _search_shard(
                parser, (parser.unpack(*payload[1:]) for payload in payloads)
            )
        for doc_ids, variants, *bounds in span_arrays:
            columns = [doc_ids, variants, *(bound.astype(np.int32) for bound in bounds)]
            yield pa.record_batch(columns, ["doc_id", "variant", "start", "end"])


def _search_shard(
    parser: PrefixFreeParser, payloads: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the repeated spans in one shard.

    Each distinct occurrence is held in memory once. Unresolved copies only store their locations.
    """
    distinct, pending = np.zeros(0, parser.record), []
    for incoming in _buffer_arrays(payloads):
        distinct = np.concatenate([distinct, incoming])
        codes, earliest = parser.match(distinct)
        distinct = distinct.take(earliest)
        codes = codes[-len(incoming) :]
        is_duplicate = incoming["doc"] > distinct["doc"][codes]
        yield _build_spans(parser, incoming, is_duplicate)
        pending.append(
            (
                codes[~is_duplicate],
                {name: incoming[name][~is_duplicate] for name in LOCATION_FIELDS},
            )
        )

    repeated_extents = np.empty((2, len(distinct)), np.int16)
    for _, indices in _group_indices_by_key(distinct["slot"]):
        repeated_extents[:, indices] = parser.repeated(distinct.take(indices))
    for codes, locations in pending:
        is_duplicate = locations["doc"] > distinct["doc"][codes]
        full_extents = [distinct["lead"][codes], distinct["tail"][codes]]
        lead, tail = np.where(is_duplicate, full_extents, repeated_extents[:, codes])
        yield _build_spans(parser, locations | {"lead": lead, "tail": tail}, lead >= 0)


def _build_spans(
    parser: PrefixFreeParser,
    found: np.ndarray | Mapping[str, np.ndarray],
    mask: np.ndarray,
) -> np.ndarray:
    """Return a 4 x N array of document id, variant, start and end, merging contiguous spans."""
    doc_ids, variants, positions, lead, tail = (
        found[name][mask] for name in (*LOCATION_FIELDS, "lead", "tail")
    )
    starts = positions - lead
    ends = positions + parser.trigger + tail
    is_new_span = np.ones(len(doc_ids), bool)
    is_new_span[1:] = (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1])
    offsets = run_starts(doc_ids, variants, np.cumsum(is_new_span))
    merged = [
        doc_ids[offsets],
        variants[offsets],
        starts[offsets],
        np.maximum.reduceat(ends, offsets),
    ]
    return np.array(merged, np.int64)


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort each document's spans and merge those that are adjacent or overlapping."""
    for batch in batches:
        # Put the row index in the upper 32 bits so spans sort by row and never merge across rows.
        row_prefixes = (
            batch["spans"].value_parent_indices().to_numpy().astype(np.int64) << 32
        )
        flat_spans = batch["spans"].flatten()
        starts, ends = (
            np.sort(row_prefixes + bound.to_numpy()) for bound in flat_spans.flatten()
        )
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        starts = starts[np.append(0, gaps + 1)]
        ends = ends[np.append(gaps, -1)]
        bounds = [starts.astype(np.int32), ends.astype(np.int32)]
        offsets = np.searchsorted(starts >> 32, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays(
            bounds, fields=list(batch["spans"].type.value_type)
        )
        span_lists = pa.ListArray.from_arrays(offsets, spans, batch["spans"].type)
        yield pa.record_batch(
            [batch["doc_id"], batch["variant"], span_lists], schema=batch.schema
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def strip_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        return b"".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )

    for batch in batches:
        spans = batch["spans"].fill_null([])
        cleaned_texts = map(strip_spans, each_value(batch["text"]), each_value(spans))
        sizes = pc.binary_length(batch["text"]).cast(pa.int64())
        columns = [batch["doc_id"], sizes, spans, pa.array(cleaned_texts, pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])
