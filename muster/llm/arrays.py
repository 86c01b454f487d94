"""NumPy helpers for task-local processing and for summing fixed-size vectors across tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.runtime.shipping import ship_package

# Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sum_counts(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch and sum the length-``size`` integer vectors in Spark."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(count_fn, batches), np.zeros(size, np.int64))
        indices = np.flatnonzero(total)
        yield pa.record_batch({"place": indices, "amount": total[indices]})

    ship_package(df.sparkSession)
    partial_counts = df.mapInArrow(count_partition, "place BIGINT, amount BIGINT")
    indices, counts = (
        partial_counts.groupBy("place").agg(F.sum("amount")).toArrow().columns
    )
    total = np.zeros(size, np.int64)
    total[indices.to_numpy()] = counts.to_numpy()
    return total


def each_value(values: pa.Array) -> Iterator[Any]:
    """Lazily convert values to Python objects to avoid holding a batch of texts in memory twice."""
    return (value.as_py() for value in values)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with ``0 <= j < counts[i]`` as two arrays."""
    counts = counts.astype(np.int64)
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash per row of unsigned integers. The high bits mix best."""
    hashes = np.full(len(matrix), HASH_MULTIPLIER)
    for values in matrix.T:
        hashes += values
        hashes *= HASH_MULTIPLIER
    return hashes


def factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values, returning their codes and one representative index per code."""
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    index_by_code = np.empty(len(encoded.dictionary), np.int64)
    index_by_code[codes] = np.arange(len(codes))
    return codes, index_by_code


class SequenceChunk(NamedTuple):
    """Sequence segments concatenated into ``values``.

    For each segment, ``rows`` holds the index of its source sequence, ``offsets`` its offset in
    that sequence, ``begins`` its start in ``values``, and ``windows`` its number of full windows.
    """

    values: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray
    begins: np.ndarray
    windows: np.ndarray

    def window_starts(self) -> np.ndarray:
        index_shifts = self.begins - (np.cumsum(self.windows) - self.windows)
        return np.arange(self.windows.sum()) + np.repeat(index_shifts, self.windows)


def chunk_sequences(
    sequences: Iterable[np.ndarray], window_size: int, chunk_size: int
) -> Iterator[SequenceChunk]:
    """Pack variable-length sequences into chunks of about ``chunk_size`` values.

    Each sliding window of ``window_size`` values in a sequence is contained in exactly one segment.
    """

    def build_chunk(segments: list[tuple[int, int, np.ndarray]]) -> SequenceChunk:
        rows, offsets, values = zip(*segments, strict=True)
        lengths = np.array([len(segment) for segment in values])
        starts = np.cumsum(lengths) - lengths
        window_counts = lengths - window_size + 1
        return SequenceChunk(
            np.concatenate(values),
            np.array(rows),
            np.array(offsets),
            starts,
            window_counts,
        )

    segments, num_buffered = [], 0
    for row, sequence in enumerate(sequences):
        for offset in range(0, len(sequence) - window_size + 1, chunk_size):
            segment = sequence[offset : offset + chunk_size + window_size - 1]
            segments.append((row, offset, segment))
            num_buffered += len(segment)
            if num_buffered >= chunk_size:
                yield build_chunk(segments)
                segments, num_buffered = [], 0
    if segments:
        yield build_chunk(segments)
