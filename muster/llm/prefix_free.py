"""Prefix-free parsing (Boucher et al. 2019) for a single partition of a corpus.

A rolling hash selects short strings as triggers, and a phrase runs from just after the start of
one trigger to the end of the next. Each corpus suffix is therefore a phrase suffix followed by a
parse suffix, and their two ranks determine its position in the suffix array.

Two changes let Spark distribute the algorithm. Suffixes are sorted only up to the minimum repeat
length, and a window of that length with no trigger uses its minimizer (smallest hash) instead.
Equal windows then always share a closing trigger, so each trigger's phrases sort independently.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from muster.llm.arrays import SequenceChunk, factorize, expand_counts, run_starts

TRIGGER_BYTES = 16
TRIGGER_SPACING = 64

# Base of the rolling hash: the 32-bit prime from Knuth's multiplicative hash.
ROLLING_BASE = np.uint32(2_654_435_761)


class SuffixOrder(NamedTuple):
    """Sorted suffixes, each starting ``lead`` bytes before the trigger of an ``occurrence``.

    ``starts`` holds the start index of each run of suffixes that share their first ``depth`` bytes.
    """

    occurrence: np.ndarray
    lead: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Builds and sorts phrase occurrences for windows of ``depth`` bytes.

    Each occurrence is a structured record. Its zero-padded ``text`` is centered on the trigger,
    with ``lead`` bytes of the phrase before it and ``tail`` bytes of the following phrases after
    it. The record represents all windows within those bytes. ``at`` is the trigger's offset in
    its document.
    """

    depth: int

    @property
    def trigger(self) -> int:
        return min(TRIGGER_BYTES, self.depth // 2)

    @property
    def reach(self) -> int:
        """The number of bytes in a window outside its trigger."""
        return self.depth - self.trigger

    @property
    def width(self) -> int:
        return self.depth + self.reach

    @cached_property
    def record(self) -> np.dtype:
        content = [("text", "u1", (self.width,)), ("lead", "i2"), ("tail", "i2")]
        return np.dtype(
            [*content, ("slot", "i4"), ("doc", "i8"), ("variant", "i8"), ("at", "i4")]
        )

    def parse(
        self, chunk: SequenceChunk, docs: np.ndarray, variants: np.ndarray
    ) -> np.ndarray:
        """Parse a chunk into occurrence records that cover each window exactly once."""
        window_starts = chunk.window_starts()
        closing_triggers = self._closing_triggers(chunk.values)[window_starts]
        first_idx = run_starts(closing_triggers)
        triggers = closing_triggers[first_idx]
        last_idx = np.append(first_idx[1:], len(window_starts)) - 1
        segments = np.searchsorted(chunk.begins, triggers, "right") - 1

        records = np.zeros(len(triggers), self.record)
        records["lead"] = triggers - window_starts[first_idx]
        records["tail"] = window_starts[last_idx] + self.reach - triggers
        records["doc"], records["variant"] = (
            docs[chunk.rows[segments]],
            variants[chunk.rows[segments]],
        )
        records["at"] = triggers + (chunk.offsets - chunk.begins)[segments]
        contexts = sliding_window_view(np.pad(chunk.values, self.reach), self.width)
        records["text"] = contexts[triggers] * self._is_text(records)
        return records

    def triggers(self, records: np.ndarray) -> np.ndarray:
        return records["text"][:, self.reach : self.depth]

    def window_counts(self, records: np.ndarray) -> np.ndarray:
        return records["lead"] + records["tail"] - self.reach + 1

    def single_windows(self, records: np.ndarray) -> np.ndarray:
        """Explode occurrences into one record per window."""
        record_idx, offsets = expand_counts(self.window_counts(records))
        exploded = records.take(record_idx)
        exploded["lead"] -= offsets
        exploded["tail"] = self.reach - exploded["lead"]
        exploded["text"] *= self._is_text(exploded)
        return exploded

    def match(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Factorize records in order of appearance and pick each group's earliest by document.

        Duplicates share a phrase and parse suffix, so only one representative needs to be sorted.
        """
        codes, representatives = _distinct_rows(
            _as_byte_matrix(records)[:, : self.record.fields["slot"][1]]
        )
        earliest_docs = records["doc"][representatives]
        np.minimum.at(earliest_docs, codes, records["doc"].copy())
        rows = np.flatnonzero(records["doc"] == earliest_docs[codes])
        representatives[codes[rows]] = rows
        return codes, representatives

    def suffix_order(self, records: np.ndarray) -> SuffixOrder:
        """Sort all windows by combining the dictionary and parse suffix arrays."""
        first_suffix, phrase_ranks = self._dictionary_suffixes(records)
        parse_ranks, prefix_classes = self._parse_suffixes(records)
        record_idx, offsets = expand_counts(self.window_counts(records))
        lead = records["lead"][record_idx] - offsets
        phrase_key = phrase_ranks[first_suffix[record_idx] + lead]
        parse_key = parse_ranks[record_idx]
        order = np.argsort(phrase_key * len(records) + parse_key)
        starts = run_starts(
            phrase_key[order], prefix_classes[self.reach - lead, parse_key][order]
        )
        return SuffixOrder(record_idx[order], lead[order], starts)

    def repeated(self, records: np.ndarray) -> np.ndarray:
        """Return the lead and tail covered by each record's repeated windows, or -1 if it has none.

        A window is repeated if it also appears in an earlier document. All windows of a record
        overlap at its trigger, so the repeated ones form one contiguous span.
        """
        spans = np.full((2, len(records)), -1)
        rows = np.flatnonzero(self._may_repeat(records))
        if len(rows):
            record_idx, lead, starts = self.suffix_order(records.take(rows))
            docs = records["doc"][rows[record_idx]]
            earliest_docs = np.minimum.reduceat(docs, starts).repeat(
                np.diff(starts, append=len(docs))
            )
            rows = rows[record_idx[docs > earliest_docs]]
            lead = lead[docs > earliest_docs]
            np.maximum.at(spans[0], rows, lead)
            np.maximum.at(spans[1], rows, self.reach - lead)
        return spans

    def pack(self, records: np.ndarray) -> tuple[bytes, bytes]:
        """Serialize records to compressed text and field buffers, to be shuffled as one row."""
        text = records["text"][self._is_text(records)]
        fields = _as_byte_matrix(records)[:, self.width :].T
        return zstandard.compress(text.tobytes()), zstandard.compress(fields.tobytes())

    def unpack(self, text: bytes, fields: bytes) -> np.ndarray:
        byte_planes = np.frombuffer(zstandard.decompress(fields), np.uint8)
        byte_planes = byte_planes.reshape(self.record.itemsize - self.width, -1)
        records = np.zeros(byte_planes.shape[1], self.record)
        _as_byte_matrix(records)[:, self.width :] = byte_planes.T
        records["text"][self._is_text(records)] = np.frombuffer(
            zstandard.decompress(text), np.uint8
        )
        return records

    def _closing_triggers(self, values: np.ndarray) -> np.ndarray:
        """Return the offset of each window's first trigger, falling back to its minimizer."""
        hashes = np.zeros(len(values) - self.trigger + 1, np.uint32)
        for next_bytes in sliding_window_view(values.astype(np.uint32), len(hashes)):
            hashes += next_bytes
            hashes *= ROLLING_BASE
        hashes *= hashes >= 2**32 // TRIGGER_SPACING
        minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        span = 1
        while span <= self.reach:
            step = min(span, self.reach + 1 - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return minima & 2**31 - 1

    def _is_text(self, records: np.ndarray) -> np.ndarray:
        columns = np.arange(self.width)
        lengths = np.arange(self.reach + 1)[:, None]
        lead_masks = columns >= self.reach - lengths
        tail_masks = columns < self.depth + lengths
        return lead_masks.take(records["lead"], axis=0) & tail_masks.take(
            records["tail"], axis=0
        )

    def _may_repeat(self, records: np.ndarray) -> np.ndarray:
        """Flag records that could contain a repeated window.

        Every window extends at least ``reach // 2`` bytes to one side of its trigger, so it can
        repeat only if that substring does.
        """
        half_reach = self.reach // 2
        is_candidate = np.zeros(len(records), bool)
        for side, start in (("lead", self.reach - half_reach), ("tail", self.reach)):
            rows = np.flatnonzero(records[side] >= half_reach)
            codes, _ = _distinct_rows(
                records["text"][rows, start : start + self.trigger + half_reach]
            )
            is_candidate[rows] |= np.bincount(codes)[codes] > 1
        return is_candidate

    def _dictionary_suffixes(
        self, records: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each record's offset into the phrase suffixes (shortest first) and their ranks."""
        phrases = records["text"][:, : self.depth]
        phrase_ids, entries = _distinct_rows(_append_lengths(phrases, records["lead"]))
        dictionary = np.pad(phrases[entries], ((0, 0), (0, self.reach)))
        entry, lead = expand_counts(records["lead"][entries] + 1)
        suffixes = sliding_window_view(dictionary, self.depth, axis=1)[
            entry, self.reach - lead
        ]
        return (
            np.flatnonzero(lead == 0)[phrase_ids],
            _sorted_rows(_append_lengths(suffixes, lead))[1],
        )

    def _parse_suffixes(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parse suffix ranks, and prefix equivalence classes indexed by length and rank."""
        suffixes, ranks = _sorted_rows(records["text"][:, self.depth :])
        lcp = np.append(0, (suffixes[1:] != suffixes[:-1]).argmax(axis=1))
        return ranks, np.cumsum(lcp < np.arange(self.reach + 1)[:, None], axis=1)


def _as_byte_matrix(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(len(records), records.itemsize)


def _append_lengths(padded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append each row's length to distinguish padding from real zero bytes."""
    return np.hstack([padded, _as_byte_matrix(lengths.astype(">u2"))])


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row_type = pa.binary(matrix.shape[1])
    buffer = pa.py_buffer(matrix.ravel())
    return factorize(pa.Array.from_buffers(row_type, len(matrix), [None, buffer]))


def _sorted_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct byte rows in lexicographic order and each input row's dense rank."""
    unique_rows, ranks = np.unique(
        matrix.ravel().view(f"S{matrix.shape[1]}"), return_inverse=True
    )
    return _as_byte_matrix(unique_rows), ranks
