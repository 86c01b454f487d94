"""Group near-duplicate documents by the SimHash of their word shingles (Charikar 2002).

Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
size forms a single shingle. Null, empty and blank texts have fingerprint zero and are linked like
any other. Long texts are never truncated. Duplicate input rows each produce an output row.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from muster.llm.arrays import each_value
from muster.llm.components import find_connected_components
from muster.llm.documents import SEED, row_key, select_rows_by_key, text_bytes
from muster.llm.groups import with_group_aggregates
from muster.llm.pigeonhole import BITS, find_hamming_links
from muster.operators.lookup import left_join_lookup
from muster.runtime.shipping import ship_package
from muster.runtime.storage import materialize, release

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHINGLES_PER_STEP = 2**15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the signed ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. A row with a null id still links
    other rows; a component whose ids are all null gets a null ``component_id``.
    """
    fingerprints_df, groups_df = _fingerprint_groups(docs, shingle_words, max_distance)
    return left_join_lookup(fingerprints_df, groups_df, "fingerprint", ["row"]).select(
        "row.doc_id", "fingerprint", F.col("first_row.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group, with all its columns.

    Ties between rows with the same id are broken by row hash.
    """
    fingerprints_df, groups_df = _fingerprint_groups(docs, shingle_words, max_distance)
    release(fingerprints_df)
    canonical_keys = groups_df.select(F.col("first_row").alias("row")).distinct()
    return select_rows_by_key(docs, canonical_keys.withColumn("copies", F.lit(1)))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of UTF-8 bytes: the bits set in over half of the shingles' XXH64 hashes."""

    @F.arrow_udf(LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(value, shingle_words) for value in each_value(texts)), pa.int64()
        )

    return simhash(text)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_STEP), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _fingerprint_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and a lookup from fingerprint to the first row of its group."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    ship_package(docs.sparkSession)
    fingerprint_col = fingerprint(text_bytes(), shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs.select(row_key(docs).alias("row"), fingerprint_col), "fingerprints"
    )

    first_row = F.min_by("row", F.struct(F.isnull("row.doc_id"), "row"))
    distinct_df = (
        fingerprints_df.groupBy("fingerprint")
        .agg(first_row.alias("row"))
        .orderBy("fingerprint")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    roots_df = find_connected_components(
        find_hamming_links(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    components_df = distinct_df.join(roots_df, "fingerprint", "left")
    components_df = components_df.withColumn("root", F.coalesce("root", "fingerprint"))
    groups_df = with_group_aggregates(
        components_df, ["root"], "fingerprint", first_row=first_row
    )
    return fingerprints_df, groups_df.select("fingerprint", "first_row")
