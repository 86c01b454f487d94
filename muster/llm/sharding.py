"""Shuffle rows uniformly into shards of exact size, using a random communication matrix.

The matrix gives the number of rows each source block sends to each segment of a shard. Sampling it
from the hypergeometric distribution, with a permutation before and after the exchange, makes every
row order equally likely (Gustedt 2008). Shards are split into segments so that no task has to sort
a whole shard.
"""

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from muster.llm.documents import SEED, quoted_col, row_key, unique_column_name
from muster.runtime.frames import create_small_dataframe
from muster.runtime.shipping import ship_package

ROWS_PER_BLOCK = 4_096
MAX_BLOCKS = 2**18
SHARD_COLUMNS = ("shard", "slot")


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    Shard sizes differ by at most one row, with the larger shards first. The result depends only on
    the rows and the seed. Row contents are treated as opaque, so nulls and any text pass through,
    and each duplicate row gets its own slot. All columns are preserved, but existing ``shard`` or
    ``slot`` columns are renamed to ``input_shard`` and ``input_slot``.

    Source blocks are assigned by row hash. Reusing the input partitions would save a shuffle, but
    they can change between the count and the exchange when executors are added or lost. Duplicate
    texts spread evenly; only rows equal in every column, including the id, always share a block.
    """
    if not 1 <= shards <= MAX_BLOCKS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_BLOCKS}")
    ship_package(docs.sparkSession)
    total = docs.count()
    # Cap the block count at sqrt(rows) so that sampling the matrix is at most linear in the rows.
    num_blocks = max(
        min(math.ceil(total / ROWS_PER_BLOCK), math.isqrt(total), MAX_BLOCKS), 1
    )
    segments = list(_iter_segments(total, shards, math.ceil(num_blocks / shards)))

    names = [
        unique_column_name(docs, f"input_{c}") if c.lower() in SHARD_COLUMNS else c
        for c in docs.columns
    ]
    doc_struct = F.struct(
        *(quoted_col(old).alias(new) for old, new in zip(docs.columns, names))
    )
    keyed_df = docs.select(doc_struct.alias("doc"), row_key(docs).alias("row"))
    keyed_df = keyed_df.withColumn("block", F.pmod(F.hash("row"), F.lit(num_blocks)))
    block_sizes = np.zeros(num_blocks, np.int64)
    nonempty_blocks, counts = keyed_df.groupBy("block").count().toArrow().columns
    block_sizes[nonempty_blocks.to_numpy()] = counts.to_numpy()
    segment_sizes = np.array([size for *_, size in segments])

    @F.arrow_udf(IntegerType())
    def assign_segment(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_destinations = lru_cache(1)(
            partial(destinations, block_sizes, segment_sizes, seed)
        )
        for batch in batches:
            block_ids, ranks = (column.to_numpy() for column in batch)
            segment_ids = np.empty(len(block_ids), np.int32)
            for block_id in np.unique(block_ids).tolist():
                segment_ids[block_ids == block_id] = get_destinations(block_id)[
                    ranks[block_ids == block_id]
                ]
            yield pa.array(segment_ids)

    rank = F.row_number().over(Window.partitionBy("block").orderBy("row")) - 1
    ranked_df = keyed_df.repartitionById(num_blocks, "block").withColumn("rank", rank)
    sort_key = F.xxhash64(
        F.lit(seed), F.shiftleft(F.col("block").cast("long"), 32) + F.col("rank")
    )
    routed_df = ranked_df.select(
        "doc", sort_key.alias("lot"), assign_segment("block", "rank").alias("segment")
    )

    position = F.row_number().over(Window.partitionBy("segment").orderBy("lot")) - 1
    shuffled_df = routed_df.repartitionById(len(segments), "segment").withColumn(
        "place", position
    )
    layout_rows = (
        (segment_id, shard, start)
        for segment_id, (shard, start, _) in enumerate(segments)
    )
    layout_df = create_small_dataframe(
        docs.sparkSession, layout_rows, "segment INT, shard INT, first BIGINT"
    )
    slot = (F.col("first") + F.col("place")).alias("slot")
    return shuffled_df.join(F.broadcast(layout_df), "segment", "left").select(
        "doc.*", "shard", slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write one directory per shard. Reading its files in name order yields rows in slot order.

    Fails without modifying ``path`` if it already exists.
    """
    sharded_df.sortWithinPartitions(*SHARD_COLUMNS).write.parquet(
        path, "errorifexists", partitionBy="shard"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def destinations(
    sent: np.ndarray, received: np.ndarray, seed: int, block: int
) -> np.ndarray:
    """Return the target segment of each row in a block: its matrix row, expanded and permuted.

    The block range is bisected repeatedly, with a separate seed for each split. Every task can
    therefore compute its row of the same matrix, which is never materialized or sent in full.
    """
    low, high = 0, len(sent)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_half = sample_hypergeometric(received, sent[low:middle].sum(), rng)
        if block < middle:
            received, high = lower_half, middle
        else:
            received, low = received - lower_half, middle
    rng = np.random.default_rng([seed, low, high])
    return rng.permutation(np.repeat(np.arange(len(received)), received))


def sample_hypergeometric(
    category_counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample without replacement and return the count per category.

    NumPy's implementation is limited to 10**9 items. Here every item is selected with the same
    probability, and further binomial rounds correct any shortfall or surplus. No round favours any
    item, so the final sample is uniform over all subsets of its size.
    """
    sampled = np.zeros_like(category_counts)
    while shortfall := sample_size - sampled.sum():
        pool = category_counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _iter_segments(
    total: int, num_shards: int, segments_per_shard: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the shard, first slot and size of each segment."""
    for shard in range(num_shards):
        shard_size = (total + num_shards - 1 - shard) // num_shards
        for start, end in pairwise(
            shard_size * i // segments_per_shard for i in range(segments_per_shard + 1)
        ):
            yield shard, start, end - start
