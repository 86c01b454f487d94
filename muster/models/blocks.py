"""Cached NumPy blocks of a partitioned table, for iterative learners.

This is the only use of RDDs in the library. Boosting makes thousands of short passes. As DataFrame
jobs, each would repeat query planning and convert the cached rows to Arrow again.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import partial, reduce
from itertools import islice
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from muster.runtime.storage import delete_checkpoint, get_shared_dir
from muster.runtime.workers import prepare_for_short_task

MERGE_FAN_IN = 16
CHECKPOINT_INTERVAL = 10

# A merge stage is worthwhile once both the task count and the bytes sent to the driver exceed these.
MAX_DIRECT_TASKS = 4
MAX_DIRECT_BYTES = 2**18

# Blocks are already pickled. A serialized storage level would add decompression to every pass.
STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class Blocks[B](AbstractContextManager):
    """Bounded-size blocks that Spark caches on the executors and recomputes if lost.

    Blocks of many megabytes should be cached ``by_array``, as one record per array, because every
    task allocates new buffers as large as its largest record, both in the JVM and in Python.
    """

    def __init__(
        self, spark: SparkSession, blocks: RDD, by_array: bool = False
    ) -> None:
        get_shared_dir(spark)
        self._spark, self._by_array = spark, by_array
        self._cache(blocks)
        self._merge_levels = math.ceil(
            math.log(max(blocks.getNumPartitions(), 2), MERGE_FAN_IN)
        )
        self._updates = 0
        self._superseded: list[RDD] = []
        self._checkpoints: list[RDD] = []

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        build_blocks: Callable[[Iterator[pa.RecordBatch]], Iterable[B]],
        num_tasks: int | None = None,
    ) -> Self:
        """Build blocks from each partition's Arrow batches, repartitioned to ``num_tasks`` if given."""

        def pickle_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in build_blocks(batches):
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        pickled_df = df.mapInArrow(pickle_blocks, "block BINARY")
        if num_tasks:
            pickled_df = pickled_df.repartition(num_tasks)
        return cls(
            df.sparkSession, pickled_df.rdd.map(lambda row: pickle.loads(row.block))
        )

    def derive(self, convert: Callable[[B], Any], by_array: bool = False) -> "Blocks":
        return Blocks(self._spark, self._whole().map(convert), by_array)

    def update(self, update_fn: Callable[[B], B]) -> None:
        """Replace each block with ``update_fn(block)``, evaluated lazily by the next ``total``."""
        self._superseded.append(self._blocks)
        self._cache(self._whole().map(update_fn))
        self._updates += 1
        if self._updates % CHECKPOINT_INTERVAL == 0:
            self._blocks.checkpoint()
            self._checkpoints.append(self._blocks)

    def total(
        self, measure: Callable[[B], np.ndarray], merge: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate ``measure`` over all blocks in one pass, with a tree reduce for many partitions."""
        partials = self._whole().mapPartitions(
            partial(_merge_partition, measure, merge)
        )
        if self._merge_levels > 1:
            total = partials.treeReduce(merge, self._merge_levels)
        else:
            total = reduce(merge, partials.collect())
        self._release(keep_checkpoints=1)
        return total

    def total_of_size(
        self, size_bytes: int, measure: Callable[[B], np.ndarray]
    ) -> np.ndarray:
        """Like ``total``, for sums that occupy ``size_bytes`` each.

        Large sums are merged on the executors, so the driver receives one instead of one per task.
        """
        num_tasks = self._blocks.getNumPartitions()
        if num_tasks <= MAX_DIRECT_TASKS or num_tasks * size_bytes <= MAX_DIRECT_BYTES:
            return self.total(measure)
        partials = self._whole().mapPartitions(
            partial(_merge_partition, measure, np.add)
        )
        sum_partition = partial(_merge_partition, np.asarray, np.add)
        while num_tasks > 1:
            num_tasks = math.ceil(num_tasks / MERGE_FAN_IN)
            partials = partials.repartition(num_tasks).mapPartitions(sum_partition)
        [total] = partials.collect()
        self._release(keep_checkpoints=1)
        return total

    def __exit__(self, *exc_info: object) -> None:
        self._superseded.append(self._blocks)
        self._release(keep_checkpoints=0)

    def _cache(self, blocks: RDD) -> None:
        self._blocks = (
            blocks.flatMap(_serialize_block) if self._by_array else blocks
        ).persist(STORAGE_LEVEL)

    def _whole(self) -> RDD:
        return (
            self._blocks.mapPartitions(_deserialize_blocks)
            if self._by_array
            else self._blocks
        )

    def _release(self, keep_checkpoints: int) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()
        while len(self._checkpoints) > keep_checkpoints:
            delete_checkpoint(self._spark, self._checkpoints.pop(0))


def choose_task_count(blocks: int, cores: int, blocks_per_task: int) -> int:
    """Choose a task count that bounds task size and fills whole waves.

    A pass waits for its last task, so a partial wave would leave cores idle.
    """
    return min(blocks, cores * math.ceil(blocks / (cores * blocks_per_task)))


def _serialize_block(block: object) -> Iterator[Any]:
    """Yield the pickled block and its buffer count, then each out-of-band array buffer."""
    buffers: list[pickle.PickleBuffer] = []
    yield pickle.dumps(block, protocol=5, buffer_callback=buffers.append), len(buffers)
    yield from (bytearray(buffer.raw()) for buffer in buffers)


def _deserialize_blocks(records: Iterable[Any]) -> Iterator[Any]:
    records = iter(records)
    for pickled_block, num_buffers in records:
        yield pickle.loads(pickled_block, buffers=list(islice(records, num_buffers)))


def _merge_partition[B](
    measure: Callable[[B], np.ndarray], merge: np.ufunc, blocks: Iterator[B]
) -> list[np.ndarray]:
    prepare_for_short_task()
    partials = map(measure, blocks)
    first = next(partials, None)
    return [] if first is None else [reduce(merge, partials, first)]
