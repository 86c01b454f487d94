"""Operator settings shared by the named queries and the corpus pipeline."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.llm.decontamination import Benchmark
from muster.llm.flow import Source
from muster.llm.mixing import MixPlan, plan_mix
from muster.sources.tables import table_path

NUM_SHARDS = 8

# Weights are assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_benchmark(spark: SparkSession, data_dir: str) -> Benchmark:
    return Benchmark(read_table(spark, data_dir, "benchmark"))


def is_held_out() -> Column:
    """Flag the 25% of documents held out to evaluate language identification accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def mix_by_source(docs: DataFrame) -> MixPlan:
    """Plan a mix weighted by ``source``, with a word budget equal to the corpus size."""
    return plan_mix(docs, F.array("source"), _round_robin_weights)


def _round_robin_weights(sources: Sequence[Source]) -> dict[Source, int]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))
