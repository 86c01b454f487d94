"""Convert raw documents into shuffled training shards.

    python corpus_pipeline.py <folder of documents.parquet and benchmark.parquet> <output folder>

Each stage reads the previous stage's materialized output, so losing an executor only recomputes
part of one stage. Stages preserve all columns regardless of name and return empty output for empty
input. See the underlying operators for how nulls, ties and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from muster.llm.decontamination import drop_contaminated
from muster.llm.language import fit_language_identifier
from muster.llm.presets import NUM_SHARDS, mix_by_source, read_benchmark, read_table
from muster.llm.sharding import shuffle_into_shards, write_shards
from muster.llm.simhash import drop_near_duplicates
from muster.runtime.session import build_session
from muster.runtime.storage import has_glob_match, materialize, release, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier and drop texts that match no labelled language or lack letters."""
    return fit_language_identifier(docs).drop_rejected(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram. Null texts never match."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled rows keep their id."""
    return mix_by_source(docs).apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicates."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, retaining only the final stage's table."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        with scratch_scope() as scratch:
            docs = scratch.keep(materialize(stage(spark, docs, sf_dir), name))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled shards."
    )
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    spark = build_session()
    if has_glob_match(spark, args.output):
        parser.error(f"{args.output} exists already")
    write_shards(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
