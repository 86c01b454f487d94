"""Streaming jobs over released labels: family survival rates and submission accuracy.

Duplicate labels can arrive arbitrarily late, so the deduplication state has no watermark.
Each micro-batch looks up its passengers in a bucketed table and adds its counts to the stored
totals, so it reads and writes only the affected buckets.
"""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.values import utc_date
from muster.jobs.common import read_passengers
from muster.plans import family
from muster.plans.family import FAMILY
from muster.plans.submissions import SUBMISSION, distinct_labels, usable_predictions
from muster.runtime.frames import cached
from muster.runtime.storage import scratch_scope
from muster.sources.keyed_table import KeyedTable
from muster.sources.schemas import HOLDOUT_LABELS, ID, LABEL, SUBMISSION_ROWS
from muster.sources.tables import read_input
from muster.streaming.arrivals import (
    StreamJob,
    read_parquet_stream,
    build_update_writer,
)


@scratch_scope()
def family_rates(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    labels_path: str,
    output: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Update each family's survival rate as labels for test passengers are released.

    Family membership is fixed on the first run. The table is initialized from the training set,
    and each micro-batch upserts only the affected families.
    """
    test_members_table = KeyedTable(spark, f"{output}/members", [ID])
    table = KeyedTable(spark, f"{output}/table", [FAMILY])
    if table.latest_version() is None:
        members_df = family.family_members(
            read_passengers(spark, train_path, test_path)
        )
        test_members_table.upsert(
            members_df.where(~F.col("is_train")).select(ID, FAMILY)
        )
        zero_released = F.lit(0).cast("long").alias("released")
        train_counts_df = family.family_counts(members_df).select(
            FAMILY, "members", zero_released, "survivors"
        )
        table.upsert(family.with_rate_and_verdict(train_counts_df))

    def aggregate_batch(labels_df: DataFrame) -> DataFrame:
        counts_df = family.family_counts(
            test_members_table.lookup(labels_df).join(labels_df, ID)
        )
        return counts_df.select(
            FAMILY, "members", F.col("members").alias("released"), "survivors"
        )

    stream_df = _read_deduplicated_labels(spark, labels_path, files_per_batch)
    return _build_incremental_count_job(
        stream_df,
        aggregate_batch,
        [FAMILY],
        family.with_rate_and_verdict,
        table,
        output,
    )


@scratch_scope()
def holdout_accuracy(
    spark: SparkSession,
    submission_rows_path: str,
    labels_path: str,
    output: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Maintain each submission's accuracy by leaderboard and label release date.

    Predictions are snapshotted on the first run.
    """
    predictions_table = KeyedTable(
        spark, f"{output}/predictions", [ID, SUBMISSION], bucket_by=[ID]
    )
    if predictions_table.latest_version() is None:
        submission_rows_df = read_input(spark, submission_rows_path, SUBMISSION_ROWS)
        predictions_table.upsert(usable_predictions(submission_rows_df))
    keys = [SUBMISSION, "board", "release_day"]

    def aggregate_batch(labels_df: DataFrame) -> DataFrame:
        grouped = predictions_table.lookup(labels_df).join(labels_df, ID).groupBy(*keys)
        correct_count = F.count_if(F.col("predicted") == F.col(LABEL))
        return grouped.agg(F.count("*").alias("scored"), correct_count.alias("correct"))

    def with_accuracy(totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn("accuracy", F.col("correct") / F.col("scored"))

    table = KeyedTable(spark, f"{output}/table", keys)
    stream_df = _read_deduplicated_labels(spark, labels_path, files_per_batch)
    return _build_incremental_count_job(
        stream_df, aggregate_batch, keys, with_accuracy, table, output
    )


def _build_incremental_count_job(
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    keys: list[str],
    add_metrics: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    output: str,
) -> StreamJob:
    """Build a job that adds each micro-batch's counts to the running totals in ``table``.

    The table records the batch ID, so a replayed batch is not double-counted.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as labels_df:
            # Consume the whole batch, even on replay, so that Spark rebuilds the streaming state.
            labels_df.count()
            if not table.has_batch(batch_id):
                with cached(aggregate_batch(labels_df)) as counts_df:
                    table.upsert(add_metrics(add_stored_counts(counts_df)), batch_id)

    def add_stored_counts(counts_df: DataFrame) -> DataFrame:
        if table.latest_version() is None:
            return counts_df
        sums = (F.sum(name).alias(name) for name in counts_df.drop(*keys).columns)
        return (
            counts_df.union(table.lookup(counts_df).select(*counts_df.columns))
            .groupBy(*keys)
            .agg(*sums)
        )

    return StreamJob(build_update_writer(stream_df, output, write_batch), table.read)


def _read_deduplicated_labels(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the first label received for each passenger.

    Streaming ``dropDuplicates`` has no map-side step, so each pandas batch is deduplicated before
    the shuffle. Otherwise a heavily repeated label would become a hot key and overload one task.
    """

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (batch.drop_duplicates(ID) for batch in batches)

    stream_df = read_parquet_stream(
        spark, path, HOLDOUT_LABELS, files_per_batch
    ).select(ID, LABEL, "board", utc_date(F.col("released_at")).alias("release_day"))
    return distinct_labels(stream_df.mapInPandas(deduplicate_batches, stream_df.schema))
