"""Incrementally update the stored labelled and feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.operators.population import with_train_flag
from muster.plans.passengers import (
    POPULATION_KEY,
    MedianImputer,
    with_derived_columns,
    with_ticket_parties,
)
from muster.plans.submissions import board_labels
from muster.runtime.storage import materialize, scratch_scope
from muster.sources.keyed_table import KeyedTable
from muster.sources.schemas import (
    HOLDOUT_LABELS,
    ID,
    LABELLED_PASSENGERS,
    UNLABELLED_PASSENGERS,
)
from muster.sources.tables import read_input

REFRESHED_COLUMNS = ("age", "fare", "ticket_group", "fare_per")


@scratch_scope()
def run_label_merge(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    labels_path: str,
    table_dir: str,
    board: str,
) -> DataFrame:
    """Upsert test passengers with labels released by a leaderboard into the labelled table.

    The table is initialized from the training rows. Merging a leaderboard is idempotent.
    """
    table = KeyedTable(spark, table_dir, [ID])
    columns = [ID, "origin", *LABELLED_PASSENGERS.names[1:]]
    if table.latest_version() is None:
        train_df = read_input(spark, train_path, LABELLED_PASSENGERS)
        table.upsert(train_df.withColumn("origin", F.lit("train")).select(*columns))
    labels = board_labels(read_input(spark, labels_path, HOLDOUT_LABELS), board)
    labelled_test_df = read_input(spark, test_path, UNLABELLED_PASSENGERS).join(
        labels, ID
    )
    table.upsert(labelled_test_df.withColumn("origin", F.lit(board)).select(*columns))
    return table.read()


@scratch_scope()
def run_feature_refresh(
    spark: SparkSession, arrivals_path: str, table_dir: str, is_train: bool = False
) -> DataFrame:
    """Upsert passengers into the feature table, writing only new and changed rows.

    Incoming rows affect the medians and ticket counts of existing passengers, so the table also
    stores each row's feature inputs. The returned ``status`` column shows whether this merge
    inserted the row, updated it or left it unchanged.
    """
    table = KeyedTable(spark, table_dir, POPULATION_KEY)
    latest_version = table.latest_version()
    merge_no = 0 if latest_version is None else latest_version + 1
    incoming_df = with_derived_columns(
        with_train_flag(
            read_input(spark, arrivals_path, UNLABELLED_PASSENGERS), is_train
        )
    )
    inputs = F.struct("title", "age", "fare", "ticket").alias("given")
    merged_df = _with_stored_state(
        incoming_df.select(*POPULATION_KEY, inputs), table
    ).select("*", "given.*")
    features = with_ticket_parties(MedianImputer.fit(merged_df).apply(merged_df))

    status = (
        F.when(F.col("stored_given").isNull(), "inserted")
        .when(
            F.col("stored_features").eqNullSafe(F.struct(*REFRESHED_COLUMNS)),
            "unchanged",
        )
        .otherwise("updated")
    )
    is_stale = (status != "unchanged") | ~F.col("given").eqNullSafe(
        F.col("stored_given")
    )
    changes = features.filter(is_stale).withColumns(
        {"status": status, "merge_no": F.lit(merge_no)}
    )
    table.upsert(
        changes.select(
            *POPULATION_KEY, *REFRESHED_COLUMNS, "given", "status", "merge_no"
        )
    )

    merge_status = F.when(F.col("merge_no") == merge_no, F.col("status")).otherwise(
        "unchanged"
    )
    return table.read().select(
        *POPULATION_KEY, *REFRESHED_COLUMNS, merge_status.alias("status")
    )


def _with_stored_state(incoming_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Return all existing and incoming passengers with their latest inputs and stored state."""
    if table.latest_version() is None:
        return incoming_df.withColumns(
            {"stored_given": F.lit(None), "stored_features": F.lit(None)}
        )
    stored_df = table.read().select(
        *POPULATION_KEY,
        F.col("given").alias("stored_given"),
        F.struct(*REFRESHED_COLUMNS).alias("stored_features"),
    )
    merged_df = stored_df.join(incoming_df, list(POPULATION_KEY), "full")
    return materialize(
        merged_df.withColumn("given", F.coalesce("given", "stored_given")), "refresh"
    )
