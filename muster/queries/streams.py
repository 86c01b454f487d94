"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from muster.jobs.saved_model import run_fit
from muster.queries.inputs import passenger_paths
from muster.runtime.storage import create_scratch_dir
from muster.sources.tables import table_path
from muster.streaming import labels, passengers


def stream_csv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each passenger from the incoming raw CSV files."""
    lines_path = table_path(data_dir, "csv_lines")
    return passengers.current_passengers(
        spark, lines_path, _create_output_dir(spark)
    ).catch_up()


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build basic features for incoming passengers using training medians and category levels."""
    job = passengers.arriving_features(
        spark, *passenger_paths(data_dir), _create_output_dir(spark)
    )
    return job.catch_up()


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then use it to score incoming passengers."""
    train_path, test_path = passenger_paths(data_dir)
    model_dir = create_scratch_dir(spark, "model")
    run_fit(spark, train_path, model_dir)
    return passengers.arriving_predictions(
        spark, model_dir, test_path, _create_output_dir(spark)
    ).catch_up()


def stream_ticket_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running passenger count per ticket."""
    return passengers.ticket_parties(
        spark, *passenger_paths(data_dir), _create_output_dir(spark)
    ).catch_up()


def stream_family_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute family survival rates from training labels and released holdout labels."""
    input_paths = (*passenger_paths(data_dir), table_path(data_dir, "holdout_labels"))
    return labels.family_rates(
        spark, *input_paths, _create_output_dir(spark)
    ).catch_up()


def stream_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submission's holdout accuracy by label release date."""
    input_paths = (
        table_path(data_dir, "submission_rows"),
        table_path(data_dir, "holdout_labels"),
    )
    return labels.holdout_accuracy(
        spark, *input_paths, _create_output_dir(spark)
    ).catch_up()


def _create_output_dir(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "stream")
