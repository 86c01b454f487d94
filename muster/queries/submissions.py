"""Queries that validate, score and compare submitted prediction files."""

from pyspark.sql import DataFrame, SparkSession

from muster.jobs.export import run_export
from muster.jobs.upkeep import run_label_merge
from muster.plans import submissions
from muster.plans.stability import compute_rank_stability
from muster.queries.inputs import passenger_paths
from muster.runtime.storage import create_scratch_dir
from muster.sources.tables import load_table, table_path


def submission_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each submission for exactly one 0/1 prediction per test passenger and count errors."""
    tables = _load_tables(
        spark, data_dir, "submissions", "submission_rows", "passengers_test"
    )
    return submissions.validate(*tables)


def submission_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export usable predictions as one clean CSV per submission and read them back."""
    rows_path = table_path(data_dir, "submission_rows")
    return run_export(spark, rows_path, create_scratch_dir(spark, "export"))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and predicted survivor count for each submission."""
    return submissions.summarize(
        *_load_tables(spark, data_dir, "submissions", "submission_rows")
    )


def holdout_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank submissions by holdout accuracy and by self-reported cross-validation accuracy."""
    names = ("submissions", "submission_rows", "passengers_test", "holdout_labels")
    return submissions.rank_on_holdout(*_load_tables(spark, data_dir, *names))


def holdout_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's holdout accuracy, its interval and probability of ranking first."""
    names = ("submissions", "submission_rows", "passengers_test", "holdout_labels")
    return compute_rank_stability(*_load_tables(spark, data_dir, *names))


def holdout_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each submission's prediction errors by passenger class and title."""
    tables = _load_tables(
        spark, data_dir, "submission_rows", "passengers_test", "holdout_labels"
    )
    return submissions.errors_by_segment(*tables)


def submission_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between submissions."""
    return submissions.agreement(load_table(spark, data_dir, "submission_rows"))


def submission_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority vote across submissions for each test passenger."""
    return submissions.consensus(
        *_load_tables(spark, data_dir, "submission_rows", "passengers_test")
    )


def merge_released_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge public and then private labels into the stored labelled table and return it."""
    input_paths = (*passenger_paths(data_dir), table_path(data_dir, "holdout_labels"))
    table_dir = create_scratch_dir(spark, "labelled-table")
    run_label_merge(spark, *input_paths, table_dir, board="public")
    return run_label_merge(spark, *input_paths, table_dir, board="private")


def _load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]
