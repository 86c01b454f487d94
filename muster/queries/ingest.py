"""Queries for raw CSV ingestion, quarantined lines and schema inference."""

from pyspark.sql import DataFrame, SparkSession

from muster.jobs.ingest import IngestResult, run_inferred_load, run_ingest
from muster.runtime.storage import create_scratch_dir
from muster.sources.raw_csv import infer_column_types
from muster.sources.tables import load_table, table_path


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid CSV lines into typed passenger records."""
    return _ingest_csv_lines(spark, data_dir).passengers.drop("exported_at")


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected CSV line with its first validation failure."""
    return _ingest_csv_lines(spark, data_dir).quarantine


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's column types, for input without a schema."""
    return infer_column_types(load_table(spark, data_dir, "csv_lines"))


def csv_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every field of the raw CSV records, cast to its column's inferred type."""
    raw_path = table_path(data_dir, "csv_lines")
    return run_inferred_load(
        spark, raw_path, create_scratch_dir(spark, "inferred")
    ).values


def _ingest_csv_lines(spark: SparkSession, data_dir: str) -> IngestResult:
    return run_ingest(
        spark, table_path(data_dir, "csv_lines"), create_scratch_dir(spark, "ingest")
    )
