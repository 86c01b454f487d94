"""Load raw CSV files into a typed table and quarantine malformed lines."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from muster.runtime.frames import cached
from muster.runtime.storage import write_table
from muster.sources import raw_csv


class IngestResult(NamedTuple):
    passengers: DataFrame
    quarantine: DataFrame


def run_ingest(spark: SparkSession, raw_path: str, output: str) -> IngestResult:
    """Load raw CSV into ``passengers`` and ``quarantine`` tables without failing on bad lines."""
    with cached(
        raw_csv.validate_lines(raw_csv.read_lines(spark, raw_path))
    ) as validated_df:
        return IngestResult(
            write_table(
                raw_csv.get_accepted_records(validated_df), f"{output}/passengers"
            ),
            write_table(raw_csv.rejected(validated_df), f"{output}/quarantine"),
        )


class InferredLoad(NamedTuple):
    """The inferred schema of each file (``columns``) and the parsed ``values`` of all records."""

    columns: DataFrame
    values: DataFrame

    def records(self, file_name: str) -> DataFrame:
        """Return one file's records as a DataFrame with its inferred schema."""
        return raw_csv.records(self.columns, self.values, file_name)


def run_inferred_load(spark: SparkSession, raw_path: str, output: str) -> InferredLoad:
    """Load CSV files into the ``columns`` and ``values`` tables using schema inference.

    Types are inferred per file from all of its lines. Lines that do not match the header are
    skipped, and malformed files or lines never fail the job.
    """
    lines = raw_csv.read_lines(spark, raw_path)
    columns = write_table(raw_csv.infer_column_types(lines), f"{output}/columns")
    values = write_table(raw_csv.parse_typed_values(lines, columns), f"{output}/values")
    return InferredLoad(columns, values)
