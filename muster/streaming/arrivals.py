"""File stream sources and checkpointed writers for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from muster.runtime.storage import is_file
from muster.sources.raw_csv import with_file_metadata
from muster.sources.tables import conform_to_schema

# By default, Spark ignores late files that are over a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new Parquet files in a directory."""
    reader = _build_stream_reader(spark, files_per_batch).schema(schema)
    return conform_to_schema(reader.parquet(_resolve_stream_path(spark, path)), schema)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text lines with file metadata; use ``number_lines`` to add line numbers per batch."""
    return with_file_metadata(
        _build_stream_reader(spark, files_per_batch).text(
            _resolve_stream_path(spark, path)
        )
    )


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its output table.

    The checkpoint is stored next to the table, so rebuilding the job with the same output
    directory resumes from the previous run.
    """

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def follow(self, interval: str) -> StreamingQuery:
        """Start a long-running query with a processing-time trigger such as ``"1 minute"``."""
        return self.writer.trigger(processingTime=interval).start()


def build_append_job(stream_df: DataFrame, output: str) -> StreamJob:
    """Build a job that appends to ``<output>/table``.

    The file sink's metadata log provides exactly-once semantics.
    """
    sink_path = f"{output}/table"
    writer = (
        _build_checkpointed_writer(stream_df, output)
        .format("parquet")
        .option("path", sink_path)
    )
    return StreamJob(
        writer,
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(sink_path),
    )


def build_update_writer(
    stream_df: DataFrame, output: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``write_batch`` with each micro-batch and its ID.

    The last batch may be replayed after a restart, so ``write_batch`` must be idempotent.
    """
    return (
        _build_checkpointed_writer(stream_df, output)
        .outputMode("update")
        .foreachBatch(write_batch)
    )


def _build_checkpointed_writer(stream_df: DataFrame, output: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{output}/checkpoint")


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams only accept directories or globs."""
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}" if is_file(spark, path) else path
