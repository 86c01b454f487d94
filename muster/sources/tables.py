"""Read Parquet tables and well-formed CSV files against a declared schema."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from muster.functions.csv_fields import MISSING_MARKERS
from muster.runtime.storage import has_glob_match, materialize
from muster.sources.schemas import CSV_HEADER_NAMES, TABLES

CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")
MULTI_LINE_KEY = "spark.muster.csv.multiLine"


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``<data_dir>/<name>.parquet`` using the table's declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file or directory as CSV if the file extensions match, and as Parquet otherwise.

    CSV is parsed once and materialized to scratch space so that later scans can prune columns.
    Set ``spark.muster.csv.multiLine`` to true if quoted fields may contain line breaks.
    """
    if is_csv_input(spark, path):
        multi_line = spark.conf.get(MULTI_LINE_KEY, "false").lower() == "true"
        return materialize(read_csv(spark, path, schema, multi_line), "csv-input")
    return read_parquet(spark, path, schema)


def is_csv_input(spark: SparkSession, path: str) -> bool:
    suffix_glob = "{" + ",".join(CSV_SUFFIXES) + "}"
    return path.endswith(CSV_SUFFIXES) or has_glob_match(
        spark, f"{path}/*{suffix_glob}"
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, check for missing columns and conform it to ``schema``.

    The schema is not passed to the reader, which would silently fill missing columns with nulls.
    """
    df = spark.read.parquet(path)
    _require_columns(df, schema.names, path)
    return conform_to_schema(df, schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header into ``schema``, failing fast on a malformed header or row.

    ``multi_line`` allows line breaks in quoted fields. It also makes files unsplittable, so a
    large input should be spread across many files.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=multi_line,
    )
    headers = {name: CSV_HEADER_NAMES.get(name, name) for name in schema.names}
    _require_columns(raw_df, headers.values(), path)
    cleaned_columns = [
        F.when(~F.col(header).isin(*MISSING_MARKERS), F.col(header)).alias(name)
        for name, header in headers.items()
    ]
    return conform_to_schema(raw_df.select(*cleaned_columns), schema)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, cast them to their declared types and replace NaN with null."""
    return df.select(*map(_cast_field, schema))


def _cast_field(field: StructField) -> Column:
    column = F.col(field.name).cast(field.dataType)
    if field.dataType == DoubleType():
        column = F.nanvl(column, F.lit(None))
    return column.alias(field.name)


def _require_columns(df: DataFrame, columns: Iterable[str], path: str) -> None:
    if missing := [column for column in columns if column not in df.columns]:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")
