"""Load untrusted CSV files, validating every line and recording a reason for each rejection.

The input is a table of lines (``CSV_LINES``), so a single large file is split across many tasks.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from muster.functions import csv_fields
from muster.functions.values import is_true
from muster.operators.lookup import left_join_small_lookup
from muster.runtime.storage import create_scratch_dir, write_table
from muster.sources.schemas import (
    CSV_HEADER_NAMES,
    CSV_LINES,
    ID,
    LABEL,
    LABELLED_PASSENGERS,
    UNLABELLED_PASSENGERS,
)
from muster.sources.tables import is_csv_input, read_parquet

LINE_KEY = ("file_name", "line_no")
REQUIRED_COLUMNS = (ID, "pclass", "full_name", "sibsp", "parch")
LABELLED_HEADER = ",".join(CSV_HEADER_NAMES[name] for name in LABELLED_PASSENGERS.names)
UNLABELLED_HEADER = ",".join(
    CSV_HEADER_NAMES[name] for name in UNLABELLED_PASSENGERS.names
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from CSV files or from a Parquet table with the ``CSV_LINES`` schema."""
    if is_csv_input(spark, path):
        text_df = with_file_metadata(spark.read.text(path))
        return number_lines(text_df, create_scratch_dir(spark, "lines"))
    return read_parquet(spark, path, CSV_LINES)


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add source file and input split metadata to a batch or streaming text DataFrame."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.col("value").alias("line_text"),
    )


def number_lines(text_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Number the lines of each file using per-split line counts, without sorting the file.

    The result reads from a copy in ``scratch_dir``, which the next call overwrites.
    """
    indexed_df = text_df.withColumn("serial", F.monotonically_increasing_id())
    indexed_df = write_table(indexed_df, f"{scratch_dir}/rows")
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    split_key = F.struct("file_name", "split_start").alias("split")
    offsets_df = (
        indexed_df.groupBy("file_name", "split_start")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(split_key, (cumulative_lines - F.col("last_serial")).alias("shift"))
    )
    joined_df = left_join_small_lookup(
        indexed_df.select("*", split_key), offsets_df, "split", ["serial"]
    )
    return joined_df.withColumn("line_no", F.col("serial") + F.col("shift")).select(
        *CSV_LINES.names
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into typed columns and set a rejection ``reason`` on invalid ones.

    Empty lines and valid headers are skipped. Materialize or cache the result before calling
    ``get_accepted_records`` and ``rejected``, so that the lines are parsed only once.
    """
    line_text = F.col("line_text")
    is_header = (F.col("line_no") == 1) & line_text.isin(
        LABELLED_HEADER, UNLABELLED_HEADER
    )
    headers_df = lines_df.filter(is_header).select(
        "file_name", (line_text == LABELLED_HEADER).alias("labelled")
    )
    body_df = left_join_small_lookup(
        lines_df.filter(~is_header & (line_text != "")),
        headers_df,
        "file_name",
        ["line_no"],
    )
    return (
        body_df.withColumn("fields", csv_fields.split_fields(line_text))
        .withColumn("texts", F.transform("fields", csv_fields.field_text))
        .withColumns(
            {f"{name}_text": _get_raw_field(name) for name in LABELLED_PASSENGERS.names}
        )
        .withColumns(
            {
                field.name: csv_fields.parse_as(
                    F.col(f"{field.name}_text"), field.dataType
                )
                for field in LABELLED_PASSENGERS
            }
        )
        .select(
            *CSV_LINES.names,
            *LABELLED_PASSENGERS.names,
            _rejection_reason().alias("reason"),
        )
    )


def get_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid, typed passenger records with their source file and line number."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason", "line_text")


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *LINE_KEY, "reason", "line_text"
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file from all its well-formed lines.

    Lines are aggregated by field count before the header join, so raw lines are never shuffled.
    """
    line_text = F.col("line_text")
    value = F.col("value")
    header_names = F.split(line_text, ",")
    columns_df = lines_df.filter((F.col("line_no") == 1) & (line_text != "")).select(
        "file_name",
        F.size(header_names).alias("width"),
        F.posexplode(header_names).alias("position", "name"),
    )
    counts_df = (
        _explode_fields(lines_df)
        .groupBy("file_name", "width", "position")
        .agg(
            F.count(value).alias("present"),
            F.count_if(value.isNull()).alias("missing"),
            F.count(csv_fields.parse_as(value, LongType())).alias("whole"),
            F.count_if(value.rlike(csv_fields.DECIMAL_PATTERN)).alias("decimal"),
        )
    )
    non_null_count = F.col("present")
    inferred_type = (
        F.when(non_null_count == 0, "empty")
        .when(F.col("whole") == non_null_count, "bigint")
        .when(F.col("decimal") == non_null_count, "double")
        .otherwise("string")
    )
    return (
        columns_df.join(counts_df, ["file_name", "width", "position"], "left")
        .fillna(0, ["present", "missing"])
        .select(
            "file_name",
            (F.col("position") + 1).alias("column_no"),
            F.col("name").alias("column_name"),
            inferred_type.alias("inferred_type"),
            "present",
            "missing",
        )
    )


def parse_typed_values(lines_df: DataFrame, column_types_df: DataFrame) -> DataFrame:
    """Return one row per record and column, with the value in the column for its inferred type.

    ``column_types_df`` is the result of ``infer_column_types``. Long format lets files with
    different schemas share one table; ``records`` pivots a single file back to wide format.
    """
    column_metadata = F.struct("column_no", "column_name", "inferred_type")
    file_schema = F.sort_array(F.collect_list(column_metadata)).alias("layout")
    schemas_df = column_types_df.groupBy("file_name").agg(file_schema)
    values_df = _explode_fields(
        left_join_small_lookup(lines_df, schemas_df, "file_name", ["line_no"]), "layout"
    )
    valid_df = values_df.filter(
        F.isnotnull("position") & (F.size("layout") == F.col("width"))
    )
    annotated_df = valid_df.withColumn("column", F.col("layout")[F.col("position")])
    typed_columns = {
        f"{type_name}_value": F.when(
            F.col("inferred_type") == type_name, F.col("value").cast(type_name)
        )
        for type_name in ("bigint", "double", "string")
    }
    return (
        annotated_df.select(*LINE_KEY, "column.*", "value")
        .withColumns(typed_columns)
        .drop("value")
    )


def records(
    column_types_df: DataFrame, values_df: DataFrame, file_name: str
) -> DataFrame:
    """Pivot one file's values to wide format: ``line_no``, then the file's own typed columns."""
    is_target_file = F.col("file_name") == file_name
    agg_exprs = []
    for column in sorted(column_types_df.filter(is_target_file).collect()):
        type_name = (
            "string" if column.inferred_type == "empty" else column.inferred_type
        )
        value = F.when(
            F.col("column_no") == column.column_no, F.col(f"{type_name}_value")
        )
        agg_exprs.append(F.max(value).alias(column.column_name))
    if not agg_exprs:
        raise KeyError(f"no file with a header is called {file_name}")
    return values_df.filter(is_target_file).groupBy("line_no").agg(*agg_exprs)


def _explode_fields(lines_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode lines after line 1 into ``position`` and ``value``, with the field count as ``width``.

    A line with an unclosed quote produces one row with a null position.
    """
    line_text = F.col("line_text")
    fields = F.col("fields")
    # With a plain posexplode, Spark would split each line a second time to filter out empty arrays.
    exploded_fields = F.posexplode_outer(
        F.when(csv_fields.has_closed_quotes(fields, line_text), fields)
    )
    return (
        lines_df.filter((F.col("line_no") > 1) & (line_text != ""))
        .withColumn("fields", csv_fields.split_fields(line_text))
        .withColumn("width", F.size(fields))
        .select(
            *LINE_KEY,
            *passthrough_columns,
            "width",
            exploded_fields.alias("position", "field"),
        )
        .withColumn("value", csv_fields.field_text(F.col("field")))
    )


def _get_raw_field(name: str) -> Column:
    position = F.when(F.col("labelled"), LABELLED_PASSENGERS.names.index(name))
    if name != LABEL:
        position = position.otherwise(UNLABELLED_PASSENGERS.names.index(name))
    return F.get("texts", position)


def _rejection_reason() -> Column:
    is_labelled = F.col("labelled")
    fields = F.col("fields")
    expected_width = F.when(is_labelled, len(LABELLED_PASSENGERS)).otherwise(
        len(UNLABELLED_PASSENGERS)
    )
    is_well_formed = csv_fields.has_closed_quotes(fields, F.col("line_text")) & (
        F.size(fields) == expected_width
    )
    parse_failures = (
        F.col(f"{field.name}_text").isNotNull() & F.col(field.name).isNull()
        for field in LABELLED_PASSENGERS
        if field.dataType != StringType()
    )
    return (
        F.when(is_labelled.isNull(), "header")
        .when(~is_well_formed, "shape")
        .when(reduce(or_, parse_failures), "number")
        .when(
            reduce(or_, (F.col(name).isNull() for name in REQUIRED_COLUMNS)), "missing"
        )
        .when(is_labelled & ~is_true(F.col(LABEL).isin(0, 1)), "label")
    )
