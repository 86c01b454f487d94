"""Shared column expressions and helpers for joining per-row results back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
WHITE_SPACE = " \t\n\v\f\r"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def row_key(docs: DataFrame) -> Column:
    """Build a key from the id and a row hash, to distinguish rows with null or duplicate ids."""
    metadata = F.struct(*(quoted_col(name) for name in docs.columns if name != "text"))
    digest = F.xxhash64(text_or_empty(), F.isnull("text"), F.to_json(metadata))
    # Match the key's stored type. A mismatch would add a cast and an extra shuffle to joins.
    return F.struct(doc_id(), digest).cast("struct<doc_id: bigint, digest: bigint>")


def select_rows_by_key(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and repeat each row the number of times given in ``selection``.

    ``selection`` has the columns ``row`` (a unique ``row_key``) and ``copies``.
    """
    key_col = unique_column_name(docs, "row")
    copies_col = unique_column_name(docs, "copies")
    counts = (
        selection.filter(F.col("copies") > 0)
        .select("row", "copies")
        .toDF(key_col, copies_col)
    )
    deduped = docs.withColumn(key_col, row_key(docs)).dropDuplicates([key_col])
    repeats = F.explode(F.sequence(F.lit(1), F.col(copies_col)))
    return (
        deduped.join(counts, key_col)
        .withColumn(copies_col, repeats)
        .drop(key_col, copies_col)
    )
