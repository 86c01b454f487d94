"""Exact deduplication in pure Spark SQL by deterministic naming (Karp, Miller and Rosenberg 1972).

Texts are split into fixed-size blocks, which are sorted to give identical blocks the same integer
id (``name``). Sorting pairs of adjacent ids then assigns ids to spans twice as long, until each
text has a single id. Equality never depends on a hash, the text is shuffled only once, and each
level halves the row count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.llm.documents import WHITE_SPACE, row_key, select_rows_by_key, text_or_empty
from muster.llm.groups import with_group_aggregates
from muster.runtime.frames import union_all
from muster.runtime.storage import materialize, release

BLOCK_BYTES = 512

# Blocks are counted in this many hash buckets to detect hot keys, which are salted before sorting.
HASH_SLOTS = 2**20
SKEW_FACTOR = 4
ROWS_PER_SALT = 1_000


def remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def find_exact_duplicates(
    docs: DataFrame,
    content: Column,
    *extra_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``extra_cols`` for each row.

    Rows are duplicates if their ``content`` is byte-identical, at any length; null is treated as
    empty. Each group keeps the row whose ``text`` has the most code points, breaking ties by
    smallest id (nulls last), then by row hash. Identical rows are each counted and get the same
    result.
    """
    keyed_df = docs.select(
        row_key(docs).alias("row"), F.struct(*extra_cols).alias("carried")
    )
    return keyed_df.join(_resolve_duplicates(docs, content, block_bytes), "row").select(
        "row.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper")).alias("kept"),
        "carried.*",
    )


def drop_exact_duplicates(
    docs: DataFrame, content: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep one row per group, as chosen by ``find_exact_duplicates``, preserving all columns."""
    canonical_df = _resolve_duplicates(docs, content, block_bytes).filter(
        F.col("row") == F.col("keeper")
    )
    return select_rows_by_key(docs, canonical_df.withColumn("copies", F.lit(1)))


def assign_content_ids(
    docs: DataFrame, content: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign each distinct ``row`` a ``level`` and ``name`` that uniquely identify its content.

    ``repeats`` is the row's occurrence count, and ``length`` is its text length in code points.
    """
    if block_bytes < 1:
        raise ValueError("a block needs at least one byte")
    blocks = _blocks(docs, content, block_bytes)
    skewed_buckets, max_blocks = _profile_blocks(blocks)
    is_salted = not skewed_buckets.isEmpty()
    symbols = blocks.join(
        F.broadcast(skewed_buckets), _hash_slot() == F.col("slot"), "left"
    ).drop("slot")
    symbols = symbols.fillna({"salts": 1})
    completed_dfs = []
    for level in range((max_blocks - 1).bit_length() + 1):
        ranked_df = _rank_symbols(symbols, is_salted)
        is_complete = F.col("blocks") <= 2**level
        completed_dfs.append(
            ranked_df.filter(is_complete).withColumn("level", F.lit(level))
        )
        symbols = _pair_adjacent_symbols(ranked_df.filter(~is_complete))
    by_row = union_all(completed_dfs).groupBy("row", "length", "level", "name")
    return by_row.agg(F.sum("repeats").alias("repeats"))


def _resolve_duplicates(
    docs: DataFrame, content: Column, block_bytes: int
) -> DataFrame:
    sort_key = F.struct(-F.col("length"), F.isnull("row.doc_id"), "row")
    return with_group_aggregates(
        assign_content_ids(docs, content, block_bytes),
        ["level", "name"],
        "row",
        keeper=F.min_by("row", sort_key),
        group_size=F.sum("repeats"),
    ).select("row", "keeper", "group_size")


def _blocks(docs: DataFrame, content: Column, block_bytes: int) -> DataFrame:
    """Split content into one ``symbol`` row per block. Empty content yields one empty block."""
    content_df = docs.select(
        row_key(docs).alias("row"),
        F.length(text_or_empty()).alias("length"),
        F.coalesce(content.cast("binary"), F.lit(b"")).alias("bytes"),
    )
    num_blocks = F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast(
        "int"
    )
    block_index = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        content_df.withColumn("blocks", num_blocks)
        .withColumn("place", block_index)
        .select(
            "row",
            "length",
            "blocks",
            "place",
            (F.col("place") == 0).cast("long").alias("repeats"),
            F.substring("bytes", F.col("place") * block_bytes + 1, block_bytes).alias(
                "symbol"
            ),
        )
    )


def _hash_slot() -> Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(HASH_SLOTS))


def _profile_blocks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """The salts of the crowded slots, at most ``SLOTS / CROWDING_FACTOR``, and the longest text."""
    buckets = blocks.groupBy(_hash_slot().alias("slot"))
    counts = materialize(
        buckets.agg(F.count("*").alias("n"), F.max("blocks").alias("most")), "slots"
    )
    total_blocks, max_blocks = counts.agg(F.sum("n"), F.max("most")).first()
    skew_threshold = max(ROWS_PER_SALT, SKEW_FACTOR * (total_blocks or 0) / HASH_SLOTS)
    num_salts = F.ceil(F.col("n") / skew_threshold).cast("int").alias("salts")
    skewed_buckets = (
        counts.filter(F.col("n") > skew_threshold).select("slot", num_salts).toArrow()
    )
    release(counts)
    return blocks.sparkSession.createDataFrame(skewed_buckets), max_blocks or 1


def _rank_symbols(symbols: DataFrame, is_salted: bool) -> DataFrame:
    """Replace each symbol with an id: the position of its first occurrence in sorted order.

    The position is independent of input row order, so a retried task assigns the same ids. A salted
    symbol first gets one id per salt, and these are then replaced by their minimum.
    """
    salted_df = symbols.withColumn("salt", F.pmod(F.xxhash64("row", "place"), "salts"))
    row_number = F.row_number().over(
        Window.partitionBy("symbol", "salt").orderBy("place")
    )
    numbered_df = salted_df.withColumn("copy", row_number - 1)
    ranked_df = numbered_df.withColumn(
        "name", F.monotonically_increasing_id() - F.col("copy")
    )
    salted_symbol = F.when((F.col("copy") == 0) & (F.col("salts") > 1), F.col("symbol"))
    stored_df = materialize(
        ranked_df.withColumn("symbol", salted_symbol).drop("salt", "copy"), "names"
    )
    if not is_salted:
        return stored_df.drop("symbol")
    min_id = F.min("name").over(Window.partitionBy("symbol")).alias("least")
    id_mapping = stored_df.filter(F.isnotnull("symbol")).select("name", min_id)
    joined_df = stored_df.drop("symbol").join(id_mapping, "name", "left")
    return joined_df.withColumn("name", F.coalesce("least", "name")).drop("least")


def _pair_adjacent_symbols(ranked_df: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's symbols.

    A pair is no more frequent than its rarer id, so the smaller salt count is sufficient.
    """
    pair_ids = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    left, right = (F.coalesce(symbol_id, F.lit(-1)) for symbol_id in pair_ids)
    return ranked_df.groupBy(
        "row", "length", "blocks", F.shiftright("place", 1).alias("place")
    ).agg(
        F.sum("repeats").alias("repeats"),
        F.struct(left.alias("left"), right.alias("right")).alias("symbol"),
        F.min("salts").alias("salts"),
    )
