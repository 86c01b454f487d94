"""Named queries that each apply one operator to a full table and return per-row results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.llm.block_naming import find_exact_duplicates, remove_whitespace
from muster.llm.decontamination import find_contamination
from muster.llm.documents import text_bytes, text_or_empty
from muster.llm.importance import sample_target_docs, importance_resample
from muster.llm.language import fit_language_identifier
from muster.llm.main_text import extract_main_text
from muster.llm.presets import (
    NUM_SHARDS,
    is_held_out,
    mix_by_source,
    read_benchmark,
    read_table,
)
from muster.llm.repeats import remove_repeated_substrings
from muster.llm.sharding import shuffle_into_shards
from muster.llm.simhash import find_near_duplicates


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate component."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    content = remove_whitespace(text_or_empty())
    digest = F.sha2(content, 256).alias("text_sha256")
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), content, digest
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes each document repeats from earlier ones, and hash the remaining text."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into eight shards of equal row count and return positions and checksums."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, NUM_SHARDS).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping words and matched items."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus towards documents labelled high-quality and not toxic.

    The sampling fraction is the positive rate of the quality labels, or 1.0 if there are no labels.
    This is not a toxicity filter: a few toxic words barely affect a document's importance weight.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(F.isnotnull("quality"))
    is_high_quality = F.col("quality") == 1
    [fraction] = labels.agg(
        F.coalesce(F.avg(is_high_quality.cast("int")), F.lit(1.0))
    ).first()
    target = sample_target_docs(
        docs, labels.filter(is_high_quality & ~F.col("toxic").eqNullSafe(1))
    )
    return importance_resample(docs, target, fraction)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with the size and target of its source."""
    draws, quotas = mix_by_source(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.size("drawn_for")).alias("taken")
    joined = draws.join(quotas, F.col("sources")[0].eqNullSafe(F.col("source")))
    return joined.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_identifier(docs.filter(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits",
        "rejected",
    )
