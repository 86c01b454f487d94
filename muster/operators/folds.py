"""Randomized stratified and group k-fold splits that depend only on keys, labels and the seed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_FOLDS = 5
SEED = 42
SHUFFLE_BUCKETS = 8_192


def with_stratified_folds(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold``, stratified by a 0/1 label so class counts differ by at most one across folds.

    Each class is ordered by a seeded hash and assigned to folds round-robin. A window partitioned
    by class would run in only two tasks, so rows are numbered within hash buckets and joined to a
    broadcast table of at most ``2 * SHUFFLE_BUCKETS`` bucket start offsets.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    key_hash = F.xxhash64(F.lit(seed), *keys)
    bucket_cols = {
        "_positive": F.col(label).eqNullSafe(1),
        "_bucket": F.pmod(key_hash, F.lit(SHUFFLE_BUCKETS)),
    }
    bucketed = rows.withColumns(bucket_cols)
    running_count = F.sum("count").over(
        Window.partitionBy("_positive").orderBy("_bucket")
    )
    offsets = (
        bucketed.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, (running_count - F.col("count")).alias("_offset"))
    )
    row_index = (
        F.row_number().over(Window.partitionBy(*bucket_cols).orderBy(key_hash, *keys))
        - 1
    )
    fold_index = (F.col("_offset") + row_index) % folds
    # Assigning the classes in opposite fold order also keeps total fold sizes within one row.
    fold = F.when(F.col("_positive"), folds - 1 - fold_index).otherwise(fold_index)
    return bucketed.join(F.broadcast(offsets), list(bucket_cols)).select(
        *rows.columns, fold.cast("int").alias("fold")
    )


def assign_group_fold(
    group_col: str, folds: int = NUM_FOLDS, seed: int = SEED
) -> Column:
    """Hash all rows of a group to the same fold, regardless of group size. Needs no shuffle."""
    return F.pmod(F.xxhash64(F.lit(seed), group_col), F.lit(folds)).cast("int")
