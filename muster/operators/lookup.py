"""Lookup joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.runtime.frames import create_small_dataframe

KEY_BUCKETS = 16_384
ROWS_PER_SALT = 50_000
SKEW_FACTOR = 4
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 * 2**20


def shuffle_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join two tables that both grow with the input, using sort-merge to avoid a broadcast.

    Spark estimates a stored table's size from its files. Feature arrays are tens of times smaller
    on disk than in memory, and a broadcast would collect them on the driver.
    """
    return left.join(right.hint("merge"), key)


def left_join_small_lookup(
    df: DataFrame, lookup: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Broadcast a small lookup to avoid a shuffle; use ``left_join_lookup`` if it is too large."""
    head = lookup.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS or head.nbytes > MAX_BROADCAST_BYTES:
        return left_join_lookup(df, lookup, key, salt_cols)
    local_lookup = df.sparkSession.createDataFrame(head, lookup.schema)
    return df.join(F.broadcast(local_lookup), key, "left")


def left_join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join ``df`` to a ``lookup`` that has one row per key. Either side may be large.

    Skew is detected by counting keys in a fixed number of hash buckets, which shuffles little data.
    Rows in a skewed bucket are salted by hashing ``salt_cols``, and its lookup rows are replicated
    once per salt. Only the salt counts are broadcast: fewer than ``KEY_BUCKETS`` integer pairs.
    """
    salt_counts = _compute_salt_counts(df, key, rows_per_salt)
    if not salt_counts:
        return df.join(lookup, key, "left")
    skewed_buckets = create_small_dataframe(
        df.sparkSession, salt_counts.items(), "_bucket BIGINT, _salts BIGINT"
    )

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        bucketed = side.withColumn("_bucket", _bucket(key))
        bucketed = bucketed.join(F.broadcast(skewed_buckets), "_bucket", "left")
        return bucketed.select(*side.columns, salt.alias("_salt"))

    salt_count = F.coalesce("_salts", F.lit(1))
    salted_df = with_salt(df, F.pmod(F.xxhash64(*salt_cols), salt_count))
    salted_lookup = with_salt(lookup, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return salted_df.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS))


def _compute_salt_counts(df: DataFrame, key: str, rows_per_salt: int) -> dict[int, int]:
    counts = df.groupBy(_bucket(key)).count()
    large_buckets = dict(counts.filter(F.col("count") > rows_per_salt).collect())
    target_size = max(
        rows_per_salt, SKEW_FACTOR * sum(large_buckets.values()) / KEY_BUCKETS
    )
    return {
        bucket: math.ceil(size / target_size)
        for bucket, size in large_buckets.items()
        if size > target_size
    }
