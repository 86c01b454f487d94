"""Add group aggregates to every row, using a salted join to spread large groups across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 4096


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add aggregate columns equivalent to a window partitioned by ``keys``, which must be non-null.

    Groups are aggregated map-side and joined back on key and salt. Each result is replicated only
    for the salts present in its group, so skew handling adds no overhead for small groups.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(NUM_SALTS)))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated = salted.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt"), *agg_exprs
    )
    replicated = aggregated.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")
