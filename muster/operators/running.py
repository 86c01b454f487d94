"""Running totals and maxima over groups of any size.

A plain window would sort each group in one task. Here rows are evenly range-partitioned, and each
partition starts from a carry-over row that aggregates the group's earlier partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.runtime.storage import materialize


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add each value's running sum per group, in ascending ``order``, including the current row.

    Null keys form their own group. Rows that tie in ``order`` should be interchangeable.
    """
    return _with_running_aggregate(df, keys, order, values, F.sum)


def with_running_maxima(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Like ``with_running_totals``, but add the running maximum, ignoring nulls."""
    return _with_running_aggregate(df, keys, order, values, F.max)


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Every job resamples the range bounds, so materialize once to keep the reads below consistent.
    materialized = materialize(partitioned, "ranges").withColumns(dict(values))
    carry_over = _compute_carry_over(
        materialized, keys, {name: agg_func(name) for name in values}
    )
    window = Window.partitionBy(*keys, "_range").orderBy(
        F.desc_nulls_last("_carried"), *order
    )
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        materialized.unionByName(
            carry_over.withColumn("_carried", F.lit(True)), allowMissingColumns=True
        )
        .withColumns({name: agg_func(name).over(window) for name in values})
        .filter(F.isnull("_carried"))
        .drop("_range", "_carried")
    )


def _compute_carry_over(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Compute the aggregates that each range partition carries over to the next.

    Only a partition's last group can continue into the next one. Both aggregated tables have one
    row per partition, so they fit in a single task and are safe to broadcast.
    """
    keyed = df.withColumn("_group", F.struct(*keys, "_range"))
    last_groups = (
        keyed.groupBy("_range").agg(F.max("_group").alias("_group")).coalesce(1)
    )
    partials = keyed.join(F.broadcast(last_groups), "_group", "semi").groupBy(
        *keys, "_range"
    )
    partials = partials.agg(
        *(expr.alias(name) for name, expr in aggs.items())
    ).coalesce(1)
    window = Window.partitionBy(*keys).orderBy("_range")
    carry_over = partials.withColumns(
        {name: expr.over(window) for name, expr in aggs.items()}
    )
    return carry_over.withColumn(
        "_range", F.lead("_range").over(Window.orderBy("_range"))
    )
