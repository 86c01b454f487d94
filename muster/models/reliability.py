"""Check probability calibration, so that soft voting averages comparable probabilities."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUM_BINS = 10


def compute_calibration_curve(
    predictions_df: DataFrame,
    label_col: str,
    probability_cols: Mapping[str, str],
    num_bins: int = NUM_BINS,
) -> DataFrame:
    """Return ``rows``, ``mean_p1`` and the ``observed`` rate per ``model`` and bin (``band``).

    ``probability_cols`` maps each model name to its column. Bins are equal-width and zero-indexed.
    Each includes its lower bound, and the last also includes 1. Two metrics are repeated on every
    row of a model: ``brier``, its mean squared error, and ``calibration_error``, the row-weighted
    mean absolute difference between ``mean_p1`` and ``observed``. Empty bins are omitted, and null
    labels and probabilities are ignored.

    All models share one scan, and only per-bin aggregates are shuffled.
    """
    if num_bins < 1:
        raise ValueError("there must be at least one band")
    model_structs = (
        F.struct(F.lit(name).alias("model"), F.col(column).alias("p1"))
        for name, column in probability_cols.items()
    )
    stacked_df = predictions_df.select(
        F.col(label_col).alias("label"), F.inline(F.array(*model_structs))
    ).dropna()
    bin_index = (
        F.least(F.floor(F.col("p1") * num_bins), F.lit(num_bins - 1))
        .cast("int")
        .alias("band")
    )
    bin_stats_df = stacked_df.groupBy("model", bin_index).agg(
        F.count("*").alias("rows"),
        F.avg("p1").alias("mean_p1"),
        F.avg("label").alias("observed"),
        F.avg((F.col("p1") - F.col("label")) ** 2).alias("brier"),
        F.abs(F.avg("p1") - F.avg("label")).alias("calibration_error"),
    )
    model_window = Window.partitionBy("model")
    return bin_stats_df.withColumns(
        {
            metric: F.sum(F.col(metric) * F.col("rows")).over(model_window)
            / F.sum("rows").over(model_window)
            for metric in ("brier", "calibration_error")
        }
    )
