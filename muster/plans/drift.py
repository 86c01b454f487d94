"""Measure feature distribution drift between the train and test sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.operators.running import with_running_totals
from muster.plans.features import BASIC, GROUPED
from muster.plans.passengers import (
    MedianImputer,
    with_derived_columns,
    with_ticket_parties,
)
from muster.runtime.frames import create_small_dataframe
from muster.runtime.storage import materialize, release

NUMERIC_FEATURES = tuple(dict.fromkeys(BASIC.plain + GROUPED.plain))
CATEGORICAL_FEATURES = GROUPED.categorical


def compute_feature_drift(population: DataFrame) -> DataFrame:
    """Return each feature's non-null counts, train/test ``distance`` and ``unseen`` test row count.

    Numeric features use the Kolmogorov-Smirnov statistic, and values outside the training range are
    unseen. Categorical features use total variation distance, and levels absent from the training
    set are unseen. Both metrics are exact, computed from counts per distinct value.
    """
    counts = materialize(_value_counts(population), "value-counts")
    sums = counts.groupBy("feature").sum("train", "test").collect()
    non_null_counts = dict.fromkeys(NUMERIC_FEATURES + CATEGORICAL_FEATURES, (0, 0)) | {
        row[0]: row[1:] for row in sums
    }
    sample_sizes = create_small_dataframe(
        population.sparkSession,
        ((name, *totals) for name, totals in non_null_counts.items()),
        "feature STRING, train_values BIGINT, test_values BIGINT",
    )
    train = F.col("train")
    test = F.col("test")
    train_cumsum = F.col("train_so_far")
    cumulative = with_running_totals(
        counts, ["feature"], ["number", "level"], train_so_far=train, test_so_far=test
    )
    release(counts)

    def abs_freq_diff(train_col: str, test_col: str) -> Column:
        return F.abs(
            F.try_divide(train_col, "train_values")
            - F.try_divide(test_col, "test_values")
        )

    is_categorical = F.col("feature").isin(*CATEGORICAL_FEATURES)
    is_unseen = (train == 0) & (
        is_categorical | train_cumsum.isin(F.lit(0), F.col("train_values"))
    )
    tv_distance = F.sum(abs_freq_diff("train", "test")) / 2
    ks_statistic = F.max(abs_freq_diff("train_so_far", "test_so_far"))
    distance = F.when(is_categorical, tv_distance).otherwise(ks_statistic)
    unseen = F.when(distance.isNotNull(), F.sum(F.when(is_unseen, test).otherwise(0)))
    by_feature = cumulative.join(F.broadcast(sample_sizes), "feature").groupBy(
        "feature"
    )
    return sample_sizes.join(
        by_feature.agg(distance.alias("distance"), unseen.alias("unseen")),
        "feature",
        "left",
    )


def _value_counts(population: DataFrame) -> DataFrame:
    enriched = with_derived_columns(population)
    imputed = with_ticket_parties(MedianImputer.fit(enriched).apply(enriched))
    stack_rows = [
        *(f"'{name}', double({name}), string(NULL)" for name in NUMERIC_FEATURES),
        *(f"'{name}', double(NULL), {name}" for name in CATEGORICAL_FEATURES),
    ]
    unpivoted = imputed.selectExpr(
        "is_train",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (feature, number, level)",
    )
    return (
        unpivoted.dropna(how="all", subset=["number", "level"])
        .groupBy("feature", "number", "level")
        .agg(
            F.count_if("is_train").alias("train"),
            F.count_if(~F.col("is_train")).alias("test"),
        )
    )
