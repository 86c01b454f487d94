"""Test DataFrame operators against brute-force results, with skewed data and varied partitioning."""

import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from muster.operators import lookup, quantiles
from muster.operators.encoding import MAX_LEVELS_CONF_KEY, OneHot
from muster.operators.folds import with_stratified_folds
from muster.operators.lookup import left_join_lookup, left_join_small_lookup
from muster.operators.population import union_train_test, split_train_test
from muster.operators.quantiles import (
    approximate_medians,
    compute_bin_edges,
    exact_medians,
)
from muster.operators.running import with_running_maxima, with_running_totals
from muster.operators.scaling import Scaler, compute_feature_moments
from muster.runtime.frames import create_small_dataframe
from tests.support import (
    assert_same_rows,
    collect_sorted_by_id,
    disable_partition_coalescing,
    get_physical_plan,
    settings,
    make_training_df,
)


@pytest.fixture
def skewed(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE CAST(id % 500 AS STRING) END AS key"
    return spark.range(9_000).selectExpr("id", key_expr)


def test_salted_lookup_matches_plain_join(skewed):
    counts_df = skewed.filter("key <> '2'").groupBy("key").count()
    salted_df = left_join_lookup(skewed, counts_df, "key", ["id"], rows_per_salt=50)
    assert_same_rows(
        salted_df.collect(), skewed.join(counts_df, "key", "left").collect()
    )


@pytest.mark.parametrize(
    "exceeded", [None, "MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"]
)
def test_lookup_is_broadcast_only_within_size_limits(
    spark, skewed, monkeypatch, exceeded
):
    if exceeded:
        monkeypatch.setattr(lookup, exceeded, 100)
    counts_df = skewed.filter("key <> '2'").groupBy("key").count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = left_join_small_lookup(skewed, counts_df, "key", ["id"])
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (
            exceeded is None
        )
        assert_same_rows(
            joined_df.collect(), skewed.join(counts_df, "key", "left").collect()
        )


def test_salted_lookup_spreads_hot_and_null_keys(spark, skewed):
    with disable_partition_coalescing(spark), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = left_join_lookup(
            skewed, skewed.groupBy("key").count(), "key", ["id"], rows_per_salt=20
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9_000
    assert max(partition_sizes) < 1_700


def test_exact_medians_across_partitions(spark):
    rng = np.random.default_rng(1)
    groups = {
        "even": [1.0, 2.0, 3.0, 10.0],
        "single": [-4.0],
        "two heaps": [0.0] * 400 + [9.0] * 400,
        "one heap": [5.0] * 600 + rng.normal(size=301).tolist(),
        "all different": rng.normal(size=3_000).tolist(),
        "close together": (-1e6 + rng.normal(size=1_000)).tolist(),
        "last bit apart": (1 + np.arange(501) * 2.0**-52).tolist(),
        "every magnitude": [-1e308, -1.0, 0.0, 5e-324, 1e-300, 1.0, 1e308],
        "mirrored": [-1.001, -1.0, 1.0, 1.001, 1.002],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = create_small_dataframe(
        spark, [*rows, ("unknown", None), (None, 1.0)], "g STRING, v DOUBLE"
    )
    with disable_partition_coalescing(spark):
        medians = exact_medians(df, ["g"], "v")
    assert medians == {
        (group,): statistics.median(values) for group, values in groups.items()
    }


def test_exact_medians_rejects_too_many_groups(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_BUCKETS", 10)
    with pytest.raises(ValueError, match="too many groups"):
        exact_medians(spark.range(11).withColumn("v", F.lit(1.0)), ["id"], "v")


def test_approximate_median_is_within_its_rank_error(spark):
    df = spark.range(200_000).selectExpr(
        "'all' AS g", "CAST(id * 7919 % 200000 AS DOUBLE) AS v"
    )
    _, non_null_count, estimate = approximate_medians(df, ["g"], "v").first()
    assert non_null_count == 200_000
    assert abs(estimate / non_null_count - 0.5) < 0.001


def test_bin_edges_are_quantiles_unless_cardinality_is_low(spark):
    groups = {
        "many": range(1, 101),
        "crowded": range(10**9 + 1, 10**9 + 101),
        "few": [1] * 97 + [2, 3],
        "few and close": [1_000_000] * 97 + [1_000_001, 1_000_002],
    }
    rows = [
        (group, float(value)) for group, values in groups.items() for value in values
    ]
    with disable_partition_coalescing(spark):
        edges = compute_bin_edges(
            create_small_dataframe(spark, rows, "g STRING, v DOUBLE"), ["g"], "v", 4
        )
    assert edges["many",] == [25, 50, 75, 100]
    assert np.subtract(edges["crowded",], 10**9) == pytest.approx(
        [25, 50, 75, 100], abs=8
    )
    assert edges["few",] == [1, 2, 3]
    assert edges["few and close",] == [1_000_000, 1_000_001, 1_000_002]


def get_fold_assignments(df, **options):
    return dict(
        with_stratified_folds(df, ["id"], "y", **options).select("id", "fold").collect()
    )


@pytest.mark.parametrize("size", [3, 58, 30_011])
def test_folds_are_balanced_per_class_and_overall(spark, size):
    folds = get_fold_assignments(
        spark.range(size).selectExpr("id", "CAST(id % 7 = 0 AS INT) AS y")
    )
    assert len(folds) == size
    for labels in ({True}, {False}, {True, False}):
        fold_sizes = Counter(
            fold for key, fold in folds.items() if (key % 7 == 0) in labels
        )
        assert np.ptp([fold_sizes[fold] for fold in range(5)]) <= 1


def test_fold_assignment_depends_on_seed_not_row_order(spark):
    df = spark.range(2_000).selectExpr("id", "CAST(id >= 1000 AS INT) AS y")
    folds = get_fold_assignments(df)
    with disable_partition_coalescing(spark):
        assert get_fold_assignments(df.orderBy(F.desc("id")).repartition(7)) == folds
    reseeded_folds = get_fold_assignments(df, seed=7)
    assert 0.15 < np.mean([folds[key] == reseeded_folds[key] for key in folds]) < 0.25
    for step in (1, 5):
        assert (
            0.15
            < np.mean([folds[key] == folds[key + step] for key in range(1_990)])
            < 0.25
        )


def test_train_test_union_matches_columns_by_name_and_round_trips(spark):
    train_df = create_small_dataframe(
        spark, [(1, 0, "a"), (1, 0, "a")], "id INT, y INT, text STRING"
    )
    test_df = create_small_dataframe(spark, [(None, 2)], "text STRING, id INT")
    split_train_df, split_test_df = split_train_test(
        union_train_test(train_df, test_df), "y"
    )
    assert split_train_df.collect() == train_df.collect()
    assert [row.asDict() for row in split_test_df.collect()] == [
        {"id": 2, "text": None}
    ]


def test_one_hot_drops_first_level_and_ignores_unseen_levels(spark):
    train_df = create_small_dataframe(
        spark, zip(["b", "a", "B", None, "b"]), "c STRING"
    )
    encoder = OneHot.fit(train_df, ["c"]).with_declared(
        {"size": ("small", "medium", "large")}
    )
    assert encoder.names == ["c_a", "c_b", "size_medium", "size_large"]
    rows = [("b", "large"), ("B", "small"), ("new", None), (None, "medium")]
    encoded_df = create_small_dataframe(spark, rows, "c STRING, size STRING").select(
        encoder.indicators()
    )
    expected = [[0, 1, 0, 1], [0, 0, 0, 0], [0, 0, 0, 0], [0, 0, 1, 0]]
    assert [row[0] for row in encoded_df.collect()] == expected


def test_one_hot_rejects_high_cardinality_columns(spark):
    with settings(spark, {MAX_LEVELS_CONF_KEY: "10"}), pytest.raises(
        ValueError, match="maxLevels"
    ):
        OneHot.fit(spark.range(50).selectExpr("CAST(id AS STRING) AS c"), ["c"])


def test_running_totals_and_maxima_split_hot_key_across_partitions(spark):
    df = spark.range(3_000).selectExpr(
        "id",
        "CASE WHEN id % 3 > 0 THEN id % 50 END AS key",
        "nullif(id * 37 % 101, 0) AS value",
    )
    expected_df = df.selectExpr(
        "*",
        *(
            f"{agg_name}(value) OVER (PARTITION BY key ORDER BY id)"
            for agg_name in ("sum", "max")
        ),
    )
    with disable_partition_coalescing(spark):
        totals_df = with_running_totals(df, ["key"], ["id"], total=F.col("value"))
        actual_df = with_running_maxima(totals_df, ["key"], ["id"], most=F.col("value"))
        assert sorted(actual_df.collect()) == sorted(expected_df.collect())
        hot_key_df = actual_df.withColumn("task", F.spark_partition_id()).filter(
            "key IS NULL"
        )
        assert hot_key_df.select("task").distinct().count() > 1


def test_scaler_pooled_over_groups_matches_numpy(spark):
    rng = np.random.default_rng(2)
    varying = rng.normal([1e6, -3], [2, 5], (90, 2))
    varying[::4, 1] = np.nan
    features = np.column_stack([varying, np.full(90, 0.1), np.full(90, np.nan)])
    df = make_training_df(spark, features, np.zeros(90), folds=np.arange(90) % 4)
    scaler = Scaler.pool(
        compute_feature_moments(df, "features", by=["fold"]).collect(), 4
    )

    expected = np.zeros((90, 4))
    expected[:, :2] = np.nan_to_num(
        (varying - np.nanmean(varying, 0)) / np.nanstd(varying, 0)
    )
    scaled_df = df.withColumn("scaled", scaler.scaled("features"))
    np.testing.assert_allclose(
        np.stack(collect_sorted_by_id(scaled_df, "scaled")), expected, atol=1e-8
    )
    np.testing.assert_allclose(scaler.scaled_matrix(features), expected, atol=1e-8)
    assert scaler.scaled_variance == pytest.approx(expected.var())
    assert [(stats.mean, stats.scale) for stats in scaler.features[2:]] == [
        (0.1, 1.0),
        (0.0, 1.0),
    ]
