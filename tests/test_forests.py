"""Tests for random forests and extremely randomized trees."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from muster.models.sampling import bootstrapped, random_levels, thinned
from tests.support import collect_sorted_by_id, make_noisy_dataset, make_training_df

FEATURES, LABELS = make_noisy_dataset(3_000)


def gini(labels):
    return 2 * len(labels) * labels.mean() * (1 - labels.mean())


def root_thresholds(model):
    return np.array(
        [model.cuts.thresholds[tree.paths[:, 1].max()] for tree in model.trees]
    )


def mllib_forest_p1(spark):
    df = make_training_df(spark, np.nan_to_num(FEATURES, nan=-1), LABELS)
    df = df.withColumn("features", array_to_vector("features")).coalesce(1)
    forest = RandomForestClassifier(
        labelCol="y",
        numTrees=40,
        maxDepth=6,
        minInstancesPerNode=3,
        featureSubsetStrategy="2",
    )
    predictions = (
        forest.setSeed(1).fit(df.filter("id < 2000")).transform(df.filter("id >= 2000"))
    )
    return collect_sorted_by_id(
        predictions.withColumn("p1", vector_to_array("probability")[1])
    )


@pytest.mark.parametrize("rows", [0, 1, 7, 255, 256, 10**9])
def test_hash_based_samples_match_expected_distributions(rows):
    keys = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    counts = np.full((2, len(keys)), rows)
    levels = random_levels(keys, 42, 3)
    subsample_counts = thinned(counts, levels, 0.8)
    bootstrap_counts = bootstrapped(counts, levels)
    assert [subsample_counts.mean(), subsample_counts.var()] == pytest.approx(
        [0.8 * rows, 0.16 * rows], rel=0.02
    )
    assert [bootstrap_counts.mean(), bootstrap_counts.var()] == pytest.approx(
        [rows, rows], rel=0.02
    )
    cross_correlations = np.corrcoef([*levels, *random_levels(keys, 42, 4)]) - np.eye(4)
    assert np.abs(cross_correlations).max() < 0.02
