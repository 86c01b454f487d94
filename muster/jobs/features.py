"""Write a feature table for downstream model training."""

from pyspark.sql import DataFrame, SparkSession

from muster.jobs.common import read_passengers
from muster.plans.features import BASIC, FEATURE_SETS, build_features


def run_features(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    feature_set: str = BASIC.name,
) -> DataFrame:
    """Write all passengers' numeric features, with ordered names, medians and category levels."""
    population = read_passengers(spark, train_path, test_path)
    return build_features(population, FEATURE_SETS[feature_set], output).rows
