"""Queries for building, scaling, refreshing and monitoring feature tables."""

from pyspark.sql import DataFrame, SparkSession

from muster.jobs.upkeep import run_feature_refresh
from muster.models.base import FEATURES_COL
from muster.operators.scaling import Scaler
from muster.plans import drift
from muster.plans.features import BASIC, BINNED, GROUPED, FeatureTable, build_features
from muster.plans.passengers import POPULATION_KEY
from muster.queries.inputs import passenger_paths, population
from muster.runtime.frames import create_small_dataframe
from muster.runtime.storage import create_scratch_dir, scratch_scope


def features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline features, one-hot encoding the levels seen in training."""
    return build_features(population(spark, data_dir), BASIC).rows


def features_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tuned boosters' features, adding ticket group size, fare per person and deck."""
    return build_features(population(spark, data_dir), GROUPED).rows


def features_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grouped features plus one-hot encoded family size and age bins."""
    return build_features(population(spark, data_dir), BINNED).rows


@scratch_scope()
def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and scale of each binned feature over the training rows."""
    table = build_features(population(spark, data_dir), BINNED)
    feature_stats = zip(
        table.encoder.names, _fit_training_scaler(table).features, strict=True
    )
    return create_small_dataframe(
        spark,
        [
            (name, i, stats.known, stats.mean, stats.scale)
            for i, (name, stats) in enumerate(feature_stats, 1)
        ],
        "feature STRING, feature_no INT, known BIGINT, mean DOUBLE, scale DOUBLE",
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all passengers' binned features using the training statistics."""
    table = build_features(population(spark, data_dir), BINNED)
    scaled = _fit_training_scaler(table).scaled(FEATURES_COL)
    return table.vectors.select(*POPULATION_KEY, scaled.alias(FEATURES_COL))


def feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a feature table from the training rows, then upsert the test passengers."""
    train_path, test_path = passenger_paths(data_dir)
    table_dir = create_scratch_dir(spark, "feature-table")
    run_feature_refresh(spark, train_path, table_dir, is_train=True)
    return run_feature_refresh(spark, test_path, table_dir)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test sets."""
    return drift.compute_feature_drift(population(spark, data_dir))


def _fit_training_scaler(table: FeatureTable) -> Scaler:
    return Scaler.fit(
        table.vectors.filter("is_train"), FEATURES_COL, len(table.encoder.names)
    )
