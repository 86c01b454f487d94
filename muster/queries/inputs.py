"""Input loaders shared across queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.jobs.common import read_passengers
from muster.models.base import FEATURES_COL, TrainingSet
from muster.operators.folds import NUM_FOLDS, with_stratified_folds
from muster.operators.population import split_train_test
from muster.plans.features import FeatureSet, build_features, build_shared_features
from muster.runtime.storage import materialize
from muster.sources.schemas import ID, LABEL
from muster.sources.tables import table_path


def passenger_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "passengers_train"), table_path(
        data_dir, "passengers_test"
    )


def population(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_passengers(spark, *passenger_paths(data_dir))


def train_and_test(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet
) -> tuple[DataFrame, DataFrame]:
    return build_features(population(spark, data_dir), feature_set).train_and_test()


def build_training_folds(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet
) -> TrainingSet:
    train_df, _ = train_and_test(spark, data_dir, feature_set)
    return TrainingSet.with_folds(train_df, LABEL, [ID])


def build_shared_training_folds(
    spark: SparkSession, data_dir: str, feature_sets: Sequence[FeatureSet]
) -> list[TrainingSet]:
    """Return the equivalent of ``build_training_folds`` for each feature set.

    Folds are assigned once, before the feature vectors are assembled.
    """
    encoders, features_df = build_shared_features(
        population(spark, data_dir), feature_sets
    )
    train_df, _ = split_train_test(features_df, LABEL)
    vector_cols = (
        encoder.vector().alias(encoder.feature_set.name) for encoder in encoders
    )
    folds_df = with_stratified_folds(train_df, [ID], LABEL).select(
        ID, LABEL, *vector_cols, "fold"
    )
    materialized_df = materialize(folds_df, "folds", partition_by="fold")
    feature_cols = (
        F.col(feature_set.name).alias(FEATURES_COL) for feature_set in feature_sets
    )
    train_dfs = (
        materialized_df.select(ID, LABEL, column, "fold") for column in feature_cols
    )
    return [TrainingSet(df, LABEL, [ID], NUM_FOLDS) for df in train_dfs]
