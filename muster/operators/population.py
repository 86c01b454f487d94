"""Union train and test rows into one population, and split them again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_train_flag(df: DataFrame, is_train: bool) -> DataFrame:
    return df.select(F.lit(is_train).alias("is_train"), "*")


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both tables by column name with an ``is_train`` flag; missing columns become null."""
    return with_train_flag(train, True).unionByName(
        with_train_flag(test, False), allowMissingColumns=True
    )


def split_train_test(population: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Split a population into train and test sets, dropping the label column from the test set."""
    is_train = F.col("is_train")
    return (
        population.filter(is_train).drop("is_train"),
        population.filter(~is_train).drop("is_train", label),
    )
