"""Adapters for using any of the classifiers in an MLlib ``Pipeline`` or ``CrossValidator``."""

from collections.abc import Sequence

from pyspark import ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasLabelCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.models.base import FEATURES_COL, Classifier, Model


class ClassifierStage(ml.Estimator, HasLabelCol):
    """Fits ``classifier`` on the ``features`` vector column, treating NaN as missing."""

    classifier = Param(Params._dummy(), "classifier", "the learner and its settings")
    keyCols = Param(Params._dummy(), "keyCols", "the columns that identify a row")

    def __init__(
        self, classifier: Classifier, label_col: str, key_cols: Sequence[str]
    ) -> None:
        super().__init__()
        self._set(classifier=classifier, labelCol=label_col, keyCols=list(key_cols))

    def _fit(self, dataset: DataFrame) -> "ModelStage":
        classifier = self.getOrDefault(self.classifier)
        key_cols = self.getOrDefault(self.keyCols)
        return ModelStage(
            classifier.fit(_with_feature_arrays(dataset), self.getLabelCol(), key_cols)
        )


class ModelStage(ml.Model):
    """Adds ``probability`` and ``prediction`` columns, matching MLlib's built-in classifiers."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            _with_feature_arrays(dataset.withColumn("_vector", F.col(FEATURES_COL)))
        )
        return scored_df.withColumn(FEATURES_COL, F.col("_vector")).select(
            *dataset.columns,
            array_to_vector(F.array(1 - F.col("p1"), "p1")).alias("probability"),
            F.col("predicted").cast("double").alias("prediction"),
        )


def _with_feature_arrays(dataset: DataFrame) -> DataFrame:
    values = vector_to_array(F.col(FEATURES_COL))
    return dataset.withColumn(
        FEATURES_COL, F.transform(values, lambda x: F.nanvl(x, F.lit(None)))
    )
