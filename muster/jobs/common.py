"""Shared helpers for reading prediction job inputs and publishing results."""

import json
import logging
import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.models.base import TrainingSet
from muster.operators.population import union_train_test
from muster.plans.features import FeatureSet, FeatureTable, build_features
from muster.runtime.storage import scratch_scope, write_json, write_table
from muster.sources.prediction_files import write_predictions
from muster.sources.schemas import ID, LABEL, LABELLED_PASSENGERS, UNLABELLED_PASSENGERS
from muster.sources.tables import read_input

log = logging.getLogger(__name__)

# Paths relative to a prediction job's output directory.
DETAILS_DIR = "details"
PREDICTION_FILE = "predictions.csv"
CHECKPOINT_DIR = "progress"
REPORT_FILE = "report.json"


class JobResult(NamedTuple):
    """A job's stored output rows, with all columns, and its report."""

    details: DataFrame
    report: dict[str, Any]


def read_passengers(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Read and union the labelled and unlabelled passengers, each from Parquet or CSV."""
    return union_train_test(
        read_input(spark, train_path, LABELLED_PASSENGERS),
        read_input(spark, test_path, UNLABELLED_PASSENGERS),
    )


class PreparedDataset(NamedTuple):
    """A feature table, its training rows split into folds, and its unlabelled test rows."""

    features: FeatureTable
    training: TrainingSet
    test: DataFrame


class JobContext:
    """A dataset and the cached features, folds and fitted models shared by all jobs that use it."""

    def __init__(self, population: DataFrame, exit_stack: ExitStack) -> None:
        self.population = population
        self._caches = exit_stack
        self._prepared: dict[FeatureSet, PreparedDataset] = {}
        self._locks: dict[FeatureSet, threading.Lock] = defaultdict(threading.Lock)

    def prepared(self, feature_set: FeatureSet) -> PreparedDataset:
        with self._locks[feature_set]:
            if feature_set not in self._prepared:
                features = build_features(self.population, feature_set)
                train_df, test_df = features.train_and_test()
                training = self._caches.enter_context(
                    TrainingSet.with_folds(train_df, LABEL, [ID])
                )
                self._prepared[feature_set] = PreparedDataset(
                    features, training, test_df
                )
        return self._prepared[feature_set]


@contextmanager
def workbench(
    spark: SparkSession, train_path: str, test_path: str
) -> Iterator[JobContext]:
    """Yield a ``JobContext`` for both inputs, releasing all caches and scratch tables on exit."""
    with scratch_scope(), ExitStack() as exit_stack:
        yield JobContext(read_passengers(spark, train_path, test_path), exit_stack)


def publish_results(
    predictions: DataFrame, report: dict[str, Any], output: str, single_file: bool
) -> JobResult:
    """Materialize the predictions once, then write the prediction file and report from them."""
    details = write_table(predictions, f"{output}/{DETAILS_DIR}")
    return JobResult(details, write_submission(details, report, output, single_file))


def write_submission(
    predictions: DataFrame, report: dict[str, Any], output: str, single_file: bool
) -> dict[str, Any]:
    """Write the prediction file, then the report with row and survivor counts added."""
    write_predictions(predictions, f"{output}/{PREDICTION_FILE}", single_file)
    num_rows, num_survivors = predictions.agg(
        F.count("*"), F.count_if(F.col(LABEL) == 1)
    ).first()
    report = {**report, "rows_written": num_rows, "predicted_survivors": num_survivors}
    write_json(predictions.sparkSession, f"{output}/{REPORT_FILE}", report, indent=2)
    log.info("wrote %s: %s", output, json.dumps(report))
    return report
