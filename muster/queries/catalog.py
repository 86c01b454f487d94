"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from muster.queries import (
    classifiers,
    family,
    features,
    ingest,
    jobs,
    passengers,
    streams,
    submissions,
    validation,
)
from muster.runtime.storage import write_table

TOPICS = (
    ingest,
    passengers,
    features,
    classifiers,
    validation,
    family,
    jobs,
    submissions,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in TOPICS
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, query: str, data_dir: str, output: str) -> DataFrame:
    """Run a named query on the tables in ``data_dir`` and write to ``<output>/<query>``."""
    return write_table(QUERIES[query](spark, data_dir), f"{output}/{query}")
