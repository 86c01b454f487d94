"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from muster.sources.schemas import TABLES
from muster.sources.tables import table_path


def make_arrow_table(table_name, rows):
    schema = TABLES[table_name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(data_dir, tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), table_path(data_dir, table_name)
        )
    return str(data_dir)


def read_pandas(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pandas()


def with_holdout_labels(predictions, data_dir):
    """Join pandas predictions to the holdout labels, adding ``outcome`` and ``board``."""
    labels = read_pandas(data_dir, "holdout_labels").drop_duplicates()
    return predictions.merge(
        labels.rename(columns={"survived": "outcome"}), on="passenger_id"
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(_to_tuples(df.toArrow()), _to_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order and small floating-point differences."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def disable_partition_coalescing(spark):
    """Prevent AQE from coalescing a test's small shuffle partitions into one."""
    return settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def make_training_df(spark, features, labels, folds=None):
    """Build a DataFrame of ``id``, ``y``, ``features`` and optional ``fold``; NaN becomes null."""
    columns = {
        "id": np.arange(len(labels)),
        "y": np.asarray(labels, np.int32),
        "features": pa.array(list(features), pa.list_(pa.float64()), from_pandas=True),
    }
    if folds is not None:
        columns["fold"] = np.asarray(folds, np.int32)
    return spark.createDataFrame(pa.table(columns))


def collect_sorted_by_id(df, column="p1"):
    return df.select("id", column).toPandas().sort_values("id")[column].to_numpy()


def make_noisy_dataset(num_rows, seed=0):
    """Generate low-cardinality features, including NaNs and a constant column, and noisy labels."""
    rng = np.random.default_rng(seed)
    features = rng.integers(0, [2, 4, 12, 25, 1], (num_rows, 5)).astype(float)
    signal = (
        2 * features[:, 0] - 1 + np.sin(features[:, 2]) + (features[:, 1] > 1) - 0.5
    )
    labels = (rng.random(num_rows) < 1 / (1 + np.exp(-1.5 * signal))).astype(int)
    features[rng.random(num_rows) < 0.1, 3] = np.nan
    return features, labels


def _to_tuples(table):
    return [tuple(record.values()) for record in table.to_pylist()]


def _sort_key(row):
    return [str(value) for value in row if not isinstance(value, float | list)]


def _is_close(got, wanted):
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
