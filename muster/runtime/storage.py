"""File I/O on storage shared by all executors, so results survive executor loss."""

import json
import tempfile
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="muster-")
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory on shared storage that is deleted when the application exits."""
    folder = f"{get_shared_dir(spark).rstrip('/')}/muster-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a Parquet table, overwriting any existing or partial output, and read it back."""
    _write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Truncate the lineage of a reused DataFrame by writing it to scratch space.

    The table is deleted when it is released, its ``scratch_scope`` exits, or the application ends.
    """
    folder = create_scratch_dir(df.sparkSession, purpose)
    table = write_table(df, f"{folder}/rows", partition_by)
    _scratch_tables[table] = folder
    if scope := _current_scope.get():
        scope.tables.append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        if folder := _scratch_tables.pop(table, None):
            _delete_dir(table.sparkSession, folder)


class ScratchScope:
    """Tracks the tables materialized inside one ``with scratch_scope()`` block."""

    def __init__(self, outer: "ScratchScope | None") -> None:
        self.tables: list[DataFrame] = []
        self._outer = outer

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from this scope's cleanup and move it to the outer scope, if any."""
        self.tables.remove(table)
        if self._outer:
            self._outer.tables.append(table)
        return table


_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Track tables materialized inside the block and release them on exit."""
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        release(*scope.tables)


class OwnedPartitionDirs:
    """Tracks the partition directories that one writer created and may therefore delete."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: set[str] = set()

    def write(self, df: DataFrame, path: str, partition_by: str) -> None:
        _write_parquet(df, path, partition_by)
        partition_dirs = glob_paths(self._spark, f"{path}/{partition_by}=*")
        self._folders.update(
            f"{path}/{folder.rpartition('/')[2]}" for folder in partition_dirs
        )

    def keep_only(self, retained_dirs: Collection[str]) -> None:
        for folder in self._folders.difference(retained_dirs):
            _delete_dir(self._spark, folder)
        self._folders.intersection_update(retained_dirs)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = None
) -> None:
    """Write JSON to a temp file and rename it, so an interruption never corrupts the target."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_bytes(spark, temp_path, json.dumps(document, indent=indent).encode())
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, temp_path
    ), _get_filesystem_and_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(source, target, options)


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON object or list, returning None if the file is missing or malformed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def delete_checkpoint(spark: SparkSession, checkpointed: RDD) -> None:
    """Delete the files of an RDD checkpoint that this run wrote and no longer needs."""
    if checkpoint_path := checkpointed.getCheckpointFile():
        _delete_dir(spark, checkpoint_path)


def _write_parquet(df: DataFrame, path: str, partition_by: str | None) -> None:
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)


def _delete_dir(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
