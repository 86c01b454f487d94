"""Upserts and lookups on plain Parquet directories."""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from muster.runtime.storage import OwnedPartitionDirs, glob_paths, read_json, write_json

NUM_BUCKETS_KEY = "spark.muster.tableBuckets"
DEFAULT_NUM_BUCKETS = 16
MAX_PARTS = 16
MANIFEST_FILE = "_manifest.json"

# Maps each bucket to the versions that contain its parts.
Parts = Mapping[int, Sequence[int]]


class KeyedTable:
    """A single-writer, merge-on-read table with one current row per key.

    Rows are hash-bucketed on ``bucket_by`` (all keys by default) and sorted by key within buckets.
    ``spark.muster.tableBuckets`` sets the bucket count for a new table. Each upsert writes its rows
    to the next ``version=<n>`` directory. Reads deduplicate by key, keeping the row with the highest
    ``precedence`` values and breaking ties by latest version. The next upsert compacts any bucket
    that has reached ``MAX_PARTS`` parts, without rewriting the other buckets.

    A version is committed when its manifest is written, so an interrupted upsert is invisible to
    readers. Upserts are idempotent. Parts written by this instance are deleted one version after
    compaction; compacted parts from earlier runs are retained and listed by ``superseded``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        bucket_by: Sequence[str] | None = None,
    ) -> None:
        self._spark, self._path = spark, path
        self._keys = list(keys)
        self._precedence = list(precedence)
        self._bucket_by = list(bucket_by or keys)
        self._written = OwnedPartitionDirs(spark)

    def latest_version(self) -> int | None:
        manifest_paths = glob_paths(self._spark, f"{self._folder('*')}/{MANIFEST_FILE}")
        return max(
            (_number(path.split("/")[-2]) for path in manifest_paths), default=None
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch, or a later one, has already been committed."""
        return (
            self.latest_version() is not None and self._manifest()["batch"] >= batch_id
        )

    def upsert(self, df: DataFrame, batch_id: int = -1) -> None:
        if self.latest_version() is None:
            num_buckets = int(
                self._spark.conf.get(NUM_BUCKETS_KEY, str(DEFAULT_NUM_BUCKETS))
            )
            manifest = {"version": -1, "batch": -1, "buckets": num_buckets, "parts": {}}
        else:
            manifest = self._manifest()
        manifest["schema"], version = df.schema.jsonValue(), manifest["version"] + 1
        to_compact = {
            bucket: versions
            for bucket, versions in manifest["parts"].items()
            if len(versions) >= MAX_PARTS
        }
        combined_df = df.withColumn("version", F.lit(version)).union(
            self._scan(manifest, to_compact)
        )
        deduped_df = self._winners(combined_df).withColumn(
            "_bucket", self._bucket(manifest)
        )
        self._written.write(
            deduped_df.sortWithinPartitions("_bucket", *self._keys),
            self._folder(version),
            "_bucket",
        )

        parts = {
            bucket: versions
            for bucket, versions in manifest["parts"].items()
            if bucket not in to_compact
        }
        for bucket in map(_number, glob_paths(self._spark, self._part(version, "*"))):
            parts[bucket] = [*parts.get(bucket, ()), version]
        updates = {
            "version": version,
            "batch": max(batch_id, manifest["batch"]),
            "parts": parts,
        }
        write_json(
            self._spark, f"{self._folder(version)}/{MANIFEST_FILE}", manifest | updates
        )
        self._written.keep_only(
            [*self._folders(manifest["parts"]), *self._folders(parts)]
        )

    def read(self) -> DataFrame:
        manifest = self._manifest()
        return self._current(manifest, manifest["parts"])

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return current rows matching ``lookup_df`` on ``bucket_by``, pruning other buckets.

        Cache ``lookup_df`` first so Spark knows its size and can broadcast it if it is small.
        """
        manifest = self._manifest()
        keys_df = lookup_df.select(*self._bucket_by)
        buckets = {
            bucket
            for (bucket,) in keys_df.select(self._bucket(manifest)).distinct().collect()
        }
        return self._current(manifest, buckets).join(keys_df, self._bucket_by, "semi")

    def superseded(self) -> list[str]:
        """List directories not referenced by the latest version, for the table owner to delete."""
        active_parts = {
            tuple(path.split("/")[-2:])
            for path in self._folders(self._manifest()["parts"])
        }
        part_paths = glob_paths(self._spark, self._part("*", "*"))
        return [
            path
            for path in part_paths
            if tuple(path.split("/")[-2:]) not in active_parts
        ]

    def _manifest(self) -> dict[str, Any]:
        version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"nothing has been written to {self._path}")
        manifest = read_json(self._spark, f"{self._folder(version)}/{MANIFEST_FILE}")
        return manifest | {
            "parts": {
                int(bucket): versions for bucket, versions in manifest["parts"].items()
            }
        }

    def _current(
        self, manifest: Mapping[str, Any], buckets: Collection[int]
    ) -> DataFrame:
        """Read current rows. Single-part buckets are already deduplicated and need no shuffle."""
        parts = {
            bucket: versions
            for bucket, versions in manifest["parts"].items()
            if bucket in buckets
        }
        single_part = {
            bucket: versions for bucket, versions in parts.items() if len(versions) == 1
        }
        multi_part = {
            bucket: versions for bucket, versions in parts.items() if len(versions) > 1
        }
        single_part_df = self._scan(manifest, single_part).drop("version")
        return single_part_df.union(self._winners(self._scan(manifest, multi_part)))

    def _scan(self, manifest: Mapping[str, Any], parts: Parts) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"]).add("version", "integer")
        reader = self._spark.read.schema(schema)
        reader = reader.option("basePath", self._path) if parts else reader
        df = reader.parquet(*self._folders(parts)).select(*schema.names)
        return df if parts else df.limit(0)

    def _winners(self, df: DataFrame) -> DataFrame:
        precedence_window = Window.partitionBy(*self._keys).orderBy(
            *map(F.desc, [*self._precedence, "version"])
        )
        ranked_df = df.withColumn("_rank", F.row_number().over(precedence_window))
        return ranked_df.filter(F.col("_rank") == 1).drop("_rank", "version")

    def _bucket(self, manifest: Mapping[str, Any]) -> Column:
        return F.pmod(F.hash(*self._bucket_by), F.lit(manifest["buckets"]))

    def _folders(self, parts: Parts) -> list[str]:
        return [
            self._part(version, bucket)
            for bucket, versions in parts.items()
            for version in versions
        ]

    def _part(self, version: int | str, bucket: int | str) -> str:
        return f"{self._folder(version)}/_bucket={bucket}"

    def _folder(self, version: int | str) -> str:
        return f"{self._path}/version={version}"


def _number(folder: str) -> int:
    return int(folder.rpartition("=")[2])
