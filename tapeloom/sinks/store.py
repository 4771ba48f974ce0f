"""A Parquet table with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are in place, so a failure
mid-write loses rows that cannot be recomputed. Instead, each commit writes to a new directory,
and a small manifest, written last, lists the directories that make up the table::

    <path>/data/change=<id>/<partition>=<value>/part-*.parquet
    <path>/manifests/0000000007.json
    <path>/labels/<label>

A store assumes a single writer. It never deletes files; see :meth:`Store.unused_paths`.
"""

import datetime as dt
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeloom.sinks.files import Folder

# Compaction threshold: the maximum number of directories per partition.
MAX_FOLDERS = 32

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partitions = Collection[dt.date | None]
MergeFunction = Callable[[DataFrame], DataFrame]


class _Manifest(NamedTuple):
    """A snapshot of the store's metadata after a commit.

    ``labels`` maps the commit's label, if any, to its directory. The next commit persists that
    mapping permanently under ``<path>/labels`` before writing its own manifest.
    """

    version: int
    schema: dict | None
    partition_by: str | None
    folders: list[str]
    labels: dict[str, str]

    def folders_of(self, partitions: Partitions | None) -> list[str]:
        if partitions is None:
            return self.folders
        partition_values = {str(value or _NULL_PARTITION) for value in partitions}
        return [
            folder
            for folder in self.folders
            if folder.rpartition("=")[2] in partition_values
        ]


class Store:
    """A table at ``path``, optionally partitioned on creation by the date column ``partition_by``.

    A commit can carry a ``label`` as an idempotency key, such as a streaming batch ID. A commit
    whose label already exists is skipped, so it is safe to retry after a restart.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self._data = f"{path}/data"
        self._manifests = Folder(spark, f"{path}/manifests")
        self._labels = Folder(spark, f"{path}/labels")
        self._unwritten = _Manifest(0, None, partition_by, [], {})

    def exists(self) -> bool:
        """Return whether the store has at least one commit."""
        return self._manifests.has(_manifest_name(1))

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._manifest().version

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return label in self._manifest().labels or self._labels.has(label)

    def partitions(self) -> list[dt.date]:
        """Return the non-null partition dates in ascending order."""
        values = {folder.rpartition("=")[2] for folder in self._manifest().folders}
        return sorted(
            dt.date.fromisoformat(value) for value in values - {_NULL_PARTITION}
        )

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), isolated from later commits."""
        manifest = self._manifest()
        return self._read(manifest, manifest.folders_of(partitions))

    def read_change(self, label: str) -> DataFrame:
        """Read the rows written by the commit with this label."""
        manifest = self._manifest()
        commit_dir = manifest.labels.get(label) or self._labels.read_text(label)
        return self._read(manifest, self._written(manifest, commit_dir))

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows without modifying existing files, creating the store if needed."""
        self.replace(rows, (), label)

    def replace(
        self,
        rows: DataFrame,
        partitions: Partitions | None = None,
        label: str | None = None,
    ) -> None:
        """Overwrite the given partitions (default: the whole table) with ``rows``."""
        if label and self.has(label):
            return
        manifest = self._manifest()
        schema = (
            StructType.fromJson(manifest.schema) if manifest.schema else rows.schema
        )
        if rows.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{rows.schema.simpleString()} is not {schema.simpleString()}"
            )
        commit_dir = f"change={uuid.uuid4().hex}"
        keys = [manifest.partition_by] if manifest.partition_by else []
        rows.hint("rebalance", *keys).write.partitionBy(keys).parquet(
            f"{self._data}/{commit_dir}"
        )

        for previous_label, previous_commit_dir in manifest.labels.items():
            if not self._labels.has(previous_label):
                self._labels.create_text(previous_label, previous_commit_dir)
        retained_folders = set(manifest.folders).difference(
            manifest.folders_of(partitions)
        )
        new_manifest = manifest._replace(
            version=manifest.version + 1,
            schema=schema.toNullable().jsonValue(),
            folders=sorted([*retained_folders, *self._written(manifest, commit_dir)]),
            labels={label: commit_dir} if label else {},
        )
        manifest_json = json.dumps(new_manifest._asdict())
        self._manifests.create_text(_manifest_name(new_manifest.version), manifest_json)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: MergeFunction,
        partitions: Partitions | None = None,
        label: str | None = None,
    ) -> None:
        """Union partitions (default: all) with ``rows``, apply ``merge_fn`` and overwrite them."""
        if self.exists():
            rows = self.read(partitions).unionByName(rows)
        self.replace(merge_fn(rows), partitions, label)

    def compact(
        self,
        merge_fn: MergeFunction | None = None,
        busy: Partitions = (),
        max_folders: int = MAX_FOLDERS,
    ) -> None:
        """Compact fragmented partitions not listed in ``busy``, applying ``merge_fn`` if given."""
        folder_counts = Counter(
            folder.rpartition("=")[2] for folder in self._manifest().folders
        )
        idle_partitions = set(self.partitions()).difference(busy)
        if fragmented := [
            day for day in idle_partitions if folder_counts[str(day)] > max_folders
        ]:
            df = self.read(fragmented)
            self.replace(merge_fn(df) if merge_fn else df, fragmented)

    def unused_paths(self) -> list[str]:
        """List obsolete manifests and replaced or uncommitted data directories.

        These are safe to delete only while no job is running.
        """
        manifest = self._manifest()
        commit_dirs = Folder(self.spark, self._data).names()
        all_folders = {
            folder for name in commit_dirs for folder in self._written(manifest, name)
        }
        obsolete = set(self._manifests.names()).difference(
            map(_manifest_name, self._way_to_latest())
        )
        return [
            *(f"{self._manifests.path}/{name}" for name in sorted(obsolete)),
            *(
                f"{self._data}/{folder}"
                for folder in sorted(all_folders - set(manifest.folders))
            ),
        ]

    def _manifest(self) -> _Manifest:
        version = self._way_to_latest()[-1]
        if not version:
            return self._unwritten
        return _Manifest(
            **json.loads(self._manifests.read_text(_manifest_name(version)))
        )

    def _way_to_latest(self) -> list[int]:
        """Return the binary search path from version 0 to the latest, without listing files."""
        versions, step = [0], 1
        while self._manifests.has(_manifest_name(step)):
            versions.append(step)
            step *= 2
        step = versions[-1]
        while step := step // 2:
            if self._manifests.has(_manifest_name(versions[-1] + step)):
                versions.append(versions[-1] + step)
        return versions

    def _written(self, manifest: _Manifest, commit_dir: str) -> list[str]:
        if manifest.partition_by is None:
            return [commit_dir]
        return [
            f"{commit_dir}/{name}"
            for name in Folder(self.spark, f"{self._data}/{commit_dir}").names()
        ]

    def _read(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"no store has been written to {self._data}")
        schema = StructType.fromJson(manifest.schema)
        if not folders:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*(f"{self._data}/{name}" for name in folders)).select(
            schema.names
        )


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
