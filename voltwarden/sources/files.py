"""File and directory utilities built on the Hadoop FileSystem API.

Output is committed by renaming a staging directory, so readers never see a partial write. Like
Structured Streaming checkpoints, this requires a file system with atomic renames.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_default_temp_dir(spark: SparkSession) -> str:
    """Return the fully qualified URI of `hadoop.tmp.dir` on the default file system."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
    )
    return fs.makeQualified(hadoop_path).toString()


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_partition_values(
    spark: SparkSession, path: str, partition_col: str
) -> list[str]:
    """Return the values of the partition directories `<path>/<partition_col>=<value>`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    name_parts = (status.getPath().getName().partition("=") for status in statuses)
    return [value for col_name, _, value in name_parts if col_name == partition_col]


def list_partition_numbers(
    spark: SparkSession, path: str, partition_col: str
) -> list[int]:
    """Return the values of an integer partition column in ascending order."""
    return sorted(map(int, list_partition_values(spark, path, partition_col)))


def rename_directory(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document to a new file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory under `parent` and delete it on exit."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    create_directory(spark, path)
    try:
        yield path
    finally:
        _delete_directory(spark, path)


@contextmanager
def appearing_at(
    spark: SparkSession, path: str, hidden_in: str | None = None
) -> Iterator[str]:
    """Yield a hidden staging path and atomically rename it to `path` if the block succeeds."""
    parent = path.rstrip("/").rpartition("/")[0] or "."
    with temporary_folder(spark, hidden_in or parent, "_unfinished") as staging_dir:
        yield f"{staging_dir}/content"
        create_directory(spark, parent)
        rename_directory(spark, f"{staging_dir}/content", path)


class VersionedDirectory:
    """A directory of full snapshots, where readers use the latest `version=N`.

    If `keep` is set, a long-running job retains only that many of the latest versions it has
    published and deletes its older ones. Pre-existing versions are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None) -> None:
        self.spark = spark
        self.path = path
        self._keep = keep
        self._published: list[str] = []

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return list_partition_numbers(self.spark, self.path, "version")

    def next_version(self) -> int:
        """Return the next version number, starting at 1."""
        return max(self.versions(), default=0) + 1

    def path_of(self, version: int) -> str:
        """Return the path of the given version."""
        return f"{self.path}/version={version}"

    def newest(self, before: int | None = None) -> str | None:
        """Return the path of the latest version (below `before`, if given), or None."""
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        return self.path_of(versions[-1]) if versions else None

    @contextmanager
    def publishing(self, version: int | None = None) -> Iterator[str]:
        """Yield a staging path and commit it as `version`, which defaults to the next version."""
        target_path = self.path_of(self.next_version() if version is None else version)
        with appearing_at(self.spark, target_path) as staging_path:
            yield staging_path
        self._published.append(target_path)
        if self._keep and len(self._published) > self._keep:
            _delete_directory(self.spark, self._published.pop(0))


def _delete_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
