"""Cache or materialize intermediate results for reuse, tolerating executor loss."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from voltwarden.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row group is the smallest unit a task can read. Small row groups let temporary tables split
# evenly across tasks, which matters because their readers do expensive per-row work.
SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": "32768"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible from every node in the cluster.

    Falls back to the default file system if no checkpoint directory is configured. Raises
    `RuntimeError` if that fallback is on local disk and Spark is not running in local mode.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    fallback_dir = files.get_default_temp_dir(spark)
    if fallback_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(fallback_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/voltwarden/{prefix}-{uuid.uuid4().hex}"
    )


def scratch_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory under the shared directory."""
    return files.temporary_folder(
        spark, f"{get_shared_folder(spark).rstrip('/')}/voltwarden", prefix
    )


def materialize(
    rows: DataFrame,
    path: str | None = None,
    options: Mapping[str, str] = SMALL_ROW_GROUPS,
) -> DataFrame:
    """Truncate lineage by writing `rows` to Parquet and reading them back.

    `path` defaults to a new location in the shared directory. Unlike a cache, the table survives
    executor loss and needs no unpersist, so lazy results can safely depend on it. Later scans
    benefit from column pruning.
    """
    spark = rows.sparkSession
    path = path or new_temp_path(spark, "stage")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action instead of waiting for garbage collection.

    If contexts overlap, only the one that enabled the setting disables it.
    """
    was_enabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING).lower() == "true"
    if not was_enabled:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def computed(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` within a `with` block so concurrent jobs do not each compute them."""
    with cached(rows):
        rows.count()
        yield rows
