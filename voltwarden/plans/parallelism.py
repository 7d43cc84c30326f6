"""Partitioning and concurrency helpers that improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from voltwarden.sources import files

# Spark's default minimum split size for file scans.
MIN_SPLIT_BYTES = 4 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A scan that already uses at least half of the cores is not shuffled.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * len(paths) >= num_cores:
        return df
    num_splits = (
        sum(files.size(spark, unquote(path)) for path in paths) / MIN_SPLIT_BYTES
    )
    return df.repartition(num_cores) if 2 * num_splits < num_cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
