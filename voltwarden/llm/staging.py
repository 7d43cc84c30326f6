"""Temporary staging tables and the key for joining per-document results back to source rows."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwarden.plans.reuse import materialize, scratch_folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> tuple[Column, Column]:
    """Return a non-null (`row_id`, `row_hash`) key shared only by rows with equal id and text."""
    return (
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("row_id"),
        F.xxhash64(F.col("text").cast("string"), F.isnull("doc_id")).alias("row_hash"),
    )


@contextmanager
def staging(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in the shared folder until the context exits.

    Materialized data survives executor loss, so the upstream shuffle files are cleaned up
    immediately instead of when the query plan is garbage-collected.
    """
    table_ids = itertools.count()
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_folder(spark, label) as folder:
            yield lambda df: materialize(df, f"{folder}/{next(table_ids)}")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
