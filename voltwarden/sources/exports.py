"""File exports for downstream systems. Each is published atomically to a new directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwarden.functions.payloads import flat_payload, line_protocol, nested_payload
from voltwarden.plans.parallelism import run_concurrently
from voltwarden.sources import files


def export_lines(df: DataFrame, line_expr: Column, path: str) -> None:
    """Write one line of UTF-8 text per row."""
    with files.appearing_at(df.sparkSession, path) as staging_dir:
        df.select(line_expr).write.text(staging_dir)


def export_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a Parquet table with the given writer `options`, then read it back and return it.

    Rebalancing avoids small files and splits skewed partitions across multiple files.
    """
    spark = df.sparkSession
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    with files.appearing_at(spark, path) as staging_dir:
        output_df.write.options(**(options or {})).partitionBy(*partition_by).parquet(
            staging_dir
        )
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def export_points(points: DataFrame, path: str) -> None:
    """Write scored points as line protocol, for bulk loading into a time-series store."""
    export_lines(points, line_protocol(), path)


def export_payloads(readings: DataFrame, output_dir: str) -> None:
    """Write readings as JSON lines: `nested` for replay into the feed, `flat` for clients."""
    run_concurrently(
        readings.sparkSession,
        lambda: export_lines(readings, nested_payload(), f"{output_dir}/nested"),
        lambda: export_lines(readings, flat_payload(), f"{output_dir}/flat"),
    )


def export_alert_log(log_df: DataFrame, path: str) -> None:
    """Write a materialized alert log as JSON lines, newest first when read in filename order."""
    # Break ties on the input partition ID to avoid range partition skew on shared timestamps.
    sorted_df = log_df.withColumn("_split", F.spark_partition_id()).orderBy(
        "position", "_split"
    )
    export_lines(sorted_df, flat_payload(log_df.columns), path)
