"""Builders for small synthetic test inputs. `offset_s` is seconds since 2024-01-01 00:00 UTC."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from tests.compare import collect_rows
from voltwarden import schemas
from voltwarden.sources.inputs import create_small_df

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def at(offset_s: float) -> datetime:
    return START_TIME + timedelta(seconds=offset_s)


def evaluate_expression(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate `expression` over a column `x` containing `values` and return the results."""
    input_df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in collect_rows(input_df.select(expression))]


def make_readings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a readings DataFrame from (sensor_id, offset_s, seq, voltage) tuples."""
    records = [
        (sensor_id, at(offset_s), seq, float(voltage), 50.0, 15.0, None)
        for sensor_id, offset_s, seq, voltage in rows
    ]
    return create_small_df(spark, records, schemas.READING_SCHEMA)


def message(seq: int, sensor_id: str, offset_s: float, voltage: float = 230.0) -> tuple:
    """Build a raw sensor message that arrives `seq` seconds after `START_TIME`."""
    metrics = {"voltage": voltage, "frequency": 50.0, "current": 15.0}
    payload = {
        "sensor_id": sensor_id,
        "timestamp": at(offset_s).timestamp(),
        "metrics": metrics,
    }
    return seq, at(seq), json.dumps(payload)


def make_note_message(seq: int, offset_s: float, text: str) -> tuple:
    return (
        seq,
        at(seq),
        json.dumps({"timestamp": at(offset_s).timestamp(), "log_message": text}),
    )


def point(
    seq: int,
    sensor_id: str,
    offset_s: float,
    voltage: float | None = 230.0,
    votes: int = 0,
) -> tuple:
    """Build a data point row for the metrics store."""
    severity = ["NORMAL", "WARNING", "CRITICAL", "CRITICAL"][votes]
    flags = (votes > 0, votes > 1, votes > 2)
    return seq, at(offset_s), sensor_id, severity, voltage, 50.0, 15.0, *flags, votes, 0


def make_gaussian_baseline(
    spark: SparkSession, num_rows: int, sensors: int = 3
) -> DataFrame:
    """Build a baseline of normally distributed healthy readings, one per second."""
    values = np.random.default_rng(1).normal(
        [230, 50, 15], [0.5, 0.02, 0.2], (num_rows, 3)
    )
    rows = [
        (seq, f"S{seq % sensors}", at(seq).timestamp(), *measurements, "NORMAL")
        for seq, measurements in enumerate(values.tolist())
    ]
    return create_small_df(spark, rows, schemas.BASELINE_SCHEMA)


def write_feed_batch(
    spark: SparkSession,
    feed_dir: Path,
    batch_id: int,
    rows: list[tuple],
    schema: str = schemas.RAW_MESSAGE_SCHEMA,
    num_files: int = 1,
) -> Path:
    """Write one `delivery` partition as `num_files` Parquet files and return the first file's path."""
    table: pa.Table = create_small_df(spark, rows, schema).toArrow()
    staging_dir = feed_dir / "_unfinished"
    staging_dir.mkdir(parents=True)
    for file_index in range(num_files):
        chunk = table.take(np.arange(file_index, len(table), num_files))
        pq.write_table(chunk, staging_dir / f"rows-{file_index}.parquet")
    return staging_dir.rename(feed_dir / f"delivery={batch_id}") / "rows-0.parquet"
