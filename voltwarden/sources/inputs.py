"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltwarden import schemas

INPUT_SCHEMAS = {
    "baseline_readings": schemas.BASELINE_SCHEMA,
    "sensor_messages": schemas.RAW_MESSAGE_SCHEMA,
    "operator_messages": schemas.RAW_MESSAGE_SCHEMA,
    "topic_messages": schemas.TOPIC_RECORD_SCHEMA,
    "metric_points": schemas.METRIC_POINT_SCHEMA,
    "metric_fields": schemas.METRIC_FIELD_SCHEMA,
    "alert_rows": schemas.ALERT_SCHEMA,
    "notify_requests": schemas.NOTIFY_REQUEST_SCHEMA,
    "sensor_roster": schemas.ROSTER_SCHEMA,
}


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named input table from `data_dir`."""
    return read_table(
        spark, f"{data_dir}/{table_name}.parquet", INPUT_SCHEMAS[table_name]
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    struct_type = StructType.fromDDL(schema)
    null_cols = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    )
    return spark.range(0).select(*null_cols).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not start a Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), struct_type.names), struct_type
    )
