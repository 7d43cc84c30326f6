"""Schemas and definitions of the tables that the jobs maintain."""

from pyspark.sql import SparkSession

from voltwarden import schemas
from voltwarden.sources.tables import (
    AppendTable,
    RevisableTable,
    SnapshotTable,
    UpsertTable,
)

STORED_BASELINE_SCHEMA = f"{schemas.BASELINE_SCHEMA}, event_time TIMESTAMP"
# `seq` identifies the source message of an alert or note; it is null for imported rows.
STORED_ALERT_SCHEMA = f"seq BIGINT, {schemas.ALERT_SCHEMA}"
# `model_version` and `bundle_id` identify the model bundle that scored the reading. On rescoring,
# `revision` (initially null) is incremented and `old_severity` holds the previous severity.
STORED_POINT_SCHEMA = (
    f"{schemas.METRIC_POINT_SCHEMA}, status STRING, model_version INT, bundle_id STRING, "
    "revision BIGINT, old_severity STRING"
)
QUARANTINE_SCHEMA = f"{schemas.RAW_MESSAGE_SCHEMA}, reason STRING"
PUSH_MESSAGE_SCHEMA = "seq BIGINT, topic STRING, title STRING, body STRING"

ARRIVAL_SCHEMA = "sensor_id STRING, event_time TIMESTAMP, seq BIGINT"
MEASURED_ARRIVAL_SCHEMA = (
    f"{ARRIVAL_SCHEMA}, voltage DOUBLE, frequency DOUBLE, current DOUBLE"
)
_BUCKET_SCHEMA = "sensor_id STRING, bucket_start TIMESTAMP"
_BUCKET_KEY = ("sensor_id", "bucket_start")


def baseline_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of flat readings used to train the detectors."""
    return AppendTable(spark, path, STORED_BASELINE_SCHEMA, "event_time")


def metrics_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the scored points table, keyed by sensor and time, versioned by `seq`, `revision`."""
    return UpsertTable(
        spark,
        path,
        STORED_POINT_SCHEMA,
        "event_time",
        key=schemas.POINT_KEY,
        version=("seq", "revision"),
    )


def topic_metrics_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return a `metrics_table` for a multi-partition topic, using broker order instead of `seq`."""
    return UpsertTable(
        spark,
        path,
        f"{STORED_POINT_SCHEMA}, {schemas.TOPIC_POSITION_SCHEMA}",
        "event_time",
        key=schemas.POINT_KEY,
        version=(*schemas.BROKER_ORDER, "revision"),
    )


def topic_quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return a `quarantine_table` that includes each message's partition and offset."""
    return AppendTable(spark, path, f"{schemas.TOPIC_RECORD_SCHEMA}, reason STRING")


def alert_table(spark: SparkSession, path: str) -> RevisableTable:
    """Return the table of non-NORMAL readings and the operator notes stored alongside them."""
    return RevisableTable(
        spark, path, STORED_ALERT_SCHEMA, "event_time", key=("seq", *schemas.POINT_KEY)
    )


def notes_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of manually logged operator notes."""
    return AppendTable(spark, path, schemas.NOTE_SCHEMA, "event_time")


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of rejected raw messages and rejection reasons, for repair and replay."""
    return AppendTable(spark, path, QUARANTINE_SCHEMA)


def outbox_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the outbox of push messages awaiting a delivery service."""
    return AppendTable(spark, path, PUSH_MESSAGE_SCHEMA)


def point_outbox_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the outbox of push messages, each with the key of its source point."""
    schema = f"sensor_id STRING, event_time TIMESTAMP, {PUSH_MESSAGE_SCHEMA}"
    return AppendTable(spark, path, schema, "event_time")


def readings_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of valid readings."""
    return AppendTable(spark, path, schemas.READING_SCHEMA, "event_time")


def sequence_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of reading windows, each identified by its last reading."""
    schema = f"{ARRIVAL_SCHEMA}, window_start TIMESTAMP, sequence ARRAY<DOUBLE>"
    return AppendTable(spark, path, schema, "event_time")


def severity_change_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of points at which a sensor's severity changed."""
    schema = f"{ARRIVAL_SCHEMA}, previous_severity STRING, severity STRING"
    return AppendTable(spark, path, schema, "event_time")


def sensor_state_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the snapshot table of each sensor's latest reading.

    Most rows change in every batch, so older readings are not retained.
    """
    return SnapshotTable(spark, path, schemas.READING_SCHEMA)


def relay_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of the latest raw message per sensor and time bucket."""
    schema = f"{_BUCKET_SCHEMA}, seq BIGINT, event_time TIMESTAMP, payload STRING"
    version_cols = ("event_time", "seq")
    return UpsertTable(
        spark, path, schema, "bucket_start", key=_BUCKET_KEY, version=version_cols
    )


def rollup_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of rollups per sensor and bucket, keeping the one covering most writes."""
    schema = (
        f"{_BUCKET_SCHEMA}, points BIGINT, mean_voltage DOUBLE, last_votes INT, "
        "anomaly_iforest BOOLEAN, anomaly_svm BOOLEAN, seq BIGINT"
    )
    return UpsertTable(
        spark, path, schema, "bucket_start", key=_BUCKET_KEY, version=("seq",)
    )


def correlated_alert_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of alerts, each with its latest matching operator note."""
    schema = (
        f"{ARRIVAL_SCHEMA}, severity STRING, correlated_log STRING, has_manual_correlation INT, "
        "note_time TIMESTAMP, note_seq BIGINT"
    )
    return UpsertTable(
        spark,
        path,
        schema,
        "event_time",
        key=("seq",),
        version=("note_time", "note_seq"),
    )


def traffic_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of feed counts per arrival minute, versioned by message count."""
    schema = "minute_start TIMESTAMP, messages BIGINT, invalid BIGINT, late BIGINT, max_delay_us BIGINT"
    return UpsertTable(
        spark,
        path,
        schema,
        "minute_start",
        key=("minute_start",),
        version=("messages",),
    )


def buffer_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the snapshot table of chart buffer points for all sensors."""
    return SnapshotTable(spark, path, MEASURED_ARRIVAL_SCHEMA)


def silence_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the snapshot table of each sensor's last-seen time and silence flag."""
    return SnapshotTable(
        spark, path, "sensor_id STRING, last_heard TIMESTAMP, is_silent BOOLEAN"
    )


def statistics_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the snapshot table of running training statistics per feature."""
    schema = "feature STRING, readings BIGINT, mean DOUBLE, scale DOUBLE, ready BOOLEAN"
    return SnapshotTable(spark, path, schema)
