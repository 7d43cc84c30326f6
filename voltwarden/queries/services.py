"""Queries for the history, alert, telemetry and notification services."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from voltwarden.jobs.maintenance import enqueue_notifications
from voltwarden.operators import alerts, history
from voltwarden.plans.reuse import new_temp_path, materialize
from voltwarden.queries.common import AS_OF, SQL_AS_OF
from voltwarden.sources.exports import export_alert_log
from voltwarden.sources.inputs import read_input
from voltwarden.sources.stores import outbox_table

# Default sensor ID for `sensor_history`.
DEFAULT_SENSOR = "RECORDER_ALPHA_0000000"

_SQL_ISO_TIME = """regexp_replace(
    strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '[.]000000$', '')"""


def recent_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hours: float = 24,
    limit: int = 1000,
) -> DataFrame:
    """Return the latest `limit` baseline readings across all sensors within the last `hours`."""
    baseline = read_input(spark, data_dir, "baseline_readings")
    return history.recent_history(baseline, as_of, hours, limit)


RECENT_HISTORY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, seq DESC) AS INT) AS position,
    sensor_id, timestamp, voltage, frequency, current, status
FROM baseline_readings WHERE timestamp >= epoch({SQL_AS_OF}) - 86400 AND timestamp < 4102444800
QUALIFY position <= 1000
"""


def alert_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all alerts with ranks and ISO timestamps, and export them as JSON, newest first."""
    log_df = materialize(alerts.alert_log(read_input(spark, data_dir, "alert_rows")))
    export_alert_log(log_df, output or new_temp_path(spark, "alert-log"))
    return log_df


ALERT_LOG_SQL = f"""
SELECT rank() OVER (ORDER BY alert_rows.event_time DESC NULLS FIRST) AS position,
    * REPLACE ({_SQL_ISO_TIME} AS event_time)
FROM alert_rows
"""


def sensor_history(
    spark: SparkSession,
    data_dir: str,
    sensor_id: str = DEFAULT_SENSOR,
    minutes: float = 60,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return a sensor's recent history from the long-format time-series store, oldest first."""
    fields = read_input(spark, data_dir, "metric_fields")
    return history.sensor_history(fields, sensor_id, as_of, minutes)


SENSOR_HISTORY_SQL = f"""
WITH written AS (
    SELECT event_time, field, seq, CASE WHEN isfinite(value) THEN value ELSE 0 END AS value
    FROM metric_fields
    WHERE sensor_id = '{DEFAULT_SENSOR}' AND measurement = 'grid_metrics'
        AND event_time >= {SQL_AS_OF} - INTERVAL 60 MINUTE AND event_time < {SQL_AS_OF})
SELECT row_number() OVER (ORDER BY event_time) AS position, {_SQL_ISO_TIME} || '+00:00' AS time,
    coalesce(arg_max(value, seq) FILTER (field = 'voltage'), 0) AS voltage,
    coalesce(arg_max(value, seq) FILTER (field = 'current'), 0) AS current,
    coalesce(arg_max(value, seq) FILTER (field = 'frequency'), 0) AS frequency
FROM written GROUP BY event_time
"""


def notification_outbox(
    spark: SparkSession,
    data_dir: str,
    topic: str = alerts.PUSH_TOPIC,
    output: str | None = None,
) -> DataFrame:
    """Enqueue a push message for each notification request and return the outbox."""
    outbox = outbox_table(spark, output or new_temp_path(spark, "outbox"))
    enqueue_notifications(outbox, read_input(spark, data_dir, "notify_requests"), topic)
    return outbox.read()


NOTIFICATION_OUTBOX_SQL = """
SELECT seq, 'grid_alerts' AS topic, 'Critical Anomaly Detected!' AS title,
    'Sensor ' || sensor_id || ' detected a ' || severity || ' anomaly: ' || message AS body
FROM notify_requests
"""
