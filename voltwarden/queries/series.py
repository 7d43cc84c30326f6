"""Time-series queries: deduplication, latest records, windows, merges and note correlation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwarden.operators import buffers, latest, notes, sequences
from voltwarden.operators.ingest import filter_valid_keys, dedup_by_seq
from voltwarden.plans.reuse import materialize
from voltwarden.queries.common import (
    SQL_EVENT_TIME,
    WITH_BASELINE,
    WITH_LIVE,
    WITH_NOTES,
    WITH_POINTS,
    read_baseline,
    read_live,
    read_notes,
    read_points,
)
from voltwarden.schemas import MEASUREMENTS, POINT_KEY, READING_COLUMNS
from voltwarden.sources.inputs import read_input


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last valid baseline reading and the row count per sensor and event time."""
    readings = read_baseline(spark, data_dir).select(*READING_COLUMNS)
    return buffers.dedup_readings(readings, F.count("*").alias("copies"))


DEDUP_READINGS_SQL = f"""
WITH {WITH_BASELINE}
SELECT sensor_id, event_time, seq, voltage, frequency, current, status,
    count(*) OVER (PARTITION BY sensor_id, event_time) AS copies
FROM baseline
QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY seq DESC) = 1
"""


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest baseline row for each sensor, even if it has missing measurements."""
    valid_key_df = filter_valid_keys(read_input(spark, data_dir, "baseline_readings"))
    columns = ("sensor_id", "seq", "event_time", *MEASUREMENTS, "status")
    return latest.latest_readings(valid_key_df.select(*columns))


LATEST_READINGS_SQL = f"""
SELECT sensor_id, seq, {SQL_EVENT_TIME} AS event_time, voltage, frequency, current, status
FROM baseline_readings WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, seq DESC) = 1
"""


def sliding_sequences(
    spark: SparkSession, data_dir: str, size: int = sequences.WINDOW_SIZE
) -> DataFrame:
    """Build per-sensor sliding windows of baseline readings for the sequence detector."""
    windows = sequences.sliding_sequences(read_baseline(spark, data_dir), size)
    return windows.select(*POINT_KEY, "seq", "window_start", "sequence")


# Sliding windows of ten readings. Requires a table or CTE named `kept`.
SQL_WINDOWS_OF_KEPT = """
SELECT sensor_id, event_time, seq, min(event_time) OVER ten AS window_start,
    flatten(list([voltage, frequency, current]) OVER ten) AS sequence
FROM kept WINDOW ten AS (PARTITION BY sensor_id ORDER BY event_time ROWS 9 PRECEDING)
QUALIFY len(sequence) = 30
"""

SLIDING_SEQUENCES_SQL = f"WITH kept AS ({DEDUP_READINGS_SQL}) {SQL_WINDOWS_OF_KEPT}"


def tail_per_sensor(
    spark: SparkSession, data_dir: str, n: int = buffers.CHART_POINTS
) -> DataFrame:
    """Return the latest `n` baseline readings per sensor, after deduplicating replayed rows."""
    readings = dedup_by_seq(read_baseline(spark, data_dir).select(*READING_COLUMNS))
    return buffers.latest_n_per_sensor(readings, n).select(
        "sensor_id", "position", "seq", "event_time", *MEASUREMENTS, "status"
    )


TAIL_PER_SENSOR_SQL = f"""
WITH {WITH_BASELINE}
SELECT sensor_id,
    CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, seq DESC) AS INT)
        AS position,
    seq, event_time, voltage, frequency, current, status
FROM (SELECT DISTINCT * FROM baseline) QUALIFY position <= 500
"""


def unseen_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live readings missing from the metrics store, for backfilling it."""
    stored_points = read_input(spark, data_dir, "metric_points")
    new_readings = buffers.unseen_readings(read_live(spark, data_dir), stored_points)
    return new_readings.select("seq", *POINT_KEY, *MEASUREMENTS, "status")


UNSEEN_READINGS_SQL = f"""
WITH {WITH_LIVE}
SELECT seq, sensor_id, event_time, voltage, frequency, current, status
FROM live ANTI JOIN metric_points USING (sensor_id, event_time)
"""


def merge_history_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge history and live readings. On duplicates, prefer history, then the first arrival."""
    return buffers.merge_history_live(
        read_points(spark, data_dir), read_live(spark, data_dir)
    )


MERGE_HISTORY_LIVE_SQL = f"""
WITH {WITH_POINTS}, {WITH_LIVE}
SELECT * EXCLUDE (seq) FROM (
    SELECT sensor_id, event_time, seq, voltage, frequency, current, 'history' AS origin FROM points
    UNION ALL SELECT sensor_id, event_time, seq, voltage, frequency, current, 'live' FROM live)
QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY origin, seq) = 1
"""


def correlate_operator_notes(
    spark: SparkSession, data_dir: str, tolerance: timedelta = notes.NOTE_TOLERANCE
) -> DataFrame:
    """As-of join current points to operator notes within `tolerance` (five minutes by default)."""
    correlated_df = notes.correlate_logs(
        read_points(spark, data_dir).select(*POINT_KEY, "severity"),
        materialize(
            read_notes(spark, data_dir).select("seq", "event_time", "log_message")
        ),
        tolerance,
        like=read_input(spark, data_dir, "metric_points").select(*POINT_KEY),
    )
    return correlated_df.select(
        *POINT_KEY, "severity", "correlated_log", "has_manual_correlation"
    )


# CTEs that as-of join `scored` to `notes`. The enclosing query must define both.
WITH_MATCHED = """last_notes AS (
    SELECT event_time AS noted_at, arg_max(log_message, seq) AS note FROM notes GROUP BY ALL),
matched AS (
    SELECT scored.*, coalesce(noted_at >= event_time - INTERVAL 5 MINUTE, false) AS is_near,
        CASE WHEN is_near THEN note ELSE '' END AS correlated_log,
        CAST(is_near AS INT) AS has_manual_correlation
    FROM scored ASOF LEFT JOIN last_notes ON event_time >= noted_at)"""

CORRELATE_OPERATOR_NOTES_SQL = f"""
WITH {WITH_POINTS}, {WITH_NOTES},
scored AS (SELECT sensor_id, event_time, severity FROM points), {WITH_MATCHED}
SELECT sensor_id, event_time, severity, correlated_log, has_manual_correlation FROM matched
"""
