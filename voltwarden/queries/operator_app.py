"""Queries for the operator app's screens."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwarden.functions.times import HOUR
from voltwarden.operators import alerts, buffers, latest, points
from voltwarden.operators.filters import filter_timestamp_range, filter_trailing_window
from voltwarden.queries.common import (
    AS_OF,
    SQL_AS_OF,
    WITH_BASELINE,
    WITH_LIVE,
    WITH_POINTS,
    read_baseline,
    read_live,
    read_points,
)
from voltwarden.schemas import MEASUREMENTS, POINT_KEY, READING_COLUMNS
from voltwarden.sources.inputs import read_input

_SQL_TABS = "unnest(['ALPHA', 'BETA', 'GAMMA'])"
_WITH_VALUES = f"""{WITH_POINTS}, single_values AS (
    SELECT sensor_id, event_time, unnest(['voltage', 'current', 'frequency']) AS metric,
        unnest(['V', 'A', 'Hz']) AS unit, unnest([voltage, current, frequency]) AS value
    FROM points)"""


def operator_start_state(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each sensor's latest reading from the last 24 hours.

    Sensors in the roster with no recent readings get a placeholder row.
    """
    recent_df = filter_timestamp_range(
        read_baseline(spark, data_dir), as_of - 24 * HOUR
    )
    latest_df = latest.latest_readings(recent_df.select(*READING_COLUMNS))
    state_df = latest.fill_missing_sensors(
        latest_df, read_input(spark, data_dir, "sensor_roster"), as_of
    )
    return state_df.select(*POINT_KEY, *MEASUREMENTS, "status", "is_placeholder")


OPERATOR_START_STATE_SQL = f"""
WITH {WITH_BASELINE}, newest AS (
    SELECT * FROM baseline WHERE event_time >= {SQL_AS_OF} - INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, seq DESC) = 1)
SELECT sensor_id, event_time, voltage, frequency, current, coalesce(status, 'OK') AS status,
    false AS is_placeholder
FROM newest
UNION ALL
SELECT DISTINCT sensor_id, {SQL_AS_OF}, 220, 50, 5, 'OK', true
FROM sensor_roster ANTI JOIN newest USING (sensor_id)
"""


def live_chart_buffers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge the last hour of history with live readings and keep the latest 500 per sensor."""
    history_df = points.fill_defaults(
        filter_trailing_window(read_points(spark, data_dir), HOUR, as_of)
    )
    merged_df = buffers.merge_history_live(history_df, read_live(spark, data_dir))
    return buffers.chart_buffer(merged_df).select(
        *POINT_KEY, "position", *MEASUREMENTS, "origin"
    )


LIVE_CHART_BUFFERS_SQL = f"""
WITH {WITH_POINTS}, {WITH_LIVE}, merged AS (
    SELECT * FROM (
        SELECT sensor_id, event_time, seq, coalesce(voltage, 0) AS voltage,
            coalesce(frequency, 0) AS frequency, coalesce(current, 0) AS current,
            'history' AS origin
        FROM points
        WHERE event_time >= {SQL_AS_OF} - INTERVAL 60 MINUTE AND event_time < {SQL_AS_OF}
        UNION ALL SELECT sensor_id, event_time, seq, voltage, frequency, current, 'live' FROM live)
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY origin, seq) = 1),
kept AS (
    SELECT * FROM merged
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC) <= 500)
SELECT sensor_id, event_time,
    CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY event_time) AS INT) AS position,
    voltage, frequency, current, origin
FROM kept
"""


def rolling_buffer(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each sensor's rolling buffer at `as_of`: the last 15 minutes, up to 1,000 points."""
    buffer_df = buffers.rolling_buffer(read_live(spark, data_dir), as_of)
    return buffer_df.select(*POINT_KEY, "position", "seq", *MEASUREMENTS)


ROLLING_BUFFER_SQL = f"""
WITH {WITH_LIVE}, last_writes AS (
    SELECT * FROM live WHERE event_time >= {SQL_AS_OF} - INTERVAL 15 MINUTE
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY seq DESC) = 1),
kept AS (
    SELECT * FROM last_writes
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC) <= 1000)
SELECT sensor_id, event_time,
    CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY event_time) AS INT) AS position,
    seq, voltage, frequency, current
FROM kept
"""


def substation_alert_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts with their substation tab and severity level for the alert screen."""
    return alerts.alert_tabs(read_input(spark, data_dir, "alert_rows"))


SUBSTATION_ALERT_TABS_SQL = f"""
SELECT tab, sensor_id, event_time, voltage_val, curr_val, severity,
    CASE WHEN upper(severity) IN ('NORMAL', 'INFO') THEN 'normal'
        WHEN upper(severity) IN ('WARNING', 'CRITICAL') THEN lower(upper(severity))
        ELSE 'unknown' END AS severity_level
FROM (SELECT *, {_SQL_TABS} AS tab FROM alert_rows) WHERE contains(sensor_id, tab)
"""


def substation_sensor_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's substation tab, status level and latest reading for the sensor list."""
    live_df = read_live(spark, data_dir).select(*READING_COLUMNS)
    return latest.sensor_cards(latest.latest_readings(live_df))


SUBSTATION_SENSOR_CARDS_SQL = f"""
WITH {WITH_LIVE}, newest AS (
    SELECT *, upper(coalesce(status, 'OK')) AS word FROM live
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, seq DESC) = 1)
SELECT tab, sensor_id,
    'SUBSTATION_' || tab || '_0' || list_position(['ALPHA', 'BETA', 'GAMMA'], tab)
        AS substation_id,
    CASE WHEN word IN ('OK', 'NORMAL') THEN 'normal' WHEN word = 'WARNING' THEN 'warning'
        WHEN word IN ('CRITICAL', 'ANOMALY') THEN 'critical' ELSE 'unknown' END AS status_level,
    strftime(event_time AT TIME ZONE 'UTC', '%H:%M:%S') AS clock,
    'V: ' || round(voltage::TEXT::DECIMAL(38, 20), 1)
        || 'V | A: ' || round(current::TEXT::DECIMAL(38, 20), 1)
        || 'A | F: ' || round(frequency::TEXT::DECIMAL(38, 20), 1) || 'Hz' AS readout
FROM (SELECT *, {_SQL_TABS} AS tab FROM newest) WHERE contains(sensor_id, tab)
"""


def comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot stored points into labelled per-metric series to compare sensors on one chart."""
    return points.metric_series(read_points(spark, data_dir))


COMPARISON_SERIES_SQL = f"""
WITH {_WITH_VALUES}
SELECT sensor_id, event_time, metric,
    CASE WHEN contains(sensor_id, 'GAMMA') THEN 'Gamma'
        WHEN contains(sensor_id, 'BETA') THEN 'Beta' ELSE 'Alpha' END AS label,
    unit, CAST(floor(epoch_us(event_time) / 1000) AS BIGINT) AS epoch_ms,
    coalesce(value, 0) AS value
FROM single_values
"""


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time range and padded value range of each metric, per sensor and fleet-wide."""
    return points.series_extent(read_points(spark, data_dir))


SERIES_EXTENT_SQL = f"""
WITH {_WITH_VALUES}, ends AS (
    SELECT sensor_id, metric, min(event_time) AS first_time, max(event_time) AS last_time,
        min(value) AS min_value, max(value) AS max_value,
        CASE WHEN min_value = max_value THEN 5 ELSE 0.15 * (max_value - min_value) END AS padding
    FROM single_values WHERE value IS NOT NULL GROUP BY metric, ROLLUP (sensor_id))
SELECT CASE WHEN sensor_id IS NULL THEN 'fleet' ELSE 'sensor' END AS scope,
    coalesce(sensor_id, '') AS sensor_id, metric, first_time, last_time, min_value, max_value,
    min_value - padding AS axis_min, max_value + padding AS axis_max
FROM ends
"""


def combine_voltage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union baseline, stored and live voltages, labelled by series, without deduplicating."""
    series_by_name = {
        "baseline": read_baseline(spark, data_dir),
        "history": read_points(spark, data_dir).filter(F.col("voltage").isNotNull()),
        "live": read_live(spark, data_dir),
    }
    return points.combine_series(series_by_name, [*POINT_KEY, "voltage"])


COMBINE_VOLTAGE_SERIES_SQL = f"""
WITH {WITH_BASELINE}, {WITH_POINTS}, {WITH_LIVE}
SELECT 'baseline' AS series, sensor_id, event_time, voltage FROM baseline
UNION ALL SELECT 'history', sensor_id, event_time, voltage FROM points WHERE voltage IS NOT NULL
UNION ALL SELECT 'live', sensor_id, event_time, voltage FROM live
"""
