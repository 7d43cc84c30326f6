"""Reports on alerts, detection results and sensor fleet health."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from voltwarden.functions.times import DAY, MINUTE
from voltwarden.operators import alert_reports, alerts, health, notes, severities
from voltwarden.operators.filters import filter_trailing_window
from voltwarden.operators.ingest import decode_readings
from voltwarden.queries.common import (
    AS_OF,
    SQL_AS_OF,
    WITH_ALERTS,
    WITH_BASELINE,
    WITH_LIVE,
    WITH_NOTES,
    WITH_POINTS,
    read_baseline,
    read_live,
    read_messages,
    read_notes,
    read_points,
)
from voltwarden.sources.inputs import read_input

_SQL_LAST_DAY = (
    f"event_time >= {SQL_AS_OF} - INTERVAL 24 HOUR AND event_time < {SQL_AS_OF}"
)


def alerts_from_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive alert rows from the metrics store's current points to backfill lost alerts."""
    return alerts.extract_alerts(read_points(spark, data_dir))


ALERTS_FROM_POINTS_SQL = f"""
WITH {WITH_POINTS}
SELECT seq, sensor_id, event_time, voltage AS voltage_val, frequency AS freq_val,
    current AS curr_val, severity, '' AS correlated_log
FROM points WHERE severity <> 'NORMAL'
"""


def reconcile_alert_stores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, span: timedelta = DAY
) -> DataFrame:
    """Find mismatches between the metrics store and alert table, since either can lose a write."""
    return alert_reports.reconcile_alerts(
        filter_trailing_window(read_points(spark, data_dir), span, as_of),
        filter_trailing_window(read_input(spark, data_dir, "alert_rows"), span, as_of),
    )


RECONCILE_ALERT_STORES_SQL = f"""
WITH {WITH_POINTS}, raised AS (
    SELECT sensor_id, event_time, list(severity) AS severities, count(*) AS n
    FROM alert_rows WHERE sensor_id <> 'MANUAL_LOG' GROUP BY ALL)
SELECT sensor_id, event_time,
    CASE WHEN severity IS NULL THEN 'missing_point'
        WHEN n IS NULL AND severity <> 'NORMAL' THEN 'missing_alert'
        WHEN NOT list_contains(severities, severity) THEN 'severity_differs' END AS finding,
    severity AS point_severity, coalesce(n, 0) AS alert_count
FROM points FULL JOIN raised USING (sensor_id, event_time)
WHERE {_SQL_LAST_DAY} AND finding IS NOT NULL
"""


def alert_incidents(
    spark: SparkSession, data_dir: str, gap: timedelta = MINUTE
) -> DataFrame:
    """Sessionize alerts into incidents, since one spike can raise ten consecutive alerts."""
    return alert_reports.alert_incidents(read_input(spark, data_dir, "alert_rows"), gap)


ALERT_INCIDENTS_SQL = f"""
WITH {WITH_ALERTS}, marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time)
        > INTERVAL 60 SECOND AS opens
    FROM alerts),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY event_time) AS incident
    FROM marked)
SELECT sensor_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS alerts,
    count(*) FILTER (is_critical) AS critical_alerts,
    max(voltage) AS peak_voltage, max(current) AS peak_current
FROM numbered GROUP BY sensor_id, incident
"""


def alert_lead_up(
    spark: SparkSession, data_dir: str, duration: timedelta = 15 * MINUTE
) -> DataFrame:
    """Summarise the sensor's points in the `duration` window before each critical alert."""
    raw_points_df = read_input(spark, data_dir, "metric_points")
    return alert_reports.summarize_pre_alert_window(
        read_input(spark, data_dir, "alert_rows"), raw_points_df, duration
    )


ALERT_LEAD_UP_SQL = f"""
WITH {WITH_ALERTS}, {WITH_POINTS}
SELECT a.sensor_id, a.event_time, count(p.seq) AS points,
    count(*) FILTER (p.alert_votes > 0) AS flagged_points,
    avg(p.voltage) AS mean_voltage, max(p.voltage) AS max_voltage
FROM alerts a LEFT JOIN points p ON p.sensor_id = a.sensor_id
    AND p.event_time >= a.event_time - INTERVAL 15 MINUTE AND p.event_time < a.event_time
WHERE a.is_critical GROUP BY a.sensor_id, a.event_time
"""


def alerts_per_note(
    spark: SparkSession, data_dir: str, span: timedelta = notes.NOTE_TOLERANCE
) -> DataFrame:
    """Count grid-wide alerts within `span` before and after each operator note.

    This helps identify which operator actions caused or resolved alerts.
    """
    alerts_df = read_input(spark, data_dir, "alert_rows")
    return notes.alerts_per_note(read_notes(spark, data_dir), alerts_df, span)


ALERTS_PER_NOTE_SQL = f"""
WITH {WITH_ALERTS}, {WITH_NOTES}
SELECT n.seq, n.operator_id, n.event_time,
    count(*) FILTER (a.event_time < n.event_time) AS alerts_before,
    count(*) FILTER (a.event_time >= n.event_time) AS alerts_after
FROM notes n LEFT JOIN alerts a
    ON a.event_time BETWEEN n.event_time - INTERVAL 5 MINUTE AND n.event_time + INTERVAL 5 MINUTE
GROUP BY ALL
"""


def daily_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per day and substation, and identify the sensor with the most alerts."""
    return alert_reports.daily_alert_report(read_input(spark, data_dir, "alert_rows"))


DAILY_ALERT_REPORT_SQL = f"""
WITH {WITH_ALERTS}, dated AS (
    SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
        count(*) OVER (PARTITION BY event_date, sensor_id) AS of_sensor
    FROM alerts)
SELECT event_date,
    CASE WHEN upper(sensor_id) LIKE '%ALPHA%' THEN 'ALPHA'
        WHEN upper(sensor_id) LIKE '%BETA%' THEN 'BETA'
        WHEN upper(sensor_id) LIKE '%GAMMA%' THEN 'GAMMA' ELSE '' END AS substation,
    count(*) AS alerts, count(*) FILTER (is_critical) AS critical_alerts,
    count(DISTINCT sensor_id) AS sensors,
    first(sensor_id ORDER BY of_sensor DESC, sensor_id) AS top_sensor,
    max(of_sensor) AS top_sensor_alerts
FROM dated GROUP BY event_date, substation
"""


def time_in_severity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, span: timedelta = DAY
) -> DataFrame:
    """Compute the time each sensor spent at each severity (last 24 hours by default)."""
    raw_points_df = read_input(spark, data_dir, "metric_points")
    return severities.time_in_severity(raw_points_df, as_of - span, as_of)


TIME_IN_SEVERITY_SQL = f"""
WITH {WITH_POINTS}, lasting AS (
    SELECT sensor_id, severity,
        epoch_us(lead(event_time, 1, {SQL_AS_OF}) OVER by_time) - epoch_us(event_time) AS length,
        row_number() OVER by_time
            - row_number() OVER (PARTITION BY sensor_id, severity ORDER BY event_time) AS spell
    FROM points WHERE {_SQL_LAST_DAY}
    WINDOW by_time AS (PARTITION BY sensor_id ORDER BY event_time))
SELECT sensor_id, severity, CAST(sum(length) AS BIGINT) AS duration_us, count(*) AS spells,
    CAST(max(length) AS BIGINT) AS longest_us
FROM (SELECT sensor_id, severity, spell, sum(length) AS length FROM lasting GROUP BY ALL)
GROUP BY ALL
"""


def voltage_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points by sensor, voltage band (fixed at 240 V and 260 V) and detector severity."""
    return severities.voltage_band_counts(read_points(spark, data_dir))


VOLTAGE_BAND_COUNTS_SQL = f"""
WITH {WITH_POINTS}
SELECT sensor_id,
    CASE WHEN voltage IS NULL THEN 'UNKNOWN' WHEN voltage >= 260 THEN 'CRITICAL'
        WHEN voltage >= 240 THEN 'WARNING' ELSE 'NORMAL' END AS voltage_band,
    severity, count(*) AS points
FROM points GROUP BY ALL
"""


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of detector flags to find detectors that raise warnings alone."""
    return severities.detector_agreement(read_points(spark, data_dir))


DETECTOR_AGREEMENT_SQL = f"""
WITH {WITH_POINTS}
SELECT sensor_id, anomaly_iforest, anomaly_svm, anomaly_lstm, alert_votes, severity,
    count(*) AS points, count(*) / sum(count(*)) OVER (PARTITION BY sensor_id) AS share
FROM points GROUP BY sensor_id, anomaly_iforest, anomaly_svm, anomaly_lstm, alert_votes, severity
"""


def sensor_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, gap: timedelta = MINUTE
) -> DataFrame:
    """Find gaps in each sensor's baseline, which forward-filling and row-based windows hide."""
    return health.sensor_outages(read_baseline(spark, data_dir), as_of, gap)


SENSOR_OUTAGES_SQL = f"""
WITH {WITH_BASELINE}, pairs AS (
    SELECT sensor_id, event_time AS gap_start,
        lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS next_time
    FROM (SELECT DISTINCT sensor_id, event_time FROM baseline))
SELECT sensor_id, gap_start, coalesce(next_time, {SQL_AS_OF}) AS gap_end,
    epoch_us(gap_end) - epoch_us(gap_start) AS gap_us, next_time IS NULL AS ongoing
FROM pairs WHERE gap_us > 60000000
"""


def stuck_sensors(
    spark: SparkSession, data_dir: str, min_readings: int = 10
) -> DataFrame:
    """Find runs of constant measurement values, which the detectors treat as normal."""
    return health.find_stuck_runs(read_baseline(spark, data_dir), min_readings)


STUCK_SENSORS_SQL = f"""
WITH {WITH_BASELINE}, instants AS (
    SELECT * FROM baseline
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY seq DESC) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, feature ORDER BY event_time)
        - row_number() OVER (PARTITION BY sensor_id, feature, value ORDER BY event_time) AS run
    FROM instants UNPIVOT (value FOR feature IN (voltage, frequency, current)))
SELECT sensor_id, feature, value, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS readings
FROM numbered GROUP BY sensor_id, feature, value, run HAVING readings >= 10
"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, duplicate and out-of-order counts and max delivery latency per sensor."""
    return health.feed_health(decode_readings(read_messages(spark, data_dir)))


FEED_HEALTH_SQL = f"""
WITH {WITH_LIVE}, judged AS (
    SELECT seq, epoch_us(arrived_at) - epoch_us(event_time) AS delay,
        CASE WHEN seq > min(seq) OVER (PARTITION BY sensor_id, event_time) THEN 'repeated'
            WHEN event_time < max(event_time) OVER (PARTITION BY sensor_id ORDER BY seq)
                THEN 'out_of_order'
            ELSE 'in_order' END AS kind
    FROM live)
SELECT sensor_id, count(*) AS messages, count(*) FILTER (kind IS NULL) AS invalid,
    count(*) FILTER (kind = 'repeated') AS repeated,
    count(*) FILTER (kind = 'out_of_order') AS out_of_order,
    count(*) FILTER (kind = 'in_order') AS in_order, max(delay) AS max_delay_us
FROM decoded LEFT JOIN judged USING (seq) WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between each sensor's live readings and baseline to signal when to retrain."""
    return health.feature_drift(
        read_baseline(spark, data_dir), read_live(spark, data_dir)
    )


def _profile_sql(table_name: str) -> str:
    return f"""
    SELECT sensor_id, feature, count(*) AS n, avg(x) AS mean,
        CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale
    FROM (
        SELECT sensor_id, unnest(['voltage', 'frequency', 'current']) AS feature,
            unnest([voltage, frequency, current]) AS x
        FROM {table_name} WHERE status IS DISTINCT FROM 'FAULT')
    GROUP BY ALL"""


FEATURE_DRIFT_SQL = f"""
WITH {WITH_BASELINE}, {WITH_LIVE}
SELECT sensor_id, feature, l.n AS live_rows, coalesce(b.n, 0) AS baseline_rows,
    l.mean AS live_mean, b.mean AS baseline_mean, b.scale AS baseline_scale,
    abs(l.mean - b.mean) > b.scale AS drifted
FROM ({_profile_sql("live")}) l LEFT JOIN ({_profile_sql("baseline")}) b USING (sensor_id, feature)
"""


def approx_sensor_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's normal operating range using percentiles, which resist outliers."""
    return health.sensor_ranges(read_baseline(spark, data_dir))


def approx_reporting_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of reporting and alerting sensors per hour."""
    return health.reporting_sensors(read_input(spark, data_dir, "metric_points"))
