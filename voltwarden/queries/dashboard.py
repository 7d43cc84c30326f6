"""Queries for individual dashboard panels and the full dashboard refresh."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwarden.functions.times import DAY, MINUTE
from voltwarden.jobs.dashboard import (
    BASELINE_SPAN,
    DEFAULT_BUCKET,
    DEFAULT_SPAN,
    Dashboard,
    DashboardView,
)
from voltwarden.operators import alerts, buckets
from voltwarden.operators.points import combine_series
from voltwarden.plans.reuse import new_temp_path
from voltwarden.queries.common import (
    AS_OF,
    SQL_AS_OF,
    SQL_SEVERITY,
    WITH_POINTS,
    read_points,
)
from voltwarden.schemas import NOTE_SENSOR_ID
from voltwarden.sources.exports import export_table
from voltwarden.sources.inputs import read_input


def _charted_cte(span: str, every: str) -> str:
    return f"""{WITH_POINTS}, charted AS (
        SELECT *, time_bucket(INTERVAL {every}, event_time) AS bucket_start FROM points
        WHERE event_time >= {SQL_AS_OF} - INTERVAL {span} AND event_time < {SQL_AS_OF})"""


def last_values(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = DEFAULT_SPAN,
) -> DataFrame:
    """Return each sensor's latest voltage, latest current and voltage band for the tiles."""
    return DashboardView(read_points(spark, data_dir), as_of, span).last_values()


LAST_VALUES_SQL = f"""
WITH {WITH_POINTS}
SELECT *, CASE WHEN voltage >= 260 THEN 'CRITICAL' WHEN voltage >= 240 THEN 'WARNING'
    WHEN voltage IS NOT NULL THEN 'NORMAL' END AS voltage_band
FROM (
    SELECT sensor_id,
        arg_max(voltage, event_time) AS voltage,
        max(event_time) FILTER (voltage IS NOT NULL) AS voltage_at,
        arg_max(current, event_time) AS current,
        max(event_time) FILTER (current IS NOT NULL) AS current_at
    FROM points WHERE event_time BETWEEN {SQL_AS_OF} - INTERVAL 15 MINUTE AND {SQL_AS_OF}
    GROUP BY sensor_id)
"""


def current_severity(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = DEFAULT_SPAN,
) -> DataFrame:
    """Return each sensor's latest vote count and severity.

    Sensors with no points in the time window are omitted.
    """
    return DashboardView(read_points(spark, data_dir), as_of, span).current_severity()


CURRENT_SEVERITY_SQL = f"""
WITH {WITH_POINTS}
SELECT sensor_id, event_time, alert_votes, severity FROM points
WHERE event_time BETWEEN {SQL_AS_OF} - INTERVAL 15 MINUTE AND {SQL_AS_OF}
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC) = 1
"""


def voltage_trend_filled(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = DAY,
    every: timedelta = MINUTE,
) -> DataFrame:
    """Compute mean voltage per sensor and time bucket, forward-filling empty buckets."""
    return DashboardView(
        read_points(spark, data_dir), as_of, span, every
    ).voltage_trend_filled()


def _voltage_trend_sql(span: str, every: str) -> str:
    return f"""
WITH {_charted_cte(span, every)},
means AS (
    SELECT sensor_id, bucket_start, avg(voltage) AS mean, count(*) AS n
    FROM charted WHERE voltage IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT sensor_id,
        unnest(range({SQL_AS_OF} - INTERVAL {span}, {SQL_AS_OF}, INTERVAL {every})) AS bucket_start
    FROM (SELECT DISTINCT sensor_id FROM means))
SELECT sensor_id, bucket_start,
    last_value(mean IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY bucket_start)
        AS mean_voltage,
    coalesce(n, 0) AS points
FROM grid LEFT JOIN means USING (sensor_id, bucket_start)
"""


VOLTAGE_TREND_FILLED_SQL = _voltage_trend_sql("24 HOUR", "1 MINUTE")


def severity_timeline(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = DAY,
    every: timedelta = MINUTE,
) -> DataFrame:
    """Merge each sensor's consecutive time buckets with equal vote counts into runs.

    Each bucket uses the vote count of its latest point.
    """
    return DashboardView(
        read_points(spark, data_dir), as_of, span, every
    ).severity_timeline()


def _severity_timeline_sql(span: str, every: str) -> str:
    return f"""
WITH {_charted_cte(span, every)},
states AS (
    SELECT sensor_id, bucket_start, arg_max(alert_votes, event_time) AS alert_votes
    FROM charted GROUP BY ALL),
changes AS (
    SELECT * FROM states QUALIFY alert_votes IS DISTINCT FROM
        lag(alert_votes) OVER (PARTITION BY sensor_id ORDER BY bucket_start))
SELECT sensor_id, bucket_start AS run_start,
    lead(bucket_start, 1, {SQL_AS_OF}) OVER (PARTITION BY sensor_id ORDER BY bucket_start)
        AS run_end,
    alert_votes, {SQL_SEVERITY} AS severity
FROM changes
"""


SEVERITY_TIMELINE_SQL = _severity_timeline_sql("24 HOUR", "1 MINUTE")


def detector_flag_buckets(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = DAY,
    every: timedelta = MINUTE,
) -> DataFrame:
    """Return the isolation forest and SVM anomaly flags per sensor and non-empty time bucket."""
    return DashboardView(
        read_points(spark, data_dir), as_of, span, every
    ).detector_flag_buckets()


def _flag_buckets_sql(span: str, every: str) -> str:
    return f"""
WITH {_charted_cte(span, every)}
SELECT sensor_id, bucket_start,
    bool_or(anomaly_iforest) AS anomaly_iforest, bool_or(anomaly_svm) AS anomaly_svm
FROM charted GROUP BY ALL
"""


DETECTOR_FLAG_BUCKETS_SQL = _flag_buckets_sql("24 HOUR", "1 MINUTE")


def recent_anomalies(
    spark: SparkSession, data_dir: str, limit: int = alerts.PANEL_ROWS
) -> DataFrame:
    """Return the latest sensor alerts with their rounded voltage and operator note."""
    return alerts.recent_anomalies(read_input(spark, data_dir, "alert_rows"), limit)


RECENT_ANOMALIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, sensor_id, severity NULLS LAST,
        voltage_val NULLS LAST, correlated_log NULLS LAST) AS INT) AS position,
    event_time, sensor_id, severity,
    CAST(round(TRY_CAST(CAST(voltage_val AS TEXT) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS voltage,
    correlated_log AS operator_note
FROM alert_rows WHERE sensor_id <> 'MANUAL_LOG' AND event_time IS NOT NULL
QUALIFY position <= 20
"""


def operator_annotations(
    spark: SparkSession, data_dir: str, limit: int = alerts.PANEL_ROWS
) -> DataFrame:
    """Return the latest operator notes from the alert table as chart annotations."""
    return alerts.operator_annotations(read_input(spark, data_dir, "alert_rows"), limit)


OPERATOR_ANNOTATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, correlated_log) AS INT) AS position,
    event_time AS time, correlated_log AS text, 'operator' AS tags
FROM alert_rows
WHERE sensor_id = 'MANUAL_LOG' AND event_time IS NOT NULL AND correlated_log IS NOT NULL
QUALIFY position <= 20
"""


def baseline_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = BASELINE_SPAN,
) -> DataFrame:
    """Compute mean baseline voltage per sensor and non-empty minute (last 7 days by default)."""
    baseline_df = read_input(spark, data_dir, "baseline_readings")
    return buckets.baseline_trend(baseline_df, as_of - span, as_of)


BASELINE_TREND_SQL = f"""
SELECT sensor_id, to_timestamp(floor(timestamp / 60) * 60) AS bucket_start,
    avg(voltage) AS mean_voltage, count(*) AS readings
FROM baseline_readings
WHERE sensor_id IS NOT NULL AND isfinite(voltage)
    AND timestamp BETWEEN epoch({SQL_AS_OF}) - 7 * 86400 AND epoch({SQL_AS_OF})
GROUP BY ALL
"""


def baseline_trend_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = BASELINE_SPAN,
) -> DataFrame:
    """Compute the mean, max and min of each sensor's per-minute means for the baseline legend."""
    return buckets.series_summary(baseline_trend(spark, data_dir, as_of, span))


BASELINE_TREND_SUMMARY_SQL = f"""
SELECT sensor_id, count(*) AS minutes, avg(mean_voltage) AS mean_voltage,
    max(mean_voltage) AS max_voltage, min(mean_voltage) AS min_voltage
FROM ({BASELINE_TREND_SQL}) GROUP BY sensor_id
"""


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = DEFAULT_SPAN,
    every: timedelta = DEFAULT_BUCKET,
    output: str | None = None,
) -> DataFrame:
    """Publish all nine panels for `as_of` and return stored row counts per panel and sensor."""
    dashboard = Dashboard(spark, output or new_temp_path(spark, "dashboard"))
    input_dfs = (
        read_input(spark, data_dir, name)
        for name in ("alert_rows", "baseline_readings")
    )
    dashboard.refresh(read_points(spark, data_dir), *input_dfs, as_of, span, every)
    panels = dashboard.panels()
    notes_df = panels["operator_annotations"].withColumn(
        "sensor_id", F.lit(NOTE_SENSOR_ID)
    )
    combined_df = combine_series(
        {**panels, "operator_annotations": notes_df}, ["sensor_id"]
    )
    panel_col = F.col("series").alias("panel")
    return combined_df.groupBy(panel_col, "sensor_id").agg(
        F.count("*").alias("row_count")
    )


DASHBOARD_REFRESH_SQL = f"""
SELECT panel, sensor_id, count(*) AS row_count FROM (
    SELECT 'last_values' AS panel, sensor_id FROM ({LAST_VALUES_SQL})
    UNION ALL SELECT 'current_severity', sensor_id FROM ({CURRENT_SEVERITY_SQL})
    UNION ALL SELECT 'voltage_trend_filled', sensor_id
        FROM ({_voltage_trend_sql("15 MINUTE", "5 SECOND")})
    UNION ALL SELECT 'severity_timeline', sensor_id
        FROM ({_severity_timeline_sql("15 MINUTE", "5 SECOND")})
    UNION ALL SELECT 'detector_flag_buckets', sensor_id
        FROM ({_flag_buckets_sql("15 MINUTE", "5 SECOND")})
    UNION ALL SELECT 'recent_anomalies', sensor_id FROM ({RECENT_ANOMALIES_SQL})
    UNION ALL SELECT 'operator_annotations', 'MANUAL_LOG' FROM ({OPERATOR_ANNOTATIONS_SQL})
    UNION ALL SELECT 'baseline_trend', sensor_id FROM ({BASELINE_TREND_SQL})
    UNION ALL SELECT 'baseline_trend_summary', sensor_id FROM ({BASELINE_TREND_SUMMARY_SQL}))
GROUP BY ALL
"""


def zoom_level_rollups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rollups at five bucket widths, partitioned by width, so zooming avoids raw scans."""
    rollups_df = buckets.zoom_rollups(read_points(spark, data_dir))
    return export_table(
        rollups_df, output or new_temp_path(spark, "zoom"), ["width_minutes"]
    )


ZOOM_LEVEL_ROLLUPS_SQL = f"""
WITH {WITH_POINTS}
SELECT width_minutes, sensor_id,
    to_timestamp(floor(epoch(event_time) / (width_minutes * 60)) * width_minutes * 60)
        AS bucket_start,
    count(*) AS points, avg(voltage) AS mean_voltage,
    min(voltage) AS min_voltage, max(voltage) AS max_voltage,
    arg_max(alert_votes, event_time) AS last_votes, max(alert_votes) AS max_votes
FROM (SELECT *, unnest([1, 15, 60, 360, 1440]) AS width_minutes FROM points)
GROUP BY ALL
"""
