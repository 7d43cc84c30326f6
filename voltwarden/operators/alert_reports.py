"""Alert reports: incidents, daily totals, reconciliation and pre-alert window summaries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwarden.functions.labels import CRITICAL, NORMAL, substation_token
from voltwarden.functions.numbers import finite_or_null
from voltwarden.functions.times import MINUTE, to_micros, utc_date
from voltwarden.operators.alerts import sensor_alerts
from voltwarden.operators.buckets import activity_spans, group_by_session
from voltwarden.operators.points import current_points
from voltwarden.plans.slices import Slices
from voltwarden.schemas import POINT_KEY


def _is_critical() -> Column:
    return F.upper("severity").eqNullSafe(CRITICAL)


def dedup_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts by sensor and event time; critical if any row is (case-insensitive)."""
    return (
        sensor_alerts(alerts)
        .groupBy(*POINT_KEY)
        .agg(
            F.bool_or(_is_critical()).alias("is_critical"),
            F.max(finite_or_null(F.col("voltage_val"))).alias("peak_voltage"),
            F.max(finite_or_null(F.col("curr_val"))).alias("peak_current"),
        )
    )


def alert_incidents(alerts: DataFrame, gap: timedelta = MINUTE) -> DataFrame:
    """Sessionise each sensor's alerts into incidents, split on inactivity longer than `gap`."""
    spans = activity_spans(
        dedup_alerts(alerts),
        gap,
        alerts=F.count("*"),
        critical_alerts=F.count_if("is_critical"),
        peak_voltage=F.max("peak_voltage"),
        peak_current=F.max("peak_current"),
    )
    return group_by_session(spans).agg(
        F.max("last").alias("ended_at"),
        *(F.sum(name).alias(name) for name in ("alerts", "critical_alerts")),
        *(F.max(name).alias(name) for name in ("peak_voltage", "peak_current")),
    )


def daily_alert_report(alerts: DataFrame) -> DataFrame:
    """Count alerts per UTC date and substation, and report the sensor with the most alerts."""
    per_sensor = (
        dedup_alerts(alerts)
        .groupBy(utc_date(F.col("event_time")).alias("event_date"), "sensor_id")
        .agg(F.count("*").alias("raised"), F.count_if("is_critical").alias("critical"))
    )
    substation = substation_token(F.col("sensor_id")).alias("substation")
    return per_sensor.groupBy("event_date", substation).agg(
        F.sum("raised").alias("alerts"),
        F.sum("critical").alias("critical_alerts"),
        F.count("*").alias("sensors"),
        F.min_by("sensor_id", F.struct(-F.col("raised"), "sensor_id")).alias(
            "top_sensor"
        ),
        F.max("raised").alias("top_sensor_alerts"),
    )


def reconcile_alerts(points: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return mismatches between current points and the alert table, by sensor and event time."""
    # Pre-aggregate by severity so a heavily duplicated alert does not skew the join.
    per_severity = (
        sensor_alerts(alerts)
        .groupBy(*POINT_KEY, "severity")
        .agg(F.count("*").alias("_rows"))
    )
    point_severities = points.select(
        *POINT_KEY, F.col("severity").alias("point_severity")
    )
    compared = (
        point_severities.join(per_severity, list(POINT_KEY), "full")
        .groupBy(*POINT_KEY, "point_severity")
        .agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("alert_count"),
            F.count_if(F.col("severity") == F.col("point_severity")).alias("_agreeing"),
        )
    )
    finding = (
        F.when(F.col("point_severity").isNull(), "missing_point")
        .when(
            F.col("alert_count") == 0,
            F.when(F.col("point_severity") != NORMAL, "missing_alert"),
        )
        .when(F.col("_agreeing") == 0, "severity_differs")
    )
    findings = compared.select(
        *POINT_KEY, finding.alias("finding"), "point_severity", "alert_count"
    )
    return findings.filter(F.col("finding").isNotNull())


def summarize_pre_alert_window(
    alerts: DataFrame, writes: DataFrame, duration: timedelta = 15 * MINUTE
) -> DataFrame:
    """For each critical alert, summarise its sensor's current points in the preceding `duration`.

    Time is split into blocks of length `duration`, so each lookback window is a suffix of one block
    plus a prefix of the next. Forward and backward running aggregates within each block compute
    both parts without a range join between alerts and points.
    """
    width = to_micros(duration)
    offset = F.pmod(F.unix_micros("event_time"), F.lit(width))
    block_start = F.unix_micros("event_time") - offset

    def explode_scan_directions(df: DataFrame, is_alert: bool) -> DataFrame:
        # Points get even sort keys. An alert sorts just before points with the same event time in
        # the forward scan, and just after points one duration earlier in the backward scan.
        sort_key = 2 * offset - int(is_alert)
        scans = [(block_start, 1), (block_start - width * int(is_alert), -1)]
        entries = (
            F.struct(
                start.alias("_block"),
                F.lit(direction).alias("_way"),
                (direction * sort_key).alias("_at"),
            )
            for start, direction in scans
        )
        return df.select(
            "*", F.lit(is_alert).alias("_is_alert"), F.inline(F.array(*entries))
        )

    critical_alerts = (
        sensor_alerts(alerts).filter(_is_critical()).select(*POINT_KEY).distinct()
    )
    points = current_points(writes).select(
        *POINT_KEY,
        F.lit(1).alias("_point"),
        (F.col("alert_votes") > 0).cast("int").alias("_flagged"),
        F.col("voltage").isNotNull().cast("int").alias("_measured"),
        "voltage",
    )
    aggregates = {
        "points": (F.sum, "_point"),
        "flagged_points": (F.sum, "_flagged"),
        "_voltages": (F.sum, "_measured"),
        "_voltage_sum": (F.sum, "voltage"),
        "max_voltage": (F.max, "voltage"),
    }
    alert_events = explode_scan_directions(critical_alerts, is_alert=True)
    events = explode_scan_directions(points, is_alert=False).unionByName(
        alert_events, allowMissingColumns=True
    )

    raw_keys = writes.select(*POINT_KEY).union(sensor_alerts(alerts).select(*POINT_KEY))
    slices = Slices.plan(
        explode_scan_directions(raw_keys, is_alert=False),
        ["sensor_id", "_block", "_way"],
        ["_at"],
    )
    return (
        slices.running(events, aggregates)
        .filter("_is_alert")
        .groupBy(*POINT_KEY)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .fillna(0, ["points", "flagged_points"])
        .withColumn("mean_voltage", F.try_divide("_voltage_sum", "_voltages"))
        .select(*POINT_KEY, "points", "flagged_points", "mean_voltage", "max_voltage")
    )
