"""Alert table rows, and the views and notifications derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwarden.functions.labels import NORMAL, severity_level
from voltwarden.functions.numbers import round_metric
from voltwarden.functions.payloads import PUSH_TITLE, push_body
from voltwarden.functions.times import format_iso_timestamp
from voltwarden.operators.filters import explode_substation_tabs
from voltwarden.plans.lanes import join_lookup
from voltwarden.plans.picks import top
from voltwarden.plans.slices import Slices
from voltwarden.schemas import ALERT_COLUMNS, ALERT_VALUES, NOTE_SENSOR_ID, POINT_KEY

PANEL_ROWS = 20
PUSH_TOPIC = "grid_alerts"

_MIN_SORT_KEY = -(2**63)


def extract_alerts(scored: DataFrame) -> DataFrame:
    """Convert scored readings that are not NORMAL to alert table rows, keeping `seq`."""
    note = F.col("correlated_log") if "correlated_log" in scored.columns else F.lit("")
    value_cols = (
        F.col(source).alias(target) for source, target in ALERT_VALUES.items()
    )
    return scored.filter(F.col("severity") != NORMAL).select(
        "seq", *POINT_KEY, *value_cols, "severity", note.alias("correlated_log")
    )


def notes_as_alerts(notes: DataFrame) -> DataFrame:
    """Convert operator notes to alert table rows without measurements or severity."""
    return notes.select(
        "seq",
        F.lit(NOTE_SENSOR_ID).alias("sensor_id"),
        "event_time",
        F.col("log_message").alias("correlated_log"),
    )


def sensor_alerts(alerts: DataFrame) -> DataFrame:
    """Return sensor alerts with a non-null event time, excluding operator notes."""
    return alerts.filter(
        (F.col("sensor_id") != NOTE_SENSOR_ID) & F.col("event_time").isNotNull()
    )


def operator_notes(alerts: DataFrame) -> DataFrame:
    """Return operator notes with a non-null event time and text."""
    notes = alerts.filter(F.col("sensor_id") == NOTE_SENSOR_ID)
    return notes.filter(
        F.col("event_time").isNotNull() & F.col("correlated_log").isNotNull()
    )


def alert_log(alerts: DataFrame) -> DataFrame:
    """Return all rows with an ISO timestamp and a `position` rank (1 + count of newer rows).

    Null event times rank first. Ranks come from a running sum of row counts per timestamp, so no
    single task has to process the whole table or a skewed timestamp.
    """
    keyed = alerts.withColumn(
        "_age", F.coalesce(-F.unix_micros("event_time"), F.lit(_MIN_SORT_KEY))
    )
    per_timestamp = keyed.groupBy("_age").agg(F.count("*").alias("_rows"))
    cumulative = Slices.plan(keyed, [], ["_age"]).running(
        per_timestamp, {"_through": (F.sum, "_rows")}
    )
    positions = cumulative.select(
        "_age", (F.col("_through") - F.col("_rows") + 1).alias("position")
    )
    return (
        join_lookup(keyed, positions, "_age", spread_by=["sensor_id", "voltage_val"])
        .withColumn("event_time", format_iso_timestamp(F.col("event_time")))
        .select("position", *ALERT_COLUMNS)
    )


def recent_anomalies(alerts: DataFrame, limit: int = PANEL_ROWS) -> DataFrame:
    """Return the latest sensor alerts, with voltage rounded to two decimal places."""
    tiebreakers = map(
        F.asc_nulls_last, ("sensor_id", "severity", "voltage_val", "correlated_log")
    )
    return top(
        sensor_alerts(alerts), [F.desc("event_time"), *tiebreakers], limit
    ).select(
        "position",
        "event_time",
        "sensor_id",
        "severity",
        round_metric(F.col("voltage_val")).alias("voltage"),
        F.col("correlated_log").alias("operator_note"),
    )


def operator_annotations(alerts: DataFrame, limit: int = PANEL_ROWS) -> DataFrame:
    """Return the latest operator notes as chart annotations."""
    latest_notes = top(
        operator_notes(alerts), [F.desc("event_time"), F.asc("correlated_log")], limit
    )
    return latest_notes.select(
        "position",
        F.col("event_time").alias("time"),
        F.col("correlated_log").alias("text"),
        F.lit("operator").alias("tags"),
    )


def alert_tabs(alerts: DataFrame) -> DataFrame:
    """Return one row per alert and substation tab matching its sensor id, with `severity_level`."""
    level = severity_level(F.col("severity")).alias("severity_level")
    return explode_substation_tabs(alerts).select(
        "tab", *POINT_KEY, "voltage_val", "curr_val", "severity", level
    )


def notification_outbox(
    requests: DataFrame, message_col: str = "message", topic: str = PUSH_TOPIC
) -> DataFrame:
    """Add the push notification `topic`, `title` and `body` for each row's sensor and severity."""
    body = push_body(F.col("sensor_id"), F.col("severity"), F.col(message_col))
    return requests.withColumns(
        {"topic": F.lit(topic), "title": F.lit(PUSH_TITLE), "body": body}
    )


def distinct_alert_rows(alerts: DataFrame) -> DataFrame:
    """Deduplicate identical alert rows, recording the number of occurrences in `copies`."""
    return alerts.groupBy(*ALERT_COLUMNS).agg(F.count("*").alias("copies"))
