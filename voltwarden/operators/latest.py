"""Queries for the latest state of each sensor."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwarden.functions.labels import severity, status_level, substation_id
from voltwarden.functions.payloads import readout
from voltwarden.functions.times import format_time_of_day, timestamp_literal
from voltwarden.operators.filters import explode_substation_tabs
from voltwarden.operators.points import fill_defaults
from voltwarden.plans.picks import last_per_key

# Values displayed for an expected sensor that has not reported.
PLACEHOLDER = {"voltage": 220.0, "frequency": 50.0, "current": 5.0, "status": "OK"}


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest row by event time, then arrival order. Supports streaming."""
    return last_per_key(readings, ["sensor_id"], ["event_time", "seq"])


def last_values(
    points: DataFrame, fields: Sequence[str] = ("voltage", "current")
) -> DataFrame:
    """Return the latest non-null value per sensor and field, with its timestamp in `<field>_at`."""
    aggs = []
    for name in fields:
        value_time = F.when(F.col(name).isNotNull(), F.col("event_time"))
        aggs += [
            F.max_by(name, value_time).alias(name),
            F.max(value_time).alias(f"{name}_at"),
        ]
    return points.groupBy("sensor_id").agg(*aggs)


def current_severity(points: DataFrame) -> DataFrame:
    """Return the votes and severity of each sensor's latest (not necessarily most severe) point."""
    latest = points.groupBy("sensor_id").agg(
        F.max("event_time").alias("event_time"),
        F.max_by("alert_votes", "event_time").alias("alert_votes"),
    )
    return latest.withColumn("severity", severity(F.col("alert_votes")))


def fill_missing_sensors(
    latest: DataFrame, sensors: DataFrame, as_of: datetime
) -> DataFrame:
    """Add a placeholder row for each sensor in `sensors` that has no reading.

    Readings from unlisted sensors are kept. `is_placeholder` distinguishes placeholder values
    from real measurements.
    """
    expected_ids = sensors.select("sensor_id").distinct()
    is_placeholder = F.col("event_time").isNull()
    placeholder_values = {"event_time": timestamp_literal(as_of), **PLACEHOLDER}
    filled_cols = (
        F.when(is_placeholder, value).otherwise(F.col(name)).alias(name)
        for name, value in placeholder_values.items()
    )
    return (
        fill_defaults(latest)
        .join(expected_ids, "sensor_id", "full")
        .select("sensor_id", *filled_cols, is_placeholder.alias("is_placeholder"))
    )


def sensor_cards(latest: DataFrame) -> DataFrame:
    """Format each sensor's latest reading as a card, one per substation tab matching its ID."""
    return explode_substation_tabs(fill_defaults(latest)).select(
        "tab",
        "sensor_id",
        substation_id(F.col("tab")).alias("substation_id"),
        status_level(F.col("status")).alias("status_level"),
        format_time_of_day(F.col("event_time")).alias("clock"),
        readout().alias("readout"),
    )
