"""Historical queries served to clients."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwarden.functions.labels import UNITS
from voltwarden.functions.times import HOUR, MINUTE, format_iso_timestamp
from voltwarden.operators.filters import (
    filter_by_sensor,
    filter_timestamp_range,
    filter_trailing_window,
)
from voltwarden.operators.points import current_points, fill_defaults, pivot_fields
from voltwarden.plans.picks import top
from voltwarden.plans.slices import Slices
from voltwarden.schemas import MEASUREMENTS


def recent_history(
    baseline: DataFrame, as_of: datetime, hours: float = 24, limit: int = 1000
) -> DataFrame:
    """Return the latest baseline rows from the last `hours` across all sensors, as stored."""
    recent = filter_timestamp_range(baseline, as_of - hours * HOUR)
    latest = top(recent, [F.desc("timestamp"), F.desc("seq")], limit)
    return latest.select("position", "sensor_id", "timestamp", *MEASUREMENTS, "status")


def sensor_history(
    metrics: DataFrame, sensor_id: str, as_of: datetime, minutes: float = 60
) -> DataFrame:
    """Return one sensor's measurements from the last `minutes`, oldest first.

    Missing measurements default to 0.0. `metrics` contains the writes to a time-series store, in
    long format (one row per field) or wide format (one row per point).
    """
    writes = filter_trailing_window(
        filter_by_sensor(metrics, sensor_id), minutes * MINUTE, as_of
    )
    points = (
        pivot_fields(writes) if "field" in metrics.columns else current_points(writes)
    )
    filled = fill_defaults(points).select(
        "sensor_id", "event_time", *UNITS, F.lit(1).alias("_row")
    )
    slices = Slices.plan(writes, ["sensor_id"], ["event_time"])
    return slices.running(filled, {"position": (F.sum, "_row")}).select(
        "position",
        format_iso_timestamp(F.col("event_time"), "+00:00").alias("time"),
        *UNITS
    )
