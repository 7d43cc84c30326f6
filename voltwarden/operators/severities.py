"""Summarize stored detector results by time in severity, voltage band and detector agreement."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltwarden.functions.labels import count_votes, severity, voltage_band
from voltwarden.functions.times import timestamp_literal
from voltwarden.operators.filters import filter_time_range
from voltwarden.operators.points import current_points
from voltwarden.plans.slices import Slices
from voltwarden.schemas import FLAGS


def severity_changes(points: DataFrame, slices: Slices) -> DataFrame:
    """Return each sensor's first point and any whose severity differs from `previous_severity`."""
    with_previous = slices.look_back(
        points, 1, lambda window: {"previous_severity": F.lag("severity").over(window)}
    )
    return with_previous.filter(
        ~F.col("severity").eqNullSafe(F.col("previous_severity"))
    )


def time_in_severity(writes: DataFrame, start: datetime, stop: datetime) -> DataFrame:
    """Compute the total duration, number of runs and longest run per sensor and severity.

    Each deduplicated point's severity lasts until the sensor's next point, or until `stop`.
    """
    in_range = filter_time_range(writes, start, stop)
    slices = Slices.plan(in_range, ["sensor_id"], ["event_time"])
    runs = slices.runs(current_points(in_range), ["severity"])
    duration = F.unix_micros(
        F.coalesce("next", timestamp_literal(stop))
    ) - F.unix_micros("first")
    return runs.groupBy("sensor_id", F.col("value").alias("severity")).agg(
        F.sum(duration).alias("duration_us"),
        F.count("*").alias("spells"),
        F.max(duration).alias("longest_us"),
    )


def voltage_band_counts(
    points: DataFrame, warning: float = 240.0, critical: float = 260.0
) -> DataFrame:
    """Count points by sensor, fixed voltage band and detector severity."""
    band = F.coalesce(
        voltage_band(F.col("voltage"), warning, critical), F.lit("UNKNOWN")
    )
    grouped = points.groupBy("sensor_id", band.alias("voltage_band"), "severity")
    return grouped.agg(F.count("*").alias("points"))


def detector_agreement(points: DataFrame) -> DataFrame:
    """Compute the count and fraction of each sensor's points per combination of detector flags."""
    combinations = points.groupBy("sensor_id", *FLAGS).agg(F.count("*").alias("points"))
    return combinations.select(
        "sensor_id",
        *FLAGS,
        count_votes().alias("alert_votes"),
        severity(count_votes()).alias("severity"),
        "points",
        (F.col("points") / F.sum("points").over(Window.partitionBy("sensor_id"))).alias(
            "share"
        ),
    )
