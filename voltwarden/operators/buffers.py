"""Deduplicate readings, merge live readings with history, and keep the latest per sensor."""

from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwarden.functions.times import MINUTE
from voltwarden.operators.filters import filter_time_range
from voltwarden.plans.picks import first_per_key, last_per_key, top_per_key
from voltwarden.schemas import MEASUREMENTS, POINT_KEY

CHART_POINTS = 500
BUFFER_DURATION = 15 * MINUTE
BUFFER_POINTS = 1000


def dedup_readings(
    readings: DataFrame, *extra_aggs: Column, keep: Literal["first", "last"] = "last"
) -> DataFrame:
    """Keep the first or last arrival per sensor and event time, plus any extra aggregates."""
    dedup_fn = {"first": first_per_key, "last": last_per_key}[keep]
    return dedup_fn(readings, POINT_KEY, ["seq"], *extra_aggs)


def unseen_readings(live: DataFrame, history: DataFrame) -> DataFrame:
    """Return live rows with no match in `history` on sensor and event time."""
    history_keys = history.select(*POINT_KEY).distinct()
    # Joining on microseconds gives the join its own shuffles, which AQE can split when a heavily
    # duplicated reading causes skew. AQE cannot split the shuffle from `distinct`.
    history_keys = history_keys.select(
        F.col("sensor_id").alias("_id"), F.unix_micros("event_time").alias("_at")
    )
    join_condition = [
        F.col("sensor_id") == F.col("_id"),
        F.unix_micros("event_time") == F.col("_at"),
    ]
    return live.join(history_keys, join_condition, "left_anti")


def merge_history_live(history: DataFrame, live: DataFrame) -> DataFrame:
    """Merge on sensor and event time, preferring the whole history row to the first live arrival.

    `history` must be unique on that key. `origin` records the source of each row.
    """
    values = F.struct(*MEASUREMENTS)
    history_points = history.select(*POINT_KEY, values.alias("_stored"))
    live_points = dedup_readings(live, keep="first").select(
        *POINT_KEY, values.alias("_live")
    )
    origin = F.when(F.col("_stored").isNull(), "live").otherwise("history")
    return (
        history_points.join(live_points, list(POINT_KEY), "full")
        .withColumn("_shown", F.coalesce("_stored", "_live"))
        .select(*POINT_KEY, "_shown.*", origin.alias("origin"))
    )


def latest_n_per_sensor(readings: DataFrame, n: int = CHART_POINTS) -> DataFrame:
    """Return each sensor's latest `n` rows, with `position` 1 for the latest. `seq` breaks ties."""
    order = [F.desc(name) for name in ("event_time", "seq") if name in readings.columns]
    return top_per_key(readings, ["sensor_id"], order, n)


def chart_buffer(points: DataFrame, cap: int = CHART_POINTS) -> DataFrame:
    """Return each sensor's latest `cap` points for plotting, with `position` 1 for the oldest."""
    buffer_size = F.max("position").over(Window.partitionBy("sensor_id"))
    return latest_n_per_sensor(points, cap).withColumn(
        "position", buffer_size - F.col("position") + 1
    )


def rolling_buffer(
    readings: DataFrame,
    as_of: datetime,
    duration: timedelta = BUFFER_DURATION,
    cap: int = BUFFER_POINTS,
) -> DataFrame:
    """Build each sensor's chart buffer from the last write per event time, at most `duration` old.

    Readings later than `as_of` are kept to tolerate sensor clock skew.
    """
    return chart_buffer(
        dedup_readings(filter_time_range(readings, as_of - duration)), cap
    )
