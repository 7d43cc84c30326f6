"""Filters by time, sensor and substation. All of them support predicate pushdown."""

from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwarden.functions.labels import SUBSTATIONS
from voltwarden.functions.times import (
    timestamp_literal,
    is_valid_timestamp,
    to_epoch,
    utc_date,
)

Closed = Literal["left", "both"]


def filter_time_range(
    df: DataFrame,
    start: datetime,
    stop: datetime | None = None,
    closed: Closed = "left",
) -> DataFrame:
    """Return rows with `event_time` from `start` up to an optional `stop`.

    `stop` is inclusive only if `closed` is "both".
    """
    if closed not in ("left", "both"):
        raise ValueError(f"closed must be 'left' or 'both', not {closed!r}")
    event_time = F.col("event_time")
    in_range = event_time >= timestamp_literal(start)
    if stop is not None:
        in_range &= (
            (event_time <= timestamp_literal(stop))
            if closed == "both"
            else (event_time < timestamp_literal(stop))
        )
    return _prune_date_partitions(df, start, stop).filter(in_range)


def filter_trailing_window(
    df: DataFrame, duration: timedelta, as_of: datetime, closed: Closed = "left"
) -> DataFrame:
    """Return rows in the trailing window of length `duration` ending at `as_of`."""
    return filter_time_range(df, as_of - duration, as_of, closed)


def filter_timestamp_range(
    df: DataFrame, start: datetime, stop: datetime | None = None
) -> DataFrame:
    """Return rows with a valid epoch-second `timestamp` in [start, stop]. `stop` is optional."""
    seconds = F.col("timestamp")
    in_range = is_valid_timestamp(seconds) & (
        seconds >= to_epoch(timestamp_literal(start))
    )
    if stop is not None:
        in_range &= seconds <= to_epoch(timestamp_literal(stop))
    return _prune_date_partitions(df, start, stop).filter(in_range)


def _prune_date_partitions(
    df: DataFrame, start: datetime, stop: datetime | None
) -> DataFrame:
    """Filter on `event_date`, if the column exists, to enable partition pruning."""
    if "event_date" not in df.columns:
        return df
    df = df.filter(F.col("event_date") >= utc_date(timestamp_literal(start)))
    return (
        df
        if stop is None
        else df.filter(F.col("event_date") <= utc_date(timestamp_literal(stop)))
    )


def filter_by_sensor(df: DataFrame, sensor_id: str) -> DataFrame:
    """Return one sensor's rows. The id is compared as a literal and never parsed as SQL."""
    return df.filter(F.col("sensor_id") == F.lit(sensor_id))


def filter_by_substation(df: DataFrame, token: str) -> DataFrame:
    """Return rows whose sensor id contains `token` (case-sensitive)."""
    return df.filter(F.col("sensor_id").contains(token))


def explode_substation_tabs(df: DataFrame) -> DataFrame:
    """Emit a row per matching `tab`, like `filter_by_substation` for all substations in one scan."""
    tabs = F.explode(F.lit(list(SUBSTATIONS))).alias("tab")
    return df.select(tabs, "*").filter(F.col("sensor_id").contains(F.col("tab")))
