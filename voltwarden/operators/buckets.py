"""Per-sensor aggregations over epoch-aligned time buckets.

Rows are aggregated into buckets before any window function runs, so the size of a sensor's window
partition is bounded by the time range, regardless of its row count.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from voltwarden.functions.labels import severity
from voltwarden.functions.numbers import is_finite
from voltwarden.functions.times import (
    MINUTE,
    bucket_start,
    to_epoch_micros,
    timestamp_literal,
    to_micros,
)
from voltwarden.operators.filters import filter_timestamp_range
from voltwarden.operators.ingest import with_event_time
from voltwarden.plans.parallelism import get_shuffle_partitions

# Bucket width for each chart zoom level, in minutes.
ZOOM_WIDTHS = (1, 15, 60, 360, 1440)
# Forward fill emits a row per sensor and bucket, so ranges with more buckets are rejected.
MAX_FILLED_BUCKETS = 1_000_000


def by_bucket(points: DataFrame, interval: timedelta) -> GroupedData:
    """Group by sensor and `bucket_start`."""
    start = bucket_start(F.col("event_time"), interval)
    return points.groupBy("sensor_id", start.alias("bucket_start"))


def bucket_mean(
    points: DataFrame, field: str = "voltage", interval: timedelta = MINUTE
) -> DataFrame:
    """Compute `mean_<field>` and the `points` count per bucket, using only finite values."""
    return by_bucket(points.filter(is_finite(F.col(field))), interval).agg(
        F.avg(field).alias(f"mean_{field}"), F.count("*").alias("points")
    )


def bucket_last(
    points: DataFrame, field: str = "alert_votes", interval: timedelta = MINUTE
) -> DataFrame:
    """Return the value of `field` from the latest point in each bucket."""
    return by_bucket(points, interval).agg(F.max_by(field, "event_time").alias(field))


def bucket_flags(
    points: DataFrame,
    interval: timedelta = MINUTE,
    flags: Sequence[str] = ("anomaly_iforest", "anomaly_svm"),
) -> DataFrame:
    """Return whether each flag is set on any point in a bucket. Empty buckets are omitted."""
    return by_bucket(points, interval).agg(
        *(F.bool_or(flag).alias(flag) for flag in flags)
    )


def bucket_rollup(points: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Compute mean voltage, last votes and flags in one pass. `seq` is the bucket's maximum."""
    return by_bucket(points, interval).agg(
        F.count("*").alias("points"),
        F.avg("voltage").alias("mean_voltage"),
        F.max_by("alert_votes", "event_time").alias("last_votes"),
        F.bool_or("anomaly_iforest").alias("anomaly_iforest"),
        F.bool_or("anomaly_svm").alias("anomaly_svm"),
        F.max("seq").alias("seq"),
    )


def baseline_trend(
    baseline: DataFrame, start: datetime, stop: datetime, interval: timedelta = MINUTE
) -> DataFrame:
    """Compute mean voltage and the `readings` count per sensor and bucket in [start, stop]."""
    readings = filter_timestamp_range(baseline, start, stop).filter(
        F.col("sensor_id").isNotNull()
    )
    trend = bucket_mean(with_event_time(readings), "voltage", interval)
    return trend.withColumnRenamed("points", "readings")


def series_summary(trend: DataFrame) -> DataFrame:
    """Compute the unweighted mean, maximum and minimum of each sensor's bucket means."""
    return trend.groupBy("sensor_id").agg(
        F.count("*").alias("minutes"),
        F.avg("mean_voltage").alias("mean_voltage"),
        F.max("mean_voltage").alias("max_voltage"),
        F.min("mean_voltage").alias("min_voltage"),
    )


def fill_previous(
    buckets: DataFrame, start: datetime, stop: datetime, interval: timedelta = MINUTE
) -> DataFrame:
    """Forward-fill each sensor's missing buckets in [start, stop).

    Values before a sensor's first bucket in the range are null. `is_filled` marks all added rows.
    Each bucket is exploded over the gap that follows it, so the dense grid is never shuffled.
    """
    width = to_micros(interval)
    first_idx = to_epoch_micros(start) // width
    last_idx = (to_epoch_micros(stop) - 1) // width
    if last_idx - first_idx >= MAX_FILLED_BUCKETS:
        raise ValueError(
            f"{last_idx - first_idx + 1:,} buckets per sensor; widen them or cut the range"
        )

    value_cols = [
        name for name in buckets.columns if name not in ("sensor_id", "bucket_start")
    ]
    source_idx = F.col("_own")
    filled_idx = F.col("_filled")
    window = Window.partitionBy("sensor_id").orderBy(source_idx)
    bucket_idx = F.call_function("div", F.unix_micros("bucket_start"), F.lit(width))
    spans = (
        # Pin the partition count: AQE would coalesce partitions based on their size before filling.
        buckets.repartition(get_shuffle_partitions(buckets.sparkSession), "sensor_id")
        .withColumn("_own", bucket_idx)
        .filter(source_idx.between(first_idx, last_idx))
        .withColumns(
            {
                "_from": F.when(
                    F.lag(source_idx).over(window).isNull(), first_idx
                ).otherwise(source_idx),
                "_to": F.coalesce(F.lead(source_idx).over(window) - 1, F.lit(last_idx)),
            }
        )
    )
    return spans.withColumn("_filled", F.explode(F.sequence("_from", "_to"))).select(
        "sensor_id",
        F.timestamp_micros(filled_idx * width).alias("bucket_start"),
        *(
            F.when(filled_idx >= source_idx, F.col(name)).alias(name)
            for name in value_cols
        ),
        (filled_idx != source_idx).alias("is_filled"),
    )


def severity_runs(timeline: DataFrame, stop: datetime) -> DataFrame:
    """Merge each sensor's buckets into runs of equal `alert_votes`; the last run ends at `stop`.

    A run lasts until the votes change, so the input does not need to be forward-filled.
    """
    votes = F.col("alert_votes")
    window = Window.partitionBy("sensor_id").orderBy("bucket_start")
    changes = timeline.withColumn("_before", F.lag(votes).over(window)).filter(
        ~votes.eqNullSafe(F.col("_before"))
    )
    return changes.select(
        "sensor_id",
        F.col("bucket_start").alias("run_start"),
        F.coalesce(F.lead("bucket_start").over(window), timestamp_literal(stop)).alias(
            "run_end"
        ),
        votes,
        severity(votes).alias("severity"),
    )


def zoom_rollups(points: DataFrame, widths: Sequence[int] = ZOOM_WIDTHS) -> DataFrame:
    """Compute rollups at each width in minutes from one pass of per-minute partial aggregates."""
    per_minute = by_bucket(points, MINUTE).agg(
        F.count("*").alias("points"),
        F.count("voltage").alias("voltages"),
        F.sum("voltage").alias("voltage_sum"),
        F.min("voltage").alias("min_voltage"),
        F.max("voltage").alias("max_voltage"),
        F.max_by("alert_votes", "event_time").alias("last_votes"),
        F.max("alert_votes").alias("max_votes"),
    )
    minute = F.col("_minute")
    start = minute - F.pmod(
        minute, F.col("width_minutes").cast("long") * to_micros(MINUTE)
    )
    return (
        per_minute.withColumn("_minute", F.unix_micros("bucket_start"))
        .withColumn("width_minutes", F.explode(F.lit(sorted(set(widths)))))
        .groupBy(
            "width_minutes",
            "sensor_id",
            F.timestamp_micros(start).alias("bucket_start"),
        )
        .agg(
            F.sum("points").alias("points"),
            F.try_divide(F.sum("voltage_sum"), F.sum("voltages")).alias("mean_voltage"),
            F.min("min_voltage").alias("min_voltage"),
            F.max("max_voltage").alias("max_voltage"),
            F.max_by("last_votes", minute).alias("last_votes"),
            F.max("max_votes").alias("max_votes"),
        )
    )


def activity_spans(df: DataFrame, gap: timedelta, **aggregates: Column) -> DataFrame:
    """Return the `first`, `last` and `previous` event times per sensor and bucket of width `gap`.

    `previous` is the last event time before the bucket. Inactivity longer than `gap` can only occur
    between buckets; `after_gap` marks the buckets that follow it, and each sensor's first bucket.
    """
    spans = by_bucket(df, gap).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
    )
    previous = F.lag("last").over(
        Window.partitionBy("sensor_id").orderBy("bucket_start")
    )
    inactivity_us = F.unix_micros("first") - F.unix_micros("previous")
    return spans.withColumn("previous", previous).withColumn(
        "after_gap", F.coalesce(inactivity_us > to_micros(gap), F.lit(True))
    )


def group_by_session(spans: DataFrame) -> GroupedData:
    """Group `activity_spans` output by sensor and session, identified by `started_at`."""
    window = Window.partitionBy("sensor_id").orderBy("bucket_start")
    started_at = F.max(F.when(F.col("after_gap"), F.col("first"))).over(window)
    return spans.withColumn("started_at", started_at).groupBy("sensor_id", "started_at")
