"""Health metrics for sensors and their feeds, separate from anomaly detection."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwarden.functions.labels import NORMAL
from voltwarden.functions.statistics import feature_rows, scale_of
from voltwarden.functions.times import (
    HOUR,
    MINUTE,
    bucket_start,
    timestamp_literal,
    to_micros,
)
from voltwarden.operators.buckets import activity_spans
from voltwarden.operators.buffers import dedup_readings
from voltwarden.operators.ingest import reading_rejection_reason
from voltwarden.plans.reuse import materialize
from voltwarden.plans.slices import Slices
from voltwarden.schemas import FAULT_STATUS, MEASUREMENTS

RANGE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14


def sensor_outages(
    readings: DataFrame, as_of: datetime, gap: timedelta = MINUTE
) -> DataFrame:
    """Find each sensor's outages longer than `gap`, including any still `ongoing` at `as_of`."""

    def build_gap_struct(start: Column, end: Column, ongoing: bool) -> Column:
        gap_us = F.unix_micros(end) - F.unix_micros(start)
        return F.struct(
            start.alias("gap_start"),
            end.alias("gap_end"),
            gap_us.alias("gap_us"),
            F.lit(ongoing).alias("ongoing"),
        )

    window = Window.partitionBy("sensor_id").orderBy("bucket_start")
    is_final = F.lead("first").over(window).isNull()
    spans = activity_spans(readings, gap).withColumn(
        "final", F.when(is_final, F.col("last"))
    )
    candidates = F.array(
        build_gap_struct(F.col("previous"), F.col("first"), ongoing=False),
        build_gap_struct(F.col("final"), timestamp_literal(as_of), ongoing=True),
    )
    return spans.select("sensor_id", F.inline(candidates)).filter(
        F.col("gap_us") > to_micros(gap)
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Find runs where a sensor's measurement is constant for at least `min_readings` event times.

    A stuck channel reports a plausible value, so the detectors do not flag it.
    """
    slices = Slices.plan(readings, ["sensor_id"], ["event_time"])
    runs = slices.runs(dedup_readings(readings), MEASUREMENTS, min_readings)
    renames = {
        "column": "feature",
        "first": "started_at",
        "last": "ended_at",
        "rows": "readings",
    }
    stuck_runs = runs.select("sensor_id", "column", "value", "first", "last", "rows")
    return stuck_runs.withColumnsRenamed(renames)


def feed_health(decoded: DataFrame) -> DataFrame:
    """Count invalid, duplicate, out-of-order and in-order messages per sensor, with maximum delay.

    Only the first arrival per event time counts as in or out of order, so messages are deduplicated
    before being sorted by arrival. Invalid messages are grouped under a null event time.
    """
    valid_time = F.when(reading_rejection_reason().isNull(), F.col("event_time"))
    per_timestamp = materialize(
        decoded.filter(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", valid_time.alias("time"))
        .agg(
            F.min("seq").alias("seq"),
            F.count("*").alias("copies"),
            F.max("arrived_at").alias("arrived_at"),
        )
    )
    ordered = Slices.plan(per_timestamp, ["sensor_id"], ["seq"]).running(
        per_timestamp, {"newest": (F.max, "time")}
    )
    is_valid = F.col("time").isNotNull()
    return ordered.groupBy("sensor_id").agg(
        F.sum("copies").alias("messages"),
        F.sum(F.when(is_valid, 0).otherwise(F.col("copies"))).alias("invalid"),
        F.sum(F.when(is_valid, F.col("copies") - 1).otherwise(0)).alias("repeated"),
        F.count_if(F.col("time") < F.col("newest")).alias("out_of_order"),
        F.count_if(F.col("time") == F.col("newest")).alias("in_order"),
        F.max(F.unix_micros("arrived_at") - F.unix_micros("time")).alias(
            "max_delay_us"
        ),
    )


def feed_traffic(decoded: DataFrame, late_after: timedelta = MINUTE) -> DataFrame:
    """Count total, invalid and late messages per minute of arrival time."""
    is_valid = reading_rejection_reason().isNull()
    delay = F.when(is_valid, F.unix_micros("arrived_at") - F.unix_micros("event_time"))
    per_minute = decoded.groupBy(F.window("arrived_at", "1 minute")).agg(
        F.count("*").alias("messages"),
        F.count_if(~is_valid).alias("invalid"),
        F.count_if(delay > to_micros(late_after)).alias("late"),
        F.max(delay).alias("max_delay_us"),
    )
    return per_minute.select(
        F.col("window.start").alias("minute_start"), *per_minute.columns[1:]
    )


def feature_drift(baseline: DataFrame, live: DataFrame) -> DataFrame:
    """Flag sensor features whose live mean drifted by more than one baseline standard deviation.

    Both inputs must be valid readings. Readings with a sensor-reported fault status are excluded.
    """

    def compute_stats(readings: DataFrame, prefix: str) -> DataFrame:
        healthy = readings.filter(~F.col("status").eqNullSafe(FAULT_STATUS))
        return healthy.groupBy("sensor_id").agg(
            F.count("*").alias(f"{prefix}_rows"),
            *(F.avg(name).alias(f"{prefix}_mean_{name}") for name in MEASUREMENTS),
            *(
                scale_of(F.col(name)).alias(f"{prefix}_scale_{name}")
                for name in MEASUREMENTS
            ),
        )

    statistics = ("live_mean", "baseline_mean", "baseline_scale")
    joined = compute_stats(live, "live").join(
        compute_stats(baseline, "baseline"), "sensor_id", "left"
    )
    drifted = F.abs(F.col("live_mean") - F.col("baseline_mean")) > F.col(
        "baseline_scale"
    )
    return (
        joined.select(
            "*",
            feature_rows(lambda name: {s: F.col(f"{s}_{name}") for s in statistics}),
        )
        .fillna(0, ["baseline_rows"])
        .withColumn("drifted", drifted)
        .select(
            "sensor_id", "feature", "live_rows", "baseline_rows", *statistics, "drifted"
        )
    )


def sensor_ranges(readings: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate each sensor's 1st, 50th and 99th percentiles to a rank error of 1 / `accuracy`."""
    quantiles = list(RANGE_QUANTILES.values())
    percentiles = readings.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        *(
            F.percentile_approx(name, quantiles, accuracy).alias(name)
            for name in MEASUREMENTS
        ),
    )
    per_feature = feature_rows(
        lambda name: {
            label: F.col(name)[idx] for idx, label in enumerate(RANGE_QUANTILES)
        }
    )
    ranges = percentiles.select("sensor_id", "readings", per_feature)
    return ranges.select("sensor_id", "feature", "readings", *RANGE_QUANTILES)


def reporting_sensors(writes: DataFrame) -> DataFrame:
    """Return exact write counts and approximate reporting and alerting sensor counts per hour."""

    def approx_count_sensors(condition: Column) -> Column:
        # Hash the id because the HLL sketch ignores empty strings, which are valid ids.
        sensor_hash = F.when(condition, F.xxhash64("sensor_id"))
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(sensor_hash, DISTINCT_SKETCH_BITS)
        )

    return (
        writes.filter(F.col("sensor_id").isNotNull())
        .groupBy(bucket_start(F.col("event_time"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("writes"),
            approx_count_sensors(F.lit(True)).alias("reporting_sensors"),
            approx_count_sensors(F.col("severity") != NORMAL).alias("alerting_sensors"),
        )
    )
