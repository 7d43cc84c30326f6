"""Deduplicate scored points and reshape them between wide, long and labelled series formats."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwarden.functions.labels import UNITS, severity, substation_label, metric_unit
from voltwarden.functions.numbers import finite_or_null, is_finite
from voltwarden.functions.times import to_epoch
from voltwarden.plans.picks import last_per_key
from voltwarden.schemas import MEASUREMENTS, POINT_KEY, SERIES_FIELDS, SERIES_NAME

# Defaults for missing values in client-facing output.
DEFAULTS = {
    "voltage": 0.0,
    "frequency": 0.0,
    "current": 0.0,
    "status": "OK",
    "correlated_log": "",
    "has_manual_correlation": 0,
}


def current_points(writes: DataFrame) -> DataFrame:
    """Return the latest write per sensor and event time, with non-finite measurements set to null.

    Writes without a sensor ID are dropped. Time and sensor filters are pushed down to the scan
    whether they are applied before or after this function.
    """
    valid_writes = writes.filter(F.col("sensor_id").isNotNull())
    # Recompute severity from the votes; aggregating the string would force a sort aggregate.
    latest = last_per_key(valid_writes.drop("severity"), POINT_KEY, ["seq"])
    return with_finite_measurements(latest).withColumn(
        "severity", severity(F.col("alert_votes"))
    )


def with_finite_measurements(points: DataFrame) -> DataFrame:
    """Replace NaN and infinite measurements with null."""
    return points.withColumns(
        {name: finite_or_null(F.col(name)) for name in MEASUREMENTS}
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill nulls in columns that have a default. Use for output only, never for model input."""
    fill_values = {
        name: default for name, default in DEFAULTS.items() if name in df.columns
    }
    return df.fillna(fill_values)


def pivot_fields(
    long_df: DataFrame,
    fields: Mapping[str, str] = SERIES_FIELDS,
    measurement: str = SERIES_NAME,
) -> DataFrame:
    """Pivot per-field writes into one wide row per sensor and event time.

    `fields` maps the selected field names to their types. The latest write is resolved per field,
    so a partial update preserves the other fields. Missing, non-finite and overflowing values
    become null.
    """
    writes = long_df.filter(
        (F.col("measurement") == measurement) & F.col("sensor_id").isNotNull()
    )
    latest_values = (
        F.max_by("value", F.when(F.col("field") == name, F.col("seq"))).alias(name)
        for name in fields
    )
    casts = {
        name: finite_or_null(F.col(name)).try_cast(dtype)
        for name, dtype in fields.items()
    }
    return writes.groupBy(*POINT_KEY).agg(*latest_values).withColumns(casts)


def metric_series(
    points: DataFrame, metrics: Sequence[str] = tuple(UNITS)
) -> DataFrame:
    """Unpivot to one labelled row per point and metric, for comparing series on one chart."""
    long_df = fill_defaults(points).unpivot(
        list(POINT_KEY), list(metrics), "metric", "value"
    )
    return long_df.select(
        *POINT_KEY,
        "metric",
        substation_label(F.col("sensor_id")).alias("label"),
        metric_unit(F.col("metric")).alias("unit"),
        to_epoch(F.col("event_time"), "ms").alias("epoch_ms"),
        "value",
    )


def combine_series(
    series: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Union DataFrames without deduplicating, storing each one's name in the `series` column."""
    labelled = (
        df.select(F.lit(name).alias("series"), *columns) for name, df in series.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), labelled)


def series_extent(
    points: DataFrame,
    metrics: Sequence[str] = MEASUREMENTS,
    pad_ratio: float = 0.15,
    flat_pad: float = 5.0,
) -> DataFrame:
    """Compute each metric's time span, value range and axis range, per sensor and fleet-wide.

    The axis is padded on each side by `pad_ratio` times the value range, or by `flat_pad` if the
    series is constant. Fleet rows are rolled up from the sensor rows and have an empty sensor ID.
    """
    long_df = points.unpivot(list(POINT_KEY), list(metrics), "metric", "value")
    bounds = {
        "first_time": (F.min, "event_time"),
        "last_time": (F.max, "event_time"),
        "min_value": (F.min, "value"),
        "max_value": (F.max, "value"),
    }
    per_sensor = (
        long_df.filter(is_finite(F.col("value")))
        .groupBy("metric", "sensor_id")
        .agg(*(agg_fn(source).alias(name) for name, (agg_fn, source) in bounds.items()))
    )
    with_fleet = per_sensor.groupingSets(
        [["metric", "sensor_id"], ["metric"]], "metric", "sensor_id"
    ).agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in bounds.items()))
    low, high = F.col("min_value"), F.col("max_value")
    padding = F.when(low == high, flat_pad).otherwise((high - low) * pad_ratio)
    return with_fleet.select(
        F.when(F.col("sensor_id").isNull(), "fleet").otherwise("sensor").alias("scope"),
        F.coalesce("sensor_id", F.lit("")).alias("sensor_id"),
        "metric",
        *bounds,
        (low - padding).alias("axis_min"),
        (high + padding).alias("axis_max"),
    )
