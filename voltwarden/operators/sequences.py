"""Sliding windows of consecutive readings, used as input to the sequence detector.

Each window covers a single sensor and is attached to its last reading. `sequence` contains the
features of all its readings, oldest first, and `window_start` is the earliest event time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from voltwarden.operators.buffers import dedup_readings
from voltwarden.plans.slices import Slices
from voltwarden.schemas import MEASUREMENTS

WINDOW_SIZE = 10


def feature_vector(columns: Sequence[str] = MEASUREMENTS) -> Column:
    """Combine the columns into an array of doubles, in the given order."""
    return F.array(*(F.col(name).cast("double") for name in columns))


def assemble_features(
    df: DataFrame, columns: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Add the feature vector as `features`."""
    return df.withColumn("features", feature_vector(columns))


def with_windows(
    readings: DataFrame,
    slices: Slices,
    size: int = WINDOW_SIZE,
    *,
    skip: str | None = None,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
) -> DataFrame:
    """Add the sliding window ending at each reading; `sequence` is null without a full window.

    Rows where the boolean column named by `skip` is true are excluded from all windows. For each
    boolean column in `any_of`, `any_<column>` indicates whether it is true for any reading in the
    window. For each column in `all_of`, `all_<column>` is an array of the window's values.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        def get_lags(name: str) -> list[Column]:
            return [
                F.lag(name, offset).over(window) for offset in reversed(range(size))
            ]

        return {
            "window_start": F.lag("event_time", size - 1).over(window),
            "sequence": F.concat(*get_lags("features")),
            **{
                f"any_{name}": F.greatest(*get_lags(name), F.lit(False))
                for name in any_of
            },
            **{f"all_{name}": F.array(*get_lags(name)) for name in all_of},
        }

    keys = [skip] if skip else []
    df = slices.look_back(
        assemble_features(readings), size - 1, build_window_columns, among=keys
    )
    if skip:
        df = df.withColumn("sequence", F.when(~F.col(skip), F.col("sequence")))
    return df.drop("features")


def sliding_sequences(
    readings: DataFrame, size: int = WINDOW_SIZE, any_of: Sequence[str] = ()
) -> DataFrame:
    """Return one row per full sliding window over valid readings ordered by event time.

    Readings are first deduplicated by sensor and event time, keeping the latest arrival.
    """
    slices = Slices.plan(readings, ["sensor_id"], ["event_time"])
    windows = with_windows(dedup_readings(readings), slices, size, any_of=any_of)
    return windows.filter(F.col("window_start").isNotNull())


def attach_windows(
    readings: DataFrame, size: int = WINDOW_SIZE, all_of: Sequence[str] = ()
) -> DataFrame:
    """Add the same windows as `sliding_sequences` without dropping any readings.

    `seq` must be unique. Superseded readings and those with a null sensor ID or event time are
    excluded from all windows. The input is sampled first, so it should be a materialized table.
    """

    def is_excluded(window: WindowSpec) -> Column:
        has_null_key = F.col("sensor_id").isNull() | F.col("event_time").isNull()
        return has_null_key | F.lead("event_time").over(window).eqNullSafe(
            F.col("event_time")
        )

    def add_windows(df: DataFrame, plan: Slices) -> DataFrame:
        window = Window.partitionBy(*plan.key).orderBy(*plan.order)
        flagged = df.withColumn("_left_out", is_excluded(window))
        return with_windows(flagged, plan, size, skip="_left_out", all_of=all_of).drop(
            "_left_out"
        )

    slices = Slices.plan(readings, ["sensor_id"], ["event_time", "seq"])
    return slices.apply(readings, size - 1, is_excluded, add_windows)
