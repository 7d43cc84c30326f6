"""Feature standardisation: every detector receives readings as (measurement - mean) / scale."""

import logging
import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwarden.functions.numbers import all_finite
from voltwarden.functions.statistics import feature_rows, scale_of
from voltwarden.plans.parallelism import run_concurrently
from voltwarden.plans.reuse import computed
from voltwarden.schemas import MEASUREMENTS
from voltwarden.sources.inputs import create_small_df

log = logging.getLogger(__name__)

CLIPPED_STATISTICS_SCHEMA = "feature STRING, rounds INT, kept_rows BIGINT, dropped_rows BIGINT, mean DOUBLE, scale DOUBLE"


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each measurement, in the order of `MEASUREMENTS`."""

    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def from_table(cls, table: pa.Table) -> Self:
        """Load and validate a scaler from an Arrow table."""
        columns = table.sort_by("position").to_pydict()
        if tuple(columns["feature"]) != MEASUREMENTS:
            raise ValueError(
                f"a scaler's features must be {MEASUREMENTS}, in this order"
            )
        means = tuple(columns["mean"])
        scales = tuple(columns["scale"])
        if not all(map(math.isfinite, means + scales)) or min(scales) <= 0:
            raise ValueError("a scaler needs finite means and finite, positive scales")
        return cls(means, scales)

    def to_table(self) -> pa.Table:
        """Serialise to an Arrow table with one row per feature."""
        return pa.table(
            {
                "feature": MEASUREMENTS,
                "position": range(len(MEASUREMENTS)),
                "mean": self.means,
                "scale": self.scales,
            }
        )

    def rounded(self) -> Self:
        """Round to about a millionth of each scale, as further digits depend on summation order."""
        decimals = [6 - math.floor(math.log10(scale)) for scale in self.scales]
        means, scales = (
            tuple(map(round, xs, decimals)) for xs in (self.means, self.scales)
        )
        return type(self)(means, scales)

    def columns(self) -> dict[str, Column]:
        """Return a standardised column for each measurement."""
        return {
            name: (F.col(name) - mean) / scale
            for name, mean, scale in zip(MEASUREMENTS, self.means, self.scales)
        }

    def vector(self) -> Column:
        """Return the standardised measurements as one array column."""
        return F.array(*self.columns().values())

    def windows(self, sequences: np.ndarray) -> np.ndarray:
        """Reshape flat measurement sequences to (window, step, feature) and standardise them."""
        shape = (len(sequences), sequences.shape[1] // len(self.means), len(self.means))
        return (sequences.reshape(shape) - self.means) / self.scales


def standardize(readings: DataFrame, scaler: Scaler) -> DataFrame:
    """Add a `z_<measurement>` column for each measurement."""
    return readings.withColumns(
        {f"z_{name}": z for name, z in scaler.columns().items()}
    )


def scaler_statistics(df: DataFrame) -> DataFrame:
    """Compute each feature's position, count, mean and scale from a batch or streaming DataFrame.

    Empty input returns no rows. The scale is the population standard deviation (divides by n).
    MLlib's scaler divides by n - 1 and would produce different vectors.
    """
    stats = df.agg(
        F.count("*").alias("training_rows"),
        *(F.avg(name).alias(f"mean_{name}") for name in MEASUREMENTS),
        *(scale_of(F.col(name)).alias(f"scale_{name}") for name in MEASUREMENTS),
    )
    per_feature = feature_rows(
        lambda name: {
            "position": F.lit(MEASUREMENTS.index(name)),
            "training_rows": F.col("training_rows"),
            "mean": F.col(f"mean_{name}"),
            "scale": F.col(f"scale_{name}"),
        }
    )
    return stats.filter(F.col("training_rows") > 0).select(per_feature)


def fit_scaler(df: DataFrame) -> Scaler:
    """Fit a scaler in a single pass. All measurements must be finite."""
    return Scaler.from_table(scaler_statistics(df).toArrow())


def clipped_scaler_statistics(df: DataFrame, deviations: float = 4.0) -> DataFrame:
    """Compute each feature's mean and scale after sigma clipping to convergence.

    A value is an outlier if it is more than `deviations` standard deviations from the mean of the
    remaining values. Sensor values have low cardinality, so value counts are aggregated once and
    all later passes read only those counts.
    """
    spark = df.sparkSession
    counts = (
        df.unpivot([], list(MEASUREMENTS), "feature", "value")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("copies"))
    )
    with computed(counts):
        clip_jobs = (
            partial(_sigma_clip, counts, name, deviations) for name in MEASUREMENTS
        )
        stats = [] if counts.isEmpty() else run_concurrently(spark, *clip_jobs)
    return create_small_df(spark, stats, CLIPPED_STATISTICS_SCHEMA)


def drop_extreme_outliers(df: DataFrame, scales: float) -> DataFrame:
    """Keep rows whose features are all finite and have an absolute z-score of at most `scales`.

    Z-scores use the sigma-clipped mean and scale. Logs the number of outliers dropped.
    """
    finite_df = df.filter(all_finite(MEASUREMENTS))
    is_inlier = F.lit(True)
    for stats in clipped_scaler_statistics(finite_df).collect():
        is_inlier &= F.abs(F.col(stats.feature) - stats.mean) <= scales * stats.scale
    num_outliers, total = finite_df.agg(F.count_if(~is_inlier), F.count("*")).first()
    log.info(
        "leaving out %d of %d rows, which lie beyond %g scales",
        num_outliers,
        total,
        scales,
    )
    return finite_df.filter(is_inlier)


def _sigma_clip(counts: DataFrame, feature: str, deviations: float) -> tuple:
    """Sigma-clip one feature and return a row matching `CLIPPED_STATISTICS_SCHEMA`."""
    value, weight = F.col("value"), F.col("copies")

    def weighted_mean(expr: Column) -> Column:
        return F.sum(weight * expr) / F.sum(weight)

    df = inliers = counts.filter(F.col("feature") == feature)
    row_counts = []
    while True:
        row_count, low, high, mean = inliers.agg(
            F.sum(weight), F.min(value), F.max(value), weighted_mean(value)
        ).first()
        row_counts.append(row_count)
        summary = (feature, len(row_counts) - 1, row_count, row_counts[0] - row_count)
        if low == high:
            return *summary, low, 1.0
        scale = math.sqrt(inliers.agg(weighted_mean((value - mean) ** 2)).first()[0])
        if not max(high - mean, mean - low) > deviations * scale:
            return *summary, mean, scale
        inliers = df.filter(
            value.between(low, high) & (F.abs(value - mean) <= deviations * scale)
        )
