"""Training set preparation and minimum row count validation for the detectors."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwarden.functions.numbers import all_finite
from voltwarden.models.scaler import Scaler, scaler_statistics
from voltwarden.operators.ingest import training_rows, with_event_time
from voltwarden.plans.reuse import materialize, releasing_shuffles
from voltwarden.schemas import FAULT_STATUS, MEASUREMENTS, READING_COLUMNS

MIN_TRAINING_ROWS = 1000
SEED = 42


class NotEnoughDataError(ValueError):
    """Raised when the baseline has too few usable rows for training."""


def check_training_row_count(
    baseline: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Return one row with usable, unusable and fault row counts, and whether `min_rows` is met."""
    is_usable = all_finite(MEASUREMENTS)
    usable_count = F.count_if(is_usable)
    return baseline.agg(
        F.count("*").alias("total_rows"),
        usable_count.alias("training_rows"),
        (F.count("*") - usable_count).alias("unusable_rows"),
        F.count_if(is_usable & (F.col("status") == FAULT_STATUS)).alias("fault_rows"),
        (usable_count >= min_rows).alias("accepted"),
    )


def validate_and_fit_scaler(
    baseline: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> tuple[Scaler, int]:
    """Return the scaler and training row count, or raise `NotEnoughDataError` below `min_rows`."""
    statistics = scaler_statistics(training_rows(baseline)).toArrow()
    count = statistics["training_rows"][0].as_py() if statistics.num_rows else 0
    if count < max(min_rows, 1):
        raise NotEnoughDataError(
            f"training needs {min_rows:,} usable rows, but there are {count:,}"
        )
    return Scaler.from_table(statistics), count


@dataclass(frozen=True)
class TrainingSet:
    """Deduplicated training `rows`, the total `count` including duplicates, and the fitted scaler.

    Each distinct row is scored once and weighted by its number of occurrences, `copies`.
    """

    rows: DataFrame
    count: int
    scaler: Scaler

    def vectors(self) -> DataFrame:
        """Return standardised feature vectors `z`. Labels and ids are never used as features."""
        return self.rows.select("seq", "copies", self.scaler.vector().alias("z"))


def prepare_training_set(
    baseline: DataFrame, min_rows: int = MIN_TRAINING_ROWS, path: str | None = None
) -> TrainingSet:
    """Validate the baseline, fit the scaler and materialise deduplicated training rows at `path`."""
    scaler, count = validate_and_fit_scaler(baseline, min_rows)
    rows = with_event_time(training_rows(baseline))
    deduplicated = rows.groupBy(*READING_COLUMNS).agg(F.count("*").alias("copies"))
    with releasing_shuffles(baseline.sparkSession):
        return TrainingSet(materialize(deduplicated, path), count, scaler)


def sample_pool(vectors: DataFrame, fraction: Column | float, seed: int) -> DataFrame:
    """Sample about `fraction` of the rows without replacement, adding a random key `draw`.

    Rows are sampled in proportion to `copies`. Sampling uses a hash of `seq`, so it is
    deterministic across partitionings and task retries.
    """
    uniform = F.shiftrightunsigned(F.xxhash64("seq", F.lit(seed)), 11) / 2**53
    num_samples = F.floor(
        F.col("copies") * F.least(F.lit(fraction), F.lit(1.0)) + uniform
    )
    sampled = vectors.filter(num_samples > 0).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), num_samples))
    )
    return sampled.withColumn("draw", F.xxhash64("seq", "_copy", F.lit(seed))).drop(
        "copies", "_copy"
    )
