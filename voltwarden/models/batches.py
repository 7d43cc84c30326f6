"""Convert vectors between Spark columns and NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sums of this type are exact, so they do not depend on the order in which tasks finish.
_FIXED_POINT = "DECIMAL(38, 20)"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix, one row per non-null array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors) - vectors.null_count, -1)


def score_in_blocks(
    score_fn: Callable[[np.ndarray], np.ndarray], rows: np.ndarray, block_size: int
) -> np.ndarray:
    """Score rows in blocks so that intermediate arrays fit in the CPU cache."""
    with np.errstate(over="ignore", invalid="ignore"):
        return np.concatenate(
            [
                score_fn(rows[start : start + block_size])
                for start in range(0, len(rows), block_size)
            ]
        )


def score_column(
    score_fn: Callable[[np.ndarray], np.ndarray], vectors: Column
) -> Column:
    """Apply a model to a vector column in Arrow batches. Null vectors get null scores."""

    def model_score(batch: pa.Array) -> pa.Array:
        is_null = batch.is_null().to_numpy(zero_copy_only=False)
        scores = np.zeros(len(batch))
        if not is_null.all():
            scores[~is_null] = score_fn(to_matrix(batch))
        return pa.array(scores, mask=is_null)

    # Mark the UDF nondeterministic so the optimizer does not copy it into each filter on the score.
    return F.arrow_udf(model_score, "double").asNondeterministic()(vectors)


def to_vector_batch(vector: np.ndarray) -> pa.RecordBatch:
    """Convert a vector to a (position, value) record batch for `sum_vectors`."""
    return pa.record_batch(
        {"position": np.arange(len(vector)), "value": vector.astype(np.float64)}
    )


def partial_sum_batches(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate any number of vectors into two record batches for `sum_vectors`.

    The first 8 and the next 12 decimal places are summed exactly as whole numbers, so the total
    does not depend on how the vectors are partitioned. Large values are summed as doubles.
    """
    total = None
    for vector in vectors:
        is_small = np.abs(vector) < 1e6
        scaled = np.where(is_small, vector, 0.0) * 1e8
        high_digits = np.rint(scaled)
        parts = np.stack(
            [
                np.where(is_small, 0.0, vector),
                high_digits,
                np.rint((scaled - high_digits) * 1e12),
            ]
        )
        total = parts if total is None else total + parts
    if total is not None:
        large_sum, high_digits, low_digits = total
        yield to_vector_batch(large_sum + high_digits / 1e8)
        yield to_vector_batch(low_digits / 1e20)


def sum_vectors(df: DataFrame, partition_fn: Callable) -> np.ndarray:
    """Run `partition_fn` on each partition's Arrow batches and sum its `to_vector_batch` outputs.

    The aggregation shuffles by position, so one vector is collected regardless of the task count.
    Values too large for exact decimal sums are summed as doubles.
    """
    decimal_value = F.col("value").try_cast(_FIXED_POINT)
    exact_total = F.when(
        F.count(decimal_value) == F.count("*"), F.try_sum(decimal_value).cast("double")
    )
    total = F.coalesce(exact_total, F.sum("value"))
    sums = (
        df.mapInArrow(partition_fn, "position BIGINT, value DOUBLE")
        .groupBy("position")
        .agg(total.alias("total"))
        .toArrow()
    )
    return sums.sort_by("position")["total"].to_numpy()
