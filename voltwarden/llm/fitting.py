"""Shared classifier training utilities: bounded sampling of labelled rows and an L-BFGS solver."""

import warnings
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwarden.llm.batches import lengths_to_offsets, sanitize_text
from voltwarden.llm.staging import doc_id

LBFGS_HISTORY_SIZE = 8
MAX_ITERATIONS = 500
MAX_LINE_SEARCH_STEPS = 40


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size of a training sample, plus its sampling seed."""

    rows: int = 8000
    text_bytes: int = 16 * 2**20
    seed: int = 0


def hash_to_uniform(key: Column | str, seed: int) -> Column:
    """Hash a key and seed to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / 2**53


def sample_within_limits(
    df: DataFrame, text_col: str, limits: SampleLimits
) -> DataFrame:
    """Select the rows with the lowest `draw` within `limits`, repartitioned across all cores."""
    num_bytes = F.octet_length(text_col)
    candidates_df = (
        df.filter(num_bytes <= limits.text_bytes)
        .orderBy("draw", text_col)
        .limit(limits.rows)
    )
    running_window = Window.orderBy("draw", text_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample_df = candidates_df.withColumn(
        "fits", F.sum(num_bytes).over(running_window) <= limits.text_bytes
    ).filter("fits")
    return sample_df.drop("fits").repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )


def collect_labelled_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    num_classes: int,
    features: Column,
    limits: SampleLimits,
) -> pa.RecordBatch:
    """Collect a stratified sample of documents whose `label` is 0 to `num_classes` - 1.

    Rows are in seeded random order and contain `label`, `weight` and the fields of `features`, a
    struct computed from `text` on the executors. Each class has an equal quota, and `weight`
    restores the original class proportions. A document with multiple labels takes the highest;
    null labels and ids are dropped.
    """
    label = F.col("label").cast("int")
    valid_df = labels_df.filter(
        label.between(0, num_classes - 1) & F.isnotnull("doc_id")
    )
    doc_labels_df = valid_df.groupBy(doc_id()).agg(F.max(label).alias("label"))
    counts = dict(doc_labels_df.groupBy("label").count().collect())
    fractions = [
        min(1.0, limits.rows / max(1, len(counts) * counts.get(n, 0)))
        for n in range(num_classes)
    ]
    fraction = F.lit(fractions)[F.col("label")]
    weighted_df = doc_labels_df.withColumns(
        {
            "draw": hash_to_uniform("doc_id", limits.seed) / fraction,
            "weight": 1 / fraction,
        }
    )
    candidates_df = (
        weighted_df.filter(F.col("draw") < 1).orderBy("draw").limit(limits.rows)
    )
    texts_df = docs_df.select(doc_id(), "text").join(
        F.broadcast(candidates_df), "doc_id"
    )
    sample_df = sample_within_limits(
        texts_df.withColumn("text", sanitize_text()), "text", limits
    )
    features_df = sample_df.withColumn("features", features)
    table = (
        features_df.select("draw", "label", "weight", "features.*")
        .toArrow()
        .sort_by("draw")
    )
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def normalise_weights(sample: pa.RecordBatch) -> np.ndarray:
    """Return the sample weights, scaled to a mean of one."""
    weights = sample["weight"].to_numpy()
    return weights / weights.mean() if len(weights) else weights


@dataclass(frozen=True)
class SparseRowMatrix:
    """A row-major sparse matrix; `sizes` holds the number of non-zero entries in each row."""

    columns: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        sums = np.zeros(len(self.sizes))
        is_nonempty = self.sizes > 0
        terms = weights.take(self.columns)
        terms *= self.values
        sums[is_nonempty] = np.add.reduceat(
            terms, lengths_to_offsets(self.sizes)[:-1][is_nonempty]
        )
        return sums

    def transposed_times(self, weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transpose by a vector with one entry per row."""
        terms = np.repeat(weights, self.sizes)
        terms *= self.values
        return np.bincount(self.columns, terms, num_columns)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS to convergence on an objective that returns its value and gradient."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(MAX_LINE_SEARCH_STEPS):
            new_value, new_gradient = objective(point + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            return point
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        converged = value - new_value <= tolerance * max(1.0, abs(value))
        point = point + step
        value = new_value
        gradient = new_gradient
        if converged:
            return point
    warnings.warn(
        f"the fit was still improving after {MAX_ITERATIONS} steps", stacklevel=2
    )
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ result / (step @ gradient_diff))
        result -= alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    result *= step @ gradient_diff / (gradient_diff @ gradient_diff)
    for step, gradient_diff in history:
        result += (
            alphas.pop() - gradient_diff @ result / (step @ gradient_diff)
        ) * step
    return result
