"""One-class SVM (Schölkopf et al., 2001): a smooth decision boundary around normal readings.

The exact solution keeps a fraction nu of all rows as support vectors, so the model would grow
with the data. This implementation uses a Nyström approximation with a fixed number of landmarks
(Williams and Seeger, 2001). Their weights minimise the SVM objective over all rows using Newton's
method in the primal (Chapelle, 2007): each pass over the table computes the gradient and Hessian
for one step.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwarden.models.batches import (
    score_in_blocks,
    score_column,
    sum_vectors,
    to_matrix,
    to_vector_batch,
)
from voltwarden.models.scaler import Scaler
from voltwarden.models.training_set import SEED, TrainingSet, sample_pool
from voltwarden.plans.ranks import number_at_rank
from voltwarden.plans.reuse import cached
from voltwarden.schemas import MEASUREMENTS

log = logging.getLogger(__name__)

# Landmarks are added until the kernel approximation's mean squared error is below this value.
LANDMARK_TOLERANCE = 1e-4
# Number of high-residual rows sampled as landmark candidates in each pass over the table.
CANDIDATES_PER_PASS = 32
# Newton's method needs second derivatives, so the hinge loss is smoothed over these half-widths.
# The warm start goes from widest to narrowest; the full fit uses the narrowest.
HINGE_WIDTHS = (0.1, 0.02, 0.004, 0.001)
# Stop when the predicted decrease in the objective is below this value.
OBJECTIVE_TOLERANCE = 1e-7
# Margin between the offset and the training score that sets it, so rounding cannot flip a flag.
OFFSET_MARGIN = 1e-12


@dataclass(frozen=True)
class SvmSettings:
    """SVM hyperparameters. `nu` is the target fraction of training rows flagged as anomalies.

    Landmarks and weights are initialised on a sample of about `start_rows` rows, then refined on
    the full table. A warning is logged if `max_landmarks` or `max_passes` stops the fit early.
    """

    nu: float = 0.01
    gamma: float = 0.1
    max_landmarks: int = 192
    max_passes: int = 12
    start_rows: int = 16_384
    seed: int = SEED


@dataclass(frozen=True, eq=False)
class OneClassSvm:
    """A fitted SVM: the `alphas`-weighted sum of kernels at the `landmarks`, minus `offset`."""

    landmarks: np.ndarray
    alphas: np.ndarray
    gamma: float = 0.1
    offset: float = 0.5

    @classmethod
    def from_table(cls, table: pa.Table, **settings: float) -> Self:
        """Deserialise and validate a model from an Arrow table."""
        columns = table.sort_by("landmark_id").to_pydict()
        landmarks = np.array(columns["vector"], float)
        alphas = np.array(columns["alpha"], float)
        is_finite = np.isfinite(landmarks).all() and np.isfinite(alphas).all()
        if landmarks.shape[1:] != (len(MEASUREMENTS),) or not is_finite:
            raise ValueError(
                "an SVM needs finite weights, and one finite value per feature"
            )
        return cls(landmarks, alphas, **settings)

    def to_table(self) -> pa.Table:
        """Serialise the model to an Arrow table with one row per landmark."""
        ids = np.arange(len(self.alphas))
        return pa.table(
            {"landmark_id": ids, "vector": list(self.landmarks), "alpha": self.alphas}
        )

    def decision(self, z: np.ndarray) -> np.ndarray:
        """Return the decision value for each vector, positive inside the boundary."""

        def kernel_sum(block: np.ndarray) -> np.ndarray:
            # Avoid matmul: it can round identical rows differently depending on block position.
            return (_kernel(block, self.landmarks, self.gamma) * self.alphas).sum(
                axis=1
            )

        return score_in_blocks(kernel_sum, z, 128) - self.offset


def score_one_class_svm(
    readings: DataFrame, svm: OneClassSvm, scaler: Scaler
) -> DataFrame:
    """Score the readings, adding the `decision` and `anomaly_svm` columns."""
    scored = readings.withColumn(
        "decision", score_column(svm.decision, scaler.vector())
    )
    return scored.withColumn("anomaly_svm", F.col("decision") <= 0)


def fit_one_class_svm(
    training: TrainingSet, settings: SvmSettings = SvmSettings()
) -> OneClassSvm:
    """Fit the SVM on all training rows and calibrate its offset to flag a fraction nu of them."""
    vectors = training.vectors()
    sampled = sample_pool(vectors, settings.start_rows / training.count, settings.seed)
    pool = to_matrix(sampled.toArrow()["z"])
    pool = pool[np.lexsort(pool.T)]
    initial_landmark = pool[
        [np.abs(pool - np.median(pool, axis=0)).sum(axis=1).argmin()]
    ]
    landmarks = _add_landmarks(
        initial_landmark, pool, settings.gamma, 2 * settings.max_landmarks // 3
    )
    landmarks = _add_landmarks_from_table(landmarks, training, settings)
    gram = _kernel(landmarks, landmarks, settings.gamma)
    weights = _warm_start_weights(
        _kernel(pool, landmarks, settings.gamma), gram, settings.nu
    )

    row_weight = 1 / (settings.nu * training.count)

    def compute_total_loss(trial_weights: np.ndarray) -> np.ndarray:
        def compute_partition_loss(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + len(trial_weights) + len(trial_weights) ** 2)
            for batch in batches:
                z = to_matrix(batch["z"])
                kernel = score_in_blocks(
                    lambda block: _kernel(block, landmarks, settings.gamma), z, 128
                )
                copies = batch["copies"].to_numpy()
                total += _hinge_loss(
                    kernel, copies * row_weight, trial_weights, HINGE_WIDTHS[-1]
                )
            yield to_vector_batch(total)

        return sum_vectors(vectors.select("z", "copies"), compute_partition_loss)

    weights, converged = _minimise(
        compute_total_loss, gram, weights, settings.max_passes
    )
    if not converged:
        log.warning(
            "the SVM was still improving after max_passes = %d", settings.max_passes
        )
    svm = OneClassSvm(landmarks, weights[:-1], settings.gamma, offset=0.0)
    return replace(svm, offset=_calibrate_offset(svm, training, settings.nu))


def _calibrate_offset(svm: OneClassSvm, training: TrainingSet, nu: float) -> float:
    """Return the offset that flags as close to a fraction nu of the training rows as ties allow."""
    score = score_column(svm.decision, F.col("z")).alias("value")
    bound = float(np.abs(svm.alphas).sum()) + 1
    target_count = nu * training.count
    with cached(training.vectors().select(score, "copies")) as scores:
        rank = min(int(target_count), training.count - 1)
        cutoff = number_at_rank(
            scores, "value", rank, weight="copies", bounds=(-bound, bound)
        )
    include_ties = (
        cutoff.below + cutoff.equal - target_count <= target_count - cutoff.below
    )
    return cutoff.value + (OFFSET_MARGIN if include_ties else -OFFSET_MARGIN)


def _kernel(z: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    squared_distance = np.zeros((len(z), len(landmarks)))
    for values, centres in zip(z.T, np.ascontiguousarray(landmarks.T)):
        squared_distance += np.square(values[:, None] - centres)
    # Clip the exponent: below this the kernel is effectively 0 and `exp` becomes slow.
    return np.exp(np.maximum(-gamma * squared_distance, -100.0))


def _add_landmarks(
    landmarks: np.ndarray, candidates: np.ndarray, gamma: float, limit: int
) -> np.ndarray:
    """Greedily add the candidates with the largest residuals as landmarks (pivoted Cholesky)."""
    vectors = np.vstack([landmarks, candidates])
    pivots = list(range(len(landmarks)))
    factors = np.zeros((max(limit, len(landmarks)), len(vectors)))
    residuals = np.ones(len(vectors))
    for step, pivot in enumerate(pivots):
        kernel = _kernel(vectors[[pivot]], vectors, gamma)[0]
        approximation = factors[:step, pivot] @ factors[:step]
        factors[step] = (kernel - approximation) / np.sqrt(residuals[pivot])
        residuals -= np.square(factors[step])
        if step + 1 == len(pivots) < limit and residuals.max() >= LANDMARK_TOLERANCE:
            pivots.append(int(residuals.argmax()))
    return vectors[pivots]


def _add_landmarks_from_table(
    landmarks: np.ndarray, training: TrainingSet, settings: SvmSettings
) -> np.ndarray:
    """Add landmarks sampled from the full training table, weighted by residual."""
    while True:
        mean_error, candidates = _sample_by_residual(landmarks, training, settings)
        if mean_error < LANDMARK_TOLERANCE:
            return landmarks
        extended = _add_landmarks(
            landmarks, candidates, settings.gamma, settings.max_landmarks
        )
        if len(extended) == len(landmarks):
            limit = settings.max_landmarks
            log.warning(
                "max_landmarks = %d leaves a mean kernel error of %.2g",
                limit,
                mean_error,
            )
            return landmarks
        landmarks = extended


def _sample_by_residual(
    landmarks: np.ndarray, training: TrainingSet, settings: SvmSettings
) -> tuple[float, np.ndarray]:
    """Return the MSE contribution of rows outside the tolerance, and a weighted sample of them."""
    whitening = np.linalg.inv(
        np.linalg.cholesky(_kernel(landmarks, landmarks, settings.gamma))
    ).T

    def compute_residuals(z: np.ndarray) -> np.ndarray:
        return 1 - np.square(_kernel(z, landmarks, settings.gamma) @ whitening).sum(
            axis=1
        )

    error = score_column(
        lambda z: score_in_blocks(compute_residuals, z, 128), F.col("z")
    )
    weight = F.col("error") * F.col("copies")
    random_key = F.shiftrightunsigned(
        F.xxhash64("seq", F.lit(settings.seed), F.lit(len(landmarks))), 11
    )
    vectors = training.vectors().withColumn("error", error)
    with cached(
        vectors.filter(F.col("error") >= LANDMARK_TOLERANCE)
    ) as high_residual_rows:
        mean_error = (
            high_residual_rows.agg(F.sum(weight)).first()[0] or 0.0
        ) / training.count
        if mean_error < LANDMARK_TOLERANCE:
            return mean_error, landmarks[:0]
        sampled = high_residual_rows.orderBy(random_key / weight).limit(
            CANDIDATES_PER_PASS
        )
        return mean_error, to_matrix(sampled.toArrow()["z"])


def _warm_start_weights(
    pool_kernel: np.ndarray, gram: np.ndarray, nu: float
) -> np.ndarray:
    """Fit initial weights on the sample pool, so the full table needs only a few passes."""
    row_weights = np.full(len(pool_kernel), 1 / (nu * len(pool_kernel)))
    weights = np.zeros(len(gram) + 1)
    for width in HINGE_WIDTHS:
        weights, _ = _minimise(
            lambda trial_weights, width=width: _hinge_loss(
                pool_kernel, row_weights, trial_weights, width
            ),
            gram,
            weights,
            max_evaluations=60,
        )
    return weights


def _hinge_loss(
    kernel: np.ndarray, row_weights: np.ndarray, weights: np.ndarray, width: float
) -> np.ndarray:
    """Return the smoothed hinge loss, gradient and Hessian as one vector, summable across batches.

    `weights` holds the alphas followed by the offset. Rows well inside the boundary contribute 0.
    """
    violation = weights[-1] - kernel @ weights[:-1]
    is_active = violation > -width
    violation = violation[is_active]
    row_weights = row_weights[is_active]
    jacobian = np.column_stack([-kernel[is_active], np.ones(len(violation))])
    slope = np.minimum((violation + width) / (2 * width), 1.0)
    is_quadratic = violation < width
    loss = np.where(is_quadratic, width * slope**2, violation)
    quadratic_rows = jacobian[is_quadratic]
    hessian = (
        quadratic_rows.T * (row_weights[is_quadratic] / (2 * width))
    ) @ quadratic_rows
    gradient = (row_weights * slope) @ jacobian
    return np.concatenate([[row_weights @ loss], gradient, hessian.ravel()])


def _minimise(
    loss_fn: Callable[[np.ndarray], np.ndarray],
    gram: np.ndarray,
    weights: np.ndarray,
    max_evaluations: int,
) -> tuple[np.ndarray, bool]:
    """Minimise alpha'K alpha / 2 - offset + loss by Newton's method with backtracking line search.

    Return the weights and whether they converged within `max_evaluations`.
    """
    size = len(weights)
    penalty = np.pad(gram, (0, 1))
    offset_basis = np.eye(size)[-1]
    best_objective, trial_weights = np.inf, weights
    for _ in range(max_evaluations):
        terms = loss_fn(trial_weights)
        objective = (
            terms[0] + trial_weights @ penalty @ trial_weights / 2 - trial_weights[-1]
        )
        if not objective < best_objective:
            trial_weights = weights + (trial_weights - weights) / 3
            continue
        best_objective, weights = objective, trial_weights
        gradient = terms[1 : size + 1] + penalty @ weights - offset_basis
        hessian = (
            terms[size + 1 :].reshape(size, size) + penalty + np.diag(offset_basis)
        )
        step = np.linalg.solve(hessian, -gradient)
        if -gradient @ step / 2 < OBJECTIVE_TOLERANCE:
            return weights, True
        trial_weights = weights + step
    return weights, False
