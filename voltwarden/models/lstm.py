"""LSTM autoencoder (Malhotra et al., 2016): anomalous windows have high reconstruction error.

Training hash-partitions the windows into evenly sized shards, which are materialized once. In each
epoch, every shard runs Adam from the same state, and weights and moments are averaged (McMahan et
al., 2017). A task processes many shards, a few at a time, and emits only the sum of their states.
"""

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce
from itertools import batched, chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwarden.functions.numbers import exceeds_threshold
from voltwarden.models.batches import (
    score_column,
    sum_vectors,
    partial_sum_batches,
    to_matrix,
)
from voltwarden.models.network import (
    AdamState,
    train_epoch_on_shards,
    errors,
    initialize_weights,
    progress_errors,
    unflatten_weights,
    flatten_weights,
    weight_shapes,
)
from voltwarden.models.scaler import Scaler
from voltwarden.models.training_set import SEED, NotEnoughDataError
from voltwarden.operators.sequences import WINDOW_SIZE, sliding_sequences
from voltwarden.plans.ranks import number_at_rank, percentile, text_at_rank
from voltwarden.plans.reuse import (
    cached,
    materialize,
    releasing_shuffles,
    scratch_folder,
)
from voltwarden.schemas import MEASUREMENTS, POINT_KEY

log = logging.getLogger(__name__)

# Maximum tasks per core in an epoch, since each task's state has to be shuffled.
TASKS_PER_CORE = 4
# Shards a task trains in lockstep. Larger values save few NumPy calls and add CPU cache pressure.
SHARDS_IN_STEP = 5
# Approximate number of shards sorted per task when partitioning the windows.
SHARDS_PER_SORT = 16
# Windows are several times larger in a shuffle than in storage, so they are sharded in waves.
MAX_WAVES = 6
# Up to this limit, each shard gets its own file so that scans can split them evenly.
MAX_SHARD_FILES = 4096
# Spark balances a scan evenly only up to about 30 small files per core. Beyond that it adds tasks,
# leaving most cores waiting on stragglers, so shards are read in several smaller scans.
SCANNED_SHARDS_PER_CORE = 24
MAX_SCANS = 16


@dataclass(frozen=True)
class LstmSettings:
    """Autoencoder architecture and training settings. `validation` is the held-out fraction.

    A fixed `threshold` suits only some scalers: pure noise has an error of 0.8. If `flagged_share`
    is set, the threshold is instead the error exceeded by that fraction of validation windows.

    A shard holds up to about `steps_per_average` batches, regardless of data or cluster size.
    Larger values make more progress per epoch but run on fewer tasks.
    """

    window: int = WINDOW_SIZE
    hidden: int = 32
    threshold: float = 0.75
    flagged_share: float | None = None
    epochs: int = 10
    batch_size: int = 32
    steps_per_average: int = 256
    learning_rate: float = 0.001
    validation: float = 0.1
    seed: int = SEED


class EpochMetrics(NamedTuple):
    """Mean reconstruction errors after an epoch; epoch 0 refers to the initial weights."""

    epoch: int
    training_error: float
    validation_error: float


@dataclass(frozen=True, eq=False)
class Autoencoder:
    """An autoencoder with flattened weights. Flags windows whose error exceeds `threshold`.

    `steps_per_average` and `history` describe the training run that produced the weights.
    """

    weights: np.ndarray
    hidden: int
    window: int = WINDOW_SIZE
    threshold: float = 0.75
    steps_per_average: int | None = None
    history: tuple[EpochMetrics, ...] = ()

    @classmethod
    def fresh(cls, settings: LstmSettings) -> Self:
        """Create an untrained model."""
        weights = initialize_weights(len(MEASUREMENTS), settings.hidden, settings.seed)
        return cls(
            flatten_weights(weights),
            settings.hidden,
            settings.window,
            settings.threshold,
        )

    @classmethod
    def from_table(
        cls, table: pa.Table, history: Iterable = (), **settings: float
    ) -> Self:
        """Load and validate a model from its storage format."""
        arrays = {
            row["name"]: np.array(row["weights"], float).reshape(row["shape"])
            for row in table.to_pylist()
        }
        hidden_size = len(arrays.get("dense_kernel", ()))
        shapes = {name: array.shape for name, array in arrays.items()}
        if (
            shapes != weight_shapes(len(MEASUREMENTS), hidden_size)
            or len(arrays) != table.num_rows
        ):
            raise ValueError(
                "an autoencoder's arrays are missing, repeated or of the wrong shape"
            )
        weights = flatten_weights(arrays)
        if not np.isfinite(weights).all():
            raise ValueError("an autoencoder's weights must be finite")
        return cls(
            weights,
            hidden_size,
            history=tuple(map(EpochMetrics._make, history)),
            **settings,
        )

    def to_table(self) -> pa.Table:
        """Return the storage format: one row per weight array, flattened in row-major order."""
        arrays = unflatten_weights(self.weights, len(MEASUREMENTS), self.hidden)
        return pa.Table.from_pylist(
            [
                {"name": name, "shape": array.shape, "weights": array.ravel()}
                for name, array in arrays.items()
            ]
        )

    def errors(self, sequences: np.ndarray, scaler: Scaler) -> np.ndarray:
        """Return each window's mean absolute reconstruction error, in standardized units."""
        return errors(self.weights, self.hidden, scaler.windows(sequences))

    def error(self, sequence: Column, scaler: Scaler) -> Column:
        """Apply `errors` to a column of windows."""
        return score_column(partial(self.errors, scaler=scaler), sequence)


def score_lstm(
    windows_df: DataFrame, model: Autoencoder | None, scaler: Scaler
) -> DataFrame:
    """Add `error` and `anomaly_lstm`, set to null and false if the model or window is missing."""
    if model is None:
        default_columns = {
            "error": F.lit(None).cast("double"),
            "anomaly_lstm": F.lit(False),
        }
        return windows_df.withColumns(default_columns)
    scored_df = windows_df.withColumn("error", model.error(F.col("sequence"), scaler))
    return scored_df.withColumn(
        "anomaly_lstm", exceeds_threshold(F.col("error"), model.threshold)
    )


def mean_baseline_error(
    sequence: Column, scaler: Scaler, window: int = WINDOW_SIZE
) -> Column:
    """Return the error of always predicting the mean, the baseline a trained model must beat."""
    statistics = list(zip(scaler.means, scaler.scales)) * window
    abs_errors = (
        F.abs(sequence[i] - mean) / scale for i, (mean, scale) in enumerate(statistics)
    )
    return sum(abs_errors, F.lit(0.0)) / len(statistics)


@dataclass(frozen=True)
class WindowSet:
    """Materialized windows with a `held_out` flag, plus the training and validation row counts."""

    windows: DataFrame
    training: int
    validation: int


def prepare_windows(
    readings_df: DataFrame,
    settings: LstmSettings = LstmSettings(),
    path: str | None = None,
) -> WindowSet:
    """Materialize windows of valid readings at `path` and hold out the latest for validation.

    Holds out the last `validation` fraction, rounded up, ordered by end time and then by sensor.
    """
    sequences_df = sliding_sequences(readings_df, settings.window)
    with releasing_shuffles(readings_df.sparkSession):
        windows_df = materialize(sequences_df.select(*POINT_KEY, "sequence"), path)
    event_micros = F.unix_micros("event_time")
    n_windows, *bounds = windows_df.agg(
        F.count("*"), F.min(event_micros), F.max(event_micros)
    ).first()
    n_validation = math.ceil(Fraction(str(settings.validation)) * n_windows)
    n_training = n_windows - n_validation
    if n_training == 0:
        raise NotEnoughDataError(
            f"no window of {settings.window} readings is left to train on"
        )
    if n_validation == 0:
        return WindowSet(
            windows_df.withColumn("held_out", F.lit(False)), n_training, n_validation
        )

    cutoff = number_at_rank(
        windows_df.select(event_micros.alias("time")), "time", n_training, bounds=bounds
    )
    is_held_out = event_micros >= cutoff.value
    if cutoff.below < n_training:
        tied_df = windows_df.filter(event_micros == cutoff.value)
        cutoff_sensor = text_at_rank(tied_df, "sensor_id", n_training - cutoff.below)
        is_held_out &= (event_micros > cutoff.value) | (
            F.col("sensor_id") >= cutoff_sensor
        )
    return WindowSet(
        windows_df.withColumn("held_out", is_held_out), n_training, n_validation
    )


def fit_lstm_autoencoder(
    data: WindowSet,
    scaler: Scaler,
    settings: LstmSettings = LstmSettings(),
    start: Autoencoder | None = None,
    remeasure: bool = False,
) -> Autoencoder:
    """Train from scratch or warm-start from `start`, logging and recording each epoch's errors.

    By default, the training error is the running mean over the epoch, which adds no cost. With
    `remeasure`, it is evaluated on the epoch's final weights, at one extra forward pass per epoch,
    and the errors of the initial weights are also reported.

    The initial and final weights are evaluated in double precision, matching how saved models
    score. Intermediate weights are evaluated in single precision, as the next epoch uses them.
    """
    model = start or Autoencoder.fresh(settings)
    state = AdamState.at(model.weights)
    history = []
    running_error = None
    spark = data.windows.sparkSession
    with releasing_shuffles(spark), scratch_folder(spark, "shards") as scratch_dir:
        shards_df = _materialize_shards(data, settings, scratch_dir)
        # Each pass evaluates the previous epoch's weights, so the final weights need an extra pass.
        for epoch in range(settings.epochs + 1):
            window_counts = (data.training, data.validation)
            task = _EpochTask(
                epoch, model, state, scaler, settings, *window_counts, remeasure
            )
            sums = sum_vectors(shards_df, task.run)
            training_error = sums[0] if remeasure else running_error
            if training_error is not None:
                history.append(
                    EpochMetrics(epoch, float(training_error), float(sums[1]))
                )
                log.info(
                    "epoch %d: training error %.6f, validation error %.6f", *history[-1]
                )
            running_error = sums[2]
            if task.trains:
                state = AdamState.from_vector(sums[3:])
                model = replace(model, weights=state.weights)
    if settings.flagged_share is not None:
        model = replace(
            model,
            threshold=_calibrate_threshold(model, data, scaler, settings.flagged_share),
        )
    return replace(
        model, steps_per_average=settings.steps_per_average, history=tuple(history)
    )


def _calibrate_threshold(
    model: Autoencoder, data: WindowSet, scaler: Scaler, flagged_share: float
) -> float:
    if data.validation == 0:
        raise ValueError("a threshold can only be set from held-out windows")
    error = F.nanvl(model.error(F.col("sequence"), scaler), F.lit(0.0)).alias("error")
    with cached(data.windows.filter("held_out").select(error)) as validation_errors_df:
        return percentile(
            validation_errors_df, "error", 1 - flagged_share, data.validation
        )


def _materialize_shards(
    data: WindowSet, settings: LstmSettings, folder: str
) -> DataFrame:
    """Materialize one row per shard under `folder`. Hash partitioning makes reruns reproducible."""
    spark = data.windows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_shards = math.ceil(
        data.training / (settings.steps_per_average * settings.batch_size)
    )
    hashed_df = data.windows.withColumn(
        "_draw", F.xxhash64(*POINT_KEY, F.lit(settings.seed))
    )
    sharded_df = hashed_df.withColumn("_shard", F.pmod("_draw", F.lit(n_shards)))
    write_options = {
        "parquet.block.row.count.limit": 1,
        "maxRecordsPerFile": math.ceil(n_shards / MAX_SHARD_FILES),
    }
    n_waves = min(math.ceil(n_shards / (n_cores * SHARDS_PER_SORT)), MAX_WAVES)
    n_tasks = max(
        min(n_cores, n_shards), math.ceil(n_shards / (n_waves * SHARDS_PER_SORT))
    )
    n_scans = _scan_count(n_shards, n_cores)
    # Shards can share a file only if they belong to the same task and scan.
    scan_key = (
        F.col("number") if n_shards <= MAX_SHARD_FILES else F.spark_partition_id()
    )
    for wave in range(n_waves):
        wave_df = sharded_df.filter(F.col("_shard") % n_waves == wave).repartition(
            n_tasks, "_shard"
        )
        serialized_df = wave_df.groupBy("_shard").applyInArrow(
            _serialize_shard, "number BIGINT, shard BINARY"
        )
        output_df = serialized_df.select("shard", (scan_key % n_scans).alias("scan"))
        output_df.write.options(**write_options).partitionBy("scan").parquet(
            folder, "append"
        )
    stored_df = spark.read.schema("shard BINARY, scan INT").parquet(folder)
    scan_dfs = (
        stored_df.filter(F.col("scan") == scan).select("shard")
        for scan in range(n_scans)
    )
    return reduce(DataFrame.union, scan_dfs).coalesce(TASKS_PER_CORE * n_cores)


def _scan_count(n_shards: int, n_cores: int) -> int:
    """Return a scan count whose partitions (one per core per scan) divide evenly among tasks."""
    min_scans = min(
        math.ceil(n_shards / (n_cores * SCANNED_SHARDS_PER_CORE)), MAX_SCANS
    )
    return (
        min_scans
        if min_scans <= TASKS_PER_CORE
        else min_scans + -min_scans % TASKS_PER_CORE
    )


def _serialize_shard(shard: pa.Table) -> pa.Table:
    """Return the shard number and its windows, sorted by hash, as one compressed Parquet blob."""
    sorted_shard = shard.sort_by(
        [(name, "ascending") for name in ("_draw", *POINT_KEY)]
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        sorted_shard.select(["held_out", "sequence"]), sink, compression="zstd"
    )
    return pa.table(
        {"number": shard["_shard"][:1], "shard": [sink.getvalue().to_pybytes()]}
    )


def _deserialize_shard(packed: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a shard into its training and validation sequences."""
    shard = pq.ParquetFile(pa.BufferReader(packed)).read(use_threads=False)
    sequences = to_matrix(shard["sequence"])
    is_held_out = shard["held_out"].to_numpy()
    return sequences[~is_held_out], sequences[is_held_out]


@dataclass(frozen=True)
class _EpochTask:
    """Evaluates and trains on one partition's shards, starting from the weights after `epoch`."""

    epoch: int
    model: Autoencoder
    state: AdamState
    scaler: Scaler
    settings: LstmSettings
    training_total: int
    validation_total: int
    remeasures: bool

    @property
    def trains(self) -> bool:
        """Whether this pass trains another epoch."""
        return self.epoch < self.settings.epochs

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the partial sum of the shards' weighted contributions."""
        buffers = (blob.as_buffer() for batch in batches for blob in batch["shard"])
        shard_groups = batched(map(_deserialize_shard, buffers), SHARDS_IN_STEP)
        return partial_sum_batches(chain.from_iterable(map(self._shares, shard_groups)))

    def _shares(
        self, shards: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        """Yield each shard's contribution to three mean errors and, if training, to the next state.

        The errors are the training and validation errors of the incoming weights, followed by the
        running training error.
        """
        empty_results = [(np.zeros(0), 0.0)] * len(shards)
        results = (
            self._train([training for training, _ in shards])
            if self.trains
            else empty_results
        )
        for (training, validation), (state, running_error_sum) in zip(shards, results):
            error_contributions = [
                (
                    self._error_sum(training) / self.training_total
                    if self.remeasures
                    else 0.0
                ),
                self._error_sum(validation) / max(self.validation_total, 1),
                running_error_sum / self.training_total,
            ]
            yield np.concatenate(
                [error_contributions, state * (len(training) / self.training_total)]
            )

    def _train(self, shards: Sequence[np.ndarray]) -> list[tuple[np.ndarray, float]]:
        model, settings = self.model, self.settings
        seed = [settings.seed, self.epoch]
        shuffled = (
            np.random.default_rng(seed).permutation(sequences) for sequences in shards
        )
        # Use the rounded scaler for reproducibility: training amplifies tiny input differences.
        windows = list(map(self.scaler.rounded().windows, shuffled))
        results = train_epoch_on_shards(
            self.state,
            model.hidden,
            windows,
            settings.batch_size,
            settings.learning_rate,
        )
        return [(state.to_vector(), error_sum) for state, error_sum in results]

    def _error_sum(self, sequences: np.ndarray) -> float:
        if not len(sequences):
            return 0.0
        error_fn = progress_errors if self.epoch and self.trains else errors
        return error_fn(
            self.model.weights, self.model.hidden, self.scaler.windows(sequences)
        ).sum()
