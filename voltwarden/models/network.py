"""The arithmetic of the LSTM autoencoder on one batch of windows, as tasks run it.

An encoder reads the window, a decoder reads the encoder's last output once per step, and a linear
layer turns each decoder output into a reading. Gates are sigmoid, and ReLU stands in for tanh.

Batches are small, so time goes into NumPy calls rather than into arithmetic. Hence the working
form of the weights: one flat vector with a matrix per layer, whose columns take the layer's last
output, its input and a constant 1, and whose rows are ordered and signed so that a step needs
few calls. Arrays are laid out as (step, unit, window) and are reused from batch to batch.
Several models can train in step, with their windows side by side, so that each call serves all.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple, Self

import numpy as np

# Stored gates run input, forget, candidate, output. Working gates run output, input, forget,
# candidate, with the three sigmoid ones negated.
_GATE_ORDER = [3, 0, 1, 2]
_GATE_SIGNS = np.array([-1.0, -1.0, -1.0, 1.0])[:, None, None]

# Adam's decay rates and stabiliser (Kingma and Ba, 2015).
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-7
# ReLU cells are unbounded, so one fault in a batch could otherwise wreck the weights.
MAX_GRADIENT_NORM = 1.0
# The largest standardised value of a window that has to be scaled down to give a gradient.
MAX_RESCALED_VALUE = 1e4
# A greater error may outweigh many others in a mean, which its rounding would then spoil.
MAX_SINGLE_PRECISION_ERROR = 10.0
# As many windows are scored at once as fill so many bytes with one value each.
SCORING_ROW_BYTES = 1536


def weight_shapes(features: int, hidden: int) -> dict[str, tuple[int, ...]]:
    """The name and shape of each stored array of weights."""
    return {
        "encoder_kernel": (features, 4 * hidden),
        "encoder_recurrent": (hidden, 4 * hidden),
        "encoder_bias": (4 * hidden,),
        "decoder_kernel": (hidden, 4 * hidden),
        "decoder_recurrent": (hidden, 4 * hidden),
        "decoder_bias": (4 * hidden,),
        "dense_kernel": (hidden, features),
        "dense_bias": (features,),
    }


def initialize_weights(features: int, hidden: int, seed: int) -> dict[str, np.ndarray]:
    """Glorot-uniform kernels, orthogonal recurrent weights, and a bias of 1 on the forget gates."""
    random = np.random.default_rng(seed)
    weights = {
        name: np.zeros(shape) for name, shape in weight_shapes(features, hidden).items()
    }
    for name, array in weights.items():
        if name.endswith("kernel"):
            array[:] = random.uniform(-1, 1, array.shape) * math.sqrt(
                6 / sum(array.shape)
            )
        elif name.endswith("recurrent"):
            array[:] = np.linalg.qr(random.normal(size=array.T.shape)).Q.T
        elif name != "dense_bias":
            array[hidden : 2 * hidden] = 1.0
    return weights


def flatten_weights(weights: Mapping[str, np.ndarray]) -> np.ndarray:
    """The stored arrays as one flat vector."""
    parts = []
    for layer in ("encoder", "decoder"):
        matrix = np.vstack(
            [weights[f"{layer}_{part}"] for part in ("recurrent", "kernel", "bias")]
        )
        parts.append(matrix.T.reshape(4, -1, len(matrix))[_GATE_ORDER] * _GATE_SIGNS)
    parts.append(np.vstack([weights["dense_kernel"], weights["dense_bias"]]).T)
    return np.concatenate([part.ravel() for part in parts])


def unflatten_weights(
    flat: np.ndarray, features: int, hidden: int
) -> dict[str, np.ndarray]:
    """The inverse of `to_working_form`."""
    *layers, dense = _weight_matrices(flat, features, hidden)
    arrays = []
    for layer in layers:
        gates = (layer.reshape(4, hidden, -1) * _GATE_SIGNS)[np.argsort(_GATE_ORDER)]
        matrix = gates.reshape(layer.shape).T
        arrays += [matrix[hidden:-1], matrix[:hidden], matrix[-1]]
    return dict(
        zip(weight_shapes(features, hidden), [*arrays, dense.T[:-1], dense.T[-1]])
    )


def _weight_matrices(flat: np.ndarray, features: int, hidden: int) -> list[np.ndarray]:
    ends = np.cumsum(
        [4 * hidden * (hidden + inputs + 1) for inputs in (features, hidden)]
    )
    rows = (4 * hidden, 4 * hidden, features)
    parts = np.split(flat, ends, axis=-1)
    return [
        part.reshape(*flat.shape[:-1], count, -1) for part, count in zip(parts, rows)
    ]


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Zeros that start on a cache line, so that no vector instruction straddles two."""
    size = math.prod(shape) * dtype.itemsize
    memory = np.zeros(size + 64, np.uint8)
    start = -memory.ctypes.data % 64
    return memory[start : start + size].view(dtype).reshape(shape)


def _to_aligned_float32(array: np.ndarray) -> np.ndarray:
    copy = _aligned_zeros(array.shape, np.dtype(np.float32))
    copy[:] = array
    return copy


def _reshape_by_model(array: np.ndarray, models: int) -> np.ndarray:
    """A (..., unit, window) array viewed as (..., model, unit, window of that model)."""
    return array.reshape(*array.shape[:-1], models, -1).swapaxes(-3, -2)


class _Layer:
    """One LSTM layer of each of a stack of models, and their working memory."""

    def __init__(self, matrix: np.ndarray, steps: int, width: int) -> None:
        models, rows, columns = matrix.shape
        hidden = rows // 4

        def zeros(*shape: int) -> np.ndarray:
            return _aligned_zeros((*shape, models * width), matrix.dtype)

        self.matrix, self.hidden = matrix, hidden
        seen = zeros(steps + 1, columns)
        seen[:, -1] = 1
        # Per step: the four gates, which their gradient later replaces, and what the input and the
        # forget gate let through.
        gates = zeros(steps, 4, hidden)
        passed = zeros(steps, 2, hidden)
        self._seen = _reshape_by_model(seen, models)
        self._totals = _reshape_by_model(gates.reshape(steps, rows, -1), models)
        self.inputs, self.outputs = (
            self._seen[:-1, :, hidden:-1],
            self._seen[1:, :, :hidden],
        )
        self._d_outputs = zeros(steps, hidden)
        self._d_carried = zeros(hidden)
        self.d_outputs = _reshape_by_model(self._d_outputs, models)
        self._ones, self._slopes = zeros(2, 3, hidden)
        self._ones[:] = 1
        self._zeros, self._cell, self._spare = zeros(3, hidden)
        self._is_open = np.zeros(self._cell.shape, bool)
        self._product = _aligned_zeros((rows, columns), matrix.dtype)
        self._steps = [
            (seen_then, total, four[:3], *four, *two, output)
            for seen_then, total, four, two, output in zip(
                self._seen, self._totals, gates, passed, seen[1:, :hidden]
            )
        ]
        self._factors = [
            list(zip(self._totals[:, model], self._seen[:, model].mT))
            for model in range(models)
        ]

    def forward(self) -> None:
        """Compute `outputs` from `inputs`."""
        matrix = self.matrix
        ones = self._ones
        zeros = self._zeros
        cell = self._cell
        cell.fill(0)
        for (
            seen,
            total,
            sigmoids,
            emit,
            admit,
            forget,
            candidate,
            new,
            kept,
            output,
        ) in self._steps:
            np.matmul(matrix, seen, total)
            np.add(np.exp(sigmoids, sigmoids), ones, sigmoids)
            np.divide(ones, sigmoids, sigmoids)
            np.maximum(candidate, zeros, out=candidate)
            np.add(
                np.multiply(admit, candidate, new),
                np.multiply(forget, cell, kept),
                cell,
            )
            # A cell only ever adds non-negative terms, so the ReLU on its way out changes nothing.
            np.multiply(emit, cell, output)

    def backward(self, d_matrix: np.ndarray, *, last_only: bool = False) -> np.ndarray:
        """Back-propagate `d_outputs`. Fill `d_matrix`, and return the gradient of the gates."""
        multiply = np.multiply
        d_cell = self._cell
        spare = self._spare
        of_emit, of_admit, of_forget = slopes = self._slopes
        recurrent = np.ascontiguousarray(self.matrix[..., : self.hidden].mT)
        d_output = self._d_outputs[-1]
        d_carried = _reshape_by_model(self._d_carried, len(recurrent))
        d_cell.fill(0)
        for step in reversed(range(len(self._steps))):
            _, total, sigmoids, emit, admit, forget, candidate, new, kept, out = (
                self._steps[step]
            )
            d_cell += multiply(d_output, emit, spare)
            multiply(d_cell, forget, spare)
            np.subtract(sigmoids, self._ones, slopes)
            candidate[...] = np.greater(candidate, self._zeros, self._is_open)
            multiply(multiply(candidate, admit, candidate), d_cell, candidate)
            multiply(multiply(of_emit, out, of_emit), d_output, emit)
            multiply(multiply(of_admit, new, of_admit), d_cell, admit)
            multiply(multiply(of_forget, kept, of_forget), d_cell, forget)
            d_cell, spare = spare, d_cell
            if step:
                np.matmul(recurrent, total, d_carried)
                d_output = self._d_carried
                if not last_only:
                    d_output += self._d_outputs[step - 1]
        for d_own, (first, *later) in zip(d_matrix, self._factors):
            np.matmul(*first, d_own)
            for d_step, seen_then in later:
                d_own += np.matmul(d_step, seen_then, self._product)
        return self._totals


class Network:
    """The autoencoder for batches of one `shape`, (windows, steps, features).

    It works on views of `flat`, so a change to those weights takes effect at once. With one more
    leading axis, `flat` and the batches are those of several models, which share NumPy calls but
    nothing else.
    """

    def __init__(self, flat: np.ndarray, hidden: int, shape: tuple[int, ...]) -> None:
        self.shape = *_, width, steps, features = shape
        *layers, self._dense = _weight_matrices(np.atleast_2d(flat), features, hidden)
        self._encoder, self._decoder = (
            _Layer(matrix, steps, width) for matrix in layers
        )
        self._gradient = _aligned_zeros(flat.shape, flat.dtype)
        self._d_matrices = _weight_matrices(
            np.atleast_2d(self._gradient), features, hidden
        )

    def gradient(self, windows: np.ndarray) -> tuple[float | list[float], np.ndarray]:
        """Each model's mean error and its gradient, which the next call overwrites."""
        encoder = self._encoder
        decoder = self._decoder
        hidden = self._encoder.hidden
        d_encoder, d_decoder, d_dense = self._d_matrices
        kernel = self._dense[..., :-1]
        bias = self._dense[..., -1:]
        encoder.inputs[:] = windows.reshape(-1, *self.shape[-3:]).transpose(2, 0, 3, 1)
        encoder.forward()
        decoder.inputs[:] = encoder.outputs[-1]
        decoder.forward()
        misses = (
            (kernel @ decoder.outputs + bias - encoder.inputs).swapaxes(0, 1).copy()
        )

        d_misses = np.sign(misses) / misses[0].size
        d_rebuilt = d_misses.swapaxes(0, 1)
        d_dense[..., :-1] = (d_rebuilt @ decoder.outputs.mT).sum(axis=0)
        d_dense[..., -1] = d_misses.sum(axis=(1, 3))
        np.matmul(kernel.mT, d_rebuilt, decoder.d_outputs)
        d_gates = decoder.backward(d_decoder).sum(axis=0)
        np.matmul(decoder.matrix[..., hidden:-1].mT, d_gates, encoder.d_outputs[-1])
        encoder.backward(d_encoder, last_only=True)
        return (
            np.abs(misses).reshape(*self.shape[:-3], -1).mean(axis=-1).tolist(),
            self._gradient,
        )


class _Scorer:
    """The forward pass alone. It keeps only the current step, which stays in the CPU's cache."""

    def __init__(
        self, flat: np.ndarray, hidden: int, shape: tuple[int, int, int]
    ) -> None:
        self.shape = width, steps, features = shape
        self._encoder, decoder, self._dense = _weight_matrices(flat, features, hidden)
        self._recurrent = decoder[:, :hidden].copy()
        self._kernel = decoder[:, hidden:].copy()
        rows = (
            hidden + features + 1,
            hidden + 1,
            4 * hidden,
            4 * hidden,
            hidden,
            hidden,
        )
        self._seen, self._state, self._total, self._drive, self._cell, self._zeros = (
            _aligned_zeros((count, width), flat.dtype) for count in rows
        )
        self._seen[-1] = self._state[-1] = 1
        self._gates = (self._total[: 3 * hidden], *np.split(self._total, 4))
        self._given, self._rebuilt = _aligned_zeros(
            (2, steps, features, width), flat.dtype
        )

    def errors(self, windows: np.ndarray) -> np.ndarray:
        """Each window's mean absolute reconstruction error."""
        seen = self._seen
        state = self._state
        total = self._total
        hidden = len(self._cell)
        encoded, decoded = seen[:hidden], state[:hidden]
        self._given[:] = windows.transpose(1, 2, 0)
        encoded[:] = self._cell[:] = 0
        for reading in self._given:
            seen[hidden:-1] = reading
            np.matmul(self._encoder, seen, total)
            self._advance(encoded)
        decoded[:], self._cell[:] = encoded, 0
        # The decoder reads the same input at every step, so that is multiplied only once.
        total[:] = np.matmul(self._kernel, state, self._drive)
        for step, rebuilt in enumerate(self._rebuilt):
            if step:
                np.add(np.matmul(self._recurrent, decoded, total), self._drive, total)
            self._advance(decoded)
            np.matmul(self._dense, state, rebuilt)
        return np.abs(self._rebuilt - self._given).mean(axis=(0, 1))

    def _advance(self, output: np.ndarray) -> None:
        (sigmoids, emit, admit, forget, candidate), cell = self._gates, self._cell
        # These are the reciprocals of the gates, so values are divided by them.
        np.add(np.exp(sigmoids, sigmoids), 1, sigmoids)
        np.divide(np.maximum(candidate, self._zeros, out=candidate), admit, candidate)
        np.add(np.divide(cell, forget, cell), candidate, cell)
        np.divide(cell, emit, output)


def _iter_batches[Kind: (Network, _Scorer)](
    kind: type[Kind], flat: np.ndarray, hidden: int, windows: np.ndarray, size: int
) -> Iterator[tuple[Kind, np.ndarray]]:
    network = None
    for start in range(0, windows.shape[-3], size):
        batch = windows[..., start : start + size, :, :]
        if network is None or network.shape != batch.shape:
            network = kind(flat, hidden, batch.shape)
        yield network, batch


def errors(flat: np.ndarray, hidden: int, windows: np.ndarray) -> np.ndarray:
    """The error of each window, in the precision of `flat`. An overflow gives NaN."""
    with np.errstate(all="ignore"):
        batches = _iter_batches(
            _Scorer, flat, hidden, windows, SCORING_ROW_BYTES // flat.itemsize
        )
        return np.concatenate([scorer.errors(batch) for scorer, batch in batches])


def progress_errors(flat: np.ndarray, hidden: int, windows: np.ndarray) -> np.ndarray:
    """`errors` in single precision, as in training. Extreme windows are redone in double."""
    found = errors(flat.astype(np.float32), hidden, windows).astype(np.float64)
    is_extreme = ~(found <= MAX_SINGLE_PRECISION_ERROR)
    if is_extreme.any():
        found[is_extreme] = errors(flat.astype(np.float64), hidden, windows[is_extreme])
    return found


class AdamState(NamedTuple):
    """Weights, and Adam's running averages of their gradient and of its square."""

    weights: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    steps: float

    @classmethod
    def at(cls, weights: np.ndarray) -> Self:
        """The state before the first step."""
        return cls(weights, np.zeros_like(weights), np.zeros_like(weights), 0.0)

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> Self:
        """The inverse of `to_vector`."""
        return cls(*np.split(vector[:-1], 3), float(vector[-1]))

    def to_vector(self) -> np.ndarray:
        """All of the state in a row. A weighted mean of such vectors is a state too."""
        return np.concatenate([self.weights, self.mean, self.square, [self.steps]])


class _AdamOptimizer:
    """One model's run of Adam from `state`. It changes the single-precision `flat` in place."""

    def __init__(
        self, flat: np.ndarray, state: AdamState, hidden: int, rate: float
    ) -> None:
        self._flat = flat
        self._hidden = hidden
        self._rate = rate
        self._mean = _to_aligned_float32(state.mean)
        self._square = _to_aligned_float32(state.square)
        self._steps, self._error_sum = state.steps, 0.0

    def step(self, batch: np.ndarray, error: float, slope: np.ndarray) -> None:
        """Move against the batch's gradient, `slope`, which is used up."""
        flat = self._flat
        mean = self._mean
        square = self._square
        squared_norm = slope @ slope
        if not math.isfinite(error + squared_norm):
            error, slope = _float64_fallback_gradient(flat, self._hidden, batch)
            squared_norm = slope @ slope
        self._steps = steps = self._steps + 1
        self._error_sum += error * len(batch)
        slope *= MAX_GRADIENT_NORM / max(math.sqrt(squared_norm), MAX_GRADIENT_NORM)
        # This keeps an idle weight's averages from decaying into slow subnormal numbers.
        slope += 1e-15
        mean += (1 - BETA_1) * (slope - mean)
        square += (1 - BETA_2) * (slope * slope - square)
        rate = self._rate * math.sqrt(1 - BETA_2**steps) / (1 - BETA_1**steps)
        flat -= rate * mean / (np.sqrt(square) + EPSILON)

    def finish(self, windows: np.ndarray, batch_size: int) -> tuple[AdamState, float]:
        """Go on alone through the last windows, and return the state and the sum of all errors."""
        for network, batch in _iter_batches(
            Network, self._flat, self._hidden, windows, batch_size
        ):
            self.step(batch, *network.gradient(batch))
        return (
            AdamState(self._flat, self._mean, self._square, self._steps),
            self._error_sum,
        )


def train_epoch(
    state: AdamState,
    hidden: int,
    windows: np.ndarray,
    batch_size: int,
    learning_rate: float,
) -> tuple[AdamState, float]:
    """One pass of Adam over all windows: the new state, and the sum of the errors on the way."""
    return train_epoch_on_shards(state, hidden, [windows], batch_size, learning_rate)[0]


def train_epoch_on_shards(
    state: AdamState,
    hidden: int,
    shards: Sequence[np.ndarray],
    batch_size: int,
    learning_rate: float,
) -> list[tuple[AdamState, float]]:
    """`descend` for each shard of windows, in step for as long as all have full batches."""
    flats = _to_aligned_float32(np.stack([state.weights] * len(shards)))
    descents = [_AdamOptimizer(flat, state, hidden, learning_rate) for flat in flats]
    shared = min(map(len, shards)) // batch_size * batch_size
    in_step = np.stack([windows[:shared] for windows in shards])
    with np.errstate(all="ignore"):
        for network, batches in _iter_batches(
            Network, flats, hidden, in_step, batch_size
        ):
            for descent, *outcome in zip(descents, batches, *network.gradient(batches)):
                descent.step(*outcome)
        return [
            descent.finish(own[shared:], batch_size)
            for descent, own in zip(descents, shards)
        ]


def _float64_fallback_gradient(
    flat: np.ndarray, hidden: int, batch: np.ndarray
) -> tuple[float, np.ndarray]:
    """Redo in double precision a batch that overflows single precision.

    Its error is the true one. Its gradient is clipped anyway, so huge windows are scaled down.
    """
    exact = flat.astype(np.float64)
    excess = np.maximum(
        np.abs(batch).max(axis=(1, 2), keepdims=True) / MAX_RESCALED_VALUE, 1
    )
    _, slope = Network(exact, hidden, batch.shape).gradient(batch / excess)
    return float(errors(exact, hidden, batch).mean()), slope
