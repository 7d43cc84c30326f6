"""Quality filtering with count-based rules and a calibrated n-gram logistic regression.

The model uses hashed word and character n-grams. It is trained on the rows of a bounded sample that
pass the rules, since the rules already reject the rest. Three quarters of those rows are used for
fitting, and the remainder for Platt scaling, which converts margins to probabilities. Thresholds
are fixed, so a document's result does not depend on the other documents being scored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwarden.llm.batches import (
    to_list_array,
    to_struct_array,
    map_texts,
    lengths_to_parent_indices,
    get_bytes_and_offsets,
    sanitize_text,
)
from voltwarden.llm.fitting import (
    SampleLimits,
    SparseRowMatrix,
    collect_labelled_sample,
    minimise,
    normalise_weights,
    sigmoid,
)
from voltwarden.llm.staging import doc_id
from voltwarden.llm.words import Words, build_byte_mask

SYMBOL_BYTES = build_byte_mask("#*$%&|<>")
WINDOW_WORDS = 5
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

WORD_NGRAM_ORDERS = (1, 2)
CHAR_NGRAM_ORDERS = (3,)
BUCKET_BITS = 18
# 2^32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CALIBRATION_FRACTION = 0.25


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for keeping a document and for assigning it to the high-quality tier."""

    min_words: int = 10
    max_repeat_percent: int = 20
    keep_probability: float = 0.5
    high_probability: float = 0.9

    def rule_out[T: (Column, np.ndarray)](self, n_words: T, n_repeat_words: T) -> T:
        """Return whether a document fails the count-based rules."""
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class NgramModel:
    """A linear model with one weight per n-gram hash bucket. Weights and bias are calibrated."""

    weights: np.ndarray
    bias: float


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    limits: SampleLimits = SampleLimits(rows=4000, text_bytes=8 * 2**20),
    penalty: float = 0.1,
) -> NgramModel:
    """Fit and calibrate the model on a bounded sample.

    `labels` has columns `doc_id` and `label` (1 for good quality). With no labelled rows, the model
    predicts 0.5 for every text.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        features = _ngram_features(texts, words)
        return to_struct_array(
            buckets=to_list_array(features.columns, features.sizes),
            amounts=to_list_array(features.values, features.sizes),
            passes=~thresholds.rule_out(words.counts, _count_repeated_words(words)),
        )

    schema = "buckets array<int>, amounts array<float>, passes boolean"
    sample = collect_labelled_sample(
        docs, labels, 2, map_texts(extract_features, schema, F.col("text")), limits
    )
    sample = sample.filter(sample["passes"])
    buckets = sample["buckets"]
    values = sample["amounts"].flatten().to_numpy()
    features = SparseRowMatrix(
        buckets.flatten().to_numpy(), values, buckets.value_lengths().to_numpy()
    )
    targets = sample["label"].to_numpy()
    sample_weights = normalise_weights(sample)
    is_calibration = np.zeros(len(targets), bool)
    for class_indices in (np.flatnonzero(targets == label) for label in (0, 1)):
        is_calibration[
            class_indices[: int(CALIBRATION_FRACTION * len(class_indices))]
        ] = True

    params = _fit_logistic(
        features, targets, 1.0 * ~is_calibration, np.zeros(2**BUCKET_BITS + 1), penalty
    )
    margins = (features.times(params) + params[-1])[is_calibration]
    slope, intercept = _fit_platt_scaling(
        margins, targets[is_calibration], sample_weights[is_calibration]
    )
    return NgramModel(
        (slope * params[:-1]).astype(np.float32), slope * params[-1] + intercept
    )


def score_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return `doc_id`, five counts, `base_failed`, `kept`, `probability` and `tier` for each row.

    Words are split on ASCII whitespace. The counts are: words, code points in words, the symbols
    #*$%&|<>, non-blank lines that duplicate an earlier line, and words in repeated five-word
    windows. `base_failed` flags texts that are too short or too repetitive. Other rows are `kept`
    if their `probability` reaches `keep_probability`. `tier` is high, medium or rejected.

    Null and empty texts have zero counts and fail. Long texts are not truncated, and thresholds are
    inclusive. Duplicate rows and null ids are scored normally, extra columns are ignored, and an
    empty corpus returns no rows.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    def score_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        margins = _ngram_features(texts, words).times(broadcast_weights.value) + bias
        return to_struct_array(
            **dict(zip(COUNT_COLUMNS, _compute_rule_counts(texts, words))),
            probability=sigmoid(margins),
        )

    schema = (
        ", ".join(f"{name} long" for name in COUNT_COLUMNS) + ", probability double"
    )
    scored_df = docs.select(
        doc_id(), map_texts(score_batch, schema, sanitize_text()).alias("measured")
    )
    fails_rules = thresholds.rule_out(F.col("n_words"), F.col("n_repeat_words"))
    probability = F.col("probability")
    is_kept = ~fails_rules & (probability >= thresholds.keep_probability)
    tier = F.when(~is_kept, "rejected").when(
        probability >= thresholds.high_probability, "high"
    )
    return scored_df.select("doc_id", "measured.*").select(
        "doc_id",
        *COUNT_COLUMNS,
        fails_rules.alias("base_failed"),
        is_kept.alias("kept"),
        "probability",
        tier.otherwise("medium").alias("tier"),
    )


def _compute_rule_counts(texts: pa.Array, words: Words) -> list[np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), offsets))

    return [
        words.counts,
        pc.utf8_length(texts).to_numpy() - count_per_text(~words.inside),
        count_per_text(SYMBOL_BYTES.take(data)),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = lines_by_text.value_parent_indices().to_numpy()
    keys = np.sort(
        (text_indices << 32 | pc.dictionary_encode(lines).indices.to_numpy())[
            is_nonblank
        ]
    )
    return np.bincount(keys[1:][np.diff(keys) == 0] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    text_indices = words.owners()
    is_repeated = np.zeros(len(words.starts), bool)
    if len(text_indices) >= WINDOW_WORDS:
        # Word ids are never shared across texts, so windows can only match within the same text.
        word_ids = pc.dictionary_encode(
            pa.array(text_indices << 32 | words.numbered()[0])
        ).indices
        windows = np.ascontiguousarray(
            sliding_window_view(word_ids.to_numpy(), WINDOW_WORDS)
        )
        window_type = pa.binary(windows.itemsize * WINDOW_WORDS)
        buffers = [None, pa.py_buffer(windows)]
        window_ids = pc.dictionary_encode(
            pa.Array.from_buffers(window_type, len(windows), buffers)
        ).indices
        repeat_starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
        for offset in range(WINDOW_WORDS):
            is_repeated[repeat_starts + offset] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.counts))


def _ngram_features(texts: pa.Array, words: Words) -> SparseRowMatrix:
    """Return log-scaled n-gram counts per hash bucket, L2-normalised for each text."""
    code_points = np.frombuffer(
        words.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    keys = [
        *_ngram_keys(
            words.signatures().astype(np.uint32), words.counts, WORD_NGRAM_ORDERS
        ),
        *_ngram_keys(code_points, pc.utf8_length(texts).to_numpy(), CHAR_NGRAM_ORDERS),
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_indices = keys >> BUCKET_BITS
    values = 1 + np.log(counts, dtype=np.float32)
    row_sizes = np.bincount(text_indices, minlength=len(texts))
    values /= np.repeat(
        np.sqrt(np.bincount(text_indices, values**2, len(texts))), row_sizes
    )
    return SparseRowMatrix(
        (keys & (2**BUCKET_BITS - 1)).view(np.int32), values, row_sizes
    )


def _ngram_keys(
    symbols: np.ndarray, lengths: np.ndarray, orders: tuple[int, ...]
) -> Iterator[np.ndarray]:
    """Yield packed (text index, hash bucket) n-gram keys. Chunks are small enough to fit 32 bits."""
    text_bits = lengths_to_parent_indices(lengths).astype(np.uint32) << BUCKET_BITS
    hashes = symbols * HASH_MULTIPLIER
    for order in range(1, max(orders) + 1):
        if order in orders:
            start_text_bits = text_bits[: len(hashes)]
            end_text_bits = text_bits[order - 1 :]
            yield (start_text_bits | hashes >> (32 - BUCKET_BITS))[
                start_text_bits == end_text_bits
            ]
        if order < max(orders):
            hashes = ((hashes ^ hashes >> 15)[:-1] + symbols[order:]) * HASH_MULTIPLIER


def _fit_logistic(
    features: SparseRowMatrix,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a logistic regression, L2-regularised towards `prior`. Return the weights, then bias."""

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.times(params) + params[-1]
        deviation = params - prior
        residuals = sample_weights * (sigmoid(margins) - targets)
        gradient = np.append(
            features.transposed_times(residuals, len(params) - 1), residuals.sum()
        )
        log_loss = sample_weights @ (np.logaddexp(0, margins) - targets * margins)
        return (
            log_loss + penalty / 2 * deviation @ deviation,
            gradient + penalty * deviation,
        )

    return minimise(loss_and_gradient, prior, tolerance=1e-3)


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit the Platt scaling slope and intercept. Soft targets keep them finite on separable data."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = SparseRowMatrix(
        np.zeros(len(labels), int), margins, np.ones(len(labels), int)
    )
    return _fit_logistic(
        features, targets, sample_weights, np.array([1.0, 0.0]), penalty=1.0
    )
