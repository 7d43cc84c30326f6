"""Document quality scoring with a linear-chain conditional random field over lines.

Each line is labelled good or bad. Its unary potential is linear in the features of the line and
both neighbours, and a learned coupling favours equal labels on adjacent lines. Forward-backward
gives each line's probability of being good, and a document's score is their length-weighted mean.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwarden.llm.batches import (
    to_list_array,
    to_struct_array,
    map_texts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    sanitize_text,
)
from voltwarden.llm.fitting import (
    SampleLimits,
    collect_labelled_sample,
    minimise,
    normalise_weights,
    sigmoid,
)
from voltwarden.llm.staging import doc_id
from voltwarden.llm.words import NON_ASCII, Words, build_byte_mask, hash_columns

# Byte classes whose proportions are line features. The first match applies; the rest are symbols.
BYTE_CLASSES = [
    build_byte_mask(string.ascii_lowercase + string.whitespace) | NON_ASCII,
    build_byte_mask(string.ascii_uppercase),
    build_byte_mask(string.digits),
    build_byte_mask(".,;:'\"()-"),
    build_byte_mask("!?"),
]
BYTE_TO_CLASS = np.select(
    BYTE_CLASSES, range(len(BYTE_CLASSES)), len(BYTE_CLASSES)
).astype(np.uint8)
SENTENCE_END = build_byte_mask(".!?\"'")
NUM_LINE_FEATURES = 13
# Weights for a line and its two neighbours, each with a bias term that applies if that line exists.
WEIGHT_SHAPE = (NUM_LINE_FEATURES + 1, 3)


@dataclass(frozen=True)
class LineModel:
    """CRF parameters, weighting a line's features for itself, the next and the previous line."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    coupling: float

    def standardized(self, features: np.ndarray) -> np.ndarray:
        """Standardise the features and append a bias column."""
        return np.column_stack(
            [(features - self.centre) / self.scale, np.ones(len(features))]
        )


class Posterior(NamedTuple):
    """Per-line P(good), P(same label as the next line), and contribution to log Z."""

    good: np.ndarray
    agrees: np.ndarray
    log_partition: np.ndarray


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    penalty: float = 1.0,
) -> LineModel:
    """Fit the CRF by maximising the L2-penalised conditional likelihood on a bounded sample.

    `labels` has `doc_id` and `label`, 1 for good and 0 for bad; each line inherits its document's
    label. Without labelled lines, the model scores every line 0.5.
    """

    def featurise_batch(texts: pa.Array) -> pa.Array:
        features, _, line_counts = extract_line_features(texts)
        return to_struct_array(
            lines=to_list_array(features.ravel(), line_counts * NUM_LINE_FEATURES)
        )

    features_expr = map_texts(featurise_batch, "lines array<float>", F.col("text"))
    sample = collect_labelled_sample(docs, labels, 2, features_expr, limits)
    features = sample["lines"].flatten().to_numpy().reshape(-1, NUM_LINE_FEATURES)
    if not len(features):
        return LineModel(
            np.zeros(NUM_LINE_FEATURES),
            np.ones(NUM_LINE_FEATURES),
            np.zeros(WEIGHT_SHAPE),
            0,
        )
    line_counts = sample["lines"].value_lengths().to_numpy() // NUM_LINE_FEATURES
    centre = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 0.05
    design_matrix = LineModel(centre, scale, np.zeros(WEIGHT_SHAPE), 0).standardized(
        features
    )
    line_labels = np.repeat(sample["label"].to_numpy(), line_counts)
    sample_weights = np.repeat(normalise_weights(sample), line_counts)
    has_next = _has_next(line_counts)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        unary = _unary_potentials(
            design_matrix @ params[:-1].reshape(WEIGHT_SHAPE), has_next
        )
        posterior = forward_backward(unary, params[-1], line_counts)
        loss = sample_weights @ (
            posterior.log_partition - unary * line_labels - params[-1] * has_next
        )
        residual = sample_weights * (posterior.good - line_labels)
        aligned_residuals = [
            residual,
            np.roll(residual, -1) * has_next,
            np.roll(residual * has_next, 1),
        ]
        gradient = np.append(
            design_matrix.T @ np.column_stack(aligned_residuals),
            sample_weights @ (posterior.agrees - has_next),
        )
        return loss + penalty / 2 * params @ params, gradient + penalty * params

    best_params = minimise(
        compute_loss_and_gradient, np.zeros(np.prod(WEIGHT_SHAPE) + 1), tolerance=1e-4
    )
    return LineModel(
        centre, scale, best_params[:-1].reshape(WEIGHT_SHAPE), float(best_params[-1])
    )


def score_lines(docs: DataFrame, model: LineModel) -> DataFrame:
    """Return each row's `doc_id`, `score` from 0 to 1, and `line_scores` for its non-blank lines.

    A null, empty or blank text has no lines and scores 0. Long texts are not truncated. Duplicate
    rows and null ids get no special handling, other columns are ignored, and an empty corpus
    returns no rows.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, lengths, line_counts = extract_line_features(texts)
        unary = _unary_potentials(
            model.standardized(features) @ model.weights, _has_next(line_counts)
        )
        line_scores = forward_backward(unary, model.coupling, line_counts).good
        doc_indices = lengths_to_parent_indices(line_counts)
        doc_lengths = np.maximum(np.bincount(doc_indices, lengths, len(texts)), 1)
        doc_scores = (
            np.bincount(doc_indices, line_scores * lengths, len(texts)) / doc_lengths
        )
        return to_struct_array(
            score=doc_scores, line_scores=to_list_array(line_scores, line_counts)
        )

    prediction = map_texts(
        score_batch, "score double, line_scores array<double>", sanitize_text()
    )
    return docs.select(doc_id(), prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and lengths of all non-blank lines, and their count per text."""
    split_texts = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(split_texts.flatten())
    is_non_blank = pc.binary_length(trimmed).to_numpy() > 0
    lines = trimmed.filter(is_non_blank)
    doc_indices = split_texts.value_parent_indices().to_numpy()[is_non_blank]
    byte_lengths = pc.binary_length(lines).to_numpy()
    words = Words.of(lines)
    line_indices = words.owners()
    word_hashes = words.signatures()
    line_offsets = lengths_to_offsets(byte_lengths)
    first_word_indices = lengths_to_offsets(words.counts)[:-1]

    def average_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, values, len(lines)) / words.counts

    num_classes = len(BYTE_CLASSES) + 1
    flat_indices = np.repeat(
        np.arange(len(lines)) * num_classes, byte_lengths
    ) + BYTE_TO_CLASS.take(words.data)
    class_counts = np.bincount(
        flat_indices, minlength=len(lines) * num_classes
    ).reshape(-1, num_classes)
    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[first_word_indices] = 0
    bigrams = hash_columns(prev_hashes, word_hashes)
    columns = [
        *np.sqrt(class_counts[:, 1:].T / byte_lengths),
        np.log(words.counts),
        np.log(average_per_line(words.ends - words.starts)),
        average_per_line(words.ends - words.starts <= 3),
        average_per_line(word_hashes == prev_hashes),
        average_per_line(
            _duplicate_mask(
                hash_columns(
                    line_indices, bigrams, np.roll(bigrams, 1) * (prev_hashes != 0)
                )
            )
        ),
        _duplicate_mask(
            hash_columns(doc_indices, np.add.reduceat(bigrams, first_word_indices)),
            kind="stable",
        ),
        BYTE_CLASSES[1][words.data[line_offsets[:-1]]],
        SENTENCE_END[words.data[line_offsets[1:] - 1]],
    ]
    line_counts = np.bincount(doc_indices, minlength=len(texts))
    return (
        np.column_stack(columns).astype(np.float32),
        pc.utf8_length(lines).to_numpy(),
        line_counts,
    )


def forward_backward(
    unary: np.ndarray, coupling: float, line_counts: np.ndarray
) -> Posterior:
    """Run exact inference on consecutive chains of `line_counts` lines, with log-odds messages.

    A labelling's score sums the `unary` potentials of its good lines, plus `coupling` for each
    adjacent pair with equal labels.
    """

    def compute_message(belief: np.ndarray) -> np.ndarray:
        return np.logaddexp(belief + coupling, 0) - np.logaddexp(belief, coupling)

    offsets = lengths_to_offsets(line_counts)
    forward, backward = unary.copy(), unary.copy()
    first_lines = offsets[:-1]
    last_lines = offsets[1:] - 1
    for step in range(1, line_counts.max(initial=0)):
        is_active = first_lines + step <= last_lines
        first_lines = first_lines[is_active]
        last_lines = last_lines[is_active]
        forward[first_lines + step] += compute_message(forward[first_lines + step - 1])
        backward[last_lines - step] += compute_message(backward[last_lines - step + 1])

    has_next = _has_next(line_counts)
    next_backward = np.roll(backward, -1)
    agreement_logits = (
        coupling
        + np.logaddexp(0, forward + next_backward)
        - np.logaddexp(forward, next_backward)
    )
    return Posterior(
        good=sigmoid(forward + backward - unary),
        agrees=sigmoid(agreement_logits) * has_next,
        log_partition=np.logaddexp(coupling * has_next, forward),
    )


def _has_next(line_counts: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_parent_indices(line_counts), append=-1) == 0


def _unary_potentials(contributions: np.ndarray, has_next: np.ndarray) -> np.ndarray:
    """Sum the contributions to each line's potential from itself and its neighbours."""
    for_self, for_next, for_previous = contributions.T
    return (
        for_self
        + np.roll(for_next * has_next, 1)
        + np.roll(for_previous, -1) * has_next
    )


def _duplicate_mask(keys: np.ndarray, kind: str | None = None) -> np.ndarray:
    """Flag all but one occurrence of each key; with a stable sort, all but the first."""
    order = np.argsort(keys, kind=kind)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[1:]] = np.diff(keys[order]) == 0
    return is_duplicate
