"""Toxicity severity scoring using cumulative-link ordinal regression (McCullagh, 1980).

Each text has one latent score, a weighted sum over its terms. Ordered thresholds divide that scale
into grades: P(grade > k) = sigmoid(score - threshold k). The weights are shared by all thresholds,
and the expected grade is the sum of those probabilities.

Stems are included as terms, so the model also recognises inflections missing from the training
data. A term contributes only to the extent that its frequency exceeds the baseline for non-toxic
text of the same length.
"""

from dataclasses import dataclass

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
    SparseRowMatrix,
    collect_labelled_sample,
    minimise,
    normalise_weights,
    sigmoid,
)
from voltwarden.llm.staging import doc_id
from voltwarden.llm.words import TermCounts, count_terms

MAX_GRADES = 16
STEM_LENGTHS = (4, 5, 6)
# G-test critical value for independence of a term and the label at p = 0.001.
MIN_ASSOCIATION = 10.83
# A toxicity marker is a term at least this many times as common in toxic as in non-toxic text.
MARKER_RATIO = 20.0


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model: the hashes of the selected terms, their weights and the ascending thresholds.

    `usual_rates` holds each term's baseline relative frequency in non-toxic text.
    """

    terms: np.ndarray
    usual_rates: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    marker_steps: tuple[int, ...] = (),
    sample_limits: SampleLimits = SampleLimits(),
    penalty: float = 3.0,
) -> ToxicityModel:
    """Fit on a bounded sample. `labels` has `doc_id` and `label`, a grade where 0 is non-toxic.

    For binary labels, `marker_steps` derives grades for the toxic rows: the grade increases by one
    for each step that the row's marker word count reaches. A word counts in full if it and all its
    stems are markers. If the sample lacks either toxic or non-toxic rows, no terms are selected and
    all texts get the same score.
    """

    def extract_term_counts(texts: pa.Array) -> pa.Array:
        terms, counts, sizes = count_terms(texts, STEM_LENGTHS)
        return to_struct_array(
            terms=to_list_array(terms, sizes), counts=to_list_array(counts, sizes)
        )

    term_counts_col = map_texts(
        extract_term_counts, "terms array<long>, counts array<int>", F.col("text")
    )
    sample = collect_labelled_sample(
        docs, labels, MAX_GRADES, term_counts_col, sample_limits
    )
    term_counts = TermCounts(
        sample["terms"].flatten().to_numpy(),
        sample["counts"].flatten().to_numpy(),
        sample["terms"].value_lengths().to_numpy(),
    )
    grades = sample["label"].to_numpy()
    terms, ratios = _select_significant_terms(term_counts, grades > 0)
    term_freqs = _term_frequencies(term_counts, terms)
    non_toxic = 1.0 * (grades == 0)
    doc_lengths = _lengths(term_counts)
    baseline_rates = term_freqs.transposed_times(non_toxic, len(terms)) / max(
        1.0, non_toxic @ doc_lengths
    )
    marker_counts = term_freqs.times(1.0 * (ratios >= MARKER_RATIO)) / (
        1 + len(STEM_LENGTHS)
    )
    grades = grades + (grades > 0) * np.searchsorted(
        marker_steps, marker_counts, "right"
    )
    # Scale each term by its log ratio so that weakly associated terms are regularised the most.
    scales = np.log(ratios)
    excess = _log_excess_frequencies(term_freqs, doc_lengths, baseline_rates).values
    features = SparseRowMatrix(
        term_freqs.columns, excess * scales[term_freqs.columns], term_freqs.sizes
    )
    weights, thresholds = fit_ordinal(
        features, len(terms), grades, normalise_weights(sample), penalty
    )
    return ToxicityModel(terms, baseline_rates, weights * scales, thresholds)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, score_threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, `toxic`, `score`, `expected_severity` and median `grade`.

    `score` is P(grade > 0), and `toxic` is true when it is at least `score_threshold`. Null and
    empty texts are scored as having no known terms; long texts are not truncated. Duplicate rows
    and rows with a null id are scored as usual. Extra columns are ignored, and an empty corpus
    produces no rows.
    """

    def predict(texts: pa.Array) -> pa.Array:
        term_counts = count_terms(texts, STEM_LENGTHS)
        term_freqs = _term_frequencies(term_counts, model.terms)
        latent = _log_excess_frequencies(
            term_freqs, _lengths(term_counts), model.usual_rates
        ).times(model.weights)
        tail_probs = sigmoid(latent[:, None] - model.thresholds)
        median = (tail_probs >= 0.5).sum(axis=1, dtype=np.int32)
        return to_struct_array(
            score=tail_probs[:, 0],
            expected_severity=tail_probs.sum(axis=1),
            grade=median,
        )

    prediction = map_texts(
        predict, "score double, expected_severity double, grade int", sanitize_text()
    )
    return docs.select(doc_id(), prediction.alias("verdict")).select(
        "doc_id",
        (F.col("verdict.score") >= score_threshold).alias("toxic"),
        "verdict.*",
    )


def fit_ordinal(
    features: SparseRowMatrix,
    n_features: int,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood.

    Thresholds stay ordered because they are parameterised by the first threshold and the log gaps.
    A weak prior on them defaults to non-toxic when there are no labels and keeps the thresholds of
    unobserved grades finite.
    """
    n_thresholds = max(1, int(grades.max(initial=0)))
    prior_mean = np.concatenate(
        [np.zeros(n_features), [2.0], np.zeros(n_thresholds - 1)]
    )
    prior_precision = np.concatenate(
        [np.full(n_features, penalty), np.full(n_thresholds, 0.1)]
    )

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.append(
                params[n_features], np.exp(np.minimum(params[n_features + 1 :], 30))
            )
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        edges = np.concatenate([[-np.inf], unpack_thresholds(params), [np.inf]])
        latent = features.times(params)
        gaps = np.maximum(np.diff(edges), 1e-12)
        lower = edges[grades] - latent
        upper = edges[grades + 1] - latent
        gap_factors = -np.expm1(-gaps)
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * (1 - exp(-gap))
        losses = (
            np.logaddexp(0, -upper)
            + np.logaddexp(0, lower)
            - np.log(gap_factors)[grades]
        )
        latent_grad = sample_weights * (sigmoid(-upper) - sigmoid(lower))
        edge_grad = np.bincount(
            grades, sample_weights * sigmoid(lower), n_thresholds + 2
        )
        edge_grad = edge_grad - np.bincount(
            grades + 1, sample_weights * sigmoid(-upper), n_thresholds + 2
        )
        increment_grad = np.cumsum(edge_grad[n_thresholds:0:-1], dtype=float)[::-1]
        log_factor_grad = (
            np.bincount(grades, sample_weights, n_thresholds + 1)
            * (1 - gap_factors)
            / gap_factors
        )
        increment_grad[1:] = (increment_grad[1:] - log_factor_grad[1:-1]) * gaps[1:-1]
        loss_grad = np.concatenate(
            [features.transposed_times(latent_grad, n_features), increment_grad]
        )
        penalty_grad = prior_precision * (params - prior_mean)
        return (
            sample_weights @ losses + penalty_grad @ (params - prior_mean) / 2,
            loss_grad + penalty_grad,
        )

    fitted_params = minimise(loss_and_gradient, prior_mean)
    return fitted_params[:n_features], unpack_thresholds(fitted_params)


def _select_significant_terms(
    term_counts: TermCounts, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly more common in toxic rows (G-test) and their rate ratios."""
    encoded = pc.dictionary_encode(pa.array(term_counts.terms))
    terms = encoded.dictionary.to_numpy()
    cell_offsets = 2 * encoded.indices.to_numpy()
    doc_freqs = np.bincount(
        cell_offsets + np.repeat(is_toxic, term_counts.sizes), minlength=2 * len(terms)
    )
    doc_freqs = doc_freqs.reshape(-1, 2)
    class_counts = np.bincount(is_toxic, minlength=2)
    observed = np.stack([doc_freqs, class_counts - doc_freqs])
    expected = (
        observed.sum(axis=2, keepdims=True) * class_counts / max(1, len(is_toxic))
    )
    log_lift = np.log(
        np.divide(observed, expected, out=np.ones(observed.shape), where=observed > 0)
    )
    rates = (doc_freqs + 0.5) / (class_counts + 1)
    ratios = rates[:, 1] / rates[:, 0]
    is_significant = (2 * (observed * log_lift).sum(axis=(0, 2)) >= MIN_ASSOCIATION) & (
        ratios > 1
    )
    return terms[is_significant], ratios[is_significant]


def _term_frequencies(term_counts: TermCounts, terms: np.ndarray) -> SparseRowMatrix:
    """Build the sparse document-term count matrix for `terms`."""
    columns = (
        pc.index_in(pa.array(term_counts.terms), pa.array(terms))
        .fill_null(-1)
        .to_numpy()
    )
    in_vocabulary = columns >= 0
    sizes = np.bincount(
        lengths_to_parent_indices(term_counts.sizes)[in_vocabulary],
        minlength=len(term_counts.sizes),
    )
    return SparseRowMatrix(
        columns[in_vocabulary], term_counts.counts[in_vocabulary], sizes
    )


def _lengths(term_counts: TermCounts) -> np.ndarray:
    return np.diff(
        lengths_to_offsets(term_counts.counts)[lengths_to_offsets(term_counts.sizes)]
    )


def _log_excess_frequencies(
    term_freqs: SparseRowMatrix, doc_lengths: np.ndarray, baseline_rates: np.ndarray
) -> SparseRowMatrix:
    """Return each count's log2 ratio to its length-adjusted non-toxic baseline, clipped at zero."""
    expected_counts = baseline_rates[term_freqs.columns] * np.repeat(
        doc_lengths, term_freqs.sizes
    )
    log_ratios = np.log2((1 + term_freqs.values) / (1 + expected_counts))
    return SparseRowMatrix(
        term_freqs.columns, np.maximum(log_ratios, 0), term_freqs.sizes
    )
