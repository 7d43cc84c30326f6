"""Language identification by mixture inference (after Lui, Lau and Baldwin, 2014).

Each language has a distribution over hashed byte 4-grams, estimated from all labelled texts, which
gives every word a likelihood in every language. A document is modelled as a mixture of languages.
Expectation-maximisation estimates the proportions, and languages are added in descending order of
share while the penalised likelihood can still improve. Words that no language explains better than
a random baseline lower the score, which helps detect text in an unknown language.
"""

import string
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwarden.llm.batches import (
    SUB_BATCH_BYTES,
    to_list_array,
    to_struct_array,
    map_texts,
    lengths_to_offsets,
    portions,
    get_bytes_and_offsets,
    sanitize_text,
)
from voltwarden.llm.staging import doc_id
from voltwarden.llm.words import NON_ASCII, build_byte_mask
from voltwarden.plans.lanes import unique_column_name

UNDETERMINED = "und"
VERDICT = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)
MAX_LANGUAGES = 256
BUCKET_BITS = 17
# 2^32 divided by the golden ratio, for multiplicative hashing.
SPREAD = np.uint32(0x9E3779B1)
SPACE = ord(" ")
LETTER_BYTES = build_byte_mask(string.ascii_lowercase) | NON_ASCII
LETTER_OR_SPACE = np.where(LETTER_BYTES, np.arange(256), SPACE).astype(np.uint8)

# Interpolation weight of the all-language mean in each language's distribution.
SMOOTHING = 0.01
# Overlapping n-grams are correlated, so each one is down-weighted.
NGRAM_WEIGHT = 0.5
# Floor on a word's likelihood relative to its best language, as it may be a name or a loanword.
LEAST_LIKELIHOOD = 1e-4
SHARE_TOLERANCE = 1e-3
MAX_EM_STEPS = 200


@dataclass(frozen=True)
class LanguageModel:
    """Languages in descending order of training text size, with log-likelihoods per hash bucket.

    An extra final row holds the log-likelihoods of the random baseline.
    """

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the model from the n-gram counts of all rows whose `lang` is neither null nor `und`.

    Raises `ValueError` for more than `MAX_LANGUAGES` languages, which bounds the model's size.
    """
    texts = docs.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    labelled_df = texts.filter(F.col("lang") != UNDETERMINED)
    languages_df = (
        labelled_df.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1)
    )
    languages = [row.lang for row in languages_df.collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(2**BUCKET_BITS, np.int64))
        for sub_batch in (
            batch[rows] for batch in batches for rows in portions(batch["text"])
        ):
            for language in sub_batch["lang"].unique():
                lang_texts = sub_batch["text"].filter(
                    pc.equal(sub_batch["lang"], language)
                )
                np.add.at(
                    totals[languages.index(language.as_py())],
                    _hash_ngrams(lang_texts)[0],
                    1,
                )
        for lang_index, counts in totals.items():
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": lang_index * len(counts) + buckets, "uses": counts[buckets]}
            )

    cell_counts = (
        labelled_df.mapInArrow(count_ngrams, "cell long, uses long")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**BUCKET_BITS), np.float32)
    counts.put(cell_counts[0].to_numpy(), cell_counts[1].to_numpy())
    order = np.argsort(-counts.sum(axis=1), kind="stable")
    probs = counts[order] / np.maximum(counts[order].sum(axis=1, keepdims=True), 1)
    mean_probs = probs.sum(axis=0) / max(1, len(languages)) + 1e-12
    # The baseline is uniform, but capped on rare n-grams so one typo cannot make a word foreign.
    baseline = np.minimum(2.0**-BUCKET_BITS / mean_probs, 1)
    ratios = np.vstack([(1 - SMOOTHING) * probs / mean_probs + SMOOTHING, baseline])
    log_likelihoods = NGRAM_WEIGHT * np.log(ratios)
    return LanguageModel(
        tuple(languages[lang_index] for lang_index in order), log_likelihoods
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and the `mixture` of language shares for each row.

    Each additional language must raise the log-likelihood by `penalty` times the log of the word
    count. `score` is the main language's share times the mixture's reliability: the fraction of
    words that some language explains better than the baseline, times the probability that the main
    language is not confused with one outside the mixture. Ties go to the language with the most
    training text.

    Null, empty and letterless texts are `und` with score 0, as are all texts if the model has no
    languages. Long texts are not truncated. Duplicate rows and null ids get no special handling,
    other columns are ignored, and an empty corpus returns no rows.
    """
    predictions_df = docs.select(
        doc_id(), _prediction_column(docs, model, penalty).alias("verdict")
    )
    return predictions_df.select("doc_id", "verdict.*")


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
    penalty: float = 4.0,
) -> DataFrame:
    """Return, unchanged, the rows whose main language is in `languages` (default: all known).

    The total share of the allowed languages, times the mixture's reliability, must reach
    `min_score`, so texts that mix allowed languages are kept. Texts without letters are always
    dropped. If the model has no languages, only those texts are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    temp_col = unique_column_name("language", docs)
    allowed = list(languages or model.languages)
    prediction = F.col(temp_col)
    components = F.filter(
        prediction["mixture"], lambda component: component["lang"].isin(allowed)
    )
    allowed_share = F.aggregate(components["share"], F.lit(0.0), lambda acc, x: acc + x)
    reliability = prediction["score"] / F.array_max(prediction["mixture"]["share"])
    should_keep = prediction["lang_pred"].isin(allowed) & (
        allowed_share * reliability >= min_score
    )
    return (
        docs.withColumn(temp_col, _prediction_column(docs, model, penalty))
        .filter(should_keep)
        .drop(temp_col)
    )


def infer_mixtures(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the shares, shaped (languages, documents), that maximise the penalised likelihood.

    `likelihoods` has shape (languages, words). `counts` holds each document's word count (>= 1).
    """
    shares, upper_bound = _expectation_maximisation(
        likelihoods,
        counts,
        np.full((len(likelihoods), len(counts)), 1 / len(likelihoods)),
    )
    ranks = np.argsort(np.argsort(-shares, axis=0, kind="stable"), axis=0)
    monolingual_scores = _sum_by_document(np.log(likelihoods), counts)
    best_shares = np.eye(len(likelihoods))[:, monolingual_scores.argmax(axis=0)]
    best_scores = monolingual_scores.max(axis=0)
    language_cost = penalty * np.log1p(counts)
    for num_extra in range(1, len(likelihoods)):
        can_improve = upper_bound - num_extra * language_cost > best_scores
        if not can_improve.any():
            break
        initial_shares = (ranks[:, can_improve] <= num_extra) / (num_extra + 1)
        active_likelihoods = likelihoods[:, np.repeat(can_improve, counts)]
        candidate_shares, scores = _expectation_maximisation(
            active_likelihoods, counts[can_improve], initial_shares
        )
        scores -= num_extra * language_cost[can_improve]
        is_better = scores > best_scores[can_improve]
        improved_docs = np.flatnonzero(can_improve)[is_better]
        best_shares[:, improved_docs], best_scores[improved_docs] = (
            candidate_shares[:, is_better],
            scores[is_better],
        )
    return best_shares


def _expectation_maximisation(
    likelihoods: np.ndarray, counts: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return shares and log-likelihoods. Convergence is checked per document."""
    log_likelihoods = np.zeros(len(counts))
    active_docs = np.arange(len(counts))
    for _ in range(MAX_EM_STEPS):
        responsibilities = np.repeat(
            shares[:, active_docs].astype(np.float32), counts, axis=1
        )
        responsibilities *= likelihoods
        marginals = responsibilities.sum(axis=0)
        responsibilities /= marginals
        new_shares = _sum_by_document(responsibilities, counts) / counts
        unconverged = (
            np.abs(new_shares - shares[:, active_docs]).max(axis=0) > SHARE_TOLERANCE
        )
        shares[:, active_docs], log_likelihoods[active_docs] = (
            new_shares,
            _sum_by_document(np.log(marginals), counts),
        )
        if not unconverged.any():
            break
        if not unconverged.all():
            likelihoods = likelihoods.compress(np.repeat(unconverged, counts), axis=1)
            counts = counts[unconverged]
            active_docs = active_docs[unconverged]
    return shares, log_likelihoods


def _sum_by_document(word_values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        word_values, lengths_to_offsets(counts)[:-1], axis=-1
    ).astype(float)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket of the 4-gram ending at each byte, word offsets, and word counts per text.

    Texts are normalised to lower-case words, each followed by one space.
    """
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    data = np.insert(LETTER_OR_SPACE.take(data), offsets[1:], SPACE)
    is_letter = data != SPACE
    follows_letter = np.append(False, is_letter[:-1])
    raw_word_starts = np.flatnonzero(is_letter & ~follows_letter)
    counts = np.diff(
        np.searchsorted(raw_word_starts, offsets + np.arange(len(offsets)))
    )
    data = data[is_letter | follows_letter]
    word_starts = np.append(0, np.flatnonzero(data == SPACE) + 1)[:-1]
    padded = np.concatenate([np.zeros(4, np.uint8), data])
    ngrams = np.ndarray(len(data), "<u4", padded, offset=1, strides=(1,)).copy()
    # Mask each text's first n-grams so they exclude bytes from the previous text.
    text_starts = word_starts[lengths_to_offsets(counts)[:-1][counts > 0]]
    for position in range(3):
        indices = text_starts[text_starts + position < len(ngrams)] + position
        ngrams[indices] &= np.uint32(2**32 - 256 ** (3 - position))
    return (
        ((ngrams * SPREAD) >> (32 - BUCKET_BITS)).astype(np.intp),
        word_starts,
        counts,
    )


def _prediction_column(docs: DataFrame, model: LanguageModel, penalty: float) -> Column:
    labels = pa.array([*model.languages, UNDETERMINED])
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)

    def predict_batch(texts: pa.Array) -> pa.Array:
        shares = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(False) & (
            len(labels) > 1
        )
        if is_scorable.any():
            shares[is_scorable, :-1], scores[is_scorable] = _predict_languages(
                texts.filter(is_scorable), model_broadcast.value, penalty
            )
        order = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        components = to_struct_array(
            lang=labels.take(order[shares > 0]), share=shares[shares > 0]
        )
        return to_struct_array(
            lang_pred=labels.take(np.where(is_scorable, order[:, 0], len(labels) - 1)),
            score=scores,
            mixture=to_list_array(components, (shares > 0).sum(axis=1)),
        )

    return map_texts(
        predict_batch,
        VERDICT,
        sanitize_text(),
        SUB_BATCH_BYTES // (1 + len(labels) // 16),
    )


def _predict_languages(
    texts: pa.Array, log_likelihoods: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    buckets, word_starts, counts = _hash_ngrams(texts)
    word_scores = np.stack(
        [np.add.reduceat(row.take(buckets), word_starts) for row in log_likelihoods]
    )
    best_scores = word_scores[:-1].max(axis=0)
    baseline = word_scores[-1]
    explained_fraction = (
        _sum_by_document(1.0 * (best_scores > baseline), counts) / counts
    )
    relative_scores = np.maximum(
        word_scores[:-1] - best_scores, np.float32(np.log(LEAST_LIKELIHOOD))
    )
    shares = infer_mixtures(np.exp(relative_scores), counts, penalty)
    monolingual_scores = _sum_by_document(relative_scores, counts)
    log_odds = monolingual_scores - np.take_along_axis(
        monolingual_scores, shares.argmax(axis=0)[None], axis=0
    )
    alternative_odds = (np.exp(np.minimum(log_odds, 0)) * (shares == 0)).sum(axis=0)
    return shares.T, np.minimum(shares.max(axis=0), 1) * explained_fraction / (
        1 + alternative_odds
    )
