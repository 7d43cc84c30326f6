"""Test ordinal regression on data sampled from a known model and on text with injected insults."""

import random
import re
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_labels, numbered, generate_prose
from voltwarden.llm import queries
from voltwarden.llm.fitting import SparseRowMatrix
from voltwarden.llm.toxicity import fit_ordinal, fit_toxicity_model, score_toxicity
from voltwarden.llm.words import count_terms

# Nonsense words used as placeholders for insults.
INSULTS = ["blargh", "snorf", "grumbo", "zonk"]


def generate_toxic_text(seed, n_insults):
    return f"{generate_prose(seed, 60)} {', '.join(random.Random(seed).choices(INSULTS, k=n_insults)).upper()}"


def test_fit_ordinal_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, -1.0, 0.5]
    thresholds = [-0.5, 1.0, 1.5]
    features = rng.normal(size=(6000, 3))
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=6000))
    sparse_features = SparseRowMatrix(
        np.tile(range(3), 6000), features.ravel(), np.full(6000, 3)
    )
    fitted_params = fit_ordinal(sparse_features, 3, grades, np.ones(6000), penalty=0.01)
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


@pytest.mark.parametrize("graded", [True, False], ids=["grades", "flags"])
def test_severity_increases_with_insult_count(spark, graded):
    insult_counts = [0, 2, 6, 20]
    docs = numbered(
        spark, [generate_toxic_text(n, insult_counts[n % 4]) for n in range(440)]
    )
    labels_df = make_labels(
        spark, [(n, n % 4 if graded else min(n % 4, 1)) for n in range(400)]
    )
    model = fit_toxicity_model(docs, labels_df, marker_steps=() if graded else (4, 10))
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    held_out_rows = score_toxicity(docs.filter("doc_id >= 400"), model).collect()
    assert all(row.toxic == (row.doc_id % 4 > 0) for row in held_out_rows)
    means = [
        np.mean([row.expected_severity for row in held_out_rows[grade::4]])
        for grade in range(4)
    ]
    assert means == pytest.approx([0, 1, 2, 3], abs=0.3)


@given(st.lists(st.text("abÉß ,-", max_size=30), max_size=4))
def test_term_and_stem_counts_match_reference(texts):
    term_counts = count_terms(pa.array(texts, pa.string()), (2, 3))
    entries = zip(
        term_counts.terms.view(np.uint64).tolist(), term_counts.counts.tolist()
    )
    for text, size in zip(texts, term_counts.sizes, strict=True):
        terms = re.findall(r"\w+", text.lower())
        stems = [
            f"{term[:length]}-"
            for term in terms
            for length in (2, 3)
            if len(term) >= length
        ]
        expected = Counter(
            xxhash.xxh3_64_intdigest(token.encode()) for token in terms + stems
        )
        assert dict(islice(entries, size)) == expected


def test_flags_unseen_inflections_but_not_clean_text_regardless_of_length(spark):
    def generate_inflected_insults(seed):
        suffixes = generate_prose(("endings", seed), 3).lower().split()
        return " ".join(f"blargh{suffix.strip('.')}{seed}" for suffix in suffixes)

    train_texts = [
        f"{generate_prose(n, 60)} {generate_inflected_insults(n) if n % 4 == 0 else ''}"
        for n in range(400)
    ]
    labels_df = make_labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    model = fit_toxicity_model(numbered(spark, train_texts), labels_df)
    clean_texts = [generate_prose("short", 20), generate_prose("long", 50_000)]
    held_out_df = numbered(
        spark,
        clean_texts
        + [f"{text} {generate_inflected_insults(999)}" for text in clean_texts],
    )
    flags = dict(score_toxicity(held_out_df, model).select("doc_id", "toxic").collect())
    assert flags == {0: False, 1: False, 2: True, 3: True}


def test_toxicity_grades_query_held_out_accuracy(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet").filter(
        queries.is_held_out()
    )
    scored_df = queries.toxicity_grades(spark, medium_dir).withColumnRenamed(
        "toxic", "flagged"
    )
    accuracy = F.avg((F.col("flagged").cast("int") == F.col("toxic")).cast("int"))
    assert scored_df.join(labels_df, "doc_id").agg(accuracy).first()[0] > 0.93


def test_edge_case_rows(spark, odd_docs):
    labels_df = make_labels(
        spark, [(1, 0), (2, 0), (4, 3), (5, None), (7, 0), (8, 0), (None, 1)]
    )
    actual = collect_rows(
        score_toxicity(odd_docs, fit_toxicity_model(odd_docs, labels_df))
    )
    assert [row[:2] for row in actual] == [
        (doc_id, False) for doc_id, *_ in EDGE_CASE_ROWS
    ]
    assert all(0 <= score <= severity <= 3 for _, _, score, severity, _ in actual)


def test_empty_input(spark, no_docs):
    untrained_model = fit_toxicity_model(no_docs, make_labels(spark, []))
    assert score_toxicity(no_docs, untrained_model).count() == 0
    assert (
        not score_toxicity(numbered(spark, [generate_prose(1)]), untrained_model)
        .first()
        .toxic
    )
