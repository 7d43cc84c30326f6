"""Test quality metrics against a Python reference and the regression model on held-out documents."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_junk_text,
    make_labels,
    numbered,
    generate_prose,
)
from voltwarden.llm import queries
from voltwarden.llm.quality_rules import fit_ngram_model, score_quality


def reference_counts(rows):
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [
            line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)
        ]
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        n_repeated = len(
            {
                i + j
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for j in range(5)
            }
        )
        char_counts = sum(map(len, words)), len(re.findall("[#*$%&|<>]", text))
        failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
        yield doc_id, len(words), *char_counts, len(lines) - len(
            set(lines)
        ), n_repeated, failed


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_prose(n) if n % 2 else generate_junk_text(n) for n in range(200)]
    return fit_ngram_model(
        numbered(spark, texts), make_labels(spark, [(n, n % 2) for n in range(200)])
    )


def test_quality_verdicts_query_counts_and_held_out_accuracy(spark, medium_dir):
    docs = collect_rows(
        spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    )
    scored_df = queries.quality_verdicts(spark, medium_dir)
    assert_same_rows(scored_df.select(scored_df.columns[:7]), reference_counts(docs))
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet").filter(
        queries.is_held_out()
    )
    accuracy = F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))
    assert scored_df.join(labels_df, "doc_id").agg(accuracy).first()[0] > 0.9


def test_counts_match_reference_on_repetitive_text_and_at_thresholds(spark, model):
    rng = random.Random(4)
    unique_words = [f"w{n}" for n in range(40)]
    fragments = ["a ", "a ", "b ", "é#\n", "\n", "\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [" ".join(unique_words[:size]) for size in (9, 10)]
    texts += [" ".join([*"abcde", *unique_words[:size], *"abcde"]) for size in (39, 40)]
    expected = list(reference_counts(enumerate(texts)))
    assert [row[-1] for row in expected[-4:]] == [True, False, True, False]
    scored_df = score_quality(numbered(spark, texts), model)
    assert_same_rows(scored_df.select(scored_df.columns[:7]), expected)
    assert scored_df.filter("base_failed AND kept").count() == 0


def test_model_rejects_junk_that_passes_rules(spark, model):
    scored_df = score_quality(
        numbered(
            spark,
            [
                generate_prose("new"),
                generate_junk_text(901),
                generate_junk_text(902),
                generate_junk_text(903),
            ],
        ),
        model,
    )
    expected = [(False, True, "high"), *[(False, False, "rejected")] * 3]
    assert collect_rows(scored_df.select("base_failed", "kept", "tier")) == expected


def test_probabilities_are_calibrated_to_noisy_labels(spark):
    rng = random.Random(5)
    texts = [
        generate_prose(n, 40) if n % 2 else generate_junk_text(n, 40)
        for n in range(1600)
    ]
    noisy_labels = [
        (n, int(rng.random() < (0.8 if n % 2 else 0.1))) for n in range(1200)
    ]
    docs = numbered(spark, texts)
    model = fit_ngram_model(docs, make_labels(spark, noisy_labels))
    held_out_df = score_quality(docs.filter("doc_id >= 1200"), model)
    means = dict(
        collect_rows(held_out_df.groupBy(F.col("doc_id") % 2).avg("probability"))
    )
    assert means == pytest.approx({0: 0.1, 1: 0.8}, abs=0.08)


def test_edge_case_rows(spark, odd_docs):
    labels_df = make_labels(
        spark, [(1, 0), (2, 1), (4, 0), (5, None), (7, 1), (8, 1), (None, 1)]
    )
    scored_df = score_quality(odd_docs, fit_ngram_model(odd_docs, labels_df))
    assert_same_rows(
        scored_df.select(scored_df.columns[:7]), reference_counts(EDGE_CASE_ROWS)
    )


def test_empty_input(spark, no_docs):
    untrained_model = fit_ngram_model(no_docs, make_labels(spark, []))
    assert score_quality(no_docs, untrained_model).count() == 0
    assert (
        score_quality(numbered(spark, [generate_prose(1)]), untrained_model)
        .first()
        .kept
    )
