"""Tests for the line quality model against brute-force enumeration and on held-out documents."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_junk_text,
    make_labels,
    numbered,
    generate_prose,
)
from voltwarden.llm import queries
from voltwarden.llm.line_quality import fit_line_model, forward_backward, score_lines


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_prose(n)
            if n % 2
            else f"{generate_junk_text(n, 30)}\n{generate_junk_text(n + 6, 20)}"
        )
        for n in range(120)
    ]
    return fit_line_model(
        numbered(spark, texts), make_labels(spark, [(n, n % 2) for n in range(120)])
    )


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_inference_matches_enumeration(coupling):
    line_counts = np.array([3, 0, 1, 6])
    unary_scores = np.random.default_rng(0).normal(0, 2, line_counts.sum())
    posterior = forward_backward(unary_scores, coupling, line_counts)
    for chain in (slice(0, 3), slice(3, 4), slice(4, 10)):
        labellings = np.array(
            list(itertools.product([0, 1], repeat=chain.stop - chain.start))
        )
        matches_next = labellings[:, 1:] == labellings[:, :-1]
        weights = np.exp(
            labellings @ unary_scores[chain] + coupling * matches_next.sum(axis=1)
        )
        assert posterior.good[chain] == pytest.approx(
            weights @ labellings / weights.sum()
        )
        assert posterior.agrees[chain] == pytest.approx(
            [*(weights @ matches_next / weights.sum()), 0]
        )
        assert posterior.log_partition[chain].sum() == pytest.approx(
            np.log(weights.sum())
        )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    text = f"{generate_prose('new', 200)}\n\n{generate_junk_text(1, 60)}\n{generate_junk_text(2, 60)}"
    ((_, score, line_scores),) = collect_rows(
        score_lines(numbered(spark, [text]), model)
    )
    assert min(line_scores[:-3]) > 0.9 and max(line_scores[-2:]) < 0.1
    lengths = [len(line.strip()) for line in text.split("\n") if line.strip()]
    assert score == pytest.approx(np.average(line_scores, weights=lengths))


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held_out_df = queries.line_quality_scores(spark, medium_dir).filter("held_out")
    accuracy = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    assert held_out_df.join(labels_df, "doc_id").agg(accuracy).first()[0] > 0.92


def test_handles_edge_case_rows(spark, odd_docs, model):
    scored_rows = collect_rows(score_lines(odd_docs, model))
    assert [doc_id for doc_id, *_ in scored_rows] == [
        doc_id for doc_id, *_ in EDGE_CASE_ROWS
    ]
    assert [row[1:] for row in scored_rows[:3]] == [(0.0, [])] * 3
    assert all(score > 0.9 for doc_id, score, _ in scored_rows if doc_id in (7, 8))
    edge_case_labels = make_labels(
        spark, [(1, 0), (2, 1), (4, 0), (5, None), (8, 1), (8, 1), (None, 1)]
    )
    rescored_df = score_lines(odd_docs, fit_line_model(odd_docs, edge_case_labels))
    assert all(0 <= score <= 1 for _, score, _ in collect_rows(rescored_df))


def test_handles_empty_input(spark, no_docs):
    untrained_model = fit_line_model(no_docs, make_labels(spark, []))
    assert score_lines(no_docs, untrained_model).count() == 0
    assert score_lines(
        numbered(spark, ["a\nb"]), untrained_model
    ).first().score == pytest.approx(0.5)
