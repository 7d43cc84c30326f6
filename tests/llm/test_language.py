"""Tests for language identification on known language mixtures and held-out documents."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, collect_rows
from tests.llm.corpora import SYLLABLES, make_documents, numbered, generate_prose
from voltwarden.llm import language, queries
from voltwarden.llm.language import (
    fit_language_model,
    identify_languages,
    filter_languages,
)


@pytest.fixture(scope="module")
def taught(spark):
    rows = [
        (n, generate_prose(n, 400, lang), lang) for lang in SYLLABLES for n in range(9)
    ]
    return make_documents(spark, rows)


@pytest.fixture(scope="module")
def model(taught):
    return fit_language_model(taught)


def test_identifies_languages_and_proportions_in_mixed_text(spark, model):
    mixtures = [{"fr": 1.0}, {"de": 0.7, "en": 0.3}, {"en": 0.5, "fr": 0.3, "de": 0.2}]
    texts = [
        " ".join(
            generate_prose("new", round(400 * fraction), lang)
            for lang, fraction in mixture.items()
        )
        for mixture in mixtures
    ]
    predictions = identify_languages(
        numbered(spark, [*texts, f"{texts[0]} schungkeit"]), model
    ).collect()
    for row, mixture in zip(predictions, [*mixtures, mixtures[0]], strict=True):
        assert dict(row.mixture) == pytest.approx(mixture, abs=0.03)
        assert (row.lang_pred, row.score) == pytest.approx(
            next(iter(mixture.items())), abs=0.03
        )


def test_predictions_are_independent_of_partitioning(spark, model):
    texts = [
        generate_prose(n, 1 + n % 3, lang) for n in range(20) for lang in SYLLABLES
    ]
    docs = numbered(spark, [*texts, "a"])
    repartitioned_result = identify_languages(docs.repartition(7), model)
    assert_same_table(repartitioned_result, identify_languages(docs, model))


def test_filter_keeps_known_and_allowed_languages(spark, model):
    docs = numbered(
        spark,
        [generate_prose(1), generate_prose(1, lang="de"), "漢字 漢字", "123", None],
    )
    assert collect_rows(filter_languages(docs, model).select("doc_id")) == [(0,), (1,)]
    assert collect_rows(filter_languages(docs, model, ["de"]).select("doc_id")) == [
        (1,)
    ]


def test_filter_keeps_even_mixture_of_allowed_languages(spark, model):
    text = " ".join(
        generate_prose("even", 105 if lang == "de" else 100, lang) for lang in SYLLABLES
    )
    docs = numbered(spark, [text])
    row_counts = [
        filter_languages(docs, model, allowed).count()
        for allowed in (None, ["de", "fr"], ["de"])
    ]
    assert row_counts == [1, 1, 0]


@pytest.mark.parametrize("known", [["en"], list(SYLLABLES)])
def test_unknown_languages_score_low_and_are_dropped(spark, taught, known):
    # Generate words in an unseen script, and in the training script with unseen syllables.
    rng = random.Random(0)
    alphabets = ["абвгдеклмнопрст", "ka ku mo vi sa jy uu ää".split()]
    unknown_texts = [
        " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(200))
        for alphabet in alphabets
    ]
    docs = numbered(spark, [generate_prose("new"), *unknown_texts])
    model = fit_language_model(taught.filter(F.col("lang").isin(known)))
    scores = [row.score for row in identify_languages(docs, model).collect()]
    assert scores == pytest.approx([1, 0, 0], abs=0.05)
    assert collect_rows(filter_languages(docs, model).select("doc_id")) == [(0,)]


def test_fit_rejects_too_many_languages(taught, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError):
        fit_language_model(taught)


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out_df = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.97
    )


def test_handles_edge_case_rows(odd_docs):
    predictions = identify_languages(odd_docs, fit_language_model(odd_docs)).collect()
    assert [row[1:] for row in predictions[:4]] == [("und", 0.0, [])] * 4
    assert [row.lang_pred for row in predictions[6:]] == [
        "en",
        "en",
        "en",
        "de",
        "fr",
        "en",
    ]
    assert all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in predictions[4:]
    )


def test_handles_empty_input(spark, no_docs):
    untrained_model = fit_language_model(no_docs)
    docs = numbered(spark, ["word", "1"])
    assert identify_languages(no_docs, untrained_model).count() == 0
    assert (
        collect_rows(identify_languages(docs, untrained_model).select("lang_pred"))
        == [("und",)] * 2
    )
    assert collect_rows(filter_languages(docs, untrained_model).select("text")) == [
        ("word",)
    ]
