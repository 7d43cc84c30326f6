"""Test that each operator returns the same result when its input tasks fail and are retried."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table
from tests.llm.corpora import make_documents, generate_junk_text, generate_prose
from tests.test_lost_tasks import fail_first_task_attempt
from voltwarden.llm.extraction import (
    extract_main_text,
    fit_extraction_model,
    label_by_markup,
)
from voltwarden.llm.language import fit_language_model, identify_languages
from voltwarden.llm.line_quality import fit_line_model, score_lines
from voltwarden.llm.mixing import resample_by_mix
from voltwarden.llm.packing import pack
from voltwarden.llm.quality_rules import fit_ngram_model, score_quality
from voltwarden.llm.repeats import drop_repeated_passages
from voltwarden.llm.search import build_index, search
from voltwarden.llm.simhash import drop_near_duplicates
from voltwarden.llm.toxicity import fit_toxicity_model, score_toxicity

FIRST_JUNK_ID = 100


def make_junk_labels(docs):
    return docs.select(
        "doc_id", (F.col("doc_id") >= FIRST_JUNK_ID).cast("int").alias("label")
    )


def extraction(docs):
    html = F.concat(F.lit("<nav>Home</nav><article><p>"), "text")
    pages_df = docs.select(F.col("doc_id").alias("page_id"), html.alias("html"))
    return extract_main_text(pages_df, fit_extraction_model(label_by_markup(pages_df)))


OPERATORS = {
    "extraction": extraction,
    "language": lambda docs: identify_languages(docs, fit_language_model(docs)).drop(
        "mixture"
    ),
    "line_quality": lambda docs: score_lines(
        docs, fit_line_model(docs, make_junk_labels(docs))
    ),
    "quality_rules": lambda docs: score_quality(
        docs, fit_ngram_model(docs, make_junk_labels(docs))
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity_model(docs, make_junk_labels(docs))
    ),
    "simhash": drop_near_duplicates,
    "repeats": drop_repeated_passages,
    "search": lambda docs: search(
        build_index(docs), docs.withColumnRenamed("doc_id", "query_id")
    ),
    "mixing": lambda docs: resample_by_mix(docs, (1,)),
    "packing": pack,
}


@pytest.fixture(scope="module")
def docs(spark):
    languages = ["en", "de", "fr"] * 8
    rows = [
        (n, generate_prose(n % 18, lang=lang), lang, lang)
        for n, lang in enumerate(languages)
    ]
    return make_documents(
        spark, rows + [(FIRST_JUNK_ID + n, generate_junk_text(n)) for n in range(12)]
    )


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retries_do_not_change_results(docs, operator):
    assert_same_table(operator(fail_first_task_attempt(docs)), operator(docs))
