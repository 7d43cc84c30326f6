"""Predefined queries that run the corpus operators on a data directory.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic)
and `pages` (page_id, url, html). A quarter of the documents is held out from training so that it
can be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwarden.llm.extraction import (
    extract_main_text,
    fit_extraction_model,
    label_by_markup,
)
from voltwarden.llm.language import fit_language_model, identify_languages
from voltwarden.llm.line_quality import fit_line_model, score_lines
from voltwarden.llm.mixing import mix_sources
from voltwarden.llm.packing import bucket_by_length, decompose
from voltwarden.llm.quality_rules import fit_ngram_model, score_quality
from voltwarden.llm.repeats import RepeatSettings, remove_repeats
from voltwarden.llm.search import build_index, search
from voltwarden.llm.simhash import find_near_duplicate_groups
from voltwarden.llm.toxicity import fit_toxicity_model, score_toxicity
from voltwarden.plans.parallelism import repartition_small_scan

SOURCE_WEIGHTS = (5, 2, 1)
MIN_GOOD_SCORE = 0.7
# Toxic rows are mild below 4 marker terms, serious from 4, and severe from 10.
MARKER_STEPS = (4, 10)
QUERY_STRIDE = 50
LONG_PASSAGE_SETTINGS = RepeatSettings(min_words=51)


def is_held_out() -> Column:
    """Return whether a document is in the 25% split held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(_read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence manifest, with each chunk's position and token id checksum."""
    chunks = decompose(_read(spark, data_dir, "documents"))
    manifest = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    offset = F.lit(0).cast("long").alias("offset")
    return bucket_by_length(manifest).select(
        *manifest.columns, "sequence_id", offset, "batch_id"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the pages with article markup."""
    pages = _read(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        pages, fit_extraction_model(label_by_markup(pages))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected fraction of good lines and its predicted quality label."""
    docs = _read(spark, data_dir, "documents")
    scored_df = score_lines(
        docs, fit_line_model(docs, _load_training_labels(spark, data_dir, "quality"))
    )
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts, calibrated quality probability and filter decision."""
    docs = _read(spark, data_dir, "documents")
    return score_quality(
        docs, fit_ngram_model(docs, _load_training_labels(spark, data_dir, "quality"))
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction and expected severity from 0 to 3."""
    docs = _read(spark, data_dir, "documents")
    labels = _load_training_labels(spark, data_dir, "toxic")
    return score_toxicity(docs, fit_toxicity_model(docs, labels, MARKER_STEPS))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and all its languages by descending proportion."""
    docs = _read(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    languages = F.array_join("mixture.lang", ",").alias("languages")
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", languages)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 50th doc id, using its full text as the query."""
    docs = _read(spark, data_dir, "documents")
    query_docs = docs.filter(F.col("doc_id") % QUERY_STRIDE == 0)
    return search(
        build_index(docs), query_docs.select(F.col("doc_id").alias("query_id"), "text")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passage deduplication statistics and a digest of the remaining text.

    `n_passage_words` counts words in repeats of over 50 words, even those too short to remove.
    """
    n_removed = F.col("n_bytes") - F.octet_length("kept")
    return remove_repeats(
        _read(spark, data_dir, "documents"), LONG_PASSAGE_SETTINGS
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_passage_words",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    mixed_df = mix_sources(_read(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "rate",
        "copies",
    )


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return repartition_small_scan(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_column).alias("label")
    )
