"""From raw documents to packed training sequences, in five stages.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the input columns. An empty corpus produces empty output, long texts
are not truncated, and rows are never dropped for having a null ID, language or source.

When run as `spark-submit corpus_pipeline.py DATA WORK`, the job writes each stage's output to WORK,
resumes after the last completed stage on restart, and reports the output size of each stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwarden.llm.language import fit_language_model, filter_languages
from voltwarden.llm.mixing import resample_by_mix
from voltwarden.llm.packing import pack
from voltwarden.llm.queries import LONG_PASSAGE_SETTINGS, SOURCE_WEIGHTS, is_held_out
from voltwarden.llm.repeats import drop_repeated_passages
from voltwarden.llm.runs import run_stages, summarise_stages
from voltwarden.llm.simhash import drop_near_duplicates
from voltwarden.llm.staging import staging
from voltwarden.plans.parallelism import repartition_small_scan
from voltwarden.plans.reuse import materialize
from voltwarden.session import build_session


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters (including null or empty text) or no identifiable language.

    The language model is trained on the documents in `sf_dir`.
    """
    train_df = repartition_small_scan(
        spark.read.parquet(f"{sf_dir}/documents.parquet")
    ).filter(~is_held_out())
    return filter_languages(docs, fit_language_model(train_df))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest ID per near-duplicate cluster.

    All documents with no words are treated as one cluster.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 400+ bytes or over 50 words, dropping rows that become empty.

    Null and empty input texts pass through. `n_chars`, if present, is updated to the new length.
    """
    deduped_df = drop_repeated_passages(docs, LONG_PASSAGE_SETTINGS)
    if "n_chars" not in docs.columns:
        return deduped_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", F.coalesce(length, "n_chars"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row zero, one or two times.

    Upsampled rows keep their original ID. Documents with no words are dropped.
    """
    return resample_by_mix(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token IDs and their checksum.

    Duplicate rows are packed independently. Null or empty text yields only the end-of-text token.
    """
    return pack(docs).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "batch_id",
        "ids",
    )


PIPELINE_STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, staging intermediate results as Parquet.

    Staging tables are kept until the sequences are written to `output_dir`, a new directory that
    defaults to a location in the shared directory.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning_stages, (_, final_transform) = PIPELINE_STAGES
    with staging(spark, "corpus") as stage:
        for _, transform in cleaning_stages:
            docs = stage(transform(spark, repartition_small_scan(docs), sf_dir))
        return materialize(
            final_transform(spark, repartition_small_scan(docs), sf_dir), output_dir
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages not yet completed in the work directory and print each stage's output size."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("work", help="the folder for the stages' tables")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    summarise_stages(run_stages(spark, PIPELINE_STAGES, args.data, args.work)).show(
        truncate=False
    )


if __name__ == "__main__":
    main()
