"""Run one corpus operator over a data folder and write its result as a new Parquet table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from voltwarden.llm import queries
from voltwarden.session import build_session
from voltwarden.sources import files

JOBS = {
    "extract": queries.page_texts,
    "languages": queries.document_languages,
    "quality": queries.quality_verdicts,
    "line-quality": queries.line_quality_scores,
    "toxicity": queries.toxicity_grades,
    "near-duplicates": queries.near_duplicates,
    "repeats": queries.repeated_passages,
    "similar": queries.similar_documents,
    "mix": queries.source_mix,
    "pack": queries.packed_sequences,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and write its table atomically, never overwriting existing output."""
    parser = argparse.ArgumentParser(
        prog="python -m voltwarden.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, query in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data", help="the folder that holds the input tables")
        subparser.add_argument("output", help="a free path for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"corpus-{args.job}")
    if files.exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    with files.appearing_at(spark, args.output) as staging_path:
        JOBS[args.job](spark, args.data).write.parquet(staging_path)
