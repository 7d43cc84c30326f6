"""Resumable multi-stage corpus pipelines.

A run over a large corpus can outlast its cluster. Each stage's output is therefore committed
atomically with a rename, and a rerun in the same directory resumes after the last completed stage.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwarden.llm.batches import text_bytes
from voltwarden.plans.parallelism import repartition_small_scan
from voltwarden.plans.reuse import materialize
from voltwarden.sources import files

log = logging.getLogger(__name__)

PipelineStep = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, PipelineStep]],
    data_dir: str,
    work_dir: str,
) -> dict[str, DataFrame]:
    """Run the stages in order and return the input `documents` followed by each stage's output.

    Outputs are written to `work_dir/<name>` and reused if they exist. Each records its lineage (the
    input path, input size and upstream stage names), and a mismatch raises ValueError. Nothing is
    overwritten, so use a new `work_dir` after changing a stage's code or settings.
    """
    input_path = f"{data_dir.rstrip('/')}/documents.parquet"
    stage_names = [name for name, _ in stages]
    if len({"documents", *stage_names}) <= len(stage_names):
        raise ValueError(f"every stage needs a name of its own: {stage_names}")
    docs = spark.read.parquet(input_path)
    input_bytes = files.size(spark, input_path)
    tables = {"documents": docs}
    for name, stage_fn in stages:
        output_path = f"{work_dir}/{name}"
        lineage = {"input": input_path, "bytes": input_bytes, "tables": list(tables)}
        if not files.exists(spark, output_path):
            with files.appearing_at(spark, output_path) as temp_path:
                materialize(
                    stage_fn(spark, repartition_small_scan(docs), data_dir), temp_path
                )
                files.write_json(spark, f"{temp_path}/_origin.json", lineage)
        elif (
            stored_lineage := files.read_json(spark, f"{output_path}/_origin.json")
        ) == lineage:
            log.info("%s is already finished", name)
        else:
            raise ValueError(
                f"{output_path} was made from {stored_lineage}, not from {lineage}"
            )
        docs = tables[name] = spark.read.parquet(output_path)
    return tables


def summarise_stages(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `step`, `stage`, `rows` and `text_bytes` for each table, in pipeline order.

    `text_bytes` is null for tables without a `text` column.
    """

    def summarise_table(step: int, name: str) -> DataFrame:
        total_bytes = F.coalesce(F.sum(F.octet_length(text_bytes())), F.lit(0))
        return tables[name].agg(
            F.lit(step).alias("step"),
            F.lit(name).alias("stage"),
            F.count("*").alias("rows"),
            (total_bytes if "text" in tables[name].columns else F.lit(None)).alias(
                "text_bytes"
            ),
        )

    return reduce(
        DataFrame.union, map(summarise_table, range(len(tables)), tables)
    ).orderBy("step")
