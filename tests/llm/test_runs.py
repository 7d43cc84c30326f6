"""Tests for resuming interrupted pipeline runs and for the CLI commands."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_table, collect_rows
from tests.llm.corpora import numbered
from voltwarden.llm import cli, queries
from voltwarden.llm.runs import run_stages, summarise_stages


def drop_nulls(spark, docs, data_dir):
    return docs.filter("text IS NOT NULL")


def measure(spark, docs, data_dir):
    return docs.select("doc_id", F.length("text").alias("length"))


def fail(spark, docs, data_dir):
    raise ConnectionError("lost on purpose")


@pytest.fixture
def data(spark, tmp_path):
    numbered(spark, ["één", "", None]).write.parquet(
        f"{tmp_path}/data/documents.parquet"
    )
    return f"{tmp_path}/data"


def test_rerun_resumes_after_last_completed_stage(spark, data, tmp_path):
    work_dir = tmp_path / "work"
    with pytest.raises(ConnectionError):
        run_stages(
            spark, [("clean", drop_nulls), ("measure", fail)], data, str(work_dir)
        )
    assert [path.name for path in work_dir.iterdir()] == ["clean"]
    tables = run_stages(
        spark, [("clean", fail), ("measure", measure)], data, str(work_dir)
    )
    assert sorted(collect_rows(tables["measure"])) == [(0, 3), (1, 0)]
    expected_summary = [
        (0, "documents", 3, 5),
        (1, "clean", 2, 5),
        (2, "measure", 2, None),
    ]
    assert list(map(tuple, summarise_stages(tables).collect())) == expected_summary


def test_rejects_stage_outputs_built_from_different_input(spark, data, tmp_path):
    work_dir = f"{tmp_path}/work"
    run_stages(spark, [("measure", measure)], data, work_dir)
    with pytest.raises(ValueError, match="was made from"):
        run_stages(spark, [("clean", drop_nulls), ("measure", measure)], data, work_dir)
    numbered(spark, ["more"]).write.mode("append").parquet(f"{data}/documents.parquet")
    with pytest.raises(ValueError, match="was made from"):
        run_stages(spark, [("measure", measure)], data, work_dir)


def test_rejects_duplicate_stage_names(spark, data, tmp_path):
    with pytest.raises(ValueError, match="name of its own"):
        run_stages(spark, [("clean", drop_nulls)] * 2, data, f"{tmp_path}/work")


def test_pipeline_cli_handles_empty_corpus(no_docs, tmp_path, capsys):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/work"])
    stage_names = {name for name, _ in corpus_pipeline.PIPELINE_STAGES}
    report = capsys.readouterr().out
    assert {path.name for path in (tmp_path / "work").iterdir()} == stage_names
    assert all(name in report for name in stage_names)


def test_cli_writes_output_and_refuses_to_overwrite(spark, data, tmp_path):
    args = ["pack", data, f"{tmp_path}/pieces"]
    cli.main(args)
    with pytest.raises(SystemExit):
        cli.main(args)
    assert_same_table(
        spark.read.parquet(args[-1]), queries.packed_sequences(spark, data)
    )
