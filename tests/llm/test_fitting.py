"""Tests for bounded training samples and held-out label leakage."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table
from tests.llm.corpora import make_labels, numbered
from voltwarden.llm import queries
from voltwarden.llm.fitting import SampleLimits, collect_labelled_sample


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs = numbered(spark, ["x" * 10] * 2000)
    labels_df = make_labels(spark, [(n, int(n % 10 == 0)) for n in range(2000)])
    features = F.struct(F.length("text").alias("size"))
    sample = collect_labelled_sample(
        docs, labels_df, 2, features, SampleLimits(rows=200)
    )
    assert 150 < len(sample) <= 200
    assert sample["label"].to_numpy().mean() == pytest.approx(0.5, abs=0.1)
    assert dict(zip(sample["label"].to_pylist(), sample["weight"].to_pylist())) == {
        0: 18,
        1: 2,
    }
    byte_limited_sample = collect_labelled_sample(
        docs.repartition(3), labels_df, 2, features, SampleLimits(200, text_bytes=505)
    )
    assert byte_limited_sample.equals(sample[:50])


@pytest.mark.parametrize(
    "query",
    [
        queries.line_quality_scores,
        queries.quality_verdicts,
        queries.toxicity_grades,
        queries.document_languages,
    ],
)
def test_held_out_labels_do_not_affect_results(spark, small_dir, tmp_path, query):
    label_overrides = {"documents": {"lang": F.lit("xx")}}
    label_overrides["labels"] = {name: 1 - F.col(name) for name in ("quality", "toxic")}
    for table, overrides in label_overrides.items():
        df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        for name, value in overrides.items():
            corrupted_label = F.when(queries.is_held_out(), value).otherwise(
                F.col(name)
            )
            df = df.withColumn(name, corrupted_label)
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert_same_table(query(spark, str(tmp_path)), query(spark, small_dir))
