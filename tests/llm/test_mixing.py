"""Tests for source mixing: target allocation, optimality of the sampling rates, and rounding."""

import math
import random
from collections import defaultdict

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents
from voltwarden.llm import mixing, queries
from voltwarden.llm.mixing import MixSettings, mix_sources, resample_by_mix
from voltwarden.sources.inputs import create_small_df


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while weights:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def group_by_source(mixed_df):
    groups = defaultdict(list)
    for row in mixed_df.collect():
        groups[row.source].append(row)
    return groups


def assert_meets_targets(groups):
    sizes = {source: sum(row.size for row in rows) for source, rows in groups.items()}
    for source, target in reference_targets(sizes).items():
        rows = groups[source]
        assert {(row.source_size, round(row.target, 6)) for row in rows} == {
            (sizes[source], round(target, 6))
        }
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-5
        )
        sampled_size = sum(row.copies * row.size for row in rows)
        assert abs(sampled_size - target) <= max(row.size for row in rows) / 2
        assert all(abs(row.copies - row.rate) < 1 and row.copies <= 2 for row in rows)


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(3)
    sources = ["hot"] * 8 + ["Z", "a", "é", "￿", "😀", "", None]
    sizes = [int(rng.lognormvariate(3, 1.3)) for _ in range(1500)]
    rows = [(n, "w " * size, "en", rng.choice(sources)) for n, size in enumerate(sizes)]
    return make_documents(spark, rows)


@pytest.fixture(scope="module")
def uneven_mix(uneven):
    return mix_sources(uneven, (5, 2, 1))


def test_source_mix_query_meets_targets_without_python_udfs(spark, small_dir):
    mixed_df = queries.source_mix(spark, small_dir)
    assert_meets_targets(group_by_source(mixed_df))
    assert mixed_df.filter("taken != copies * size").count() == 0
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_rates_follow_one_exponential_tilt_per_source(uneven_mix):
    groups = group_by_source(uneven_mix)
    assert_meets_targets(groups)
    for rows in groups.values():
        tilts = [
            math.log(row.rate / 1.5) / row.size for row in rows if 1e-80 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    sampled_size = sum(row.copies * row.size for row in groups["hot"])
    assert abs(sampled_size - groups["hot"][0].target) <= 2


def test_resampling_is_independent_of_partitioning_and_join_strategy(
    uneven, uneven_mix, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    copies = dict(collect_rows(uneven_mix.select("doc_id", "copies")))
    expected = [row for row in collect_rows(uneven) for _ in range(copies[row[0]])]
    assert_same_rows(resample_by_mix(uneven.repartition(5), (5, 2, 1)), expected)


def test_unweighted_sources_get_zero_copies(spark):
    docs = make_documents(
        spark, [(n, "a b c d", "en", "xyz"[n % 3]) for n in range(30)]
    )
    weights_df = create_small_df(
        spark, [("x", 3.0), ("y", 1.0), ("w", 9.0)], "source string, weight double"
    )
    mixed_df = mix_sources(docs, weights_df, MixSettings(budget=4 / 3, max_copies=4))
    actual = mixed_df.select("source", "copies").distinct()
    assert_same_rows(actual, [("x", 3), ("y", 1), ("z", 0)])


def test_edge_case_rows(odd_docs):
    mixed_df = mix_sources(odd_docs, (5, 2, 1))
    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(mixed_df.select("doc_id", "size"), sizes)
    assert_meets_targets(group_by_source(mixed_df))


def test_empty_input(no_docs):
    assert mix_sources(no_docs, (5, 2, 1)).count() == 0
