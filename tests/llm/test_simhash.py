"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
import string

import pytest
import xxhash

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_prose
from voltwarden.llm import queries
from voltwarden.llm.components import EDGE_SCHEMA, connected_components
from voltwarden.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from voltwarden.llm.staging import staging
from voltwarden.sources.inputs import create_small_df

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns) or "0",
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def signed(value):
    return value - 2**64 * (value >> 63)


def test_near_duplicates_query_matches_brute_force(spark, small_dir):
    docs = collect_rows(
        spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    components = reference_connected_components(fingerprints, edges)
    assert len(set(components.values())) < len(docs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    ]
    assert_same_rows(queries.near_duplicates(spark, small_dir), expected)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(cell_points=24),
        SimHashSettings(segment_bits=16, cell_points=8),
        SimHashSettings(segment_bits=16, max_distance=5, cell_points=64),
    ],
    ids=["plain", "crowded cells", "tiles", "no grid"],
)
def test_grid_join_preserves_connected_components(spark, settings):
    rng, fingerprints = random.Random(1), {0, 2**64 - 1}
    for _ in range(12):
        current = centre = rng.getrandbits(64)
        for _ in range(30):
            current ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints |= {
                current,
                centre ^ sum(1 << bit for bit in rng.sample(range(12), 3)),
            }
    max_distance = settings.max_distance
    expected_edges = [
        (signed(a), signed(b))
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    ]
    nodes = list(map(signed, fingerprints))
    fingerprints_df = create_small_df(
        spark, [(node,) for node in nodes], "fingerprint long"
    )
    with staging(spark, "test") as stage:
        actual_edges = collect_rows(link_fingerprints(fingerprints_df, settings, stage))
    assert reference_connected_components(
        nodes, actual_edges
    ) == reference_connected_components(nodes, expected_edges)


def test_connected_components_spanning_multiple_tasks(spark):
    path = random.Random(2).sample(range(-60, 60), 120)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 460)),
        (900, 900),
    ]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with staging(spark, "test") as stage:
        actual = connected_components(
            create_small_df(spark, edges, EDGE_SCHEMA), stage, edges_per_task=64
        )
        assert_same_rows(
            actual, [pair for pair in components.items() if pair[0] != pair[1]]
        )


def test_edge_case_rows(odd_docs):
    expected = [
        (
            doc_id,
            signed(reference_fingerprint(text)),
            1 if doc_id in (1, 2, 3) else doc_id,
        )
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(find_near_duplicate_groups(odd_docs), expected)


def test_keeps_smallest_id_per_group(spark):
    text = generate_prose(1, 4000)
    rows = [
        (None, text),
        (9, text.upper()),
        *[(4, f"{text} more")] * 2,
        (6, generate_prose(2)),
    ]
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows))
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows[3:])


def test_duplicate_rows_are_partially_aggregated_before_text_shuffle(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, [(1, generate_prose(1))] * 50)
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("LeftSemi") < plan.index("Exchange") < plan.index("partial_first")
    assert deduplicated_df.count() == 1


def test_empty_input(no_docs):
    assert find_near_duplicate_groups(no_docs).count() == 0
