"""Distributed connected components for graphs of any size.

Large-star and small-star steps (Kiveris et al., 2014) alternate until every node points directly to
the smallest node of its component. Between rounds, each task locally contracts its bounded
partition of the edges, which resolves most components without further iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwarden.llm.staging import Materializer
from voltwarden.plans.lanes import with_group_aggregate

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 2**19


def connected_components(
    edges_df: DataFrame, materialize: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node to the smallest node in its component, given undirected (`node`, `root`) edges.

    Returns one row per node, except for the smallest node of each component.
    """
    edges_df = materialize(edges_df)
    while True:
        num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
        stars_df = materialize(
            edges_df.repartition(num_partitions, "node", "root").mapInArrow(
                _contract_local_components, EDGE_SCHEMA
            )
        )
        if _has_converged(stars_df):
            return stars_df
        edges_df = materialize(_small_star(materialize(_large_star(stars_df))))


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each `left[i]` with `right[i]` and return the root of every element."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root."""
    is_child = roots != np.arange(len(roots))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, (left, right) = np.unique(np.hstack(endpoints), return_inverse=True)
        yield build_star_edges(nodes, union_find(np.arange(len(nodes)), left, right))


def _has_converged(edges_df: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, down, up)"
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        (F.sum("down") + F.max("up")).alias("degree")
    )
    return degrees_df.filter(F.col("degree") > 1).count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = edges_df.selectExpr(
        "stack(2, node, root, root, node) AS (centre, other)"
    )
    with_min_df = with_group_aggregate(
        neighbours_df,
        ["centre"],
        "least",
        F.least("centre", "other"),
        spread_by=["other"],
        combine=F.min,
    )
    return _orient_edges(
        with_min_df.filter(F.col("other") > F.col("centre")), "other", "least"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    with_min_df = with_group_aggregate(
        edges_df, ["node"], "least", F.col("root"), spread_by=["root"], combine=F.min
    )
    members_df = with_min_df.select(
        F.explode(F.array("node", "root")).alias("member"), "least"
    )
    return _orient_edges(members_df, "member", "least")


def _orient_edges(pairs_df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    edges_df = pairs_df.select(
        F.greatest(left_col, right_col).alias("node"),
        F.least(left_col, right_col).alias("root"),
    )
    return edges_df.filter(F.col("node") != F.col("root")).distinct()
