"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

import math
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwarden.functions.numbers import exceeds_threshold
from voltwarden.models.batches import score_in_blocks, score_column, to_matrix
from voltwarden.models.scaler import Scaler
from voltwarden.models.training_set import SEED, TrainingSet, sample_pool
from voltwarden.plans.ranks import percentile
from voltwarden.plans.reuse import cached
from voltwarden.schemas import MEASUREMENTS, MODEL_FOREST_SCHEMA

EULER_GAMMA = 0.5772156649
LEAF = -1

# One row per fitted forest; exploding `nodes` gives the storage format. The roots come first,
# followed by the two children of each split node, in parent order.
FITTED_FOREST_SCHEMA = f"sample_size INT, nodes ARRAY<STRUCT<{MODEL_FOREST_SCHEMA}>>"


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. `contamination` is the fraction of training rows to flag."""

    trees: int = 100
    sample_size: int = 256
    contamination: float = 0.01
    seed: int = SEED

    @property
    def pool_rows(self) -> int:
        """Number of rows to sample from the table so that the trees get disjoint subsamples."""
        required_rows = self.trees * self.sample_size
        return required_rows + 6 * math.isqrt(required_rows)


@dataclass(frozen=True, eq=False)
class Forest:
    """A `nodes` table of trees, each fit on `sample_size` rows. Flags scores above `cutoff`."""

    nodes: pa.Table
    sample_size: int = 256
    cutoff: float = 0.6

    @classmethod
    def from_table(cls, table: pa.Table, **settings: float) -> Self:
        """Load and validate a forest from its storage format."""
        node_ids = table["node_id"].to_numpy()
        feature = table["feature"].to_numpy()
        children_exist = all(
            np.isin(table[side], node_ids).all() for side in ("left_id", "right_id")
        )
        if not children_exist or 0 not in table["depth"].to_numpy():
            raise ValueError(
                "a forest needs roots, and every child must be one of its nodes"
            )
        if feature.min() < LEAF or feature.max() >= len(MEASUREMENTS):
            raise ValueError("a forest's node splits on an unknown feature")
        return cls(table.sort_by("node_id"), **settings)

    @classmethod
    def from_grown(cls, table: pa.Table) -> Self:
        """Load a forest from the first row of a `build_sensor_forests` result."""
        nodes = pa.Table.from_struct_array(table["nodes"][0].values)
        return cls(nodes, table["sample_size"][0].as_py())

    @classmethod
    def from_outline(cls, table: pa.Table) -> Self:
        """Reconstruct a forest from the first row of a `compact_forest_columns` projection."""
        size, feature, split = (
            table[name][0].values for name in ("size", "feature", "split")
        )
        node_ids = np.arange(len(size))
        is_split = feature.to_numpy() != LEAF
        parents = np.repeat(node_ids[is_split], 2)
        n_trees = len(node_ids) - len(parents)
        root = node_ids.copy()
        depth = np.zeros(len(node_ids), np.int32)
        while (is_child := root >= n_trees).any():
            root[is_child] = parents[root[is_child] - n_trees]
            depth += is_child
        left_id = np.where(is_split, n_trees + 2 * (is_split.cumsum() - 1), node_ids)
        nodes = {
            "node_id": node_ids,
            "tree_id": root,
            "depth": depth,
            "size": size,
            "feature": feature.cast(pa.int32()),
            "split": split,
            "left_id": left_id,
            "right_id": left_id + is_split,
        }
        return cls(pa.table(nodes), table["sample_size"][0].as_py())

    def to_table(self) -> pa.Table:
        """Return the storage format: one row per node. A leaf's child IDs both point to itself."""
        return self.nodes

    def score(self, z: np.ndarray) -> np.ndarray:
        """Return each vector's anomaly score between 0 and 1. Shorter paths score higher."""
        expected_length = max(
            float(_average_path_length(np.array(self.sample_size))), 1.0
        )
        n_trees = np.count_nonzero(self.nodes["depth"].to_numpy() == 0)
        total_length = sum(
            score_in_blocks(leaf_set.path_lengths, z, 256)
            for leaf_set in self._leaf_sets
        )
        return np.exp2(-total_length / n_trees / expected_length)

    @cached_property
    def _leaf_sets(self) -> list["_LeafSet"]:
        """The feature-space bounding box of every leaf, grouped into sets of bounded size."""
        nodes = {name: self.nodes[name].to_numpy() for name in self.nodes.column_names}
        lows = np.full((self.nodes.num_rows, len(MEASUREMENTS)), -np.inf)
        highs = -lows
        for depth in range(nodes["depth"].max()):
            parent = np.flatnonzero(
                (nodes["depth"] == depth) & (nodes["feature"] != LEAF)
            )
            feature = nodes["feature"][parent]
            split = nodes["split"][parent]
            left = np.searchsorted(nodes["node_id"], nodes["left_id"][parent])
            right = np.searchsorted(nodes["node_id"], nodes["right_id"][parent])
            lows[left] = lows[right] = lows[parent]
            highs[left] = highs[right] = highs[parent]
            highs[left, feature] = np.minimum(highs[parent, feature], split)
            lows[right, feature] = np.maximum(lows[parent, feature], split)

        leaves = np.flatnonzero(nodes["feature"] == LEAF)
        leaves = leaves[np.argsort(nodes["tree_id"][leaves], kind="stable")]
        tree_ids = nodes["tree_id"][leaves]
        bit_indices = (
            np.arange(len(leaves)) - np.searchsorted(tree_ids, tree_ids)
        ) % 64
        set_ids, word_indices = np.divmod(
            (bit_indices == 0).cumsum() - 1, _LeafSet.WORDS
        )
        lengths = nodes["depth"] + _average_path_length(nodes["size"])
        set_masks = (set_ids == set_id for set_id in range(set_ids[-1] + 1))
        return [
            _LeafSet(
                lows[leaves[mask]],
                highs[leaves[mask]],
                lengths[leaves[mask]],
                word_indices[mask],
                bit_indices[mask],
            )
            for mask in set_masks
        ]


class _LeafSet:
    """Bitset index that finds a vector's leaves without tree traversal (Lucchese et al., 2015).

    Each leaf is one bit, and all leaves in a 64-bit word belong to one tree. A lookup table per
    feature maps a value to the leaves whose range contains it. Intersecting these bitsets leaves at
    most one bit set per word.
    """

    WORDS = 40

    def __init__(
        self,
        lows: np.ndarray,
        highs: np.ndarray,
        lengths: np.ndarray,
        word_indices: np.ndarray,
        bit_indices: np.ndarray,
    ) -> None:
        n_words = word_indices[-1] + 1
        bit_masks = np.uint64(1) << bit_indices.astype(np.uint64)
        # Index 64 is the sentinel for a word with no bit set.
        self._lengths = np.zeros((n_words, 65))
        self._lengths[word_indices, bit_indices] = lengths
        self._tables = []
        for low, high in zip(lows.T, highs.T):
            edges = np.setdiff1d([low, high], [-np.inf, np.inf])
            start = np.searchsorted(edges, low, side="right")
            stop = np.maximum(np.searchsorted(edges, high) + 1, start)
            toggles = np.zeros((len(edges) + 2, n_words), np.uint64)
            np.bitwise_xor.at(toggles, (start, word_indices), bit_masks)
            np.bitwise_xor.at(toggles, (stop, word_indices), bit_masks)
            self._tables.append((edges, np.bitwise_xor.accumulate(toggles)))

    def path_lengths(self, z: np.ndarray) -> np.ndarray:
        """Return each vector's total path length over the leaves in this set that contain it."""
        feature_bitsets = (
            table.take(np.searchsorted(edges, values), axis=0)
            for (edges, table), values in zip(self._tables, z.T)
        )
        bit_indices = np.bitwise_count(
            reduce(np.bitwise_and, feature_bitsets) - np.uint64(1)
        )
        return self._lengths.take(
            bit_indices + np.arange(0, self._lengths.size, 65)
        ).sum(axis=1)


def _average_path_length(size: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of `size` rows."""
    n = np.maximum(size, 3).astype(np.float64)
    expected_length = 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n
    return np.where(size > 2, expected_length, size == 2)


def score_isolation_forest(
    readings_df: DataFrame, forest: Forest, scaler: Scaler
) -> DataFrame:
    """Add the `score` and `anomaly_iforest` columns."""
    scored_df = readings_df.withColumn(
        "score", score_column(forest.score, scaler.vector())
    )
    return scored_df.withColumn(
        "anomaly_iforest", exceeds_threshold(F.col("score"), forest.cutoff)
    )


def fit_isolation_forest(
    training_set: TrainingSet, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Build a forest and calibrate its cutoff on the scores of all training rows."""
    return calibrate_forest(
        build_forest(training_set, settings), training_set, [settings.contamination]
    )[0]


def build_forest(
    training_set: TrainingSet, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Build the trees. Only the fixed-size sample pool is shuffled, regardless of table size."""
    pool_df = sample_pool(
        training_set.vectors(), settings.pool_rows / training_set.count, settings.seed
    )
    single_group_df = pool_df.withColumn("sensor_id", F.lit(None).cast("string"))
    return Forest.from_grown(build_sensor_forests(single_group_df, settings).toArrow())


def calibrate_forest(
    forest: Forest, training_set: TrainingSet, contamination_rates: list[float]
) -> list[Forest]:
    """Return a copy of the forest with the exact cutoff for each contamination rate."""
    score = score_column(forest.score, F.col("z")).alias("score")
    scores_df = training_set.vectors().select(score, "copies")
    with cached(scores_df):
        cutoffs = [
            percentile(
                scores_df,
                "score",
                1 - rate,
                training_set.count,
                weight="copies",
                bounds=(0, 1),
            )
            for rate in contamination_rates
        ]
    return [replace(forest, cutoff=cutoff) for cutoff in cutoffs]


def build_sensor_forests(pools_df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Build one forest per `sensor_id` from its pool, whose size is bounded by `sample_pool`."""

    def fit_group(pool: pa.Table) -> pa.Table:
        z = to_matrix(pool["z"])
        z = z[np.lexsort((*z.T, pool["draw"].to_numpy()))]
        rng = np.random.default_rng(settings.seed)
        sample_size = min(settings.sample_size, len(z))
        # Trees get disjoint subsamples. Rows are reshuffled and reused only if there are too few.
        samples_per_pass = len(z) // sample_size
        permutations = [
            rng.permutation(z)[: samples_per_pass * sample_size]
            for _ in range(-(-settings.trees // samples_per_pass))
        ]
        samples = np.concatenate(permutations).reshape(-1, sample_size, z.shape[1])
        nodes = _build_trees(samples[: settings.trees], rng)
        return pa.table(
            {
                "sensor_id": pool["sensor_id"][:1],
                "sample_size": pa.array([sample_size], pa.int32()),
                "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
            }
        )

    groups = pools_df.select("sensor_id", "draw", "z").groupBy("sensor_id")
    return groups.applyInArrow(fit_group, f"sensor_id STRING, {FITTED_FOREST_SCHEMA}")


def compact_forest_columns() -> list[Column]:
    """Return a fitted forest's columns without fields implied by node order (13 bytes per node)."""
    feature = F.col("nodes.feature").cast("ARRAY<TINYINT>").alias("feature")
    return [F.col("sample_size"), F.col("nodes.size"), feature, F.col("nodes.split")]


def _build_trees(samples: np.ndarray, rng: np.random.Generator) -> pa.StructArray:
    """Build one tree per sample, all level by level, keeping each node's points contiguous."""
    n_trees, sample_size, n_features = samples.shape
    max_depth = math.ceil(math.log2(sample_size))
    points = samples.reshape(-1, n_features)
    node_id = tree_id = np.arange(n_trees)
    size = np.full(n_trees, sample_size)
    levels = []
    for depth in range(max_depth + 1):
        starts = size.cumsum() - size
        node_indices = np.arange(len(size))
        lows = np.minimum.reduceat(points, starts)
        highs = np.maximum.reduceat(points, starts)
        feature = np.where(highs > lows, rng.random(lows.shape), -1).argmax(axis=1)
        low = lows[node_indices, feature]
        high = highs[node_indices, feature]
        is_split = (high > low) & (depth < max_depth)
        split = np.minimum(
            low + rng.random(len(size)) * (high - low), np.nextafter(high, low)
        )
        first_child = 2 * (is_split.cumsum() - 1)
        left_id = node_id[-1] + 1 + first_child
        level = {
            "node_id": node_id,
            "tree_id": tree_id,
            "depth": np.full(len(size), depth, np.int32),
            "size": size.astype(np.int32),
            "feature": np.where(is_split, feature, LEAF).astype(np.int32),
            "split": np.where(is_split, split, 0.0),
            "left_id": np.where(is_split, left_id, node_id),
            "right_id": np.where(is_split, left_id + 1, node_id),
        }
        levels.append(pa.record_batch(level).to_struct_array())
        if not is_split.any():
            break

        parent = np.repeat(node_indices, size)
        points = points[is_split[parent]]
        parent = parent[is_split[parent]]
        child = first_child[parent] + (
            points[np.arange(len(parent)), feature[parent]] > split[parent]
        )
        points = points[np.argsort(child, kind="stable")]
        size = np.bincount(child)
        node_id = node_id[-1] + 1 + np.arange(len(size))
        tree_id = np.repeat(tree_id[is_split], 2)
    return pa.concat_arrays(levels)
