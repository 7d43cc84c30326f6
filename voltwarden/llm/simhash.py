"""Near-duplicate detection using SimHash fingerprints and a grid join on segment popcounts.

Each fingerprint is split into segments, whose popcounts are the coordinates of a point. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints. Points within distance d differ on at most d
axes, so they share a cell in at least one of d + 1 grids over disjoint axes. Only points that share
a cell are compared, first by the lower bound and then by exact Hamming distance.

Oversized cells are subdivided in the same way over their unused axes, so cells stay small as the
corpus grows. Identical fingerprints are deduplicated, and each cell emits only a spanning forest of
its edges.
"""

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwarden.llm.batches import map_texts, text_bytes, rebatch_by_key
from voltwarden.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    union_find,
    build_star_edges,
)
from voltwarden.llm.staging import Materializer, doc_id, row_key, staging
from voltwarden.plans.lanes import join_lookup, unique_column_name, with_group_aggregate
from voltwarden.plans.reuse import materialize

FINGERPRINT_BITS = 64
MAX_GRIDS = 4096
MAX_BROADCAST_CELLS = 2**18
POINTS_PER_PASS = 2**15
# Long texts are processed in blocks that end on a word boundary.
TEXT_BLOCK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate criteria. `segment_bits` and `cell_points` only affect performance."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    segment_bits: int = 2
    cell_points: int = 2048

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.cell_points) < 1 or self.max_distance < 0:
            raise ValueError(f"out of range: {self}")
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segment_bits must be 2, 4, 8 or 16")


def fingerprint(settings: SimHashSettings = SimHashSettings()) -> Column:
    """Return the SimHash of `text` as a long: the bits set in over half its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lower-cased. A text shorter than one
    shingle is treated as a single shingle, and a text with no words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [_compute_simhash(text, settings) for text in texts.to_pylist()]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return map_texts(compute_fingerprints, "long", text_bytes())


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Fingerprints are linked if they differ in at most `max_distance` bits. Null and empty texts have
    fingerprint zero and are linked as usual; long texts are not truncated. Duplicate rows are all
    returned. Rows with a null id are also linked, and `component_id` is null only if every id in
    the component is null. Extra columns are ignored, and an empty corpus produces no rows.
    """
    with staging(docs.sparkSession, "simhash") as stage:
        components = materialize(
            _assign_components(docs.select(doc_id(), "text"), settings, stage)
        )
    with_component_ids = with_group_aggregate(
        components,
        ["root"],
        "component_id",
        F.col("doc_id"),
        spread_by=["doc_id"],
        combine=F.min,
    )
    return with_component_ids.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row per `find_near_duplicate_groups` component, preserving all columns.

    The row with the smallest id is kept, nulls last. Exact duplicates are reduced to one row.
    """
    with staging(docs.sparkSession, "simhash") as stage:
        components = _assign_components(
            docs.select(doc_id(), *row_key(), "text"), settings, stage
        )
        min_row_key = F.min(F.struct(F.isnull("doc_id"), "row_id", "row_hash")).alias(
            "first"
        )
        representatives = (
            components.groupBy("root")
            .agg(min_row_key)
            .select("first.row_id", "first.row_hash")
        )
        retained_keys = materialize(representatives)
    key_cols = [unique_column_name(name, docs) for name in retained_keys.columns]
    keyed_docs = docs.withColumns(dict(zip(key_cols, row_key())))
    # Duplicate rows share a key, so each task deduplicates them before the shuffle.
    return (
        keyed_docs.dropDuplicates(key_cols)
        .join(retained_keys.toDF(*key_cols), key_cols, "left_semi")
        .drop(*key_cols)
    )


def link_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings, stage: Materializer
) -> DataFrame:
    """Return edges spanning each near-duplicate component of the distinct `fingerprint` values."""
    grids = _grids_by_depth(settings)
    embedding = _popcount_embedding(settings.segment_bits).alias("point")
    pending = fingerprints.select("fingerprint", embedding, F.lit(0).alias("grid"))
    leaf_cells = []
    for depth, masks in enumerate(grids):
        cells = _assign_cells(
            pending, masks, len(masks) // (len(grids[depth - 1]) if depth else 1)
        )
        cell_sizes = cells.groupBy("cell").agg(F.count("*").alias("size"))
        oversized_cells = stage(cell_sizes.filter(F.col("size") > settings.cell_points))
        if not (n_oversized := oversized_cells.count()):
            leaf_cells.append(cells.withColumn("size", F.lit(None)))
            break
        can_broadcast = n_oversized <= MAX_BROADCAST_CELLS
        cells = join_lookup(
            cells,
            oversized_cells,
            "cell",
            spread_by=["fingerprint"],
            is_small=can_broadcast,
        )
        should_split = F.isnotnull("size") & F.lit(depth + 1 < len(grids))
        leaf_cells.append(cells.filter(~should_split))
        pending = stage(cells.filter(should_split))
    tiles = _build_tiles(
        reduce(DataFrame.unionByName, leaf_cells), settings.cell_points
    )
    find_edges = partial(_link_within_tiles, max_distance=settings.max_distance)
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def _assign_components(
    docs: DataFrame, settings: SimHashSettings, stage: Materializer
) -> DataFrame:
    """Replace `text` with `fingerprint` and `root`, the smallest fingerprint in its component."""
    fingerprints = stage(
        docs.withColumn("fingerprint", fingerprint(settings)).drop("text")
    )
    edges = link_fingerprints(
        fingerprints.select("fingerprint").distinct(), settings, stage
    )
    roots = connected_components(edges, stage).withColumnRenamed("node", "fingerprint")
    with_roots = join_lookup(fingerprints, roots, "fingerprint", spread_by=["doc_id"])
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_simhash(text: bytes, settings: SimHashSettings) -> bytes:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for shingles in _shingles_by_block(text, settings.shingle_words):
        digests = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(settings.seed))
        hashes = np.fromiter(digests, "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _shingles_by_block(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    words, n_words = [], 0
    for block in TEXT_BLOCK_PATTERN.finditer(text):
        block_words = block[0].lower().split()
        words = words[max(0, len(words) - shingle_words + 1) :] + block_words
        n_words += len(block_words)
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
    if 0 < n_words < shingle_words:
        yield iter([b" ".join(words)])


def _popcount_embedding(segment_bits: int) -> Column:
    """Encode each segment's popcount in unary at that segment's bit offset.

    With this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    coordinates = (
        f"shiftleft(shiftleft(1L, bit_count(shiftright(fingerprint, {offset}) "
        f"& {2**segment_bits - 1})) - 1, {offset})"
        for offset in range(0, FINGERPRINT_BITS, segment_bits)
    )
    return F.expr(" | ".join(coordinates))


def _grids_by_depth(settings: SimHashSettings) -> list[list[int]]:
    """Return the grids at each depth as axis bitmasks. Each grid's children are contiguous."""
    segment_bits = settings.segment_bits
    fan_out = settings.max_distance + 1
    axes = [
        (2**segment_bits - 1) << offset
        for offset in range(0, FINGERPRINT_BITS, segment_bits)
    ]
    masks_by_depth, masks = [], [0]
    while len(masks) * fan_out <= MAX_GRIDS:
        unused_axes = [[axis for axis in axes if not axis & mask] for mask in masks]
        if min(map(len, unused_axes)) < fan_out:
            break
        masks = [
            mask | sum(unused[child::fan_out])
            for mask, unused in zip(masks, unused_axes)
            for child in range(fan_out)
        ]
        masks_by_depth.append(masks)
    return masks_by_depth or [masks]


def _assign_cells(points: DataFrame, masks: list[int], fan_out: int) -> DataFrame:
    """Assign each point a `cell` in every child of its current grid."""
    first_child = F.col("grid") * fan_out
    exploded = points.select(
        "fingerprint",
        "point",
        F.explode(F.sequence(first_child, first_child + fan_out - 1)).alias("grid"),
    )
    mask = F.lit(np.array(masks, np.uint64).view(np.int64))[F.col("grid")]
    return exploded.withColumn(
        "cell", F.xxhash64("grid", F.col("point").bitwiseAND(mask))
    )


def _build_tiles(cells: DataFrame, cell_points: int) -> DataFrame:
    """Create one tile per cell, or one per pair of hash buckets if the cell is still oversized."""
    n_buckets = F.coalesce(F.ceil(F.col("size") / cell_points), F.lit(1))
    bucket = F.pmod(F.xxhash64("fingerprint"), n_buckets)
    replicated = cells.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    tile = F.xxhash64("cell", F.least(bucket, "other"), F.greatest(bucket, "other"))
    return replicated.select(tile.alias("tile"), "point", "fingerprint")


def _link_within_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find edges by sweeping each tile in coordinate-sum order; nearby points have similar sums."""
    for batch in rebatch_by_key(batches, "tile", POINTS_PER_PASS):
        tile_indices = np.unique(batch["tile"].to_numpy(), return_inverse=True)[1]
        points = batch["point"].to_numpy().view(np.uint64)
        sort_keys = tile_indices * (
            FINGERPRINT_BITS + max_distance + 1
        ) + np.bitwise_count(points)
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        points = points[order]
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)[order]
        roots = np.arange(len(order))
        window_sizes = (
            np.searchsorted(sort_keys, sort_keys + max_distance, "right") - roots
        )
        active = roots.copy()
        for step in range(1, window_sizes.max()):
            active = active[window_sizes[active] > step]
            candidates = active[
                np.bitwise_count(points[active] ^ points[active + step]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + step]
                )
                <= max_distance
            ]
            roots = union_find(roots, matches, matches + step)
        yield build_star_edges(fingerprints.view(np.int64), roots)
