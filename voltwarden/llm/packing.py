"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

A document is split into maximum-length chunks, and the remainder into powers of two. Each chunk is
its own sequence, so sequences never span documents or need padding. Sequences of equal length form
a bucket, from which batches with the same number of tokens are drawn.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltwarden.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    portions,
    sanitize_text,
)
from voltwarden.llm.staging import doc_id
from voltwarden.llm.tokens import CachingEncoder, read_vocabulary
from voltwarden.plans.lanes import unique_column_name
from voltwarden.plans.parallelism import get_shuffle_partitions
from voltwarden.plans.reuse import SMALL_ROW_GROUPS, new_temp_path
from voltwarden.sources.inputs import create_small_df

CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
ENCODED_BYTES = 2**21
MAX_SHARD_BITS = 15


@dataclass(frozen=True)
class PackingSettings:
    """Maximum tokens per sequence and per batch (both powers of two), and the end-of-text id."""

    max_tokens: int = 1024
    batch_tokens: int = 2**16
    end_id: int = 0
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = self.max_tokens, self.batch_tokens
        if (
            any(size < 1 or size.bit_count() != 1 for size in sizes)
            or sizes[0] > sizes[1]
        ):
            raise ValueError(
                "max_tokens and batch_tokens must be ascending powers of two"
            )


def pack(
    docs: DataFrame,
    settings: PackingSettings = PackingSettings(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Return one row per sequence, with the columns of `decompose` and `bucket_by_length`."""
    return bucket_by_length(decompose(docs, settings, vocabulary), settings)


def decompose(
    docs: DataFrame,
    settings: PackingSettings = PackingSettings(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the tokens into chunks, longest first.

    A chunk has `doc_id`, `start`, `length`, `doc_tokens` and its `ids` as little-endian 32-bit
    integers. `vocabulary` is the path of a tokenizer file. A null or empty text yields one chunk
    holding `end_id`; long texts are not truncated. Each row is split independently, including
    duplicates and null ids. Other columns are ignored, and an empty corpus returns no rows.
    """
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary)
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(vocabulary_broadcast.value)
            for rows in portions(batch["text"], ENCODED_BYTES):
                yield _split_into_chunks(batch[rows], encoder, settings)

    return docs.select(doc_id(), sanitize_text().alias("text")).mapInArrow(
        tokenize_and_chunk, CHUNK_SCHEMA
    )


def bucket_by_length(
    chunks: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Add `sequence_id` and `batch_id` to chunks with `doc_id`, `start` and `length`.

    Both ids are consecutive from 0, assigned by bucket in descending length. Within a bucket, the
    order is a seeded shuffle that does not depend on partitioning. A batch holds sequences of one
    length and at most `batch_tokens` tokens. Batches are assigned round-robin to separate adjacent
    sequences, such as the chunks of duplicate rows.
    """
    spark = chunks.sparkSession
    path = new_temp_path(chunks.sparkSession, "pieces")
    chunks.write.options(compression="zstd", **SMALL_ROW_GROUPS).parquet(path)
    staged_df = spark.read.schema(chunks.schema).parquet(path)

    # Shards are ranges of the sort key, so a rank in a bucket is shard offset plus rank in shard.
    shard_col = unique_column_name("shard", chunks)
    layout_col = unique_column_name("layout", chunks)
    shard_bits = min(MAX_SHARD_BITS, (8 * get_shuffle_partitions(spark)).bit_length())
    # Use a content hash for null ids; otherwise all their first chunks would land in one shard.
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(*staged_df))
    sort_key = F.xxhash64(doc_key, "start", F.lit(settings.seed))
    sharded_df = staged_df.withColumn(
        shard_col, F.shiftright(sort_key, 64 - shard_bits)
    )
    layouts_df = _compute_shard_layouts(
        sharded_df.groupBy("length", shard_col).count(), settings.batch_tokens
    )
    joined_df = sharded_df.join(
        F.broadcast(layouts_df.toDF("length", shard_col, layout_col)),
        ["length", shard_col],
    )

    shard_window = Window.partitionBy("length", shard_col).orderBy(
        sort_key, F.xxhash64(*staged_df)
    )
    rank = F.col(f"{layout_col}.before") + F.row_number().over(shard_window) - 1
    return joined_df.select(
        *staged_df,
        (F.col(f"{layout_col}.first_sequence") + rank).alias("sequence_id"),
        (
            F.col(f"{layout_col}.first_batch") + rank % F.col(f"{layout_col}.batches")
        ).alias("batch_id"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the result of `pack` to a new Parquet table partitioned by length, in batch order."""
    sorted_df = sequences.repartition("batch_id").sortWithinPartitions(
        "length", "batch_id"
    )
    sorted_df.write.partitionBy("length").parquet(path)


def _split_into_chunks(
    docs: pa.RecordBatch, encoder: CachingEncoder, settings: PackingSettings
) -> pa.RecordBatch:
    token_ids, doc_offsets = encoder.encode(docs["text"])
    token_ids = np.insert(token_ids, doc_offsets[1:], settings.end_id)
    doc_lengths = np.diff(doc_offsets) + 1
    bucket_lengths = settings.max_tokens >> np.arange(settings.max_tokens.bit_length())
    chunk_counts = doc_lengths[:, None] // bucket_lengths
    chunk_counts[:, 1:] &= 1
    doc_indices = lengths_to_parent_indices(chunk_counts.sum(axis=1))
    chunk_lengths = np.repeat(
        np.tile(bucket_lengths, len(doc_lengths)), chunk_counts.ravel()
    )
    chunk_offsets = lengths_to_offsets(chunk_lengths)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": chunk_offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": chunk_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": to_binary_array(token_ids, chunk_offsets).cast(pa.binary()),
        }
    )


def _compute_shard_layouts(counts_df: DataFrame, batch_tokens: int) -> DataFrame:
    """Compute each shard's id offsets. Collects at most 2^`MAX_SHARD_BITS` rows per length."""
    buckets: dict[int, list[tuple[int, int]]] = {}
    for length, shard, count in sorted(counts_df.collect()):
        buckets.setdefault(length, []).append((shard, count))
    rows, first_sequence, first_batch = [], 0, 0
    for length, shards in reversed(buckets.items()):
        num_sequences = sum(count for _, count in shards)
        shard_offset = 0
        num_batches = -(-num_sequences * length // batch_tokens)
        for shard, count in shards:
            rows.append(
                (length, shard, shard_offset, first_sequence, first_batch, num_batches)
            )
            shard_offset += count
        first_sequence = first_sequence + num_sequences
        first_batch = first_batch + num_batches
    fields = ["before", "first_sequence", "first_batch", "batches"]
    schema = ", ".join(f"{name} long" for name in ["length", "shard", *fields])
    return create_small_df(counts_df.sparkSession, rows, schema).select(
        "length", "shard", F.struct(*fields)
    )
