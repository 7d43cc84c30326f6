"""Exact BM25 top-k search over a sharded inverted index.

Scan tasks split the corpus into bounded-size shards and index each one, so no text is shuffled.
Queries are grouped into bounded blocks that carry the global document frequencies of their terms.
Each task searches one shard for one query block (see `wand`). All shards score with the same global
statistics, so merging their top-k lists gives the exact result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwarden.llm.batches import (
    to_list_array,
    to_struct_array,
    map_texts,
    lengths_to_offsets,
    portions,
    sanitize_text,
)
from voltwarden.llm.staging import doc_id, staging
from voltwarden.llm.wand import ShardSearcher
from voltwarden.llm.words import TermCounts, count_terms
from voltwarden.plans.reuse import new_temp_path

SHARD_SCHEMA = (
    "n_docs long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "terms array<long>, list_sizes array<int>, postings binary, frequencies binary"
)
TOP_K_SCHEMA = "query_id long, lane int, best array<struct<loss: double, doc_id: long>>"
SHARD_POSTINGS = 2_000_000
BLOCK_TERMS = 2_000_000
MERGE_SALT_BUCKETS = 1024
# Term scores are quantised to multiples of this value, so identical documents tie in any shard.
SCORE_RESOLUTION = 2.0**-30


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: term frequency saturation (`k1`) and length normalisation (`b`)."""

    k1: float = 1.2
    b: float = 0.75

    def __post_init__(self) -> None:
        if not (0 <= self.k1 <= 20 and 0 <= self.b <= 1):
            raise ValueError(f"out of range: {self}")


def build_index(
    docs: DataFrame, path: str | None = None, shard_postings: int = SHARD_POSTINGS
) -> DataFrame:
    """Write a new inverted index table with one row per shard, by default to the shared folder.

    Terms are lower-cased alphanumeric sequences from the full text. A null or empty text counts as
    a document but matches nothing. Duplicate rows and rows with a null id are indexed like any
    other document. Extra columns are ignored.
    """
    texts = docs.select(doc_id(), sanitize_text().alias("text"))
    shards = texts.mapInArrow(
        partial(_build_shards, limit=shard_postings), SHARD_SCHEMA
    )
    return _write_large_rows(shards, path or new_temp_path(docs.sparkSession, "index"))


def open_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by `build_index`."""
    return spark.read.schema(SHARD_SCHEMA).parquet(path)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25Params = Bm25Params(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top `k` documents per query as `query_id`, `rank`, `doc_id` and `score`.

    Each query has a `query_id` and a `text` of any length, whose distinct terms count once each.
    Rows with the same id, including null, are merged into one query. Only documents that share a
    term with the query are returned, so a null or empty query or an empty index produces no rows.
    Ties are broken by ascending `doc_id`, nulls first.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_docs, n_tokens = index.agg(F.sum("n_docs"), F.sum("n_tokens")).first()
    scoring = _Bm25Scorer(bm25, n_docs or 0, (n_tokens or 1) / (n_docs or 1))
    # Cross join whole shards with whole query blocks; both sides have only a few large rows.
    block_shard_pairs = _build_query_blocks(index, queries, block_terms).join(
        index.hint("shuffle_replicate_nl")
    )
    shard_top_k = block_shard_pairs.mapInArrow(
        partial(_search_shards, scoring=scoring, k=k), TOP_K_SCHEMA
    )
    top_k_agg = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    top_k = (
        shard_top_k.groupBy("query_id", "lane")
        .agg(top_k_agg)
        .groupBy("query_id")
        .agg(top_k_agg)
    )
    rank = (F.col("pos") + 1).alias("rank")
    score = (-F.col("col.loss")).alias("score")
    hits = top_k.select("query_id", F.posexplode("best"))
    return hits.select("query_id", rank, "col.doc_id", score)


@dataclass(frozen=True)
class _Bm25Scorer:
    bm25: Bm25Params
    n_docs: int
    mean_length: float

    def rarity(self, doc_freqs: np.ndarray) -> np.ndarray:
        return (self.bm25.k1 + 1) * np.log1p(
            (self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)
        )

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        return self.bm25.k1 * (
            1 - self.bm25.b + self.bm25.b * doc_lengths / self.mean_length
        )


def _write_large_rows(df: DataFrame, path: str) -> DataFrame:
    """Write one Parquet row group per row, so readers load only one row at a time."""
    parquet_options = {
        "parquet.block.row.count.limit": "1",
        "parquet.enable.dictionary": "false",
    }
    df.write.options(compression="zstd", **parquet_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _build_shards(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, term_counts, shard_size = [], [], 0
    for batch in batches:
        for row_slice in portions(batch["text"], min(limit, 2**20)):
            doc_ids += batch["doc_id"][row_slice].to_pylist()
            term_counts.append(count_terms(batch["text"][row_slice]))
            shard_size += len(term_counts[-1].terms) + len(term_counts[-1].sizes)
            if shard_size >= limit:
                yield _build_inverted_shard(doc_ids, term_counts)
                doc_ids, term_counts, shard_size = [], [], 0
    if doc_ids:
        yield _build_inverted_shard(doc_ids, term_counts)


def _build_inverted_shard(
    doc_ids: list[int | None], term_counts: list[TermCounts]
) -> pa.RecordBatch:
    """Build one shard, ordering documents by length so scores in a postings block are similar."""
    doc_lengths = np.concatenate(
        [
            np.diff(lengths_to_offsets(part.counts)[lengths_to_offsets(part.sizes)])
            for part in term_counts
        ]
    )
    length_order = np.argsort(doc_lengths, kind="stable")
    terms_per_doc = np.concatenate([part.sizes for part in term_counts])
    doc_indices = np.repeat(np.argsort(length_order).astype("<i4"), terms_per_doc)
    encoded = pc.dictionary_encode(
        pa.chunked_array([part.terms for part in term_counts])
    )
    term_indices = np.concatenate(
        [np.empty(0, np.int32), *(chunk.indices for chunk in encoded.chunks)]
    )
    posting_order = np.argsort(term_indices.astype(np.int64) << 32 | doc_indices)
    terms = (
        encoded.chunks[-1].dictionary if len(term_indices) else pa.array([], pa.int64())
    )
    term_freqs = np.concatenate([part.counts for part in term_counts], dtype="<i4")
    return pa.record_batch(
        {
            "n_docs": [len(doc_ids)],
            "n_tokens": [int(doc_lengths.sum())],
            "doc_ids": to_list_array(
                pa.array(doc_ids, pa.int64()).take(length_order), [len(doc_ids)]
            ),
            "lengths": to_list_array(doc_lengths[length_order], [len(doc_ids)]),
            "terms": to_list_array(terms, [len(terms)]),
            "list_sizes": to_list_array(
                np.bincount(term_indices).astype(np.int32), [len(terms)]
            ),
            "postings": [doc_indices[posting_order].tobytes()],
            "frequencies": [term_freqs[posting_order].tobytes()],
        }
    )


def _distinct_terms() -> Column:
    def extract_terms(texts: pa.Array) -> pa.Array:
        terms, _, sizes = count_terms(texts)
        return to_list_array(terms, sizes)

    return map_texts(extract_terms, "array<long>", sanitize_text())


def _build_query_blocks(
    index: DataFrame, queries: DataFrame, block_terms: int
) -> DataFrame:
    """Return one row per block: its `queries` and their `vocabulary` with document frequencies."""
    spark = index.sparkSession
    with staging(spark, "queries") as stage:
        tokenized = queries.select(
            F.col("query_id").cast("long"), _distinct_terms().alias("terms")
        )
        merged_terms = F.array_distinct(F.flatten(F.collect_set("terms"))).alias(
            "terms"
        )
        parsed_queries = stage(tokenized.groupBy("query_id").agg(merged_terms))
        n_blocks = math.ceil(
            (parsed_queries.agg(F.sum(F.size("terms") + 1)).first()[0] or 1)
            / block_terms
        )
        bucketed = parsed_queries.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
        )
        block_queries = bucketed.groupBy("block").agg(
            F.collect_list(F.struct("query_id", "terms")).alias("queries")
        )
        shard_doc_freqs = index.select(
            F.inline(F.arrays_zip("terms", "list_sizes"))
        ).toDF("term", "size")
        doc_freqs = shard_doc_freqs.groupBy("term").agg(F.sum("size").alias("holders"))
        query_terms = bucketed.select(
            "block", F.explode("terms").alias("term")
        ).distinct()
        vocabularies = (
            query_terms.join(doc_freqs, "term")
            .groupBy("block")
            .agg(F.collect_list(F.struct("term", "holders")).alias("vocabulary"))
        )
        # Write one file per block, because every shard is read once per input split of this table.
        query_blocks = block_queries.join(vocabularies, "block")
        partitioned = query_blocks.repartitionById(
            n_blocks, F.col("block").cast("int")
        ).drop("block")
        return _write_large_rows(partitioned, new_temp_path(spark, "query-blocks"))


def _search_shards(
    batches: Iterator[pa.RecordBatch], scoring: _Bm25Scorer, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            row = {name: batch[name][row_index] for name in batch.schema.names}
            yield _search_shard(row, scoring, k)


def _search_shard(
    row: dict[str, pa.Scalar], scoring: _Bm25Scorer, k: int
) -> pa.RecordBatch:
    terms, searcher = _open_shard(row, scoring)
    doc_ids = row["doc_ids"].values
    queries = row["queries"].values
    id_ranks = pc.rank(doc_ids, null_placement="at_start").to_numpy()
    query_terms = queries.field("terms")
    term_indices = pc.index_in(query_terms.flatten(), terms).fill_null(-1).to_numpy()
    terms_per_query = np.bincount(
        query_terms.value_parent_indices().filter(term_indices >= 0),
        minlength=len(queries),
    )
    results = []
    for query_indices, doc_indices, scores in searcher.best(
        term_indices[term_indices >= 0], terms_per_query, k
    ):
        order = np.lexsort([id_ranks[doc_indices], -scores, query_indices])
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_indices, query_indices) < k
        ]
        results.append((query_indices[top_k], doc_indices[top_k], scores[top_k]))
    query_indices, doc_indices, scores = map(np.concatenate, zip(*results))
    salt = ((doc_ids[0].as_py() or 0) + row["n_tokens"].as_py()) % MERGE_SALT_BUCKETS
    hits = to_struct_array(
        loss=-SCORE_RESOLUTION * scores, doc_id=doc_ids.take(doc_indices)
    )
    return pa.record_batch(
        {
            "query_id": queries.field("query_id"),
            "lane": np.full(len(queries), salt, np.int32),
            "best": to_list_array(
                hits, np.bincount(query_indices, minlength=len(queries))
            ),
        }
    )


def _open_shard(
    row: dict[str, pa.Scalar], scoring: _Bm25Scorer
) -> tuple[pa.Array, ShardSearcher]:
    """Return the shard terms used by the query block and a searcher over their scored postings."""
    vocabulary = row["vocabulary"].values
    terms = row["terms"].values
    doc_freqs = vocabulary.field("holders").take(
        pc.index_in(terms, vocabulary.field("term"))
    )
    term_mask = doc_freqs.is_valid().to_numpy(False)
    list_sizes = row["list_sizes"].values.to_numpy()
    posting_mask = np.repeat(term_mask, list_sizes)
    doc_indices = np.frombuffer(row["postings"].as_buffer(), "<i4")[posting_mask]
    term_freqs = np.frombuffer(row["frequencies"].as_buffer(), "<i4")[posting_mask]
    scores = scoring.damping(row["lengths"].values.to_numpy())[doc_indices]
    scores += term_freqs
    np.divide(term_freqs, scores, out=scores)
    scores *= np.repeat(
        scoring.rarity(doc_freqs.drop_null().to_numpy()) / SCORE_RESOLUTION,
        list_sizes[term_mask],
    )
    scores = np.maximum(np.rint(scores, out=scores), 1, out=scores).astype(np.int64)
    return terms.filter(term_mask), ShardSearcher(
        row["n_docs"].as_py(), list_sizes[term_mask], doc_indices, scores
    )
