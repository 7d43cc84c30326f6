"""Test BM25 search against exhaustive scoring of every document."""

import math
from collections import Counter

import numpy as np
import pytest
import regex

from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_prose
from voltwarden.llm import queries
from voltwarden.llm.search import build_index, open_index, search
from voltwarden.llm.wand import ShardSearcher
from voltwarden.sources.inputs import create_small_df

QUERY_SCHEMA = "query_id long, text string"


def count_terms(text):
    return Counter(regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower()))


def reference_search(rows, query_rows, k):
    docs = [(doc_id, count_terms(text)) for doc_id, text, *_ in rows]
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(counts.total() for _, counts in docs) / len(docs)
    for query_id, text in query_rows:
        query_terms, hits = set(count_terms(text)), []
        for doc_id, counts in docs:
            length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
            term_scores = [
                idf[t] * 2.2 * n / (n + length_norm)
                for t, n in counts.items()
                if t in query_terms
            ]
            if term_scores:
                hits.append(
                    (
                        -math.fsum(term_scores),
                        -math.inf if doc_id is None else doc_id,
                        doc_id,
                    )
                )
        for rank, (neg_score, _, doc_id) in enumerate(sorted(hits)[:k], 1):
            yield query_id, rank, doc_id, pytest.approx(-neg_score, abs=1e-6)


def test_similar_documents_query_matches_exhaustive_scoring(spark, medium_dir):
    docs = collect_rows(
        spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = reference_search(
        docs, sorted(row for row in docs if row[0] % 50 == 0), 10
    )
    assert sorted(collect_rows(queries.similar_documents(spark, medium_dir))) == list(
        expected
    )


def test_top_k_with_ties_is_exact_across_shards_and_blocks(spark, tmp_path):
    rows = [(300 - n, generate_prose(n % 100 if n % 3 else 0, 40)) for n in range(300)]
    query_rows = [
        (0, rows[0][1]),
        (1, "th"),
        (2, "TH, er; on!"),
        (3, "unheard"),
        (4, rows[7][1]),
    ]
    index = build_index(
        make_documents(spark, rows), str(tmp_path / "index"), shard_postings=1500
    )
    assert index.count() > 4
    index = open_index(spark, str(tmp_path / "index"))
    actual = search(
        index, create_small_df(spark, query_rows, QUERY_SCHEMA), k=7, block_terms=30
    )
    assert sorted(collect_rows(actual)) == list(reference_search(rows, query_rows, 7))


@pytest.mark.parametrize("k", [1, 10])
def test_pruning_skips_most_documents_and_preserves_top_k(k):
    rng, n_docs = np.random.default_rng(k), 5000
    term_probs = np.minimum(0.9, 8 / np.arange(1, 401))[:, None]
    quantized_scores = np.ceil(
        -64 * np.log(term_probs) * rng.uniform(1, 2, (400, n_docs))
    )
    score_matrix = quantized_scores.astype(int) * (
        rng.random((400, n_docs)) < term_probs
    )
    has_posting = score_matrix > 0
    searcher = ShardSearcher(
        n_docs,
        has_posting.sum(axis=1),
        np.nonzero(has_posting)[1],
        score_matrix[has_posting],
    )
    query_sizes = np.array([1, 2, 3, 10, 60] * 10)
    expected = set()
    query_terms = [
        rng.choice(400, size, replace=False, p=term_probs[:, 0] / term_probs.sum())
        for size in query_sizes
    ]
    for query_id, term_ids in enumerate(query_terms):
        doc_scores = score_matrix[term_ids].sum(axis=0)
        top_docs = np.flatnonzero(doc_scores >= np.sort(doc_scores)[-k])
        expected |= {(query_id, doc_id, doc_scores[doc_id]) for doc_id in top_docs}
    hit_batches = searcher.best(np.concatenate(query_terms), query_sizes, k)
    assert {hit for batch in hit_batches for hit in zip(*batch)} == expected
    assert searcher.scored_in_full < 0.2 * 50 * n_docs


def test_edge_case_rows(spark, odd_docs):
    query_rows = [
        (1, None),
        (2, ""),
        (3, "äö 漢字 345"),
        (4, EDGE_CASE_ROWS[6][1]),
        (5, "en sch th"),
    ]
    actual = search(
        build_index(odd_docs),
        create_small_df(spark, [*query_rows, query_rows[-1]], QUERY_SCHEMA),
    )
    assert sorted(collect_rows(actual)) == list(
        reference_search(EDGE_CASE_ROWS, query_rows, 10)
    )


def test_handles_no_documents_no_terms_and_no_queries(spark, no_docs):
    queries_df = create_small_df(spark, [(1, "word")], QUERY_SCHEMA)
    assert search(build_index(no_docs), queries_df).count() == 0
    index = build_index(
        make_documents(spark, [(1, None), (2, "word")]), shard_postings=1
    )
    assert collect_rows(search(index, queries_df).select("doc_id")) == [(2,)]
    assert search(index, queries_df.limit(0)).count() == 0
