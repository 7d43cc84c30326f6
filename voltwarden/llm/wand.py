"""Exact top-k search of one shard using block-max WAND (Ding and Suel, 2011).

WAND scores a document only if the upper bounds of the posting lists that may contain it reach the
threshold, the k-th best score so far. A query's short lists (the lead) are read in full. Its long
lists (the tail) are never traversed: only their per-block maxima are summed. A block is skipped if
this sum plus its best lead score is below the threshold. In the remaining blocks, a document whose
own upper bound reaches the threshold is a pivot, and its tail scores are looked up.

Instead of advancing cursors one document at a time, each check is vectorized across several
queries. Pivots are scored in rounds, highest bound first, and thresholds are raised after each.
"""

from collections.abc import Iterator

import numpy as np

from voltwarden.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

BLOCK_DOCS = 8
# Lists covering this fraction of documents are stored densely for lookup. The rest form the lead.
LONG_LIST_SHARE = 1 / 4
# Queries are batched so that their lead score array has about this many elements.
CELLS_PER_STEP = 2**17
# Each round scores pivots whose bound exceeds the threshold by this fraction of their tail bound.
PRUNING_MARGINS = (0.5, 0.25, 0.0)
# Each posting is packed into one integer, with its score in this many low bits.
SCORE_BITS = 40


class ShardSearcher:
    """Top-k searcher over concatenated posting lists of document IDs and scores.

    Scores are positive integers, so their sums are exact and independent of summation order.
    """

    def __init__(
        self,
        n_docs: int,
        list_sizes: np.ndarray,
        doc_ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        self.scored_in_full = 0
        self._blocks = -(-n_docs // BLOCK_DOCS)
        # Lay out lead scores by in-block offset, then by block, so block maxima are fast.
        block_ids, doc_offsets = np.divmod(np.arange(n_docs), BLOCK_DOCS)
        postings = ((doc_offsets * self._blocks + block_ids) << SCORE_BITS)[doc_ids]
        postings |= scores
        self._lists = to_binary_array(
            postings, lengths_to_offsets(list_sizes)
        ).to_numpy(False)

        is_long = list_sizes >= max(1, LONG_LIST_SHARE * n_docs)
        self._tail_column = np.where(is_long, np.cumsum(is_long) - 1, -1)
        in_long_list = np.repeat(is_long, list_sizes)
        self._by_doc = np.zeros((self._blocks * BLOCK_DOCS, is_long.sum()))
        self._by_doc[
            doc_ids[in_long_list], lengths_to_parent_indices(list_sizes[is_long])
        ] = scores[in_long_list]
        self._block_maxima = self._by_doc.reshape(self._blocks, BLOCK_DOCS, -1).max(
            axis=1
        )

    def best(
        self, list_ids: np.ndarray, list_counts: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query IDs, document IDs and scores for each query's top k, including ties.

        `list_ids` concatenates the queries' posting list IDs; `list_counts` is the count per query.
        """
        offsets = lengths_to_offsets(list_counts)
        batch_size = max(1, CELLS_PER_STEP // len(self._by_doc))
        for start in range(0, len(list_counts), batch_size):
            batch_counts = list_counts[start : start + batch_size]
            query_ids, doc_ids, scores = self._search(
                list_ids[offsets[start] :][: batch_counts.sum()], batch_counts, k
            )
            yield start + query_ids, doc_ids, scores

    def _search(
        self, list_ids: np.ndarray, list_counts: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        list_query_ids = lengths_to_parent_indices(list_counts)
        columns = self._tail_column[list_ids]
        tail_mask = np.zeros((len(list_counts), self._by_doc.shape[1]))
        tail_mask[list_query_ids[columns >= 0], columns[columns >= 0]] = 1
        lead_scores = self._read(
            list_ids[columns < 0], list_query_ids[columns < 0], len(list_counts)
        )
        tail_bounds = tail_mask @ self._block_maxima.T
        block_bounds = lead_scores.max(axis=1) + tail_bounds

        def score_candidates(
            query_ids: np.ndarray, doc_offsets: np.ndarray, block_ids: np.ndarray
        ) -> np.ndarray:
            self.scored_in_full += len(query_ids)
            postings = self._by_doc.take(block_ids * BLOCK_DOCS + doc_offsets, axis=0)
            return lead_scores[query_ids, doc_offsets, block_ids] + np.vecdot(
                postings, tail_mask.take(query_ids, axis=0)
            )

        # Initialize thresholds from the best lead document in each of the highest-bound blocks.
        n_top_blocks = min(2 * k, self._blocks)
        block_ids = np.argpartition(block_bounds, -n_top_blocks, axis=1)[
            :, -n_top_blocks:
        ].ravel()
        query_ids = np.arange(len(block_ids)) // n_top_blocks
        scores = score_candidates(
            query_ids, lead_scores[query_ids, :, block_ids].argmax(axis=1), block_ids
        )
        thresholds = _top_k_thresholds(query_ids, scores, len(list_counts), k)

        query_ids, block_ids = np.nonzero(block_bounds >= thresholds[:, None])
        doc_bounds = (
            lead_scores[query_ids, :, block_ids]
            + tail_bounds[query_ids, block_ids, None]
        )
        pivot_rows, doc_offsets = np.nonzero(doc_bounds >= thresholds[query_ids, None])
        query_ids, block_ids, doc_bounds = (
            query_ids[pivot_rows],
            block_ids[pivot_rows],
            doc_bounds[pivot_rows, doc_offsets],
        )
        scores = np.zeros(len(pivot_rows))
        for margin in PRUNING_MARGINS:
            required_bounds = (
                thresholds[query_ids] + margin * tail_bounds[query_ids, block_ids]
            )
            to_score = np.flatnonzero((doc_bounds >= required_bounds) & (scores == 0))
            scores[to_score] = score_candidates(
                query_ids[to_score], doc_offsets[to_score], block_ids[to_score]
            )
            meets_threshold = scores >= thresholds[query_ids]
            new_thresholds = _top_k_thresholds(
                query_ids[meets_threshold], scores[meets_threshold], len(list_counts), k
            )
            thresholds = np.maximum(thresholds, new_thresholds)
        meets_threshold = scores >= thresholds[query_ids]
        return (
            query_ids[meets_threshold],
            (block_ids * BLOCK_DOCS + doc_offsets)[meets_threshold],
            scores[meets_threshold],
        )

    def _read(
        self, list_ids: np.ndarray, query_ids: np.ndarray, n_queries: int
    ) -> np.ndarray:
        """Sum each query's posting scores into an array indexed by query, offset and block."""
        sums = np.zeros((n_queries, len(self._by_doc)), np.int64)
        for row, query_list_ids in zip(
            sums, np.split(list_ids, np.searchsorted(query_ids, range(1, n_queries)))
        ):
            postings = np.frombuffer(
                b"".join(self._lists[query_list_ids].tolist()), np.int64
            )
            np.add.at(row, postings >> SCORE_BITS, postings & (2**SCORE_BITS - 1))
        return sums.reshape(n_queries, BLOCK_DOCS, self._blocks)


def _top_k_thresholds(
    query_ids: np.ndarray, scores: np.ndarray, n_queries: int, k: int
) -> np.ndarray:
    """Return each query's k-th best score, floored at 1 to exclude non-matching documents."""
    counts = np.bincount(query_ids, minlength=n_queries)
    thresholds = np.zeros(n_queries)
    sorted_scores = scores[np.lexsort([scores, query_ids])]
    thresholds[counts >= k] = sorted_scores[counts.cumsum()[counts >= k] - k]
    return np.maximum(thresholds, 1)
