"""Exact substring deduplication: remove every repeated passage using a sparse suffix array.

A window is a substring of `min_bytes` bytes within one document. Its seed (minimizer) is the
fixed-length substring with the smallest hash, and its anchor is the seed's position. Identical
windows have the same seed at the same offset. Consecutive windows usually share an anchor, and
those that do form a segment.

1. Count seeds across the corpus. A segment with a unique seed cannot contain a repeated window.
2. Shuffle the remaining segments into one bucket per seed. In each bucket, sort the suffixes that
   run forwards and backwards from the anchors (`suffix_sort`).
3. Mark a window as repeated if another segment matches its segment far enough in both directions.
   The two suffix arrays and their longest common prefix (LCP) lengths determine this exactly.

Oversized buckets are salted into sub-buckets. Each sub-bucket passes its distinct segments to the
next round, split into narrower segments with longer seeds, until the seed is the whole window. This
bounds the per-task load from a frequent passage without losing matches. Hashes are only used to
partition and order segments; every match is verified against the bytes.

Word-level repeats are found regardless of byte length by running the same search on texts with each
word replaced by a 32-bit hash.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwarden.llm.batches import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    map_texts,
    lengths_to_offsets,
    portions,
    text_bytes,
    get_bytes_and_offsets,
    rebatch_by_key,
)
from voltwarden.llm.staging import Materializer, doc_id, row_key, staging
from voltwarden.llm.stretches import AnchoredSegments, SegmentFinder
from voltwarden.llm.suffix_sort import sort_suffixes
from voltwarden.llm.words import Words
from voltwarden.plans.lanes import unique_column_name, with_group_aggregate
from voltwarden.plans.reuse import materialize

ROW_KEY = ["row_id", "row_hash"]
NARROWING = 8
STRETCHES_PER_SORT = 2048
REMEMBERED_ROWS = 2**16
CODE_BYTES = 4
SPANS = "array<struct<start: long, stop: long>>"
CUTS = f"spans {SPANS}, kept binary, n_passage_words long"
# Schema for a row's byte range [`start`, `stop`). Null `content` marks a confirmed repeat.
RANGE = (
    "row_id long, row_hash long, start long, stop long, "
    "content binary, anchor long, seed long, bucket_size long"
)
RANGE_FIELDS = pa.schema(
    (name, pa.binary() if type_name == "binary" else pa.int64())
    for name, type_name in map(str.split, RANGE.split(","))
)


@dataclass(frozen=True)
class RepeatSettings:
    """Minimum repeat length and segments per bucket. The latter only affects performance.

    If `min_words` is set, repeats of that many words are also detected, ignoring differences in
    whitespace.
    """

    min_bytes: int = 400
    bucket_stretches: int = 4096
    min_words: int | None = None

    def __post_init__(self) -> None:
        too_few_words = self.min_words is not None and self.min_words < 2
        if self.min_bytes < 1 or self.bucket_stretches < 2 or too_few_words:
            raise ValueError(f"out of range: {self}")

    @property
    def anchor_places(self) -> int:
        """Number of candidate anchor offsets per window in the first search round."""
        return max(1, 2 * self.min_bytes // 3)


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal removed `spans` and the `kept` bytes for each row.

    A byte is removed if it is part of a `min_bytes`-byte substring that also occurs elsewhere, in
    the same text or another. All occurrences are removed. Null, empty and shorter texts have
    nothing removed, and long texts are not truncated. Duplicate rows count as repeats, and null ids
    are processed normally. Other columns are ignored, and an empty corpus returns no rows.

    If `min_words` is set, `n_passage_words` counts the words in repeated passages of at least that
    many words. These do not affect `spans` or `kept`; use `drop_repeated_passages` to remove them.
    """
    deduped_df, result_col = _with_removed_spans(
        docs.select(doc_id(), "text"), settings, as_text=False
    )
    count_cols = [f"{result_col}.n_passage_words"] if settings.min_words else []
    return deduped_df.select(
        "doc_id",
        F.octet_length(text_bytes()).cast("long").alias("n_bytes"),
        F.col(f"{result_col}.spans").alias("spans"),
        F.coalesce(f"{result_col}.kept", text_bytes()).alias("kept"),
        *count_cols,
    )


def drop_repeated_passages(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove the spans found by `remove_repeats` from `text`, preserving all other columns.

    If `min_words` is set, repeated passages of at least that many words are also removed. A
    character is dropped entirely if any of its bytes is removed, and a row is dropped if removal
    leaves only whitespace. Rows without repeats, including null and empty texts, are unchanged.
    """
    deduped_df, result_col = _with_removed_spans(docs, settings, as_text=True)
    deduped_text = F.col(f"{result_col}.kept").cast("string")
    filtered_df = deduped_df.filter(deduped_text.isNull() | deduped_text.rlike(r"\S"))
    return filtered_df.withColumn(
        "text", F.coalesce(deduped_text, F.col("text").cast("string"))
    ).drop(result_col)


def _with_removed_spans(
    docs: DataFrame, settings: RepeatSettings, as_text: bool
) -> tuple[DataFrame, str]:
    """Add a struct column of `spans`, `kept` (null if there are no spans) and `n_passage_words`.

    Return the DataFrame and the name of the new column.
    """
    bounds_df = _find_repeated_byte_bounds(docs, settings)
    if settings.min_words:
        bounds_df = bounds_df.join(
            _find_repeated_word_bounds(docs, settings), ROW_KEY, "full"
        )
    else:
        bounds_df = bounds_df.withColumn("words", F.lit(None).cast("array<long>"))
    *join_keys, spans_col, words_col = temp_cols = [
        unique_column_name(column, docs) for column in bounds_df.columns
    ]
    joined_df = docs.withColumns(dict(zip(join_keys, row_key()))).join(
        bounds_df.toDF(*temp_cols), join_keys, "left"
    )

    def remove_spans(
        texts: pa.Array, bounds: pa.Array, word_bounds: pa.Array
    ) -> pa.Array:
        return _remove_spans(texts, bounds, word_bounds, as_text)

    remove_spans_udf = F.arrow_udf(remove_spans, CUTS).asNondeterministic()
    matched_text = F.when(F.isnotnull(spans_col) | F.isnotnull(words_col), text_bytes())
    return (
        joined_df.withColumn(
            spans_col, remove_spans_udf(matched_text, spans_col, words_col)
        ).drop(*join_keys, words_col),
        spans_col,
    )


def _find_repeated_byte_bounds(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    """For each row with repeats, return their start and stop byte offsets as `bounds`."""
    eligible_docs = docs.filter(F.octet_length(text_bytes()) >= settings.min_bytes)
    texts = eligible_docs.select(*row_key(), text_bytes().alias("text"))
    with staging(docs.sparkSession, "repeats") as stage:
        return _materialize_bounds_by_row(
            _find_repeated_ranges(texts, settings, stage), "bounds"
        )


def _find_repeated_word_bounds(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    """For each row with repeated passages, return their start and stop word indices as `words`."""
    encoded_settings = replace(settings, min_bytes=settings.min_words * CODE_BYTES)
    encoded_df = docs.select(
        *row_key(), map_texts(_encode_words, "binary", text_bytes()).alias("text")
    )
    word_bounds = {
        "start": F.ceil(F.col("start") / CODE_BYTES),
        "stop": F.floor(F.col("stop") / CODE_BYTES),
    }
    with staging(docs.sparkSession, "repeats") as stage:
        texts = stage(
            encoded_df.filter(F.octet_length("text") >= encoded_settings.min_bytes)
        )
        ranges = _find_repeated_ranges(texts, encoded_settings, stage)
        return _materialize_bounds_by_row(ranges.withColumns(word_bounds), "words")


def _encode_words(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    word_ids, vocabulary = words.numbered()
    word_hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, vocabulary.to_numpy(False)), "<u4"
    )
    return to_binary_array(
        word_hashes[word_ids], lengths_to_offsets(words.counts)
    ).cast(pa.binary())


def _materialize_bounds_by_row(ranges: DataFrame, name: str) -> DataFrame:
    bounds = F.flatten(F.collect_set(F.array("start", "stop"))).alias(name)
    return materialize(ranges.groupBy(*ROW_KEY).agg(bounds))


def _find_repeated_ranges(
    texts: DataFrame, settings: RepeatSettings, stage: Materializer
) -> DataFrame:
    """Return possibly overlapping byte ranges whose union is exactly the repeated windows."""
    shared_seeds = stage(_find_shared_seeds(texts, settings, stage))
    ranges = texts.join(shared_seeds, ROW_KEY).mapInArrow(
        partial(_extract_candidate_segments, settings=settings), RANGE
    )
    confirmed_dfs = []
    band_size = settings.anchor_places
    while True:
        band_size = math.ceil(band_size / NARROWING)
        results_df = stage(_search(ranges, settings, band_size))
        confirmed_dfs.append(results_df.filter(F.isnull("seed")))
        pending_df = results_df.filter(F.isnotnull("seed")).drop("bucket_size")
        if pending_df.isEmpty():
            return reduce(DataFrame.unionByName, confirmed_dfs)
        ranges = _with_bucket_size(pending_df, F.lit(1), spread_by=[*ROW_KEY, "start"])


def _find_shared_seeds(
    texts: DataFrame, settings: RepeatSettings, stage: Materializer
) -> DataFrame:
    """Return each row's seeds that anchor multiple segments in the corpus, with their counts."""
    finder = SegmentFinder(settings.min_bytes, settings.anchor_places)

    def count_seeds(chunk: pa.Array) -> pa.Array:
        block_counts = (block.seed_uses() for block in finder.find(chunk))
        row_indices, seeds, counts = np.hstack(
            [np.empty((3, 0), np.int64), *block_counts]
        )
        return to_list_array(
            to_struct_array(seed=seeds, uses=counts),
            np.bincount(row_indices, None, len(chunk)),
        )

    seed_counts = map_texts(
        count_seeds, "array<struct<seed: long, uses: long>>", F.col("text")
    )
    seeds = stage(
        texts.withColumn("seeds", seed_counts).select(*ROW_KEY, F.inline("seeds"))
    )
    shared_seeds = _with_bucket_size(seeds, F.col("uses"), spread_by=ROW_KEY)
    return shared_seeds.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("seed", "bucket_size")).alias("seeds")
    )


def _with_bucket_size(rows: DataFrame, uses: Column, spread_by: list[str]) -> DataFrame:
    counted_df = with_group_aggregate(
        rows, ["seed"], "bucket_size", uses, spread_by=spread_by
    )
    return counted_df.filter(F.col("bucket_size") > 1)


def _extract_candidate_segments(
    batches: Iterator[pa.RecordBatch], settings: RepeatSettings
) -> Iterator[pa.RecordBatch]:
    """Yield candidate segments. A row already seen by this task is marked as entirely repeated.

    Duplicate rows share a key, so their segments would otherwise all hash to the same sub-bucket.
    """
    finder = SegmentFinder(settings.min_bytes, settings.anchor_places)
    seen_counts = Counter()
    for chunk in (batch[rows] for batch in batches for rows in portions(batch["text"])):
        occurrences = _count_occurrences(chunk, seen_counts)
        yield from _ranges_to_batches(
            [
                (
                    row["row_id"],
                    row["row_hash"],
                    0,
                    len(row["text"]),
                    None,
                    None,
                    None,
                    None,
                )
                for row in chunk.filter(occurrences == 2).to_pylist()
            ]
        )
        if rows := (first_seen := chunk.filter(occurrences == 1)).to_pylist():
            for row in rows:
                row["seeds"] = {
                    entry["seed"]: entry["bucket_size"] for entry in row["seeds"]
                }
            blocks = finder.find(first_seen["text"])
            yield from _ranges_to_batches(
                [
                    segment
                    for block in blocks
                    for segment in _select_candidate_segments(block, rows)
                ]
            )


def _count_occurrences(rows: pa.RecordBatch, seen_counts: Counter) -> np.ndarray:
    """Update `seen_counts` and return each row's running occurrence count.

    The cache is cleared when full. The bucket search still finds duplicates of evicted rows.
    """
    if len(seen_counts) > REMEMBERED_ROWS:
        seen_counts.clear()
    occurrences = np.zeros(len(rows), np.int64)
    for row_idx, key in enumerate(zip(*(rows[name].to_pylist() for name in ROW_KEY))):
        seen_counts[key] += 1
        occurrences[row_idx] = seen_counts[key]
    return occurrences


def _select_candidate_segments(
    segments: AnchoredSegments, rows: list[dict]
) -> Iterator[tuple]:
    """Yield segments with shared seeds, marking duplicates within a text as confirmed repeats."""
    starts_by_segment = defaultdict(list)
    for row_idx, start, stop, anchor, seed in zip(
        *(column.tolist() for column in segments)
    ):
        if seed in rows[row_idx]["seeds"]:
            starts_by_segment[
                row_idx, rows[row_idx]["text"][start:stop], anchor, seed
            ].append(start)
    for (row_idx, content, anchor, seed), starts in starts_by_segment.items():
        key = (rows[row_idx]["row_id"], rows[row_idx]["row_hash"])
        bucket_size = rows[row_idx]["seeds"][seed]
        yield *key, starts[0], starts[0] + len(
            content
        ), content, anchor, seed, bucket_size
        if len(starts) > 1:
            for span in _merged(
                np.array(starts), np.array(starts) + len(content)
            ).tolist():
                yield *key, *span, None, None, None, None


def _search(ranges: DataFrame, settings: RepeatSettings, next_places: int) -> DataFrame:
    """Search all buckets for repeats. Output rows with a non-null seed need another round."""
    position_hash = F.xxhash64(*ROW_KEY, "start")
    salt = F.pmod(
        position_hash, F.ceil(F.col("bucket_size") / settings.bucket_stretches)
    )
    bucket = F.when(F.isnull("seed"), position_hash).otherwise(F.xxhash64("seed", salt))
    partitioned_df = (
        ranges.withColumn("bucket", bucket)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", STRETCHES_PER_SORT):
            confirmed_ranges = batch.filter(batch["seed"].is_null())
            yield confirmed_ranges.select(RANGE_FIELDS.names).cast(RANGE_FIELDS)
            if len(segments := batch.filter(batch["seed"].is_valid())):
                yield _find_segment_repeats(segments, settings.min_bytes)
                is_salted = (
                    segments["bucket_size"].to_numpy() > settings.bucket_stretches
                )
                yield from _split_segments_by_band(
                    segments.filter(is_salted), settings.min_bytes, next_places
                )

    return partitioned_df.mapInArrow(search_partition, RANGE)


def _find_segment_repeats(segments: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """For each segment with repeats, return the range spanning its first to last repeated window."""
    data, offsets = get_bytes_and_offsets(segments["content"])
    buckets = segments["bucket"].to_numpy()
    prefix_lengths = segments["anchor"].to_numpy()
    anchors = offsets[:-1] + prefix_lengths
    suffix_lengths = np.diff(offsets) - prefix_lengths
    forward_suffixes = sort_suffixes(
        _build_symbol_matrix(data, anchors, suffix_lengths), buckets
    )
    backward_suffixes = sort_suffixes(
        _build_symbol_matrix(data[::-1], len(data) - anchors, prefix_lengths), buckets
    )

    # A window starting `lookback` bytes before an anchor is identified by the equivalence classes
    # of the bytes on either side of that anchor.
    min_lookback = np.full(len(buckets), min_bytes)
    max_lookback = np.full(len(buckets), -1)
    for lookback in range(prefix_lengths.max() + 1):
        valid_indices = np.flatnonzero(
            (lookback <= prefix_lengths) & (min_bytes - lookback <= suffix_lengths)
        )
        window_keys = (
            backward_suffixes.classes(lookback) << 32
            | forward_suffixes.classes(min_bytes - lookback)
        )[valid_indices]
        order = np.argsort(window_keys)
        match_indices = np.flatnonzero(np.diff(window_keys[order]) == 0)
        repeat_indices = valid_indices[
            order[np.concatenate([match_indices, match_indices + 1])]
        ]
        min_lookback[repeat_indices], max_lookback[repeat_indices] = (
            np.minimum(min_lookback[repeat_indices], lookback),
            lookback,
        )

    anchor_positions = segments["start"].to_numpy() + prefix_lengths
    columns = [
        *segments.select(ROW_KEY).columns,
        anchor_positions - max_lookback,
        anchor_positions - min_lookback + min_bytes,
    ]
    columns += [
        pa.nulls(len(buckets), field.type)
        for field in list(RANGE_FIELDS)[len(columns) :]
    ]
    return pa.record_batch(columns, schema=RANGE_FIELDS).filter(max_lookback >= 0)


def _build_symbol_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    width = int(lengths.max()) + 1
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    return (rows + np.uint16(1)) * (np.arange(width) < lengths[:, None])


def _split_segments_by_band(
    segments: pa.RecordBatch, min_bytes: int, band_size: int
) -> Iterator[pa.RecordBatch]:
    """Split segments into bands of `band_size` windows, grouped by distance from the anchor.

    The new seed is the substring common to all windows in a band. Identical segments in a
    sub-bucket have already been matched with each other, so they are deduplicated.
    """
    distinct_segments = {}
    for row in segments.sort_by(
        [(name, "ascending") for name in (*ROW_KEY, "start")]
    ).to_pylist():
        content = row["content"]
        last_window = len(row["content"]) - min_bytes
        for anchor in range(row["anchor"], -1, -band_size):
            first_start = max(0, anchor - band_size + 1)
            last_start = min(anchor, last_window)
            subsegment = (
                content[first_start : last_start + min_bytes],
                anchor - first_start,
            )
            if (
                first_start <= last_start
                and (row["bucket"], subsegment) not in distinct_segments
            ):
                seed_bytes = content[anchor : anchor + min_bytes - band_size + 1]
                bounds = (
                    row["start"] + first_start,
                    row["start"] + last_start + min_bytes,
                )
                seed = xxhash.xxh3_64_intdigest(seed_bytes) >> 1
                key = row["row_id"], row["row_hash"]
                distinct_segments[row["bucket"], subsegment] = (
                    *key,
                    *bounds,
                    *subsegment,
                    seed,
                    None,
                )
    return _ranges_to_batches(list(distinct_segments.values()))


def _ranges_to_batches(ranges: list[tuple]) -> Iterator[pa.RecordBatch]:
    if ranges:
        yield pa.record_batch(list(map(list, zip(*ranges))), schema=RANGE_FIELDS)


def _merged(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ranges into disjoint (start, stop) rows."""
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = starts[1:] > stops[:-1]
    return np.column_stack(
        [starts[np.append(True, has_gap)], stops[np.append(has_gap, True)]]
    )


def _bounds_to_ranges(bounds: pa.ListScalar) -> np.ndarray:
    return (
        bounds.values.to_numpy().reshape(-1, 2)
        if bounds.is_valid
        else np.empty((0, 2), int)
    )


def _remove_spans(
    texts: pa.Array, bounds: pa.Array, word_bounds: pa.Array, as_text: bool
) -> pa.Array:
    deduped_texts = [None] * len(texts)
    span_counts = np.zeros(len(texts), np.int64)
    spans = [np.empty((0, 2), np.int64)]
    n_passage_words = np.zeros_like(span_counts)
    for row_idx in np.flatnonzero(texts.is_valid()).tolist():
        ranges = _bounds_to_ranges(bounds[row_idx])
        passages = _bounds_to_ranges(word_bounds[row_idx])
        if len(passages):
            n_passage_words[row_idx] = np.diff(_merged(*passages.T)).sum()
        if as_text and len(passages):
            words, (word_starts, stops) = (
                Words.of(texts[row_idx : row_idx + 1]),
                passages.T,
            )
            byte_ranges = np.column_stack(
                [words.starts[word_starts], words.ends[stops - 1]]
            )
            ranges = np.vstack([ranges, byte_ranges])
        if not len(ranges):
            continue
        text, merged_ranges = texts[row_idx].as_py(), _merged(*ranges.T)
        boundaries = [0, *merged_ranges.ravel().tolist(), len(text)]
        retained_parts = [
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
        if as_text:
            retained_parts = [
                part.decode(errors="ignore").encode() for part in retained_parts
            ]
        deduped_texts[row_idx], span_counts[row_idx] = b"".join(retained_parts), len(
            merged_ranges
        )
        spans.append(merged_ranges)
    starts, stops = np.concatenate(spans).T
    spans_by_row = to_list_array(to_struct_array(start=starts, stop=stops), span_counts)
    return to_struct_array(
        spans=spans_by_row,
        kept=pa.array(deduped_texts, pa.binary()),
        n_passage_words=n_passage_words,
    )
