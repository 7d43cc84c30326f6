"""Replay an archive in arrival order to backfill or test a streaming job."""

import json
import math
from collections import deque
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwarden.functions.times import bucket_start, timestamp_literal
from voltwarden.plans.reuse import SMALL_ROW_GROUPS, scratch_folder
from voltwarden.sources import files
from voltwarden.sources.feeds import FolderFeed

# Target number of rows per core in each archive part.
ROWS_PER_CORE = 2_000_000
MAX_PARTS = 512


def compute_seq_boundaries(archive_df: DataFrame, min_parts: int = 2) -> list[int]:
    """Return the starting `seq` of each part after the first, for roughly equal-sized parts."""
    # Pass the array as a single JSON literal to avoid one JVM call per element.
    percentiles_json = json.dumps([i / MAX_PARTS for i in range(MAX_PARTS)])
    percentiles = F.from_json(F.lit(percentiles_json), "ARRAY<DOUBLE>")
    row_count, quantiles = archive_df.agg(
        F.count("*"), F.percentile_approx("seq", percentiles)
    ).first()
    if row_count == 0:
        return []
    num_cores = archive_df.sparkSession.sparkContext.defaultParallelism
    num_parts = min(
        max(min_parts, math.ceil(row_count / (num_cores * ROWS_PER_CORE))), MAX_PARTS
    )
    return sorted(
        {quantiles[part * MAX_PARTS // num_parts] for part in range(1, num_parts)}
    )


def find_first_seqs_at_or_after(
    archive_df: DataFrame, timestamps: Sequence[datetime]
) -> list[int | None]:
    """Return the first `seq` that arrived at or after each timestamp, or None if there is none."""
    seq_cols = (
        F.when(F.col("arrived_at") >= timestamp_literal(ts), F.col("seq"))
        for ts in timestamps
    )
    return list(archive_df.agg(*map(F.min, seq_cols)).first())


def compute_period_boundaries(archive_df: DataFrame, interval: timedelta) -> list[int]:
    """Return each `seq` at which arrivals enter a new epoch-aligned period, except the first."""
    period = bucket_start(F.col("arrived_at"), interval).alias("period")
    first_seqs_df = archive_df.groupBy(period).agg(F.min("seq").alias("seq"))
    boundaries_df = first_seqs_df.select(
        F.min("seq").over(Window.orderBy(F.desc("period")))
    ).distinct()
    return sorted(seq for (seq,) in boundaries_df.collect())[1:]


def split_archive(
    archive_df: DataFrame, folder: str, min_parts: int = 3
) -> list[DataFrame]:
    """Split the archive into consecutive `seq` ranges, stored in the new directory `folder`."""
    parts = _write_parts(
        archive_df, folder, compute_seq_boundaries(archive_df, min_parts)
    )
    reader = archive_df.sparkSession.read.schema(archive_df.schema)
    return [reader.parquet(f"{folder}/part={part}") for part in parts]


class Replay:
    """An archive split into parts, with one part delivered to `feed` per iteration.

    A file source does not read files in arrival order, so the parts are first staged under
    `folder`.
    """

    def __init__(
        self,
        archive_df: DataFrame,
        folder: str,
        boundaries: Sequence[int] | None = None,
    ) -> None:
        self.spark = archive_df.sparkSession
        self.feed = FolderFeed(f"{folder}/feed", archive_df.schema.toNullable().toDDL())
        self._waiting = f"{folder}/waiting"
        self._cuts = (
            compute_seq_boundaries(archive_df) if boundaries is None else boundaries
        )
        self._parts = _write_parts(archive_df, self._waiting, self._cuts)
        self._next = 0
        files.create_directory(self.spark, self.feed.path)

    @classmethod
    def with_stops(
        cls, archive_df: DataFrame, folder: str, stop_seqs: Sequence[int | None]
    ) -> Self:
        """Create a replay that can pause before each of `stop_seqs`. Split long ranges by size."""
        return cls(
            archive_df,
            folder,
            sorted(
                {*compute_seq_boundaries(archive_df, min_parts=1), *stop_seqs} - {None}
            ),
        )

    def __iter__(self) -> Iterator[int]:
        """Deliver each remaining non-empty part and yield its delivery ID."""
        return self.until(None)

    def until(self, stop_seq: int | None) -> Iterator[int]:
        """Deliver each part before the boundary `stop_seq` (all if None), yielding delivery IDs."""
        for delivery_id in self._advance(stop_seq):
            part_path = f"{self._waiting}/part={self._parts[delivery_id]}"
            files.rename_directory(
                self.spark, part_path, f"{self.feed.path}/delivery={delivery_id}"
            )
            yield delivery_id

    def deliver_until(self, stop_seq: int | None) -> None:
        """Deliver all parts before `stop_seq` at once."""
        deque(self.until(stop_seq), maxlen=0)

    def expire_until(self, stop_seq: int | None) -> None:
        """Skip the parts before `stop_seq` to simulate data that expired before it was read."""
        deque(self._advance(stop_seq), maxlen=0)

    def _advance(self, stop_seq: int | None) -> Iterator[int]:
        last_part = len(self._cuts) if stop_seq is None else self._cuts.index(stop_seq)
        while self._next < len(self._parts) and self._parts[self._next] <= last_part:
            self._next += 1
            yield self._next - 1


def replay_archive(
    archive_df: DataFrame, boundaries: Sequence[int] | None = None
) -> Iterator[tuple[FolderFeed, str]]:
    """Yield a feed and progress directory after each delivery. Both are deleted after the loop."""
    with scratch_folder(archive_df.sparkSession, "replay") as scratch_dir:
        replay = Replay(archive_df, scratch_dir, boundaries)
        for _ in replay:
            yield replay.feed, f"{scratch_dir}/progress"


def _write_parts(
    archive_df: DataFrame, folder: str, boundaries: Sequence[int]
) -> list[int]:
    """Write one partition per `seq` range in a single shuffle-free scan and return part numbers."""
    numbered_df = archive_df.withColumn("part", _build_part_number_column(boundaries))
    numbered_df.write.options(**SMALL_ROW_GROUPS).partitionBy("part").parquet(folder)
    return files.list_partition_numbers(archive_df.sparkSession, folder, "part")


def _build_part_number_column(boundaries: Sequence[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted boundaries at or below `seq`."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    left = _build_part_number_column(boundaries[:mid], offset)
    right = _build_part_number_column(boundaries[mid + 1 :], offset + mid + 1)
    return F.when(F.col("seq") < boundaries[mid], left).otherwise(right)
