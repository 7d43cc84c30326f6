"""Parquet tables with idempotent writes that are safe to retry after a failure.

A table is a plain Parquet directory partitioned as `event_date=<date>/load=<load_id>/`, so a read
by date lists only the matching partitions. Every write has a load ID, and an existing load is
skipped. A single rename into `_loads` commits the load, then each date partition is moved into
place; if that is interrupted, a retry completes it. Files are never modified in place.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltwarden.functions.times import (
    DAY,
    MINUTE,
    bucket_start,
    to_epoch_micros,
    from_epoch_micros,
    to_micros,
    utc_date,
)
from voltwarden.plans.picks import last_per_key
from voltwarden.sources import files
from voltwarden.sources.inputs import create_empty_df

# Maximum number of time ranges in a scan filter; above this, the closest ranges are merged.
MAX_FILTER_RANGES = 32
# If a batch affects more minutes than this, lookups use one time range per day instead.
MAX_AFFECTED_MINUTES = 4096
# A replayed batch needs the previous snapshot; one more is retained for slow readers.
SNAPSHOT_RETENTION_COUNT = 3

# An inclusive range of epoch microseconds.
TimeRange = tuple[int, int]


class Sink(Protocol):
    """An idempotent sink that deduplicates writes by load ID."""

    def write(self, df: DataFrame, load_id: str) -> bool:
        """Write the rows unless the load already exists. Return whether they were written."""


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with nulls."""
    existing_cols = set(df.columns)
    columns = []
    for field in StructType.fromDDL(schema):
        column = F.col(field.name) if field.name in existing_cols else F.lit(None)
        columns.append(column.cast(field.dataType).alias(field.name))
    return df.select(*columns)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, partitioned by the UTC date of the `dated_by` column if set."""

    spark: SparkSession
    path: str
    schema: str
    dated_by: str | None = None

    def write(self, df: DataFrame, load_id: str | None = None) -> bool:
        """Append the rows unless the load already exists. Return whether they were written."""
        load_id = load_id or uuid.uuid4().hex
        commit_path = (
            f"{self.path}/_loads/{load_id}"
            if self.dated_by
            else f"{self.path}/load={load_id}"
        )
        is_new = not files.exists(self.spark, commit_path)
        if is_new:
            df = conform_to_schema(df, self.schema)
            with files.appearing_at(
                self.spark, commit_path, hidden_in=self.path
            ) as staging_path:
                if self.dated_by:
                    dated_df = df.withColumn(
                        "event_date", utc_date(F.col(self.dated_by))
                    )
                    dated_df.write.partitionBy("event_date").parquet(staging_path)
                else:
                    df.write.parquet(staging_path)
        pending_dates = (
            files.list_partition_values(self.spark, commit_path, "event_date")
            if self.dated_by
            else ()
        )
        for date in pending_dates:
            partition_dir = f"{self.path}/event_date={date}"
            files.create_directory(self.spark, partition_dir)
            files.rename_directory(
                self.spark,
                f"{commit_path}/event_date={date}",
                f"{partition_dir}/load={load_id}",
            )
        return is_new

    def writes(self) -> DataFrame:
        """Return every row ever written, including superseded rows."""
        return self._scan().drop("load")

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._current().drop("load")

    def read_range(self, start: datetime, stop: datetime) -> DataFrame:
        """Return the rows in [start, stop), listing only the matching date partitions."""
        return self._current(
            [(to_epoch_micros(start), to_epoch_micros(stop) - 1)]
        ).drop("load")

    def read_around(
        self,
        df: DataFrame,
        before: timedelta = timedelta(0),
        after: timedelta = timedelta(0),
    ) -> DataFrame:
        """Return a superset of the stored rows in [t - before, t + after] for any time t in `df`.

        This avoids comparing a micro-batch against the full table. The scan uses one time range
        per affected minute, so a late row only adds the range around its own timestamp.
        """
        return self._current(self._spans_around(df, before, after)).drop("load")

    def writes_around(
        self,
        df: DataFrame,
        before: timedelta = timedelta(0),
        after: timedelta = timedelta(0),
    ) -> DataFrame:
        """Like `read_around`, but include superseded rows to allow filtering before `resolve`."""
        return self._scan(self._spans_around(df, before, after)).drop("load")

    def _current(self, time_ranges: Sequence[TimeRange] | None = None) -> DataFrame:
        return self._scan(time_ranges)

    def _scan(self, time_ranges: Sequence[TimeRange] | None = None) -> DataFrame:
        """Scan all written rows, or those in the sorted `time_ranges`, with the `load` column."""
        date_col_ddl = ", event_date DATE" if self.dated_by else ""
        schema = f"{self.schema}{date_col_ddl}, load STRING"
        if time_ranges is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            paths = [
                f"{self.path}/event_date={date}" for date in self._dates_in(time_ranges)
            ]
        if not paths:
            return create_empty_df(self.spark, schema)
        stored_df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return (
            stored_df
            if time_ranges is None
            else stored_df.filter(self._during(time_ranges))
        )

    def _spans_around(
        self, df: DataFrame, before: timedelta, after: timedelta
    ) -> list[TimeRange]:
        if not files.exists(self.spark, self.path):
            return []
        time_micros = F.unix_micros(self.dated_by)

        def compute_bucket_bounds(interval: timedelta) -> DataFrame:
            grouped = df.filter(time_micros.isNotNull()).groupBy(
                bucket_start(F.col(self.dated_by), interval)
            )
            return grouped.agg(F.min(time_micros), F.max(time_micros))

        bounds = compute_bucket_bounds(MINUTE).limit(MAX_AFFECTED_MINUTES + 1).collect()
        if len(bounds) > MAX_AFFECTED_MINUTES:
            bounds = compute_bucket_bounds(DAY).collect()
        return sorted(
            (start - to_micros(before), end + to_micros(after))
            for _, start, end in bounds
        )

    def _dates_in(self, time_ranges: Sequence[TimeRange]) -> list[str]:
        if not self.dated_by:
            raise ValueError(f"{self.path} is not partitioned by date")
        date_ranges = {
            tuple(str(from_epoch_micros(ts).date()) for ts in bounds)
            for bounds in time_ranges
        }
        stored_dates = files.list_partition_values(self.spark, self.path, "event_date")
        return [
            date
            for date in stored_dates
            if any(start <= date <= end for start, end in date_ranges)
        ]

    def _during(self, time_ranges: Sequence[TimeRange]) -> Column:
        """Build a predicate covering the time ranges that can be pushed down to skip row groups."""
        gaps = sorted(
            (time_ranges[i][0] - time_ranges[i - 1][1], i)
            for i in range(1, len(time_ranges))
        )
        split_indices = sorted(i for gap, i in gaps[1 - MAX_FILTER_RANGES :] if gap > 0)
        slices = zip([0, *split_indices], [*split_indices, len(time_ranges)])
        merged_ranges = (
            [F.lit(time_ranges[start][0]), F.lit(time_ranges[stop - 1][1])]
            for start, stop in slices
        )
        time_col = F.col(self.dated_by)
        return reduce(
            or_,
            (
                time_col.between(*map(F.timestamp_micros, bounds))
                for bounds in merged_ranges
            ),
        )


@dataclass(frozen=True, kw_only=True)
class UpsertTable(AppendTable):
    """A merge-on-read table that keeps the row with the highest `version` for each `key`.

    Rows are deduplicated at read time, so write cost scales with the load rather than with the
    affected date partitions. All versions of a key must have the same `dated_by` value.
    """

    key: Sequence[str]
    version: Sequence[str]

    def changes(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Return the rows of `df` that would insert or update a row in this date-partitioned table.

        If `df` is expensive to compute, pass a cheaper one with the same timestamps as `like`.
        """
        key = F.struct(*self.key)
        version = F.struct(*self.version)
        stored_df = self.writes_around(df if like is None else like)
        stored_versions_df = stored_df.select(
            key.alias("_key"), version.alias("_version")
        )
        is_stale = (key == F.col("_key")) & (version <= F.col("_version"))
        return df.join(stored_versions_df, is_stale, "left_anti")

    def resolve(self, writes_df: DataFrame) -> DataFrame:
        """Deduplicate rows written to this table, keeping the highest version of each key."""
        # Adding time and date to the key lets filters on them be pushed below the deduplication.
        time_cols = (self.dated_by, "event_date") if self.dated_by else ()
        key_cols = list(dict.fromkeys([*self.key, *time_cols]))
        return last_per_key(writes_df, key_cols, self.version).select(
            *writes_df.columns
        )

    def _current(self, time_ranges: Sequence[TimeRange] | None = None) -> DataFrame:
        return self.resolve(self._scan(time_ranges).drop("load"))


@dataclass(frozen=True, kw_only=True)
class RevisableTable(AppendTable):
    """A date-partitioned, append-mostly table that supports soft deletes by `key`.

    Deletes are stored separately as tombstones, so a table without any needs only a plain scan.
    """

    key: Sequence[str]

    def replace(self, df: DataFrame, of: DataFrame, load_id: str | None = None) -> None:
        """Append `df` and write tombstones for all other rows that match a row in `of`.

        The columns of `of` must be a subset of the key and include the time column.
        """
        load_id = load_id or uuid.uuid4().hex
        time_ranges = self._spans_around(of, timedelta(0), timedelta(0))
        existing_df = self._current(time_ranges).filter(F.col("load") != load_id)
        superseded_df = existing_df.join(of, of.columns, "left_semi")
        self.write(df, load_id)
        if time_ranges:
            self._withdrawals().write(
                superseded_df.withColumnRenamed("load", "from_load"), load_id
            )

    def _withdrawals(self) -> AppendTable:
        key_schema = StructType(
            [StructType.fromDDL(self.schema)[name] for name in self.key]
        )
        schema = f"{key_schema.toDDL()}, from_load STRING"
        return AppendTable(
            self.spark, f"{self.path}/_withdrawn/rows", schema, self.dated_by
        )

    def _current(self, time_ranges: Sequence[TimeRange] | None = None) -> DataFrame:
        stored_df = self._scan(time_ranges)
        if not files.exists(self.spark, f"{self.path}/_withdrawn"):
            return stored_df
        tombstone_key = F.struct(*self.key, F.col("from_load").alias("load")).alias(
            "_origin"
        )
        tombstones_df = self._withdrawals()._scan(time_ranges).select(tombstone_key)
        return stored_df.join(
            tombstones_df, F.struct(*self.key, "load") == F.col("_origin"), "left_anti"
        )


class SnapshotTable:
    """A table stored as versioned full snapshots, each with optional metadata properties."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.schema = schema
        self._folder = files.VersionedDirectory(
            spark, path, keep=SNAPSHOT_RETENTION_COUNT
        )

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Publish `df` as `version` (by default the next). Do nothing if that version exists."""
        if version is not None and version in self._folder.versions():
            return
        with self._folder.publishing(version) as staging_path:
            conform_to_schema(df, self.schema).write.parquet(staging_path)
            if properties:
                files.write_json(
                    self.spark, f"{staging_path}/_properties.json", properties
                )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest version (below `before`, if given), or an empty DataFrame if none."""
        path = self._folder.newest(before)
        if path is None:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def properties(self) -> dict[str, Any]:
        """Return the properties published with the latest version."""
        path = self._folder.newest()
        if path is None or not files.exists(self.spark, f"{path}/_properties.json"):
            return {}
        return files.read_json(self.spark, f"{path}/_properties.json")
