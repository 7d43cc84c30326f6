"""Live views for the operator app: sensor state, relayed feed, chart buffers and silent sensors."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltwarden.functions.times import (
    MINUTE,
    SECOND,
    bucket_start,
    from_epoch_micros,
    timestamp_literal,
)
from voltwarden.operators.buffers import BUFFER_DURATION, BUFFER_POINTS, rolling_buffer
from voltwarden.operators.ingest import decode_readings, reading_rejection_reason
from voltwarden.operators.latest import latest_readings
from voltwarden.operators.points import fill_defaults
from voltwarden.plans.parallelism import run_concurrently
from voltwarden.plans.picks import last_per_key
from voltwarden.schemas import MEASUREMENTS, POINT_KEY, READING_COLUMNS
from voltwarden.sources.feeds import Feed
from voltwarden.sources.tables import SnapshotTable, UpsertTable
from voltwarden.streaming.runner import Batch, start_feed_job

RELAY_INTERVAL = 2 * SECOND


class LiveView(Protocol):
    """A materialized view that is updated incrementally from the feed."""

    def update(self, readings_df: DataFrame, now: datetime, load_id: str) -> None:
        """Merge a batch of valid readings. This operation is idempotent."""


def start_live_views(
    spark: SparkSession,
    feed: Feed,
    views: Sequence[LiveView],
    progress: str,
    *,
    every: timedelta | None = None,
    clock: Callable[[], datetime] | None = None,
) -> StreamingQuery:
    """Start a query that decodes the feed once and updates all the given views.

    The views' clock is the latest broker arrival time, never a sensor timestamp. While the feed is
    idle it advances with wall-clock time, so an outage empties the buffers and marks every sensor
    as silent. A replay can supply its own `clock` instead.
    """
    time_driven_views = [view for view in views if isinstance(view, _TimeDrivenView)]
    needs_payload = any(isinstance(view, Relay) for view in views)

    def decode_and_validate(raw_df: DataFrame) -> DataFrame:
        decoded_df = decode_readings(raw_df).withColumn(
            "is_valid", reading_rejection_reason().isNull()
        )
        return decoded_df if needs_payload else decoded_df.drop("value")

    def update_views(batch: Batch) -> None:
        last_arrival = from_epoch_micros(
            batch.rows.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        )
        now = max(last_arrival, clock() if clock else last_arrival)
        readings_df = batch.rows.filter("is_valid")
        run_concurrently(
            spark,
            *(partial(view.update, readings_df, now, batch.load) for view in views),
        )

    def advance_clocks() -> None:
        now = clock() if clock else None
        run_concurrently(
            spark, *(partial(view.advance_clock, now) for view in time_driven_views)
        )

    options = {
        "spark": spark,
        "prepare": decode_and_validate,
        "when_idle": advance_clocks if time_driven_views else None,
    }
    return start_feed_job("live views", feed, update_views, progress, every, **options)


@dataclass(frozen=True)
class SensorState:
    """A view of each sensor's latest reading. A late reading never overwrites a newer one."""

    table: SnapshotTable

    def update(self, readings_df: DataFrame, now: datetime, load_id: str) -> None:
        """Merge the readings into the current state and publish a new snapshot."""
        combined_df = readings_df.select(*READING_COLUMNS).unionByName(
            self.table.read()
        )
        self.table.publish(fill_defaults(latest_readings(combined_df)))


@dataclass(frozen=True)
class Relay:
    """A view that downsamples the feed to the latest raw message per sensor and `interval`."""

    table: UpsertTable
    interval: timedelta = RELAY_INTERVAL

    def update(self, readings_df: DataFrame, now: datetime, load_id: str) -> None:
        """Upsert only the changed buckets, so clients can consume the loads as a change feed."""
        bucket = bucket_start(F.col("event_time"), self.interval).alias("bucket_start")
        messages_df = readings_df.select(
            *POINT_KEY, "seq", bucket, F.col("value").alias("payload")
        )
        latest_df = last_per_key(messages_df, self.table.key, self.table.version)
        self.table.write(self.table.changes(latest_df, like=messages_df), load_id)


class _TimeDrivenView:
    """Base class for views that change over time even without new input.

    The view's clock is monotonic and never passes `stop_clock_at`.
    """

    table: SnapshotTable
    stop_clock_at: datetime | None

    def start(
        self, feed: Feed, progress: str, *, every: timedelta | None = None
    ) -> StreamingQuery:
        """Run this view as a standalone streaming job."""
        return start_live_views(self.table.spark, feed, [self], progress, every=every)

    def advance_clock(self, now: datetime | None = None) -> None:
        """Publish the view as of `now`, by default its last clock value plus the elapsed time."""
        last_times = {
            name: datetime.fromisoformat(ts)
            for name, ts in self.table.properties().items()
        }
        if now is None and not last_times:
            self._publish(self.table.read(), None)
            return
        now = now or last_times["clock"] + (
            datetime.now(UTC) - last_times["published_at"]
        )
        if self._moved_to(now) != last_times.get("clock"):
            self._publish(self.table.read(), now)

    def _at(self, df: DataFrame, clock: datetime) -> DataFrame:
        """Compute the view as of `clock` from `df`, which holds its stored and new rows."""
        raise NotImplementedError

    def _moved_to(self, now: datetime) -> datetime:
        last_clock = self.table.properties().get("clock")
        new_clock = max(datetime.fromisoformat(last_clock) if last_clock else now, now)
        return min(new_clock, self.stop_clock_at or new_clock)

    def _publish(self, df: DataFrame, now: datetime | None) -> None:
        if now is None:
            # The clock is unset until the first arrival. Publish anyway to expose a startup outage.
            self.table.publish(self._at(df, datetime.now(UTC)))
            return
        clock = self._moved_to(now)
        properties = {
            "clock": clock.isoformat(),
            "published_at": datetime.now(UTC).isoformat(),
        }
        self.table.publish(self._at(df, clock), properties=properties)


@dataclass(frozen=True)
class RollingBuffers(_TimeDrivenView):
    """A view of each sensor's chart buffer: at most `cap` points from the last `duration`."""

    table: SnapshotTable
    duration: timedelta = BUFFER_DURATION
    cap: int = BUFFER_POINTS
    stop_clock_at: datetime | None = None

    def update(self, readings_df: DataFrame, now: datetime, load_id: str) -> None:
        """Add the readings and evict expired points, including those of silent sensors."""
        points_df = readings_df.select(*POINT_KEY, "seq", *MEASUREMENTS)
        self._publish(points_df.unionByName(self.table.read()), now)

    def _at(self, df: DataFrame, clock: datetime) -> DataFrame:
        return rolling_buffer(df, clock, self.duration, self.cap)


@dataclass(frozen=True)
class SilenceMonitor(_TimeDrivenView):
    """A view that flags sensors in `roster` with no valid reading within the `patience` timeout.

    `table` holds every expected or observed sensor, with `last_heard` and `is_silent`.
    Timestamps are broker arrival times; arrivals after `stop_clock_at` are ignored.
    """

    table: SnapshotTable
    roster: DataFrame
    patience: timedelta = MINUTE
    stop_clock_at: datetime | None = None

    def update(self, readings_df: DataFrame, now: datetime, load_id: str) -> None:
        """Update each sensor's `last_heard`. Messages from any sensor advance the shared clock."""
        if self.stop_clock_at:
            readings_df = readings_df.filter(
                F.col("arrived_at") <= timestamp_literal(self.stop_clock_at)
            )
        arrivals_df = readings_df.select(
            "sensor_id", F.col("arrived_at").alias("last_heard")
        )
        self._publish(arrivals_df.unionByName(self.table.read().drop("is_silent")), now)

    def silent_sensors(self) -> DataFrame:
        """Return the expected sensors that are silent. `last_heard` is null if never seen."""
        return self.table.read().filter("is_silent").drop("is_silent")

    def _at(self, df: DataFrame, clock: datetime) -> DataFrame:
        expected_df = self.roster.select("sensor_id", F.lit(True).alias("is_expected"))
        by_sensor = df.unionByName(expected_df, allowMissingColumns=True).groupBy(
            "sensor_id"
        )
        last_heard = F.max("last_heard")
        is_overdue = F.coalesce(
            last_heard < timestamp_literal(clock - self.patience), F.lit(True)
        )
        is_silent = (F.count("is_expected") > 0) & is_overdue
        return by_sensor.agg(
            last_heard.alias("last_heard"), is_silent.alias("is_silent")
        )
