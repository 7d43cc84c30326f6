"""Streaming analyzer for an unkeyed topic, where readings and corrections can arrive out of order.

The output tables always match a batch run over all records received so far. Readings are
deduplicated by sensor and event time, keeping the latest in broker order. Windows are ordered by
event time, so a reading also changes subsequent windows, whose verdicts and alerts are recomputed.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltwarden.functions.times import DAY, HOUR, MINUTE, to_micros
from voltwarden.models.ensemble import signed, with_verdict
from voltwarden.operators.alerts import extract_alerts
from voltwarden.operators.buffers import latest_n_per_sensor
from voltwarden.operators.ingest import (
    filter_accepted,
    filter_rejected,
    screen_readings,
)
from voltwarden.operators.sequences import with_windows
from voltwarden.plans.lanes import join_lookup
from voltwarden.plans.parallelism import run_concurrently
from voltwarden.plans.picks import last_per_key
from voltwarden.plans.reuse import computed, materialize, scratch_folder
from voltwarden.plans.slices import Slices
from voltwarden.schemas import (
    BROKER_ORDER,
    MEASUREMENTS,
    POINT_KEY,
    TOPIC_POSITION_SCHEMA,
)
from voltwarden.sources.feeds import Feed
from voltwarden.sources.tables import RevisableTable, Sink, SnapshotTable, UpsertTable
from voltwarden.streaming.analyzer import ModelsByBatch
from voltwarden.streaming.runner import Batch, start_feed_job

# Number of recent readings buffered per sensor, in addition to one window. The buffer covers the
# neighbours of nearly all new readings, so only very late ones require a metrics table lookup.
RECENT_READINGS = 64
# Search radii around a very late reading, tried in order before falling back to a full table scan.
SEARCH_REACHES = (2 * MINUTE, 2 * HOUR, 7 * DAY)
# Once a range scan returns this many rows, it is worth counting the table to consider a full scan.
WIDE_SEARCH_ROWS = 10_000
# Broadcast up to this many sensor IDs to avoid shuffling the scanned rows.
MAX_BROADCAST_SENSORS = 500_000

_READING = (*POINT_KEY, *MEASUREMENTS, "status", *BROKER_ORDER)
_RECENT = (
    "sensor_id STRING, event_time TIMESTAMP, voltage DOUBLE, frequency DOUBLE, current DOUBLE, "
    f"status STRING, {TOPIC_POSITION_SCHEMA}, position INT"
)


def start_unordered_analyzer(
    spark: SparkSession,
    topic: Feed,
    model_folder: str,
    metrics: UpsertTable,
    alerts: RevisableTable,
    quarantine: Sink,
    progress: str,
    *,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that scores a topic's records, regardless of partitioning or partition lag.

    The output tables are `topic_metrics_table`, `alert_table` and `topic_quarantine_table`.
    """
    models = ModelsByBatch(spark, model_folder, progress, follow=False)
    recent_table = SnapshotTable(spark, f"{progress}/recent", _RECENT)

    def process_batch(batch: Batch) -> None:
        bundle = models.for_batch(batch.version)
        recent = recent_table.read(before=batch.version)
        incoming = filter_accepted(batch.rows).select(*_READING)
        with scratch_folder(spark, "neighbours") as scratch_dir:
            history = _read_neighbouring_readings(
                _find_points_needing_history(recent, incoming),
                metrics,
                bundle.window - 1,
                scratch_dir,
            )
            dfs = [incoming.withColumn("is_new", F.lit(True))]
            dfs += [df.select(*_READING, F.lit(False)) for df in (recent, *history)]
            combined = reduce(DataFrame.union, dfs)
            is_touched = F.max("is_new").alias("is_touched")
            deduplicated = last_per_key(combined, POINT_KEY, BROKER_ORDER, is_touched)
            readings = materialize(deduplicated.drop("is_new"), f"{scratch_dir}/kept")

            slices = Slices.plan(
                readings, ["sensor_id"], ["event_time"], readings.count()
            )
            windows = with_windows(
                readings, slices, bundle.window, any_of=["is_touched"]
            )
            verdicts = signed(
                with_verdict(windows.filter("any_is_touched"), bundle), bundle
            )
            metadata = {
                "revision": F.lit(batch.version),
                "has_manual_correlation": F.lit(0),
            }
            updated_recent = latest_n_per_sensor(
                readings, RECENT_READINGS + bundle.window
            )
            with computed(
                verdicts.withColumns({"seq": F.col("record_id"), **metadata})
            ) as points:
                run_concurrently(
                    spark,
                    lambda: metrics.write(points, batch.load),
                    lambda: alerts.replace(
                        extract_alerts(points), points.select(*POINT_KEY), batch.load
                    ),
                    lambda: quarantine.write(filter_rejected(batch.rows), batch.load),
                    lambda: recent_table.publish(updated_recent, batch.version),
                )

    options = {"spark": spark, "prepare": screen_readings}
    return start_feed_job(
        "unordered analyzer", topic, process_batch, progress, every, **options
    )


def _find_points_needing_history(recent: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming points whose window may start before their sensor's buffered readings."""
    boundary_rows = recent.filter(F.col("position") == RECENT_READINGS)
    cutoffs = boundary_rows.select("sensor_id", F.col("event_time").alias("horizon"))
    joined = join_lookup(
        incoming.select(*POINT_KEY).distinct(),
        cutoffs,
        "sensor_id",
        spread_by=POINT_KEY,
    )
    return joined.filter(F.col("event_time") < F.col("horizon")).drop("horizon")


def _read_neighbouring_readings(
    points: DataFrame, metrics: UpsertTable, count: int, scratch_dir: str
) -> list[DataFrame]:
    """Return a superset of the `count` stored readings on either side of each point."""

    def gap_micros(window_spec: WindowSpec) -> Column:
        event_micros = F.unix_micros("event_time")
        return F.abs(event_micros - F.lag(event_micros, count).over(window_spec))

    results = []
    for attempt, radius in enumerate([*SEARCH_REACHES, None]):
        points = materialize(points, f"{scratch_dir}/sought-{attempt}")
        sensors = points.select("sensor_id", F.lit(True).alias("is_sought")).distinct()
        if not (sensor_count := sensors.count()):
            break
        in_range = _read_writes_in_range(points, metrics, radius) if radius else None
        stored = (metrics.writes() if in_range is None else in_range).select(*_READING)
        broadcast = sensor_count <= MAX_BROADCAST_SENSORS
        joined = join_lookup(
            stored, sensors, "sensor_id", spread_by=POINT_KEY, is_small=broadcast
        )
        results.append(
            materialize(joined.filter("is_sought"), f"{scratch_dir}/found-{attempt}")
        )
        if in_range is None:
            break
        point_keys = results[-1].select(*POINT_KEY).unionByName(points).distinct()
        slices = Slices.plan(
            results[-1], ["sensor_id"], ["event_time"], results[-1].count()
        )
        gaps = slices.look_back(
            point_keys, count, lambda window: {"back": gap_micros(window)}
        )
        gaps = slices.look_back(
            gaps, count, lambda window: {"ahead": gap_micros(window)}, descending=True
        )
        is_covered = (F.col("back") <= to_micros(radius)) & (
            F.col("ahead") <= to_micros(radius)
        )
        points = points.join(gaps.filter(is_covered), list(POINT_KEY), "left_anti")
    return results


def _read_writes_in_range(
    points: DataFrame, metrics: UpsertTable, radius: timedelta
) -> DataFrame | None:
    """Return the writes within `radius` of the points, or None if a full scan is preferable.

    When the range covers at least half of a large table, a full scan costs at most twice as much
    and avoids any further searches.
    """
    in_range = metrics.writes_around(points, radius, radius)
    count = in_range.count()
    return (
        None
        if count >= WIDE_SEARCH_ROWS and 2 * count >= metrics.writes().count()
        else in_range
    )
