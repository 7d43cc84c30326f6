"""Queries that run the streaming jobs over an archive replayed in arrival order.

Each job stops after a delivery and restarts from its checkpoint for the next one. The query
returns the final contents of the job's output table.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwarden.functions.times import HOUR, MICROSECOND, MINUTE, timestamp_literal
from voltwarden.plans.parallelism import run_concurrently
from voltwarden.plans.reuse import new_temp_path, scratch_folder
from voltwarden.queries.common import (
    AS_OF,
    SQL_AS_OF,
    WITH_LIVE,
    WITH_NOTES,
    WITH_POINTS,
    read_messages,
)
from voltwarden.queries.operator_app import ROLLING_BUFFER_SQL
from voltwarden.queries.series import SQL_WINDOWS_OF_KEPT, WITH_MATCHED
from voltwarden.schemas import BASELINE_COLUMNS, MEASUREMENTS, POINT_KEY
from voltwarden.sources import stores
from voltwarden.sources.inputs import read_input
from voltwarden.sources.replay import (
    Replay,
    find_first_seqs_at_or_after,
    replay_archive,
)
from voltwarden.sources.tables import AppendTable
from voltwarden.streaming import collectors, first_arrivals, live, ordered, summaries
from voltwarden.streaming.correlation import start_note_correlation

_CHECKED_AT = (AS_OF - 30 * MINUTE, AS_OF, AS_OF + 10 * MINUTE, AS_OF + 2 * HOUR)
_VIEW_RECORD = (
    "checked_at TIMESTAMP, sensor_id STRING, seq BIGINT, status STRING, last_heard TIMESTAMP, "
    "relayed BIGINT, buffered BIGINT, silent BOOLEAN"
)

_SQL_NOT_LATE = """coalesce(event_time > max(event_time) OVER (PARTITION BY sensor_id ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)"""


def collect_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw sensor stream into the flat baseline table used for training."""
    output = output or new_temp_path(spark, "collector")
    baseline = stores.baseline_table(spark, f"{output}/baseline")
    quarantine = stores.quarantine_table(spark, f"{output}/quarantine")
    for feed, checkpoint_dir in replay_archive(read_messages(spark, data_dir)):
        collectors.start_collector(
            spark, feed, baseline, quarantine, checkpoint_dir
        ).awaitTermination()
    return baseline.read().select(*BASELINE_COLUMNS)


COLLECT_BASELINE_SQL = f"""
WITH {WITH_LIVE} SELECT seq, sensor_id, timestamp, voltage, frequency, current, status FROM live
"""


def collect_operator_notes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the stream of manual operator log entries into a table for alert correlation."""
    output = output or new_temp_path(spark, "note-collector")
    notes = stores.notes_table(spark, f"{output}/notes")
    quarantine = stores.quarantine_table(spark, f"{output}/quarantine")
    for feed, checkpoint_dir in replay_archive(
        read_input(spark, data_dir, "operator_messages")
    ):
        collectors.start_note_collector(
            spark, feed, notes, quarantine, checkpoint_dir
        ).awaitTermination()
    return notes.read().drop("event_date")


COLLECT_OPERATOR_NOTES_SQL = f"""
WITH {WITH_NOTES} SELECT seq, operator_id, event_time, log_message, type FROM notes
"""


def live_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Relay the latest raw message per sensor in each two-second tumbling window."""
    relay_table = stores.relay_table(spark, output or new_temp_path(spark, "relay"))
    for feed, checkpoint_dir in replay_archive(read_messages(spark, data_dir)):
        live.start_live_views(
            spark, feed, [live.Relay(relay_table)], checkpoint_dir
        ).awaitTermination()
    return relay_table.read().drop("event_date")


LIVE_FEED_SQL = f"""
WITH {WITH_LIVE}
SELECT sensor_id, time_bucket(INTERVAL 2 SECOND, event_time) AS bucket_start, seq, event_time,
    value AS payload
FROM live QUALIFY row_number() OVER (
    PARTITION BY sensor_id, bucket_start ORDER BY event_time DESC, seq DESC) = 1
"""


def live_sensor_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each sensor's latest reading and status from the stream."""
    state = stores.sensor_state_table(
        spark, output or new_temp_path(spark, "sensor-state")
    )
    for feed, checkpoint_dir in replay_archive(read_messages(spark, data_dir)):
        live.start_live_views(
            spark, feed, [live.SensorState(state)], checkpoint_dir
        ).awaitTermination()
    return state.read().select(
        "sensor_id", "seq", "event_time", *MEASUREMENTS, "status"
    )


LIVE_SENSOR_STATE_SQL = f"""
WITH {WITH_LIVE}
SELECT sensor_id, seq, event_time, voltage, frequency, current, coalesce(status, 'OK') AS status
FROM live QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, seq DESC) = 1
"""


def stream_rolling_buffer(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Maintain each sensor's rolling 15-minute chart buffer and return its contents at `as_of`."""
    table = stores.buffer_table(spark, output or new_temp_path(spark, "buffers"))
    buffers = live.RollingBuffers(table, stop_clock_at=as_of)
    _run_until(spark, data_dir, buffers, as_of)
    return table.read()


STREAM_ROLLING_BUFFER_SQL = f"SELECT * EXCLUDE (position) FROM ({ROLLING_BUFFER_SQL})"


def stream_silent_sensors(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    patience: timedelta = MINUTE,
    output: str | None = None,
) -> DataFrame:
    """Return the roster sensors that have exceeded the inactivity timeout `patience` at `as_of`."""
    table = stores.silence_table(spark, output or new_temp_path(spark, "silences"))
    monitor = live.SilenceMonitor(
        table, read_input(spark, data_dir, "sensor_roster"), patience, as_of
    )
    _run_until(spark, data_dir, monitor, as_of)
    return monitor.silent_sensors()


STREAM_SILENT_SENSORS_SQL = f"""
WITH {WITH_LIVE}
SELECT sensor_id, max(arrived_at) FILTER (arrived_at <= {SQL_AS_OF}) AS last_heard
FROM sensor_roster LEFT JOIN live USING (sensor_id) GROUP BY sensor_id
HAVING last_heard IS NULL OR last_heard < {SQL_AS_OF} - INTERVAL 60 SECOND
"""


def _run_until(
    spark: SparkSession, data_dir: str, view: live.LiveView, as_of: datetime
) -> None:
    """Replay the messages into a view, then run its job once more with the clock set to `as_of`."""
    with scratch_folder(spark, "replay") as temp_dir:
        replay = Replay(read_messages(spark, data_dir), temp_dir)
        feed = replay.feed
        checkpoint_dir = f"{temp_dir}/progress"
        start_query = partial(
            live.start_live_views, spark, feed, [view], checkpoint_dir
        )
        for _ in replay:
            start_query().awaitTermination()
        start_query(clock=lambda: as_of).awaitTermination()


def run_live_views(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = _CHECKED_AT,
    output: str | None = None,
) -> DataFrame:
    """Run all four live views in one job and snapshot them per sensor at each time in `moments`.

    A snapshot covers the messages preceding the first one that arrived after the snapshot time.
    If there are no new messages since the previous snapshot, only time-based updates apply.
    """
    output = output or new_temp_path(spark, "live-views")
    roster = read_input(spark, data_dir, "sensor_roster")
    archive = read_messages(spark, data_dir)
    views = state, relay, buffers, monitor = (
        live.SensorState(stores.sensor_state_table(spark, f"{output}/sensor-state")),
        live.Relay(stores.relay_table(spark, f"{output}/relay")),
        live.RollingBuffers(stores.buffer_table(spark, f"{output}/buffers")),
        live.SilenceMonitor(stores.silence_table(spark, f"{output}/silences"), roster),
    )
    snapshots, moments = AppendTable(spark, f"{output}/record", _VIEW_RECORD), sorted(
        set(moments)
    )
    stop_seqs = find_first_seqs_at_or_after(
        archive, [as_of + MICROSECOND for as_of in moments]
    )

    def count_per_sensor(
        view: live.Relay | live.RollingBuffers, count_col: str
    ) -> DataFrame:
        return view.table.read().groupBy("sensor_id").agg(F.count("*").alias(count_col))

    with scratch_folder(spark, "replay") as temp_dir:
        replay = Replay.with_stops(archive, temp_dir, stop_seqs)
        feed = replace(replay.feed, max_deliveries_per_batch=1)
        start_query = partial(
            live.start_live_views, spark, feed, views, f"{temp_dir}/progress"
        )
        for index, (as_of, stop_seq) in enumerate(zip(moments, stop_seqs)):
            replay.deliver_until(stop_seq)
            start_query(clock=lambda as_of=as_of: as_of).awaitTermination()
            snapshot_df = (
                monitor.table.read()
                .withColumns(
                    {
                        "checked_at": timestamp_literal(as_of),
                        "silent": F.col("is_silent"),
                    }
                )
                .join(state.table.read(), "sensor_id", "left")
                .join(count_per_sensor(relay, "relayed"), "sensor_id", "left")
                .join(count_per_sensor(buffers, "buffered"), "sensor_id", "left")
            )
            snapshots.write(
                snapshot_df.fillna(0, ["relayed", "buffered"]), f"moment-{index}"
            )
    return snapshots.read()


RUN_LIVE_VIEWS_SQL = f"""
WITH {WITH_LIVE}, moments AS (
    SELECT checked_at, (SELECT min(seq) FROM sensor_messages WHERE arrived_at > checked_at) AS stop
    FROM (SELECT {SQL_AS_OF} + to_minutes(unnest([-30, 0, 10, 120])) AS checked_at)),
heard AS (
    SELECT checked_at, sensor_id, arg_max(seq, (event_time, seq)) AS seq,
        arg_max(coalesce(status, 'OK'), (event_time, seq)) AS status, max(arrived_at) AS last_heard,
        count(DISTINCT time_bucket(INTERVAL 2 SECOND, event_time)) AS relayed,
        least(1000, count(DISTINCT event_time)
            FILTER (event_time >= checked_at - INTERVAL 15 MINUTE)) AS buffered
    FROM moments JOIN live ON stop IS NULL OR seq < stop GROUP BY ALL),
expected AS (SELECT DISTINCT checked_at, sensor_id, true AS listed FROM moments, sensor_roster)
SELECT checked_at, sensor_id, seq, status, last_heard, coalesce(relayed, 0) AS relayed,
    coalesce(buffered, 0) AS buffered,
    listed IS NOT NULL AND coalesce(last_heard < checked_at - INTERVAL 60 SECOND, true) AS silent
FROM heard FULL JOIN expected USING (checked_at, sensor_id)
"""


def stream_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build per-sensor sliding windows of ten readings across micro-batch boundaries."""
    windows = stores.sequence_table(spark, output or new_temp_path(spark, "sequences"))
    for feed, checkpoint_dir in replay_archive(read_messages(spark, data_dir)):
        ordered.start_sequences(spark, feed, windows, checkpoint_dir).awaitTermination()
    return windows.read().drop("event_date")


STREAM_SEQUENCES_SQL = f"""
WITH {WITH_LIVE}, kept AS (SELECT * FROM live QUALIFY {_SQL_NOT_LATE}) {SQL_WINDOWS_OF_KEPT}
"""


def stream_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the stream by sensor and event time, keeping the first arrival."""
    readings = stores.readings_table(
        spark, output or new_temp_path(spark, "first-arrivals")
    )
    for feed, checkpoint_dir in replay_archive(read_messages(spark, data_dir)):
        first_arrivals.start_dedup(
            spark, feed, readings, checkpoint_dir
        ).awaitTermination()
    return readings.read().drop("event_date")


STREAM_DEDUP_SQL = f"""
WITH {WITH_LIVE}
SELECT sensor_id, event_time, seq, voltage, frequency, current, status
FROM live QUALIFY seq = min(seq) OVER (PARTITION BY sensor_id, event_time)
"""


def stream_scaler_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running scaler statistics and flag when the baseline is large enough to train on."""
    statistics = stores.statistics_table(
        spark, output or new_temp_path(spark, "statistics")
    )
    for feed, checkpoint_dir in replay_archive(read_messages(spark, data_dir)):
        summaries.start_scaler_statistics(
            spark, feed, statistics, checkpoint_dir
        ).awaitTermination()
    return statistics.read()


STREAM_SCALER_STATISTICS_SQL = f"""
WITH {WITH_LIVE}
SELECT feature, count(*) AS readings, avg(x) AS mean,
    CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale, readings >= 1000 AS ready
FROM (
    SELECT unnest(['voltage', 'frequency', 'current']) AS feature,
        unnest([voltage, frequency, current]) AS x
    FROM live)
GROUP BY feature
"""


def stream_feed_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count total, invalid and late messages per arrival minute to detect traffic spikes."""
    traffic = stores.traffic_table(spark, output or new_temp_path(spark, "traffic"))
    for feed, checkpoint_dir in replay_archive(read_messages(spark, data_dir)):
        summaries.start_feed_traffic(
            spark, feed, traffic, checkpoint_dir
        ).awaitTermination()
    return traffic.read().drop("event_date")


STREAM_FEED_TRAFFIC_SQL = f"""
WITH {WITH_LIVE},
delays AS (SELECT seq, epoch_us(arrived_at) - epoch_us(event_time) AS delay FROM live)
SELECT time_bucket(INTERVAL 1 MINUTE, arrived_at) AS minute_start, count(*) AS messages,
    count(*) - count(delay) AS invalid, count(*) FILTER (delay > 60000000) AS late,
    max(delay) AS max_delay_us
FROM sensor_messages LEFT JOIN delays USING (seq) GROUP BY ALL
"""


def stream_minute_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate voltage, votes and flags per sensor and minute for the dashboard."""
    rollups = stores.rollup_table(spark, output or new_temp_path(spark, "rollups"))
    for feed, checkpoint_dir in replay_archive(
        read_input(spark, data_dir, "metric_points")
    ):
        summaries.start_rollup(spark, feed, rollups, checkpoint_dir).awaitTermination()
    return rollups.read().drop("event_date", "seq")


STREAM_MINUTE_ROLLUP_SQL = f"""
WITH {WITH_POINTS}
SELECT sensor_id, time_bucket(INTERVAL 1 MINUTE, event_time) AS bucket_start, count(*) AS points,
    avg(voltage) AS mean_voltage, arg_max(alert_votes, event_time) AS last_votes,
    bool_or(anomaly_iforest) AS anomaly_iforest, bool_or(anomaly_svm) AS anomaly_svm
FROM points GROUP BY ALL
"""


def stream_severity_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the streaming severity timeline, with one event per change in a sensor's severity."""
    changes = stores.severity_change_table(
        spark, output or new_temp_path(spark, "severity-changes")
    )
    for feed, checkpoint_dir in replay_archive(
        read_input(spark, data_dir, "metric_points")
    ):
        ordered.start_severity_changes(
            spark, feed, changes, checkpoint_dir
        ).awaitTermination()
    return changes.read().drop("event_date")


STREAM_SEVERITY_CHANGES_SQL = f"""
SELECT sensor_id, event_time, seq,
    lag(severity) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous_severity, severity
FROM (SELECT * FROM metric_points WHERE sensor_id IS NOT NULL QUALIFY {_SQL_NOT_LATE})
QUALIFY severity IS DISTINCT FROM previous_severity
"""


def stream_critical_notifications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write exactly one push message to the outbox for each critical point in the stream."""
    outbox = stores.point_outbox_table(spark, output or new_temp_path(spark, "outbox"))
    for feed, checkpoint_dir in replay_archive(
        read_input(spark, data_dir, "metric_points")
    ):
        query = first_arrivals.start_critical_notifications(
            spark, feed, outbox, checkpoint_dir
        )
        query.awaitTermination()
    return outbox.read().drop("event_date", "topic")


STREAM_CRITICAL_NOTIFICATIONS_SQL = """
SELECT sensor_id, event_time, seq, 'Critical Anomaly Detected!' AS title,
    'Sensor ' || sensor_id || ' detected a CRITICAL anomaly: ' || alert_votes || ' of 3 votes'
        AS body
FROM metric_points WHERE sensor_id IS NOT NULL AND severity = 'CRITICAL'
QUALIFY seq = min(seq) OVER (PARTITION BY sensor_id, event_time)
"""


def stream_note_correlation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Correlate the alert and note streams, updating stored alerts when a note arrives late."""
    output = output or new_temp_path(spark, "note-correlation")
    alerts = stores.correlated_alert_table(spark, f"{output}/alerts")
    notes = stores.notes_table(spark, f"{output}/notes")
    with scratch_folder(spark, "replay") as temp_dir:
        point_replay, note_replay = run_concurrently(
            spark,
            lambda: Replay(
                read_input(spark, data_dir, "metric_points"), f"{temp_dir}/points"
            ),
            lambda: Replay(
                read_input(spark, data_dir, "operator_messages"), f"{temp_dir}/notes"
            ),
        )
        for _ in zip_longest(point_replay, note_replay):
            start_note_correlation(
                spark,
                point_replay.feed,
                note_replay.feed,
                alerts,
                notes,
                f"{temp_dir}/progress",
            ).awaitTermination()
    return alerts.read().select(
        "seq", *POINT_KEY, "severity", "correlated_log", "has_manual_correlation"
    )


STREAM_NOTE_CORRELATION_SQL = f"""
WITH {WITH_NOTES},
scored AS (SELECT * EXCLUDE (has_manual_correlation) FROM metric_points
    WHERE sensor_id IS NOT NULL AND severity <> 'NORMAL'),
{WITH_MATCHED}
SELECT seq, sensor_id, event_time, severity, correlated_log, has_manual_correlation FROM matched
"""
