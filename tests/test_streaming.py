"""Test streaming jobs: micro-batch boundaries, failures and live output."""

import shutil
import time
from datetime import timedelta
from functools import partial

import pytest

from tests.builders import at, write_feed_batch, message, make_note_message, point
from tests.compare import assert_same_rows, collect_rows
from voltwarden import schemas
from voltwarden.queries import streams
from voltwarden.queries.catalog import all_queries
from voltwarden.sources import stores
from voltwarden.sources.feeds import FolderFeed, KafkaFeed, from_kafka_records
from voltwarden.sources.inputs import create_small_df
from voltwarden.streaming import (
    correlation,
    live,
)

STREAMING_QUERIES = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if query.__module__ == streams.__name__
]


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return FolderFeed(f"{tmp_path}/feed")


def read_stored_seqs(spark, path):
    return sorted(
        seq for (seq,) in collect_rows(spark.read.parquet(str(path)).select("seq"))
    )


def test_kafka_source_options_and_record_conversion(spark):
    feed = KafkaFeed(
        "broker:9092", max_messages_per_batch=5, options={"minPartitions": "64"}
    )
    assert feed.source_options(fail_on_data_loss=False) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "sensor_stream",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5",
        "minPartitions": "64",
    }
    records = [(b"a", 1, 7, at(0)), (b"b", 0, 8, at(1)), (None, 1, 8, at(2))]
    schema = "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    messages_df = from_kafka_records(create_small_df(spark, records, schema))
    assert collect_rows(messages_df.select("partition_id", "record_offset")) == [
        (1, 7),
        (0, 8),
        (1, 8),
    ]
    seqs, arrival_times, values = zip(
        *collect_rows(messages_df.select("seq", "arrived_at", "value"))
    )
    assert seqs[0] < seqs[1] < seqs[2]
    assert (arrival_times, values) == ((at(0), at(1), at(2)), ("a", "b", None))


def test_relay_publishes_only_changed_buckets(spark, feed, tmp_path):
    relay_table = stores.relay_table(spark, f"{tmp_path}/relay")
    batches = [
        [message(1, "A", 1), message(2, "B", 0)],
        [message(3, "A", 0), message(4, "B", 1)],
    ]
    for batch_id, rows in enumerate(batches):
        write_feed_batch(spark, tmp_path / "feed", batch_id, rows)
        query = live.start_live_views(
            spark, feed, [live.Relay(relay_table)], f"{tmp_path}/progress"
        )
        query.awaitTermination()
    assert read_stored_seqs(spark, tmp_path / "relay") == [1, 2, 4]


def test_buffer_expiry_advances_with_arrival_time_despite_clock_skew(
    spark, feed, tmp_path
):
    buffers = live.RollingBuffers(stores.buffer_table(spark, f"{tmp_path}/buffers"))
    steps = [
        ([message(1, "quiet", 1), message(2, "wrong", 1e8)], [1, 2]),
        ([message(1000, "busy", 1000)], [2, 1000]),
    ]
    for batch_id, (rows, expected_seqs) in enumerate(steps):
        write_feed_batch(spark, tmp_path / "feed", batch_id, rows)
        buffers.start(feed, f"{tmp_path}/progress").awaitTermination()
        assert_same_rows(buffers.table.read().select("seq"), zip(expected_seqs))
    buffers.advance_clock(at(2000))
    assert collect_rows(buffers.table.read().select("seq")) == [(2,)]


def test_silence_monitor_lists_sensor_until_it_reports_again(spark, feed, tmp_path):
    roster_df = create_small_df(spark, [("A",), ("B",)], schemas.ROSTER_SCHEMA)
    monitor = live.SilenceMonitor(
        stores.silence_table(spark, f"{tmp_path}/silences"), roster_df
    )
    steps = [
        ([message(1, "A", 1), message(61, "B", 61)], []),
        ([message(62, "unlisted", 62)], [("A", at(1))]),
        ([message(63, "A", 63)], []),
    ]
    for batch_id, (rows, expected_silent) in enumerate(steps):
        write_feed_batch(spark, tmp_path / "feed", batch_id, rows)
        monitor.start(feed, f"{tmp_path}/progress").awaitTermination()
        assert collect_rows(monitor.silent_sensors()) == expected_silent
    monitor.advance_clock(at(122))
    assert collect_rows(monitor.silent_sensors()) == [("B", at(61))]


def test_running_query_detects_idle_feed(spark, feed, tmp_path):
    roster_df = create_small_df(spark, [("A",)], schemas.ROSTER_SCHEMA)
    interval = timedelta(seconds=1)
    monitor = live.SilenceMonitor(
        stores.silence_table(spark, f"{tmp_path}/silences"), roster_df, interval
    )
    buffers = live.RollingBuffers(
        stores.buffer_table(spark, f"{tmp_path}/buffers"), interval
    )
    start_query = partial(
        live.start_live_views, spark, feed, [monitor, buffers], f"{tmp_path}/progress"
    )
    write_feed_batch(spark, tmp_path / "feed", 0, [message(1, "A", 1)])
    start_query().awaitTermination()
    assert (collect_rows(monitor.silent_sensors()), buffers.table.read().count()) == (
        [],
        1,
    )

    query = start_query(every=interval)
    deadline = time.monotonic() + 60
    try:
        while len(query.recentProgress) < 3 and time.monotonic() < deadline:
            assert not query.awaitTermination(0.2)
    finally:
        query.stop()
    assert (collect_rows(monitor.silent_sensors()), buffers.table.read().count()) == (
        [("A", at(1))],
        0,
    )


def test_late_note_updates_stored_alert_only_if_better_match(spark, feed, tmp_path):
    points_feed = FolderFeed(f"{tmp_path}/points", schemas.METRIC_POINT_SCHEMA)
    alerts_table = stores.correlated_alert_table(spark, f"{tmp_path}/alerts")
    notes_table = stores.notes_table(spark, f"{tmp_path}/notes")

    def run_correlation():
        checkpoint_dir = f"{tmp_path}/progress"
        query = correlation.start_note_correlation(
            spark, points_feed, feed, alerts_table, notes_table, checkpoint_dir
        )
        query.awaitTermination()
        return collect_rows(
            alerts_table.read().select("correlated_log", "has_manual_correlation")
        )

    write_feed_batch(
        spark,
        tmp_path / "points",
        0,
        [point(1, "A", 300, votes=2)],
        schemas.METRIC_POINT_SCHEMA,
    )
    assert run_correlation() == [("", 0)]
    write_feed_batch(spark, tmp_path / "feed", 0, [make_note_message(1, 200, "better")])
    assert run_correlation() == [("better", 1)]
    write_feed_batch(spark, tmp_path / "feed", 1, [make_note_message(2, 100, "older")])
    assert run_correlation() == [("better", 1)]
    assert alerts_table.writes().count() == 2
