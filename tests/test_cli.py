import json
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.builders import at, write_feed_batch, message, make_note_message
from tests.compare import assert_same_rows, collect_rows
from voltwarden import cli, schemas
from voltwarden.cli import main
from voltwarden.jobs.dashboard import Dashboard
from voltwarden.sources import stores
from voltwarden.sources.database import in_process_database
from voltwarden.sources.files import VersionedDirectory
from voltwarden.sources.inputs import create_small_df


def make_path_args(base_dir, *names):
    return [f"--{name}={base_dir}/{name}" for name in names]


def test_end_to_end_from_training_to_dashboard(spark, small_dir, tmp_path):
    write_feed_batch(
        spark,
        tmp_path / "folder",
        0,
        [message(1, "A", 1), message(2, "A", 2, voltage=330.0)],
    )
    baseline_arg = f"--baseline={small_dir}/baseline_readings.parquet"
    analyzer_args = make_path_args(
        tmp_path, "folder", "models", "metrics", "alerts", "quarantine", "progress"
    )
    assert main(["train-and-analyze", baseline_arg, "--epochs=1", *analyzer_args]) == 0
    assert (
        main(
            [
                "train",
                baseline_arg,
                "--if-grown=0.1",
                *make_path_args(tmp_path, "models"),
            ]
        )
        == 0
    )
    assert [path.name for path in (tmp_path / "models").iterdir()] == ["version=1"]

    table_args = make_path_args(tmp_path, "metrics", "alerts", "target")
    assert (
        main(["refresh", baseline_arg, "--as-of=2024-01-01T00:01:00", *table_args]) == 0
    )
    panels = Dashboard(spark, f"{tmp_path}/target").panels()
    assert collect_rows(panels["last_values"].select("voltage", "voltage_band")) == [
        (330.0, "CRITICAL")
    ]
    assert collect_rows(panels["recent_anomalies"].select("sensor_id", "voltage")) == [
        ("A", 330.0)
    ]

    assert (
        main(["rescore", *make_path_args(tmp_path, "metrics", "alerts", "models")]) == 0
    )
    compact_args = [f"--source={tmp_path}/alerts", f"--target={tmp_path}/compacted"]
    assert main(["compact", "alerts", *compact_args]) == 0
    assert stores.alert_table(spark, f"{tmp_path}/compacted").read().count() == 1


def test_collect_writes_to_database_and_train_fails_on_too_few_rows(
    spark, tmp_path, caplog
):
    (tmp_path / "database").write_text(
        json.dumps({"url": in_process_database(spark).url})
    )
    write_feed_batch(
        spark, tmp_path / "folder", 0, [message(seq, "A", seq) for seq in range(3)]
    )
    baseline_args = ["--baseline=readings", *make_path_args(tmp_path, "database")]
    assert (
        main(
            [
                "collect",
                *baseline_args,
                *make_path_args(tmp_path, "folder", "quarantine", "progress"),
            ]
        )
        == 0
    )
    assert main(["train", *baseline_args, *make_path_args(tmp_path, "models")]) == 1
    assert "training needs 1,000 usable rows, but there are 3" in caplog.messages


@pytest.mark.parametrize("kind", cli._COMPACTABLE_TABLES)
def test_compact_supports_every_table_kind(spark, tmp_path, kind):
    table_factory = cli._COMPACTABLE_TABLES[kind]
    source = table_factory(spark, f"{tmp_path}/source")
    target = table_factory(spark, f"{tmp_path}/target")
    schema = (
        "seq BIGINT, sensor_id STRING, event_time TIMESTAMP, bucket_start TIMESTAMP"
    )
    for seq in (1, 2):
        source.write(create_small_df(spark, [(seq, "A", at(seq), at(seq))], schema))
    assert main(["compact", kind, *make_path_args(tmp_path, "source", "target")]) == 0
    assert_same_rows(target.writes().select("seq"), [(1,), (2,)])
    assert len(target.writes().inputFiles()) == 1


def test_live_views_populates_all_tables(spark, tmp_path):
    write_feed_batch(
        spark, tmp_path / "folder", 0, [message(1, "A", 1), (2, at(2), "link up")]
    )
    create_small_df(spark, [("A",), ("B",)], schemas.ROSTER_SCHEMA).write.parquet(
        f"{tmp_path}/roster"
    )
    view_args = make_path_args(
        tmp_path, "relay", "sensor-state", "buffers", "silences", "roster"
    )
    assert (
        main(
            ["live-views", *view_args, *make_path_args(tmp_path, "folder", "progress")]
        )
        == 0
    )
    table_factories = {
        "relay": stores.relay_table,
        "sensor-state": stores.sensor_state_table,
    }
    for name, table_factory in {
        **table_factories,
        "buffers": stores.buffer_table,
    }.items():
        assert collect_rows(
            table_factory(spark, f"{tmp_path}/{name}").read().select("seq")
        ) == [(1,)]
    silences_df = stores.silence_table(spark, f"{tmp_path}/silences").read()
    assert_same_rows(silences_df, [("A", at(1), False), ("B", None, True)])


def test_correction_from_partition_with_lower_offsets_retracts_alert(
    spark, small_dir, tmp_path
):
    fault = (at(1), 0, 9_000_000, 1, message(1, "A", 1, voltage=330.0)[2])
    correction = (at(2), 1, 5, 2, message(2, "A", 1)[2])
    malformed = (at(3), 1, 6, 3, "link up")
    path_args = make_path_args(
        tmp_path, "folder", "metrics", "alerts", "quarantine", "progress"
    )
    for batch_id, (records, expected_alert_count) in enumerate(
        [([fault], 1), ([correction, malformed], 0)]
    ):
        write_feed_batch(
            spark, tmp_path / "folder", batch_id, records, schemas.TOPIC_RECORD_SCHEMA
        )
        assert main(["analyze-topic", f"--models={small_dir}", *path_args]) == 0
        assert (
            stores.alert_table(spark, f"{tmp_path}/alerts").read().count()
            == expected_alert_count
        )
    quarantined_df = stores.topic_quarantine_table(
        spark, f"{tmp_path}/quarantine"
    ).read()
    assert collect_rows(quarantined_df) == [(*malformed, "unreadable")]


def test_collect_notes_writes_notes_table(spark, tmp_path):
    write_feed_batch(
        spark, tmp_path / "folder", 0, [make_note_message(1, 5, "made-up note")]
    )
    path_args = make_path_args(tmp_path, "folder", "notes", "quarantine", "progress")
    assert main(["collect-notes", *path_args]) == 0
    notes_df = stores.notes_table(spark, f"{tmp_path}/notes").read()
    assert collect_rows(notes_df.select("log_message")) == [("made-up note",)]


def test_periodic_refresh_retains_latest_versions(
    spark, small_dir, tmp_path, monkeypatch
):
    sleep_calls = []

    def fake_sleep(seconds):
        sleep_calls.append(seconds)
        if len(sleep_calls) == 4:
            raise InterruptedError

    monkeypatch.setattr("voltwarden.cli.time", SimpleNamespace(sleep=fake_sleep))
    baseline_arg = f"--baseline={small_dir}/baseline_readings.parquet"
    with pytest.raises(InterruptedError):
        main(
            [
                "refresh",
                baseline_arg,
                "--every=5",
                *make_path_args(tmp_path, "metrics", "alerts", "target"),
            ]
        )
    assert sleep_calls == [5.0] * 4
    assert VersionedDirectory(spark, f"{tmp_path}/target").versions() == [2, 3, 4]


def test_query_writes_result_as_of_given_time(spark, small_dir, tmp_path):
    query_args = ["query", "current_severity", f"--data={small_dir}"]
    assert main([*query_args, f"--to={tmp_path}/now"]) == 0
    assert main([*query_args, f"--to={tmp_path}/before", "--as-of=2020-01-01"]) == 0
    assert pq.read_table(tmp_path / "now").num_rows > 0
    assert pq.read_table(tmp_path / "before").num_rows == 0
