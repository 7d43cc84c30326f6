"""Tests for the time-series operators, with hand-computed expected results."""

import pytest
from pyspark.sql import functions as F

from tests.builders import at, point, make_readings
from tests.compare import assert_same_rows, collect_rows
from voltwarden import schemas
from voltwarden.functions.times import DAY, MICROSECOND, MINUTE
from voltwarden.jobs.dashboard import DashboardView
from voltwarden.operators import (
    alert_reports,
    buckets,
    buffers,
    filters,
    history,
    latest,
    sequences,
)
from voltwarden.operators.points import current_points, series_extent
from voltwarden.sources.inputs import create_small_df

POINT_WRITES = [
    point(1, "A", 60, 230.0, 2),
    point(2, "A", 119, 232.0, 0),
    point(3, "A", 180, 240.0, 1),
]


def points(spark, writes=POINT_WRITES):
    return current_points(create_small_df(spark, writes, schemas.METRIC_POINT_SCHEMA))


@pytest.fixture
def view(spark):
    return DashboardView(points(spark), at(300), 5 * MINUTE, MINUTE)


def test_empty_buckets_are_forward_filled(view):
    means = [(None, 0), (231.0, 2), (231.0, 0), (240.0, 1), (240.0, 0)]
    expected = [("A", at(60 * minute), *values) for minute, values in enumerate(means)]
    assert_same_rows(view.voltage_trend_filled(), expected)


def test_forward_fill_includes_partial_first_bucket(spark):
    filled_df = buckets.fill_previous(
        buckets.bucket_last(points(spark)), at(90), at(181)
    )
    expected = [(at(60), 0), (at(120), 0), (at(180), 1)]
    assert_same_rows(filled_df.select("bucket_start", "alert_votes"), expected)


def test_forward_fill_rejects_too_many_buckets(spark):
    with pytest.raises(ValueError, match="buckets per sensor"):
        buckets.fill_previous(
            buckets.bucket_last(points(spark)), at(0), at(0) + DAY, MICROSECOND
        )


def test_severity_timeline_uses_last_severity_per_bucket(view):
    expected = [
        ("A", at(60), at(180), 0, "NORMAL"),
        ("A", at(180), at(300), 1, "WARNING"),
    ]
    assert_same_rows(view.severity_timeline(), expected)


def test_series_summary_weights_buckets_equally(spark):
    summary_df = buckets.series_summary(buckets.bucket_mean(points(spark)))
    assert collect_rows(summary_df) == [("A", 2, 235.5, 240.0, 231.0)]


def test_axis_padding_scales_with_range_or_falls_back_to_constant(spark):
    extent_df = series_extent(points(spark), ["voltage", "current"]).filter(
        "scope = 'fleet'"
    )
    expected = [("voltage", 228.5, 241.5), ("current", 10.0, 20.0)]
    assert_same_rows(extent_df.select("metric", "axis_min", "axis_max"), expected)


def test_last_values_skip_nulls_but_latest_readings_keep_them(spark):
    points_df = points(spark, [*POINT_WRITES, point(4, "A", 200, None)])
    assert collect_rows(latest.last_values(points_df)) == [
        ("A", 240.0, at(180), 15.0, at(200))
    ]
    assert collect_rows(latest.latest_readings(points_df).select("seq", "voltage")) == [
        (4, None)
    ]


@pytest.mark.parametrize(("closed", "kept"), [("left", [1]), ("both", [1, 2])])
def test_time_range_includes_end_only_when_closed_on_both_sides(spark, closed, kept):
    readings_df = make_readings(spark, [("A", t, t, 230) for t in range(4)])
    filtered_df = filters.filter_time_range(readings_df, at(1), at(2), closed)
    assert_same_rows(filtered_df.select("seq"), zip(kept))


def test_id_filters_are_literal_and_case_sensitive(spark):
    ids = ["X_BETA", "x_beta", "' OR 1=1 --"]
    sensors_df = make_readings(
        spark, [(sensor_id, 0, 0, 230) for sensor_id in ids]
    ).select("sensor_id")
    assert collect_rows(filters.filter_by_substation(sensors_df, "BETA")) == [
        ("X_BETA",)
    ]
    assert collect_rows(filters.filter_by_sensor(sensors_df, ids[2])) == [(ids[2],)]


def test_sensor_history_supports_wide_format(spark):
    writes_df = create_small_df(
        spark, [*POINT_WRITES, point(4, "A", 119, None)], schemas.METRIC_POINT_SCHEMA
    )
    assert_same_rows(
        history.sensor_history(writes_df, "A", at(180), minutes=2),
        [
            (1, "2024-01-01T00:01:00+00:00", 230.0, 15.0, 50.0),
            (2, "2024-01-01T00:01:59+00:00", 0.0, 15.0, 50.0),
        ],
    )
    assert history.sensor_history(writes_df, "unknown", at(180)).isEmpty()


def test_dedup_keeps_last_arrival_and_merge_prefers_history(spark):
    duplicates_df = make_readings(spark, [("A", 1, 1, 230), ("A", 1, 2, 231)])
    assert collect_rows(buffers.dedup_readings(duplicates_df).select("voltage")) == [
        (231.0,)
    ]
    merged_df = buffers.merge_history_live(
        duplicates_df.filter("seq = 1"), duplicates_df.filter("seq = 2")
    )
    assert collect_rows(merged_df.select("voltage", "origin")) == [(230.0, "history")]


def test_rolling_buffer_includes_window_start_and_applies_cap(spark):
    readings_df = make_readings(spark, [("A", t, t, 230) for t in (99, 100, 500, 1005)])
    buffer_df = buffers.rolling_buffer(readings_df, at(1000)).select("position", "seq")
    assert_same_rows(buffer_df, [(1, 100), (2, 500), (3, 1005)])
    capped_df = buffers.rolling_buffer(readings_df, at(1000), cap=2).select(
        "position", "seq"
    )
    assert_same_rows(capped_df, [(1, 500), (2, 1005)])


def test_n_readings_produce_n_minus_nine_windows(spark):
    rows = [(str(count), t, t, 230) for count in (9, 10, 12) for t in range(count)]
    windows_df = sequences.sliding_sequences(make_readings(spark, rows))
    assert_same_rows(windows_df.groupBy("sensor_id").count(), [("10", 1), ("12", 3)])


def test_windows_are_partitioned_by_sensor(spark):
    readings_df = make_readings(
        spark, [("AB"[seq % 2], seq // 2, seq, seq) for seq in range(20)]
    )
    windows_df = sequences.attach_windows(readings_df).filter(
        F.col("sequence").isNotNull()
    )
    voltages = {
        seq: sequence[::3]
        for seq, sequence in collect_rows(windows_df.select("seq", "sequence"))
    }
    assert voltages == {18: list(range(0, 20, 2)), 19: list(range(1, 20, 2))}


def test_features_are_doubles_in_a_fixed_order(spark):
    df = create_small_df(
        spark, [(15, "230.5", 50.0)], "current INT, voltage STRING, frequency DOUBLE"
    )
    assert collect_rows(sequences.assemble_features(df).select("features")) == [
        ([230.5, 50.0, 15.0],)
    ]


def test_only_missing_roster_sensors_get_placeholders(spark):
    readings_df = make_readings(spark, [("A", 1, 1, 230), ("C", 2, 2, 231)])
    roster_df = create_small_df(spark, [("A",), ("B",), ("B",)], schemas.ROSTER_SCHEMA)
    assert_same_rows(
        latest.fill_missing_sensors(readings_df, roster_df, at(9)),
        [
            ("A", at(1), 230.0, 50.0, 15.0, "OK", False),
            ("B", at(9), 220.0, 50.0, 5.0, "OK", True),
            ("C", at(2), 231.0, 50.0, 15.0, "OK", False),
        ],
    )


def test_gap_equal_to_limit_does_not_split_incident(spark):
    rows = [("A", at(t), 250.0, 50.0, 15.0, "WARNING", "") for t in (0, 60, 120.000001)]
    incidents_df = alert_reports.alert_incidents(
        create_small_df(spark, rows, schemas.ALERT_SCHEMA)
    )
    expected = [(at(0), at(60), 2), (at(120.000001), at(120.000001), 1)]
    assert_same_rows(incidents_df.select("started_at", "ended_at", "alerts"), expected)
