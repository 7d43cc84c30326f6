"""Edge-case tests for queries, using small synthetic inputs and hand-computed expected results."""

import math
from datetime import date

import pytest

from tests.builders import at, message, make_note_message, point
from tests.compare import assert_same_rows
from voltwarden.queries import dashboard, reports, streams
from voltwarden.sources.inputs import INPUT_SCHEMAS, create_small_df

DAY, SECOND = 86_400, 1_000_000
MICROSECOND_IN_SECONDS = 1 / SECOND


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *args, **tables):
        for name, rows in tables.items():
            create_small_df(spark, rows, INPUT_SCHEMAS[name]).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return query(spark, str(tmp_path), *args)

    return run_query


def alert(sensor_id, t, severity="CRITICAL", voltage=300.0, log=""):
    return sensor_id, None if t is None else at(t), voltage, 50.0, 15.0, severity, log


def make_stored_reading(seq, sensor_id, t, voltage=230.0, status="NORMAL"):
    return seq, sensor_id, at(t).timestamp(), voltage, 50.0 + seq, 15.0 + seq, status


def test_pre_alert_window_includes_start_and_excludes_alert_time(run):
    points = [
        point(1, "A", 100 - MICROSECOND_IN_SECONDS, 900.0),
        point(2, "A", 100, 200.0, 1),
    ]
    points += [point(3, "A", 500, 999.0, 3), point(4, "A", 500, 240.0)]
    points += [point(5, "A", 600, math.inf, 2), point(6, "A", 1000, 900.0, 2)]
    alerts = [alert("A", 1000), alert("A", 1000, "critical"), alert("a", 1000)]
    alerts += [
        alert("A", 900, "CRITICAL "),
        alert("MANUAL_LOG", 1000),
        alert("A", None),
    ]
    result_df = run(reports.alert_lead_up, metric_points=points, alert_rows=alerts)
    expected = [("A", at(1000), 3, 2, 220.0, 240.0), ("a", at(1000), 0, 0, None, None)]
    assert_same_rows(result_df, expected)


def test_alert_at_note_timestamp_counts_as_after_note(run):
    alerts = [
        alert("A", t)
        for t in (
            700 - MICROSECOND_IN_SECONDS,
            700,
            1000,
            1000,
            1300,
            1300 + MICROSECOND_IN_SECONDS,
        )
    ]
    alerts += [alert("B", 1000, None), alert(None, 900), alert("MANUAL_LOG", 900)]
    notes = [
        make_note_message(1, 1000, ""),
        make_note_message(2, 1000, ""),
        make_note_message(3, 9000, "calm"),
    ]
    result_df = run(reports.alerts_per_note, operator_messages=notes, alert_rows=alerts)
    expected = [
        (1, None, at(1000), 1, 3),
        (2, None, at(1000), 1, 3),
        (3, None, at(9000), 0, 0),
    ]
    assert_same_rows(result_df, expected)


def test_reconciliation_covers_half_open_one_day_interval(run):
    points = [
        point(1, "A", 0, votes=1),
        point(2, "A", 1, votes=2),
        point(3, "A", 2, votes=2),
    ]
    points += [point(4, "A", 3, votes=1), point(5, "A", 3), point(6, "A", DAY, votes=1)]
    alerts = [
        alert("A", 1, "critical"),
        alert("A", 1, None),
        alert("A", 2),
        alert("A", 2, "INFO"),
    ]
    alerts += [
        alert("B", 5),
        alert("B", 5),
        alert("B", -MICROSECOND_IN_SECONDS),
        alert("MANUAL_LOG", 5),
    ]
    result_df = run(
        reports.reconcile_alert_stores, at(DAY), metric_points=points, alert_rows=alerts
    )
    expected = [
        ("A", at(0), "missing_alert", "WARNING", 0),
        ("B", at(5), "missing_point", None, 2),
    ]
    assert_same_rows(
        result_df, [*expected, ("A", at(1), "severity_differs", "CRITICAL", 2)]
    )


def test_daily_report_deduplicates_alerts_and_breaks_ties_by_code_point(run):
    alerts = [alert("beta_alpha", 1, "WARNING"), alert("beta_alpha", 1, "Critical")]
    alerts += [
        alert("Z_ALPHA", DAY - MICROSECOND_IN_SECONDS, "CRITICAL "),
        alert("Z_ALPHA", DAY),
        alert("X", 1),
    ]
    expected = [
        (date(2024, 1, 1), "ALPHA", 2, 1, 2, "Z_ALPHA", 1),
        (date(2024, 1, 2), "ALPHA", 1, 1, 1, "Z_ALPHA", 1),
        (date(2024, 1, 1), "", 1, 1, 1, "X", 1),
    ]
    assert_same_rows(run(reports.daily_alert_report, alert_rows=alerts), expected)


def test_severity_lasts_until_next_point_or_range_end(run):
    votes = {-1: 2, 10: 0, 20: 0, 30: 2, 35: 3, 50: 0, DAY: 1}
    points = [point(seq, "A", t, votes=votes[t]) for seq, t in enumerate(votes)]
    expected = [
        ("A", "NORMAL", (DAY - 30) * SECOND, 2, (DAY - 50) * SECOND),
        ("A", "CRITICAL", 20 * SECOND, 1, 20 * SECOND),
    ]
    assert_same_rows(
        run(reports.time_in_severity, at(DAY), metric_points=points), expected
    )


def test_gap_of_exactly_one_minute_is_not_an_outage(run):
    rows = [make_stored_reading(seq, "A", t) for seq, t in enumerate([0, 60, 121, 121])]
    rows += [
        make_stored_reading(4, "A", 90, math.nan),
        make_stored_reading(5, "B", 122),
    ]
    result_df = run(reports.sensor_outages, at(182), baseline_readings=rows)
    gaps = [
        (at(60), at(121), 61 * SECOND, False),
        (at(121), at(182), 61 * SECOND, True),
    ]
    assert_same_rows(result_df, [("A", *gap) for gap in gaps])


def test_stuck_run_length_counts_distinct_timestamps_after_corrections(run):
    rows = [make_stored_reading(t, "A", t, 231.0 if t < 3 else 232.0) for t in range(6)]
    rows += [
        make_stored_reading(6, "A", 5, 233.0),
        make_stored_reading(7, "A", 4, 232.0),
    ]
    result_df = run(reports.stuck_sensors, 3, baseline_readings=rows)
    assert_same_rows(result_df, [("A", "voltage", 231.0, at(0), at(2), 3)])


def test_feed_health_categories_are_mutually_exclusive(run):
    rows = [message(seq, "A", t) for seq, t in enumerate([10, 20, 15, 15, 20, 30])]
    rows += [
        message(6, "A", 99, math.nan),
        message(7, "B", 0, None),
        (8, at(8), "link up"),
    ]
    result_df = run(reports.feed_health, sensor_messages=rows)
    assert_same_rows(
        result_df, [("A", 7, 1, 2, 1, 3, -10 * SECOND), ("B", 1, 1, 0, 0, 0, None)]
    )


def test_drift_requires_mean_shift_above_one_stddev(run):
    rows = [
        make_stored_reading(1, "A", 1, 228.0),
        make_stored_reading(2, "A", 2, 232.0),
        make_stored_reading(3, "A", 3, 900.0, "FAULT"),
    ]
    rows += [make_stored_reading(4, "B", 1, 230.0, None)]
    live_messages = [
        message(1, "A", 9, 232.0),
        message(2, "B", 9, 231.5),
        message(3, "C", 9),
    ]
    result_df = run(
        reports.feature_drift, baseline_readings=rows, sensor_messages=live_messages
    )
    expected = [
        ("A", "voltage", 1, 2, 232.0, 230.0, 2.0, False),
        ("B", "voltage", 1, 1, 231.5, 230.0, 1.0, True),
        ("C", "voltage", 1, 0, 230.0, None, None, None),
    ]
    assert_same_rows(result_df.filter("feature = 'voltage'"), expected)


def test_rollups_weight_points_equally_at_every_zoom_level(run):
    points = [
        point(1, "A", 0, 200.0, 3),
        point(2, "A", 59, 220.0),
        point(3, "A", 60, 270.0, 1),
    ]
    result_df = run(
        dashboard.zoom_level_rollups, metric_points=[*points, point(4, "A", 900, None)]
    )
    expected = [
        (1, "A", at(0), 2, 210.0, 200.0, 220.0, 0, 3),
        (1, "A", at(60), 1, 270.0, 270.0, 270.0, 1, 1),
        (15, "A", at(0), 3, 230.0, 200.0, 270.0, 1, 3),
        *((width, "A", at(900), 1, None, None, None, 0, 0) for width in (1, 15)),
        *(
            (width, "A", at(0), 4, 230.0, 200.0, 270.0, 0, 3)
            for width in (60, 360, 1440)
        ),
    ]
    assert_same_rows(result_df, expected)


def test_detector_agreement_counts_only_current_points(run):
    points = [point(1, "A", 0, votes=3), point(2, "A", 0, votes=2)]
    points += [point(3 + t, "A", 1 + t) for t in range(3)] + [
        point(9, None, 0, votes=1)
    ]
    expected = [
        ("A", True, True, False, 2, "CRITICAL", 1, 0.25),
        ("A", False, False, False, 0, "NORMAL", 3, 0.75),
    ]
    assert_same_rows(run(reports.detector_agreement, metric_points=points), expected)


def test_feed_traffic_counts_messages_with_old_arrival_times(run):
    rows = [
        message(0, "A", -60),
        (1, at(60 - MICROSECOND_IN_SECONDS), "link up"),
        message(20_000, "A", 20_000),
    ]
    rows += [
        (seq, at(2), message(0, "A", -59)[2])
        for seq in (20_001, 20_002, 20_003, 20_004)
    ]
    result_df = run(streams.stream_feed_traffic, sensor_messages=rows)
    assert_same_rows(
        result_df, [(at(0), 6, 1, 4, 61 * SECOND), (at(19_980), 1, 0, 0, 0)]
    )


def test_rollup_retracts_old_values_of_overwritten_point(run):
    points = [
        point(1, "A", 0, 300.0, 2),
        point(2, "A", 60 - MICROSECOND_IN_SECONDS, 220.0, 1),
    ]
    points += [
        point(3, "A", 60, math.nan),
        point(4, "A", 7200),
        point(5, "A", 0, 240.0),
    ]
    expected = [
        ("A", at(0), 2, 230.0, 1, True, False),
        ("A", at(60), 1, None, 0, False, False),
        ("A", at(7200), 1, 230.0, 0, False, False),
    ]
    assert_same_rows(run(streams.stream_minute_rollup, metric_points=points), expected)


def test_stream_dedup_keeps_first_valid_arrival_despite_late_duplicates(run):
    rows = [
        message(1, "A", 0, None),
        message(2, "A", 0, 231.0),
        message(3, "A", 0, 232.0),
    ]
    rows += [message(seq, "A", 9 * DAY) for seq in (4, 5, 6)]
    rows += [message(7, "A", 0), message(8, "a", 0)]
    result_df = run(streams.stream_dedup, sensor_messages=rows)
    assert_same_rows(
        result_df.select("seq", "voltage"), [(2, 231.0), (4, 230.0), (8, 230.0)]
    )


def test_severity_changes_ignore_late_points_and_overwrites(run):
    events = [(10, 0), (20, 2), (15, 1), (20, 0), (30, 3), (40, 1)]
    points = [point(seq, "A", t, votes=votes) for seq, (t, votes) in enumerate(events)]
    changes = [(10, 0, None, "NORMAL"), (20, 1, "NORMAL", "CRITICAL")]
    changes += [(40, 5, "CRITICAL", "WARNING")]
    result_df = run(streams.stream_severity_changes, metric_points=points)
    assert_same_rows(result_df, [("A", at(t), *change) for t, *change in changes])


def test_notifies_once_when_point_first_becomes_critical(run):
    events = [(0, 1), (0, 2), (5, 1), (0, 0), (0, 3), (5, 3)]
    points = [point(seq, "A", t, votes=votes) for seq, (t, votes) in enumerate(events)]
    result_df = run(streams.stream_critical_notifications, metric_points=points)
    body = "Sensor A detected a CRITICAL anomaly: {} of 3 votes"
    assert_same_rows(
        result_df.select("seq", "body"), [(1, body.format(2)), (5, body.format(3))]
    )


def test_sensor_state_uses_latest_event_time_and_breaks_ties_by_arrival(run):
    rows = [message(1, "A", 10, 231.0), message(2, "B", 10), message(3, "A", 10, 232.0)]
    rows += [message(4, "A", 5, 233.0), message(5, "A", 20, math.inf)]
    result_df = run(streams.live_sensor_state, sensor_messages=rows)
    expected = [("A", 3, at(10), 232.0), ("B", 2, at(10), 230.0)]
    assert_same_rows(result_df, [(*row, 50.0, 15.0, "OK") for row in expected])
