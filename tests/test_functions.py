import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import at, evaluate_expression
from tests.compare import collect_rows
from voltwarden.functions import labels, numbers, times
from voltwarden.sources.inputs import create_small_df

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


@pytest.fixture
def x(spark):
    return F.col("x")


def test_to_event_time_truncates_to_microseconds(spark, x):
    seconds = [at(0.25).timestamp(), 0.0, 1.9999999]
    expected = [at(0.25), times.EPOCH, times.EPOCH + timedelta(microseconds=1_999_999)]
    assert (
        evaluate_expression(spark, times.to_event_time(x), "DOUBLE", seconds)
        == expected
    )


def test_to_event_time_returns_null_for_invalid_timestamps(spark, x):
    seconds = [*NON_FINITE_VALUES, -0.5, 4_102_444_800.0, 1.7e12, 1e300]
    assert evaluate_expression(spark, times.to_event_time(x), "DOUBLE", seconds) == [
        None
    ] * len(seconds)


@pytest.mark.parametrize(
    ("unit", "expected"), [("s", -0.0005), ("ms", -1), ("us", -500)]
)
def test_to_epoch_rounds_integer_units_down(spark, x, unit, expected):
    timestamp = times.EPOCH - timedelta(microseconds=500)
    assert evaluate_expression(
        spark, times.to_epoch(x, unit), "TIMESTAMP", [timestamp]
    ) == [expected]


def test_converts_iso_strings_to_epoch_milliseconds(spark, x):
    iso_strings = [
        f"1970-01-01T{time}" for time in ("00:00:01.5", "01:00:02+01:00", "00:00:03Z")
    ]
    iso_strings += ["?", None]
    assert evaluate_expression(
        spark, times.iso_to_epoch_ms(x), "STRING", iso_strings
    ) == [1500, 2000, 3000, 0, 0]


def test_timestamps_are_formatted_in_utc_during_dst_gap(spark, x):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 1, micros, tzinfo=UTC) for micros in (0, 2500)
    ] + [None]
    assert evaluate_expression(
        spark, times.format_iso_timestamp(x), "TIMESTAMP", timestamps
    ) == [
        "2025-03-09T02:30:01",
        "2025-03-09T02:30:01.002500",
        None,
    ]
    assert evaluate_expression(
        spark, times.format_time_of_day(x), "TIMESTAMP", timestamps[1:]
    ) == ["02:30:01", None]
    assert evaluate_expression(
        spark, times.utc_date(x), "TIMESTAMP", timestamps[:1]
    ) == [date(2025, 3, 9)]


def test_buckets_include_start_and_exclude_end(spark, x):
    timestamps = [at(60), at(119.999999), at(120), times.EPOCH - times.SECOND]
    expected = [at(60), at(60), at(120), times.EPOCH - times.MINUTE]
    assert (
        evaluate_expression(
            spark, times.bucket_start(x, times.MINUTE), "TIMESTAMP", timestamps
        )
        == expected
    )


def test_rejects_naive_datetime_and_zero_bucket_width(x):
    with pytest.raises(ValueError, match="no time zone"):
        times.timestamp_literal(datetime(2024, 1, 1))
    with pytest.raises(ValueError, match="positive width"):
        times.bucket_start(x, timedelta(0))


def test_metrics_round_half_away_from_zero(spark, x):
    values = [1.005, -1.005, 1e300, *NON_FINITE_VALUES]
    rounded = evaluate_expression(spark, numbers.round_metric(x), "DOUBLE", values)
    assert rounded == [1.01, -1.01, 1e300, None, None, None, None]
    formatted = evaluate_expression(
        spark, numbers.format_metric(x, 1, "V"), "DOUBLE", [0.15, -1234.25, math.nan]
    )
    assert formatted == ["0.2V", "-1234.3V", None]


def test_exceeds_threshold_is_strict_and_false_for_null_and_nan(spark, x):
    flags = evaluate_expression(
        spark,
        numbers.exceeds_threshold(x, 0.75),
        "DOUBLE",
        [0.75, 0.76, *NON_FINITE_VALUES],
    )
    assert flags == [False, True, False, False, True, False]


def test_format_plain_decimal_returns_shortest_round_trip_string(spark, x):
    edge_cases = [
        50.0,
        -0.5,
        0.0,
        231.75,
        1e7,
        1e-4,
        -1.25e-7,
        2e23,
        1e23,
        2.82879384806159e17,
        5e-324,
    ]
    rng = random.Random(3)
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randint(-30, 30) for _ in range(300)
    ]
    formatted = evaluate_expression(
        spark, numbers.format_plain_decimal(x), "DOUBLE", edge_cases + random_values
    )
    shortest = [
        format(Decimal(repr(value)).normalize(), "f")
        for value in edge_cases + random_values
    ]
    assert formatted[: len(edge_cases)] == shortest[: len(edge_cases)]
    assert list(map(float, formatted)) == edge_cases + random_values
    assert list(map(len, formatted)) == list(map(len, shortest))


def test_severity_is_warning_for_one_vote_and_critical_for_two_or_more(spark):
    combinations = list(product([False, True], repeat=3))
    flags_df = create_small_df(spark, combinations, "a BOOLEAN, b BOOLEAN, c BOOLEAN")
    votes = labels.count_votes("abc")
    assert sorted(collect_rows(flags_df.select(votes, labels.severity(votes)))) == [
        (0, "NORMAL"),
        *[(1, "WARNING")] * 3,
        *[(2, "CRITICAL")] * 3,
        (3, "CRITICAL"),
    ]


def test_classify_voltage_uses_inclusive_lower_bounds(spark, x):
    voltages = [0.0, 239.99, 240.0, 259.99, 260.0, math.nan]
    expected = ["NORMAL", "NORMAL", "WARNING", "WARNING", "CRITICAL", None]
    assert (
        evaluate_expression(spark, labels.voltage_band(x), "DOUBLE", voltages)
        == expected
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            labels.status_level,
            {"ok": "normal", "anomaly": "critical", "FAULT": "unknown"},
        ),
        (
            labels.severity_level,
            {"info": "normal", "WARNING ": "unknown", None: "unknown"},
        ),
        (labels.substation_id, {"beta": "SUBSTATION_BETA_02", "delta": ""}),
        (labels.substation_token, {"gamma_alpha": "ALPHA", "delta": ""}),
        (
            labels.substation_label,
            {"BETA_GAMMA": "Gamma", "BETA": "Beta", "beta": "Alpha"},
        ),
    ],
)
def test_label_mappings(spark, x, function, cases):
    assert evaluate_expression(spark, function(x), "STRING", cases) == list(
        cases.values()
    )
