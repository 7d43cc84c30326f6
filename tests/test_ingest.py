"""Test message decoding and validation on synthetic payloads, many deliberately malformed."""

import json

from tests.builders import at
from tests.compare import assert_same_rows, collect_rows
from voltwarden import schemas
from voltwarden.operators import ingest
from voltwarden.sources.inputs import create_small_df

VALID_MESSAGE = {
    "sensor_id": "A",
    "timestamp": 1704067200.25,
    "metrics": {"voltage": 230.12, "frequency": 49.998, "current": -1.5e-07},
    "status": "NORMAL",
}


def make_raw_messages(spark, payloads):
    rows = [(seq, at(seq), payload) for seq, payload in enumerate(payloads)]
    return create_small_df(spark, rows, schemas.RAW_MESSAGE_SCHEMA)


def make_message(**overrides):
    return json.dumps({**VALID_MESSAGE, **overrides})


def make_message_with_voltage(value):
    return make_message(metrics={**VALID_MESSAGE["metrics"], "voltage": value})


def test_decoding_ignores_json_layout_and_unknown_fields(spark):
    reordered = json.dumps(dict(reversed(VALID_MESSAGE.items())), indent=1)
    payloads = [
        make_message(),
        reordered,
        make_message(unit={"voltage": 12}, _flaw="x", Sensor_ID="B"),
    ]
    decoded_df = ingest.live_readings(make_raw_messages(spark, payloads)).drop(
        "seq", "arrived_at"
    )
    expected = ("A", 1704067200.25, 230.12, 49.998, -1.5e-07, "NORMAL", at(0.25))
    assert collect_rows(decoded_df) == [expected] * 3


def test_truncated_messages_are_rejected_as_unreadable(spark):
    payloads = [
        make_message(),
        make_message_with_voltage("n/a"),
        make_message(extra=[True, None, "é"]),
    ]
    truncated = [
        payload[:length] for payload in payloads for length in range(len(payload))
    ]
    reasons_df = ingest.filter_rejected(
        ingest.screen_readings(make_raw_messages(spark, truncated))
    ).select("reason")
    assert collect_rows(reasons_df) == [("unreadable",)] * len(truncated)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payloads = [
        make_message_with_voltage(value)
        for value in ("n/a", "", True, [1, 2], {"a": 1})
    ]
    decoded_df = ingest.decode_readings(make_raw_messages(spark, payloads))
    actual_df = decoded_df.select("sensor_id", "voltage", "frequency", "status")
    assert collect_rows(actual_df) == [("A", None, 49.998, "NORMAL")] * len(payloads)


def test_messages_are_accepted_or_rejected_with_first_validation_error(spark):
    cases = [
        (make_message(), None),
        (make_message(sensor_id="", status=None, timestamp=0), None),
        (make_message_with_voltage(-999), None),
        (None, "unreadable"),
        ("link up", "unreadable"),
        ("{}", "unreadable"),
        (f"[{make_message()}]", "unreadable"),
        (make_message(sensor_id=None, timestamp=-1), "no_sensor"),
        (make_message(timestamp=float("nan"), metrics=None), "bad_time"),
        (make_message(timestamp=1704067200250), "bad_time"),
        (make_message(metrics=None), "bad_measurement"),
        (make_message_with_voltage(float("inf")), "bad_measurement"),
    ]
    validated_df = ingest.screen_readings(
        make_raw_messages(spark, [payload for payload, _ in cases])
    )
    expected = [
        (seq, at(seq), payload, reason)
        for seq, (payload, reason) in enumerate(cases)
        if reason
    ]
    assert_same_rows(ingest.filter_rejected(validated_df), expected)
    assert_same_rows(
        ingest.filter_accepted(validated_df).select("seq"), [(0,), (1,), (2,)]
    )


def test_notes_require_timestamp_and_log_message(spark):
    payloads = [
        '{"timestamp": 1, "log_message": ""}',
        '{"timestamp": 1}',
        '{"type": "X"}',
        '{"ti',
    ]
    validated_df = ingest.validate_notes(make_raw_messages(spark, payloads))
    assert collect_rows(
        ingest.filter_accepted(validated_df).select("seq", "log_message")
    ) == [(0, "")]
    reasons_df = ingest.filter_rejected(validated_df).select("seq", "reason")
    assert_same_rows(reasons_df, [(1, "no_text"), (2, "bad_time"), (3, "unreadable")])


def test_bytes_are_decoded_as_utf8(spark):
    payload = json.dumps({**VALID_MESSAGE, "sensor_id": "Ü"}, ensure_ascii=False)
    decoded_df = ingest.decode_readings(
        create_small_df(spark, [(payload.encode(),)], "value BINARY")
    )
    assert collect_rows(decoded_df.select("sensor_id")) == [("Ü",)]
