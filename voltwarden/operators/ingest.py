"""Parse and validate raw messages and baseline rows into sensor readings and operator notes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwarden.functions.numbers import all_finite
from voltwarden.functions.times import is_valid_timestamp, to_event_time
from voltwarden.schemas import (
    BROKER_ORDER,
    MEASUREMENTS,
    NOTE_COLUMNS,
    OPERATOR_MESSAGE_SCHEMA,
    SENSOR_MESSAGE_SCHEMA,
)

# Transport columns that are not part of the decoded payload.
_ENVELOPE = ("value", "delivery")


def parse_readings(raw: DataFrame) -> DataFrame:
    """Parse the sensor message in `value` into additional columns. Unparseable fields are null."""
    return _parse(raw, SENSOR_MESSAGE_SCHEMA)


def flatten_readings(parsed: DataFrame) -> DataFrame:
    """Flatten the `metrics` struct into top-level columns."""
    return parsed.select(
        *("metrics.*" if name == "metrics" else name for name in parsed.columns)
    )


def with_event_time(df: DataFrame) -> DataFrame:
    """Add `event_time`, derived from `timestamp`. It is null if the timestamp is invalid."""
    return df.withColumn("event_time", to_event_time(F.col("timestamp")))


def decode_readings(raw: DataFrame) -> DataFrame:
    """Parse and flatten sensor messages and add `event_time`, without dropping any rows."""
    return with_event_time(flatten_readings(parse_readings(raw)))


def parse_operator_logs(raw: DataFrame) -> DataFrame:
    """Parse operator messages and add `event_time`, without dropping any rows."""
    return with_event_time(_parse(raw, OPERATOR_MESSAGE_SCHEMA))


def _parse(raw: DataFrame, schema: str) -> DataFrame:
    """Parse `value` as JSON. A type mismatch nulls one field; malformed JSON nulls all fields.

    `from_json` flags both cases as corrupt records and returns partial results for some syntax
    errors. The few flagged messages are therefore parsed again with no data fields in the schema,
    which fails only on a syntax error.
    """
    json_text = F.col("value").cast("string")
    json_options = {"columnNameOfCorruptRecord": "_flaw"}
    message = F.col("_message")
    is_valid_json = F.from_json(json_text, "_flaw STRING", json_options)[
        "_flaw"
    ].isNull()
    fields = F.when(message["_flaw"].isNull() | is_valid_json, message)
    # The generator blocks predicate pushdown. With a plain projection, each pushed-down filter
    # would parse the JSON again.
    return (
        raw.withColumn(
            "_message", F.from_json(json_text, f"{schema}, _flaw STRING", json_options)
        )
        .select(*raw.columns, F.inline(F.array(fields)))
        .drop("_flaw")
    )


def filter_valid_keys(flattened: DataFrame) -> DataFrame:
    """Keep rows with a sensor ID and a valid timestamp, and add `event_time`."""
    has_valid_key = F.col("sensor_id").isNotNull() & is_valid_timestamp(
        F.col("timestamp")
    )
    return with_event_time(flattened.filter(has_valid_key))


def valid_readings(flattened: DataFrame) -> DataFrame:
    """Keep rows with a sensor ID, a valid timestamp and only finite measurements."""
    return filter_valid_keys(flattened).filter(all_finite(MEASUREMENTS))


def live_readings(raw: DataFrame) -> DataFrame:
    """Parse raw sensor messages and return the valid readings."""
    return valid_readings(flatten_readings(parse_readings(raw))).drop(*_ENVELOPE)


def valid_notes(raw: DataFrame) -> DataFrame:
    """Return parsed operator messages with a valid timestamp and non-null (possibly empty) text."""
    return (
        parse_operator_logs(raw)
        .filter(note_rejection_reason().isNull())
        .select(*NOTE_COLUMNS)
    )


def training_rows(baseline: DataFrame) -> DataFrame:
    """Keep rows with finite measurements. Point detectors need no sensor ID or timestamp."""
    return baseline.filter(all_finite(MEASUREMENTS))


def dedup_by_seq(readings: DataFrame, *aggs: Column) -> DataFrame:
    """Deduplicate replayed readings to one row per `seq`, adding any extra aggregates in `aggs`."""
    # Duplicates match in every column. Grouping by the strings too keeps this a hash aggregate.
    doubles = [name for name, dtype in readings.dtypes if dtype == "double"]
    keys = [name for name in readings.columns if name not in doubles]
    return readings.groupBy(*keys).agg(
        *(F.first(name).alias(name) for name in doubles), *aggs
    )


def reading_rejection_reason() -> Column:
    """Return the first rejection reason for a decoded sensor message, or null if it is valid."""
    return _first_rejection_reason(
        ("sensor_id", "timestamp", *MEASUREMENTS, "status"),
        {
            "no_sensor": F.col("sensor_id").isNull(),
            "bad_time": F.col("event_time").isNull(),
            "bad_measurement": ~all_finite(MEASUREMENTS).eqNullSafe(True),
        },
    )


def note_rejection_reason() -> Column:
    """Return the first rejection reason for a decoded operator message, or null if it is valid."""
    return _first_rejection_reason(
        ("operator_id", "timestamp", "log_message", "type"),
        {
            "bad_time": F.col("event_time").isNull(),
            "no_text": F.col("log_message").isNull(),
        },
    )


def _first_rejection_reason(
    fields: tuple[str, ...], rules: Mapping[str, Column]
) -> Column:
    has_any_field = F.greatest(*(F.col(name).isNotNull() for name in fields))
    reason = F.when(~has_any_field, "unreadable")
    for name, condition in rules.items():
        reason = reason.when(condition, name)
    return reason


def screen_readings(raw: DataFrame) -> DataFrame:
    """Decode and validate sensor messages.

    Every output row is selected by either `filter_accepted` or `filter_rejected`.
    """
    return _with_rejection_reason(decode_readings(raw), reading_rejection_reason())


def validate_notes(raw: DataFrame) -> DataFrame:
    """Decode and validate operator messages.

    Every output row is selected by either `filter_accepted` or `filter_rejected`.
    """
    return _with_rejection_reason(parse_operator_logs(raw), note_rejection_reason())


def _with_rejection_reason(decoded: DataFrame, reason: Column) -> DataFrame:
    # Only rejected messages keep their raw payload, making a cached batch several times smaller.
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("value"))
    return decoded.withColumn("reason", reason).withColumn("value", rejected_payload)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the decoded columns of messages that passed validation."""
    return validated.filter(F.col("reason").isNull()).drop("reason", *_ENVELOPE)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return messages that failed validation, with their raw payload and rejection `reason`."""
    rejected = validated.filter(F.col("reason").isNotNull())
    order_cols = [name for name in ("seq", *BROKER_ORDER) if name in validated.columns]
    return rejected.select(*order_cols, "value", "reason")
