"""What the queries share: their default moment, their inputs, and those inputs' SQL definitions."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from voltwarden.models.training_set import NotEnoughDataError
from voltwarden.operators.ingest import live_readings, valid_notes, valid_readings
from voltwarden.operators.points import current_points
from voltwarden.plans.parallelism import repartition_small_scan
from voltwarden.sources.inputs import create_empty_df, read_input

log = logging.getLogger(__name__)

Query = Callable[..., DataFrame]

# The "now" of a query that is not given an `as_of`.
AS_OF = datetime(2025, 3, 10, 0, 30, tzinfo=UTC)


def empty_on_insufficient_data(schema: str) -> Callable[[Query], Query]:
    """Let a query answer a refusal to train with a warning and no rows of the given schema."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def run(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
            try:
                return query(spark, *args, **kwargs)
            except NotEnoughDataError as reason:
                log.warning("%s refuses to train: %s", query.__name__, reason)
                return create_empty_df(spark, schema)

        return run

    return decorate


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sensor messages, on enough cores to be decoded quickly."""
    return repartition_small_scan(read_input(spark, data_dir, "sensor_messages"))


def read_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid readings among the sensor messages."""
    return live_readings(read_messages(spark, data_dir))


def read_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid readings of the baseline, replayed copies included."""
    return valid_readings(read_input(spark, data_dir, "baseline_readings"))


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current points of the metrics store."""
    return current_points(read_input(spark, data_dir, "metric_points"))


def read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notes among the operator messages."""
    return valid_notes(read_input(spark, data_dir, "operator_messages"))


SQL_AS_OF = f"TIMESTAMPTZ '{AS_OF.isoformat()}'"
SQL_FINITE = "isfinite(voltage) AND isfinite(frequency) AND isfinite(current)"
SQL_SEVERITY = (
    "CASE alert_votes WHEN 0 THEN 'NORMAL' WHEN 1 THEN 'WARNING' ELSE 'CRITICAL' END"
)
SQL_EVENT_TIME = """CASE WHEN timestamp >= 0 AND timestamp < 4102444800
    THEN make_timestamptz(CAST(trunc(timestamp * 1000000) AS BIGINT)) END"""


def _json_number(path: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN CAST(doc ->> '$.{path}' AS DOUBLE) END"""


WITH_DECODED = f"""decoded AS (
    SELECT *, {SQL_EVENT_TIME} AS event_time FROM (
        SELECT seq, arrived_at, value, doc ->> '$.sensor_id' AS sensor_id,
            {_json_number("timestamp")} AS timestamp,
            {_json_number("metrics.voltage")} AS voltage,
            {_json_number("metrics.frequency")} AS frequency,
            {_json_number("metrics.current")} AS current,
            doc ->> '$.status' AS status
        FROM (SELECT *, TRY_CAST(value AS JSON) AS doc FROM sensor_messages)))"""

WITH_LIVE = f"""{WITH_DECODED}, live AS (
    SELECT * FROM decoded
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND {SQL_FINITE})"""

WITH_BASELINE = f"""baseline AS (
    SELECT *, {SQL_EVENT_TIME} AS event_time FROM baseline_readings
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND {SQL_FINITE})"""

WITH_POINTS = """points AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(voltage) THEN voltage END AS voltage,
        CASE WHEN isfinite(frequency) THEN frequency END AS frequency,
        CASE WHEN isfinite(current) THEN current END AS current)
    FROM metric_points WHERE sensor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY seq DESC) = 1)"""

WITH_OPERATOR_LOGS = f"""operator_logs AS (
    SELECT *, {SQL_EVENT_TIME} AS event_time FROM (
        SELECT seq, doc ->> '$.operator_id' AS operator_id,
            {_json_number("timestamp")} AS timestamp,
            doc ->> '$.log_message' AS log_message, doc ->> '$.type' AS type
        FROM (SELECT *, TRY_CAST(value AS JSON) AS doc FROM operator_messages)))"""

WITH_NOTES = f"""{WITH_OPERATOR_LOGS}, notes AS (
    SELECT * FROM operator_logs WHERE event_time IS NOT NULL AND log_message IS NOT NULL)"""

WITH_ALERTS = """alerts AS (
    SELECT sensor_id, event_time,
        bool_or(upper(severity) IS NOT DISTINCT FROM 'CRITICAL') AS is_critical,
        max(voltage_val) FILTER (isfinite(voltage_val)) AS voltage,
        max(curr_val) FILTER (isfinite(curr_val)) AS current
    FROM alert_rows WHERE sensor_id <> 'MANUAL_LOG' AND event_time IS NOT NULL
    GROUP BY sensor_id, event_time)"""
