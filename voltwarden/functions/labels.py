"""Column expressions for vote counts, severities and other operator-facing labels."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltwarden.functions.numbers import is_finite
from voltwarden.schemas import FLAGS

NORMAL = "NORMAL"
WARNING = "WARNING"
CRITICAL = "CRITICAL"

# Maps the substation token in a sensor ID to the full substation ID.
SUBSTATIONS = {
    "ALPHA": "SUBSTATION_ALPHA_01",
    "BETA": "SUBSTATION_BETA_02",
    "GAMMA": "SUBSTATION_GAMMA_03",
}
# Unit for each measurement, in display order.
UNITS = {"voltage": "V", "current": "A", "frequency": "Hz"}
# Display level for each uppercased sensor status and alert severity.
STATUS_LEVELS = {
    "OK": "normal",
    "NORMAL": "normal",
    "WARNING": "warning",
    "CRITICAL": "critical",
    "ANOMALY": "critical",
}
SEVERITY_LEVELS = {
    "NORMAL": "normal",
    "INFO": "normal",
    "WARNING": "warning",
    "CRITICAL": "critical",
}


def count_votes(flags: Iterable[str] = FLAGS) -> Column:
    """Count the detectors that flagged a reading."""
    return reduce(add, (F.col(flag).cast("int") for flag in flags))


def severity(votes: Column) -> Column:
    """Return CRITICAL for two or more votes, WARNING for one, and NORMAL otherwise."""
    return F.when(votes >= 2, CRITICAL).when(votes == 1, WARNING).otherwise(NORMAL)


def voltage_band(
    voltage: Column, warning: float = 240.0, critical: float = 260.0
) -> Column:
    """Classify a voltage using fixed, inclusive lower bounds. Return null if it is not finite."""
    level = (
        F.when(voltage >= critical, CRITICAL)
        .when(voltage >= warning, WARNING)
        .otherwise(NORMAL)
    )
    return F.when(is_finite(voltage), level)


def status_level(status: Column, levels: Mapping[str, str] = STATUS_LEVELS) -> Column:
    """Map a sensor-reported status (case-insensitive) to its display level, or `unknown`."""
    return _lookup_label(F.upper(status), levels, "unknown")


def severity_level(
    label: Column, levels: Mapping[str, str] = SEVERITY_LEVELS
) -> Column:
    """Map an alert severity (case-insensitive) to its display level, or `unknown`."""
    return _lookup_label(F.upper(label), levels, "unknown")


def metric_unit(metric: Column) -> Column:
    """Return the unit for a metric name, or an empty string if the metric is unknown."""
    return _lookup_label(metric, UNITS, "")


def substation_token(text: Column) -> Column:
    """Return the first matching substation token (case-insensitive), or an empty string."""
    return _first_match(
        ((F.upper(text).contains(token), token) for token in SUBSTATIONS), ""
    )


def substation_id(text: Column) -> Column:
    """Return the full ID of the first matching substation (case-insensitive), or an empty string."""
    cases = (
        (F.upper(text).contains(token), full_id)
        for token, full_id in SUBSTATIONS.items()
    )
    return _first_match(cases, "")


def substation_label(sensor_id: Column) -> Column:
    """Return a sensor's chart label. Match GAMMA, then BETA (case-sensitive); default to Alpha."""
    return _first_match(
        [(sensor_id.contains("GAMMA"), "Gamma"), (sensor_id.contains("BETA"), "Beta")],
        "Alpha",
    )


def _lookup_label(key: Column, mapping: Mapping[str, str], default: str) -> Column:
    return _first_match(
        ((key == name, label) for name, label in mapping.items()), default
    )


def _first_match(cases: Iterable[tuple[Column, str]], default: str) -> Column:
    return F.coalesce(
        *(F.when(condition, label) for condition, label in cases), F.lit(default)
    )
