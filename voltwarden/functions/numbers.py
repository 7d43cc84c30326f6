"""Column expressions for validating, rounding and formatting measurements."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")
# A double guarantees 15 significant digits of precision; 17 are always enough to round-trip it.
_GUARANTEED_DIGITS = 15
_ROUND_TRIP_DIGITS = 17


def is_finite(value: Column) -> Column:
    """Check that a value is not NaN or infinite. Propagates null and supports Parquet pushdown."""
    return (value > -INFINITY) & (value < INFINITY)


def all_finite(columns: Iterable[str]) -> Column:
    """Check that all the given columns are finite."""
    return reduce(and_, (is_finite(F.col(name)) for name in columns))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def exceeds_threshold(score: Column, threshold: Column | float) -> Column:
    """Check that a score is a number strictly above the threshold. Never returns null.

    Spark orders NaN above every number, so a plain comparison would flag it.
    """
    return F.coalesce(F.nanvl(score, F.lit(-INFINITY)) > threshold, F.lit(False))


def round_metric(value: Column, digits: int = 2) -> Column:
    """Round using decimal HALF_UP (1.005 becomes 1.01). Return null for non-finite values."""
    return F.round(finite_or_null(value), digits)


def format_metric(value: Column, digits: int = 1, unit: str = "") -> Column:
    """Format as fixed-point with a unit, such as `230.1V`. Return null for non-finite values."""
    text = F.format_string(f"%.{digits}f", F.round(value, digits))
    return F.when(is_finite(value), F.concat(text, F.lit(unit)))


def format_plain_decimal(value: Column) -> Column:
    """Format a double as its shortest round-trip decimal, without an exponent or trailing `.0`.

    Return null for non-finite values. A string cast handles typical values. For the rest, the JVM
    emits scientific notation and sometimes an extra digit, so they use a slower fallback.
    """
    text = value.cast("string")
    use_fast_path = (F.length(text) <= _GUARANTEED_DIGITS + 1) & ~text.contains("E")
    fast_path = F.when(text.endswith(".0"), F.substring_index(text, ".", 1)).otherwise(
        text
    )
    fallback = F.concat(
        F.when(value < 0, "-").otherwise(""), _format_shortest_decimal(F.abs(value))
    )
    return F.when(
        is_finite(value), F.when(use_fast_path, fast_path).otherwise(fallback)
    )


def _format_shortest_decimal(magnitude: Column) -> Column:
    formats = F.lit([f"%.{decimals}e" for decimals in range(_ROUND_TRIP_DIGITS)])
    candidates = F.transform(formats, lambda pattern: F.printf(pattern, magnitude))
    round_trip_matches = F.filter(
        candidates, lambda text: text.try_cast("double") == magnitude
    )
    return F.get(
        F.transform(F.slice(round_trip_matches, 1, 1), _expand_scientific_notation), 0
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    decimal_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
    return (
        F.when(
            decimal_pos <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits),
        )
        .when(decimal_pos >= F.length(digits), F.rpad(digits, decimal_pos, "0"))
        .otherwise(
            F.concat(
                F.left(digits, decimal_pos),
                F.lit("."),
                F.substr(digits, decimal_pos + 1),
            )
        )
    )
