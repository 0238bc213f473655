"""Column expressions for typed sensor readings and derived features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading-time text accepted: date, a space or 'T', time; no zone, no fraction.
READING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
# Whole-number text, optionally signed.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal-number text, optionally signed, with or without a fraction.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# As above, also with an exponent.
SCIENTIFIC_NUMBER_PATTERN = DECIMAL_NUMBER_PATTERN.removesuffix(r"\z") + r"([eE][+-]?[0-9]+)?\z"
# Rush-hour ranges, in whole hours, both ends inclusive (so 10:59 and 19:59 count).
RUSH_HOUR_RANGES = ((7, 10), (16, 19))


def parse_reading_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` as a zone-less timestamp; anything else NULL."""
    return F.when(text.rlike(READING_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_whole_number(text: Column, to_type: str = "int") -> Column:
    """An optionally signed whole number after trimming spaces; decimals, junk and overflow give NULL."""
    t = F.trim(text)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast(to_type))


def parse_decimal_number(text: Column, to_type: str = "float", pattern: str = DECIMAL_NUMBER_PATTERN) -> Column:
    """A decimal number (``'NaN'`` gives NaN); anything else gives NULL."""
    t = F.trim(text)
    return (
        F.when(t == F.lit("NaN"), F.lit(float("nan")).cast(to_type))
        .when(t.rlike(pattern), t.try_cast(to_type))
    )


def rush_hour_flag(hour: Column, ranges: Sequence[tuple[int, int]] = RUSH_HOUR_RANGES) -> Column:
    """1 when the hour falls in any of the inclusive ranges, else 0 (NULL hour gives 0)."""
    test = F.lit(False)
    for lo, hi in ranges:
        test = test | hour.between(lo, hi)
    return F.when(F.coalesce(test, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Year, month, weekday (1 = Sunday .. 7 = Saturday) and hour of a timestamp."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day_of_week": F.dayofweek(ts),
        "hour": F.hour(ts),
    }


def log1p_feature(x: Column) -> Column:
    """``ln(1 + x)`` as double; NULL for NULL or ``x <= -1``; NaN stays NaN."""
    return F.log1p(x.cast("double"))


def interaction(a: Column, b: Column) -> Column:
    """Product of two features as double."""
    return a.cast("double") * b.cast("double")
