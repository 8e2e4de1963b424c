"""Strict string casts that return null for invalid or ambiguous values instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d\d-\d\d"
_MINUTE = rf"{_DATE}[ T]\d\d:\d\d"
_SECOND = rf"{_MINUTE}:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Accepted numeric formats. A cast alone would also accept Java's "7f" and "0x1p3", and would throw
# and catch an exception for every invalid value, which is slow for files with many of them.
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"
_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?"
_FLOAT_PATTERN = rf"\A *+(?:{_DECIMAL}|(?i:[+-]?inf(?:inity)?|nan)) *+\z"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _FLOAT_PATTERN,
    "float": _FLOAT_PATTERN,
}


def strict_cast(text: Column, sql_type: str) -> Column:
    """Cast `text` to `sql_type`, ignoring surrounding spaces; return null if it is invalid."""
    if sql_type == "timestamp":
        return _parse_iso_timestamp(F.trim(text))
    if sql_type in _PATTERNS_BY_TYPE:
        return F.when(text.rlike(_PATTERNS_BY_TYPE[sql_type]), text.try_cast(sql_type))
    return text.try_cast(sql_type)


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC unless it specifies an offset.

    A plain cast would also parse "2024" as January 1 and "12:30" as a time on the current date, so
    a truncated line could be mistaken for a valid reading.
    """
    # Spark only parses a zone after the seconds field, so shorter formats are padded first.
    normalized = (
        F.when(text.rlike(rf"\A{_SECOND}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"\A{_SECOND}{_ZONE}\z"), text)
        .when(text.rlike(rf"\A{_MINUTE}\z"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(rf"\A{_MINUTE}{_ZONE}\z"),
            F.regexp_replace(text, _MINUTE, "$0:00"),
        )
        .when(text.rlike(rf"\A{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")
