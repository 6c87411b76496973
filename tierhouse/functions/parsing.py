"""Strict parsers for numbers, dates and timestamps in string columns.

Spark's casts are lenient: they trim whitespace, accept `NaN` and `1d` as numbers and `1234` as a year.
These parsers validate the format first and return null for invalid input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions for the accepted input formats.
INTEGER_PATTERN = "-?[0-9]+"
NUMBER_PATTERN = "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
TIMESTAMP_PATTERN = (
    DATE_PATTERN + "([T ]" + TIME_PATTERN + "(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)
ISO_TIMESTAMP_PATTERN = (
    DATE_PATTERN
    + "([T ]"
    + TIME_PATTERN
    + "([.][0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?"
)


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional leading minus sign as a 64-bit integer."""
    return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent as a double."""
    return F.when(is_full_match(text, NUMBER_PATTERN), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    return F.when(_matches_date_pattern(text, DATE_PATTERN), text.try_cast("date"))


def parse_instant(text: Column, written: str = TIMESTAMP_PATTERN) -> Column:
    """Parse a valid date with optional `HH:mm:ss` and time zone as a timestamp, defaulting to UTC."""
    text_with_zone = (
        F.when(F.length(text) == len("yyyy-MM-dd"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(":[0-9.]+[Z+-]"), text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(
        _matches_date_pattern(text, written), text_with_zone.try_cast("timestamp_ltz")
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse like `parse_instant`, but also accept omitted seconds, fractional seconds and compact offsets."""
    with_seconds = F.regexp_replace(
        text, r"\A(.{11}[0-9]{2}:[0-9]{2})(?=[Z+-]|\z)", "$1:00"
    )
    return parse_instant(with_seconds, ISO_TIMESTAMP_PATTERN)


def parse_formatted_instant(text: Column, formats: Sequence[str]) -> Column:
    """Parse an ISO timestamp, falling back to the first matching Spark datetime pattern, interpreted as UTC."""
    candidates = [
        F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{fmt} X"))
        for fmt in formats
    ]
    bounds = [
        F.lit(bound).cast("timestamp_ltz")
        for bound in ("0001-01-01T00:00:00Z", "9999-12-31T23:59:59.999999Z")
    ]
    return F.coalesce(
        parse_iso_instant(text), *(F.when(ts.between(*bounds), ts) for ts in candidates)
    )


def _matches_date_pattern(text: Column, written: str) -> Column:
    return is_full_match(text, written) & ~text.startswith("0000")


# Parser for each column type, ordered from narrowest to widest type.
PARSERS: dict[str, Callable[[Column], Column]] = {
    "bigint": parse_integer,
    "double": parse_number,
    "date": parse_date,
    "string": lambda text: text,
}
