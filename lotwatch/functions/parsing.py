"""Strict parsers from strings to typed values. Each takes and returns a Spark SQL expression string.

Spark's casts accept many values that are invalid in a delivery (``2020-1``, ``1d``, ``NaN``), so every parser
validates the format first. Malformed input returns null and never raises an error.
"""

from __future__ import annotations

from lotwatch.functions.numbers import finite_or_null

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = f"{_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}:[0-5][0-9]([.][0-9]+)?(Z|[+-]{_HOUR_MINUTE_PATTERN})"
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
_UUID_PATTERN = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

# Accepted boolean strings, matched case-insensitively.
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")


def _when_matches(text: str, pattern: str, value: str) -> str:
    return rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN {value} END"


def parse_integer(text: str) -> str:
    """Parse optionally signed ASCII digits as a 32-bit integer."""
    return _when_matches(text, _INTEGER_PATTERN, f"try_cast({text} AS INT)")


def parse_double(text: str) -> str:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    return _when_matches(text, _DECIMAL_PATTERN, finite_or_null(text))


def parse_date(text: str) -> str:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _when_matches(text, _DATE_PATTERN, f"try_cast({text} AS DATE)")


def parse_timestamp(text: str) -> str:
    """Parse an ISO timestamp. ``Z`` or an offset is required, so the result is independent of the session time zone."""
    # Apply the offset as an interval because the JVM does not support zone offsets beyond 18 hours.
    local_as_utc = (
        f"try_cast(concat(left({text}, length({text}) - 6), 'Z') AS TIMESTAMP)"
    )
    offset = f"try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE)"
    adjusted = f"timestamp_micros(unix_micros({local_as_utc}) - CAST({offset} AS BIGINT) * 60000000)"
    return _when_matches(
        text,
        _TIMESTAMP_PATTERN,
        f"if(endswith({text}, 'Z'), try_cast({text} AS TIMESTAMP), {adjusted})",
    )


def parse_boolean(text: str) -> str:
    """Parse one of ``TRUE_STRINGS`` or ``FALSE_STRINGS`` as a boolean."""
    map_entries = [
        f"'{token}', {token in TRUE_STRINGS}" for token in TRUE_STRINGS + FALSE_STRINGS
    ]
    return f"try_element_at(map({', '.join(map_entries)}), lower({text}))"


def parse_uuid(text: str) -> str:
    """Parse a UUID in 8-4-4-4-12 hexadecimal format and return it in lower case."""
    return _when_matches(text, _UUID_PATTERN, f"lower({text})")


def parse_short_text(text: str, max_length: int) -> str:
    """Return the string if it has at most ``max_length`` characters, otherwise null."""
    return f"CASE WHEN length({text}) <= {max_length} THEN {text} END"


PARSERS = {
    "int": parse_integer,
    "double": parse_double,
    "date": parse_date,
    "timestamp": parse_timestamp,
    "boolean": parse_boolean,
}
