"""Numeric helpers that take and return Spark SQL expression strings."""

from __future__ import annotations


def finite_or_null(value: str) -> str:
    """Cast to double, returning null for non-numeric, NaN or infinite values. Booleans become 1 and 0."""
    as_double = f"try_cast({value} AS DOUBLE)"
    return f"CASE WHEN abs({as_double}) < double('inf') THEN {as_double} END"


def nan_as_null(value: str) -> str:
    """Replace NaN with null, preserving infinities."""
    return f"nanvl({value}, CAST(NULL AS DOUBLE))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the quotient, or 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def logistic(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def fraction_sort_key(numerator: str, denominator: str) -> str:
    """Return an exact sort key for ratios of counts in [0, 1]; 0/0 sorts as 0.

    Doubles lack the precision to distinguish such ratios beyond about 10^8 rows. The key holds six digits of a long
    division in base 2^16, which is enough for denominators up to 10^14.
    """
    divisor = f"greatest({denominator}, 1L)"
    remainder = f"bigint({numerator})"
    digits = []
    for _ in range(6):
        digits.append(f"{remainder} * 65536 DIV {divisor}")
        remainder = f"({remainder} * 65536 % {divisor})"
    return f"array({', '.join(digits)})"
