"""Numeric parsing of free-text fields.

``try_cast`` to double would also accept ``'1d'``, ``'inf'`` and ``'nan'``, so a
decimal pattern guards the cast; rounding is half to even (``bround``), and
values that are not finite or do not fit 64 bits become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decimal_to_double(c: Column) -> Column:
    """Parse an (already stripped) decimal number as a double, NULL otherwise."""
    d = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & ~F.isnan(d) & (F.abs(d) != float("inf")), d)


def exact_decimal(c: Column) -> Column:
    """Parse an (already stripped) decimal number exactly, NULL if it has over 20 whole digits."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("decimal(38,18)"))


def round_half_even_long(d: Column) -> Column:
    """Round a number half to even and narrow it to a long; NULL when out of range."""
    return F.bround(d, 0).try_cast("long")
