"""Column -> Column building blocks (all JVM-side, inside whole-stage codegen)."""

from parcelflow.functions.text import strip_ws, clean_text, upper_strip, digits_only
from parcelflow.functions.numbers import decimal_to_double, round_half_even_long
from parcelflow.functions.dates import (parse_compact_date, parse_compact_datetime,
                                        guard_range, DATE_LO, DATE_HI)
from parcelflow.functions.classify import (property_type, property_type_flag,
                                           townhouse_pattern_anywhere)
from parcelflow.functions.keys import row_fingerprint, surrogate_key

__all__ = [
    "strip_ws", "clean_text", "upper_strip", "digits_only", "decimal_to_double",
    "round_half_even_long", "parse_compact_date", "parse_compact_datetime", "guard_range",
    "DATE_LO", "DATE_HI", "property_type", "property_type_flag", "townhouse_pattern_anywhere",
    "row_fingerprint", "surrogate_key",
]
