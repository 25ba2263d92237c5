"""Property classification from category and address.

The category ``V`` marks vacant land; a unit (section) number marks a unit; a
street number such as ``13A`` or ``13 b`` marks a townhouse.  The flag marks
records whose category and address disagree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelflow.functions.text import strip_ws

# Digits, at most one whitespace character, then a letter.  Whitespace is the
# ASCII set space, tab, newline, form feed and carriage return.
TOWNHOUSE_PREFIX = r"^[0-9]+[ \t\n\f\r]?[A-Z]"
TOWNHOUSE_ANYWHERE = r"[0-9]+[ \t\n\f\r]?[A-Z]"

# Labels emitted by the classifier.
VACANT_LAND = "Vacant Land"
UNIT = "UNIT/APARTMENT"
TOWNHOUSE = "Townhouse"
HOUSE = "HOUSE"

# Labels of the conflict flag.
UNIT_WITH_VACANTLAND = "UNIT_WITH_VACANTLAND_FLAG"
TOWNHOUSE_WITH_VACANTLAND = "TOWNHOUSE_WITH_VACANTLAND_FLAG"
TOWNHOUSE_WITH_UNIT = "TOWNHOUSE_WITH_UNIT_FLAG"


def _is_vacant(category: Column) -> Column:
    return F.coalesce(F.upper(strip_ws(category)) == "V", F.lit(False))


def _is_unit(section_no: Column) -> Column:
    return section_no.isNotNull()


def _is_townhouse_number(street_no: Column) -> Column:
    return F.coalesce(F.upper(strip_ws(street_no)).rlike(TOWNHOUSE_PREFIX), F.lit(False))


def property_type(section_no: Column, street_no: Column, category: Column) -> Column:
    """First rule that holds: vacant land, unit, townhouse, else house. Never NULL."""
    return (F.when(_is_vacant(category), VACANT_LAND)
            .when(_is_unit(section_no), UNIT)
            .when(_is_townhouse_number(street_no), TOWNHOUSE)
            .otherwise(HOUSE))


def property_type_flag(section_no: Column, street_no: Column, category: Column) -> Column:
    """Conflict flag by the first rule that holds, NULL when category and address agree."""
    v, u, t = _is_vacant(category), _is_unit(section_no), _is_townhouse_number(street_no)
    return (F.when(v & u, UNIT_WITH_VACANTLAND)
            .when(v & t, TOWNHOUSE_WITH_VACANTLAND)
            .when(u & t, TOWNHOUSE_WITH_UNIT))


def townhouse_pattern_anywhere(street_number: Column) -> Column:
    """Quality-check pattern: unanchored and case-sensitive, unlike the classifier."""
    return F.coalesce(street_number.rlike(TOWNHOUSE_ANYWHERE), F.lit(False))
