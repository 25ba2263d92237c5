"""Zone-less date and time parsing.

Record files carry ``yyyyMMdd`` dates and ``yyyyMMdd H:m`` processing times.
They are parsed from their digits with ``try_make_timestamp_ntz`` so that the
session time zone never shifts a wall-clock value and impossible dates
(30 February, hour 24) become NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted range of stored datetimes, both bounds inclusive, midnight.
DATE_LO = _dt.datetime(1989, 12, 31, 0, 0, 0)
DATE_HI = _dt.datetime(2262, 4, 11, 0, 0, 0)

_DATE_RE = r"^([0-9]{4})([0-9]{2})([0-9]{2})\z"
_DATETIME_RE = r"^([0-9]{4})([0-9]{2})([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})\z"


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).try_cast("int")


def parse_compact_date(c: Column) -> Column:
    """Exactly eight digits ``yyyyMMdd`` at midnight as TIMESTAMP_NTZ; else NULL."""
    ok = c.rlike(_DATE_RE)
    ts = F.try_make_timestamp_ntz(
        _part(c, _DATE_RE, 1), _part(c, _DATE_RE, 2), _part(c, _DATE_RE, 3),
        F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, ts)


def parse_compact_datetime(c: Column) -> Column:
    """``yyyyMMdd H:m`` (one or two digit hour and minute) as TIMESTAMP_NTZ; else NULL."""
    ok = c.rlike(_DATETIME_RE)
    ts = F.try_make_timestamp_ntz(
        _part(c, _DATETIME_RE, 1), _part(c, _DATETIME_RE, 2), _part(c, _DATETIME_RE, 3),
        _part(c, _DATETIME_RE, 4), _part(c, _DATETIME_RE, 5), F.lit(0))
    return F.when(ok, ts)


def guard_range(c: Column, lo: _dt.datetime = DATE_LO, hi: _dt.datetime = DATE_HI) -> Column:
    """Keep the value when ``lo <= value <= hi``, otherwise NULL (the row stays)."""
    lo_c = F.lit(lo).cast("timestamp_ntz")
    hi_c = F.lit(hi).cast("timestamp_ntz")
    return F.when((c >= lo_c) & (c <= hi_c), c)
