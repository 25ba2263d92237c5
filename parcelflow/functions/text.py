"""Text cleaning.

Spark's one-argument ``trim`` removes only the space character; record files
pad values with tabs, carriage returns and other Unicode whitespace, so
stripping trims the whole Unicode White_Space set with ``btrim`` (a plain
character-set trim, much cheaper than a regular expression).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000 to U+200A, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                      + "".join(chr(c) for c in range(0x2000, 0x200B))
                      + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (a byte-order mark stays)."""
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def clean_text(c: Column) -> Column:
    """Strip, then turn the empty string into NULL."""
    s = strip_ws(c)
    return F.when(s != "", s)


def upper_strip(c: Column) -> Column:
    """Strip and upper-case (full Unicode upper-casing)."""
    return F.upper(strip_ws(c))


def digits_only(c: Column) -> Column:
    """The stripped value when it is one or more ASCII digits, else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike("^[0-9]+$"), s)
