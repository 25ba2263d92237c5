"""Row fingerprints and surrogate keys (hex MD5 of joined text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a surrogate key.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def _as_text(c: Column) -> Column:
    # TIMESTAMP_NTZ renders as 'yyyy-MM-dd HH:mm:ss' when cast to string; bigint as plain digits.
    return F.coalesce(c.cast("string"), F.lit(""))


def row_fingerprint(property_id: Column, contract_date: Column, settlement_date: Column,
                    sale_price: Column, postcode: Column) -> Column:
    """MD5 of the five values concatenated with no separator, NULL as ''.

    The unit number is not part of it, so distinct units of one sale share it.
    """
    parts = [property_id, contract_date, settlement_date, sale_price, postcode]
    return F.md5(F.concat(*[_as_text(c) for c in parts]))


def surrogate_key(*cols: Column) -> Column:
    """MD5 of the values joined with '-', each NULL replaced by a fixed sentinel."""
    return F.md5(F.concat_ws("-", *[F.coalesce(c.cast("string"), F.lit(NULL_SENTINEL))
                                    for c in cols]))
