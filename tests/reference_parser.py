"""A plain-Python, line-at-a-time parser used only to check the Spark parser.

It follows the documented record rules directly and is deliberately naive.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re

# Unicode White_Space characters.
WS = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + \
     "    　"
LO, HI = dt.datetime(1989, 12, 31), dt.datetime(2262, 4, 11)
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def strip(s: str) -> str:
    return s.strip(WS)


def fields_of(raw: bytes):
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    return True, strip(text).split(";")


def _date(s: str):
    if not re.fullmatch(r"[0-9]{8}", s):
        return None
    try:
        return dt.datetime(int(s[:4]), int(s[4:6]), int(s[6:8]))
    except ValueError:
        return None


def _datetime(s: str):
    m = re.fullmatch(r"([0-9]{4})([0-9]{2})([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})", s)
    if not m:
        return None
    try:
        return dt.datetime(*[int(g) for g in m.groups()])
    except ValueError:
        return None


def _guard(v):
    return v if v is not None and LO <= v <= HI else None


def _round_even(s: str):
    s = strip(s)
    if not NUM.match(s):
        return None
    v = float(s)
    if math.isinf(v) or math.isnan(v):
        return None
    r = round(v)
    if not -(2 ** 63) <= r < 2 ** 63:
        return None
    return int(r)


def _clean(s: str):
    s = strip(s)
    return s or None


def parse_line(f: list[str]) -> dict:
    pc = strip(f[10])
    return {
        "lga_code": _clean(f[1]), "property_id": strip(f[2]),
        "processed_datetime": _guard(_datetime(f[4])),
        "building_name": _clean(f[5]), "section_no": _clean(f[6]), "street_no": _clean(f[7]),
        "street_name": _clean(f[8]), "locality": _clean(f[9]),
        "postcode": pc if re.fullmatch(r"[0-9]+", pc) else None,
        "land_area_sqm": _round_even(f[11]), "area_type": _clean(f[12]),
        "contract_date": _guard(_date(f[13])), "settlement_date": _guard(_date(f[14])),
        "sale_price": _round_even(f[15]), "zoning": _clean(f[16]),
        "property_category": _clean(f[17]), "property_description": strip(f[18]).upper(),
    }


def is_residential(f) -> bool:
    return (f is not None and f[0] == "B" and len(f) >= 19
            and strip(f[18]).upper() in ("RESIDENCE", "VACANT LAND"))


def fingerprint(p: dict) -> str:
    def t(v):
        if v is None:
            return ""
        if isinstance(v, dt.datetime):
            return v.strftime("%Y-%m-%d %H:%M:%S")
        return str(v)
    text = "".join(t(p[k]) for k in ("property_id", "contract_date", "settlement_date",
                                      "sale_price", "postcode"))
    return hashlib.md5(text.encode("utf-8")).hexdigest()
