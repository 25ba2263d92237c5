"""Format-preserving pseudonyms for personal data in text, in DataFrame operations only."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What is looked for, first match first.  Numbers are validated before they are changed.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?i:token|secret|password|api_?key)\s{0,3}[=:]\s{0,3}[\"']?(?=\w*\d)\w{16,}"
              r"|(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "date": r"(?<![\w/-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?![\w/-])",
    "card": r"(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
_ROUNDS = 8
KEY_SETTING = "spark.parcelflow.pseudonymKey"
_FIRST_DAY = "1900-01-01"


def key_of(spark: SparkSession) -> str:
    """The secret key named in the session's settings, or a random one.

    A random key links equal values within one run only, and nobody can reverse it.
    """
    return spark.conf.get(KEY_SETTING, None) or uuid.uuid4().hex


def _for(key: Column | str, kind: str) -> Column:
    return F.concat(F.lit(key), F.lit(kind))


def permuted(value: Column, left: int, right: int, key: Column | str) -> Column:
    """A keyed permutation of the numbers 0 to ``left * right - 1``.

    An alternating Feistel network: each round adds a keyed hash of one half to
    the other, so different numbers always get different results.
    """
    halves = F.struct(F.call_function("div", value, F.lit(right).cast("long")).alias("a"), (value % right).alias("b"))

    def turn(s: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), i, s.b), 256)
        size = F.when(i % 2 == 0, left).otherwise(right)
        return F.struct(s.b.alias("a"), ((s.a + F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"))
                                         % size).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), halves, turn,
                       lambda s: s.a * right + s.b)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _permuted_digits(digits: Column, size: int, key: Column) -> Column:
    """``size`` (at most 18) digits as as many other ones."""
    low = size // 2
    return F.lpad(permuted(digits.cast("long"), 10 ** (size - low), 10 ** low, key).cast("string"),
                  size, "0")


def _refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in turn and everything else in place."""
    def at(i: Column) -> Column:
        own = F.substr(text, i, F.lit(1))
        nth = F.length(_digits(F.substr(text, F.lit(1), i)))
        return F.when(own.rlike(r"\d"), F.substr(digits, nth, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), at), "")


def _luhn(digits: Column) -> Column:
    """Luhn sum modulo 10: zero for a valid card number."""
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda s, x: s + x) % 10


def _card(m: Column, key: Column) -> Column:
    """A valid card number as another one of its length; the first digits count for 17 at most."""
    digits = _digits(m)
    new = F.lit(None).cast("string")
    for size in range(13, 20):
        body = F.substr(digits, F.lit(1), F.lit(size - 1))
        new = F.when(F.length(digits) == size, _permuted_digits(body, size - 1, _for(key, f"card{size}"))).otherwise(new)
    checked = F.transform(F.array(new), lambda b: F.concat(
        b, ((10 - _luhn(F.concat(b, F.lit("0")))) % 10).cast("string")))
    return F.when(_luhn(digits) == 0, _refilled(m, F.get(checked, F.lit(0)))).otherwise(m)


def _phone(m: Column, key: Column) -> Column:
    """A phone number with its country code kept and the other ten digits changed."""
    digits = _digits(m)
    code = F.substr(digits, F.lit(1), F.length(digits) - 10)
    return _refilled(m, F.concat(code, _permuted_digits(F.right(digits, F.lit(10)), 10, _for(key, "phone"))))


def _ssn(m: Column, key: Column) -> Column:
    """A social security number of the same area, if group and serial number are valid."""
    group, serial = F.substring(m, 5, 2).cast("long"), F.substring(m, 8, 4).cast("long")
    new = permuted((group - 1) * 9999 + serial - 1, 99, 9999, _for(key, "ssn"))
    both = F.transform(F.array(new), lambda v: F.concat(
        F.substring(m, 1, 4), F.lpad((F.floor(v / 9999) + 1).cast("string"), 2, "0"), F.lit("-"),
        F.lpad((v % 9999 + 1).cast("string"), 4, "0")))
    return F.when((group > 0) & (serial > 0), F.get(both, F.lit(0))).otherwise(m)


def _ip(m: Column, key: Column) -> Column:
    """An IPv4 address as another one."""
    parts = F.transform(F.split(m, r"\."), lambda p: p.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda s, p: s * 256 + p)
    new = F.transform(F.array(permuted(value, 1 << 16, 1 << 16, _for(key, "ip"))), lambda v: F.concat_ws(
        ".", *[F.shiftright(v, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]))
    return F.when(F.forall(parts, lambda p: p < 256), F.get(new, F.lit(0))).otherwise(m)


def _date(m: Column, key: Column) -> Column:
    """A calendar date as another one within the 75,000 days from 1900, in its own notation.

    Dates with slashes count as day first if they can.  Others get a new date that
    can't be read day first either, so that the two kinds never meet.
    """
    def date_of(day: Column) -> Column:
        return F.date_add(F.lit(_FIRST_DAY).cast("date"), day.cast("int"))

    def moved(notation: str, late: bool = False) -> Column:
        day = F.datediff(F.try_to_date(m, notation), F.lit(_FIRST_DAY)).cast("long")
        new = permuted(day, 250, 300, _for(key, "date"))
        if late:
            # Repeating the permutation until the day is late enough is a permutation of such dates.
            new = F.aggregate(F.sequence(F.lit(1), F.lit(60)), new, lambda d, _: F.when(
                F.dayofmonth(date_of(d)) > 12, d).otherwise(permuted(d, 250, 300, _for(key, "date"))))
        return F.when((day >= 0) & (day < 75_000), F.date_format(date_of(new), notation)).otherwise(m)

    return (F.when(F.contains(m, F.lit("-")), moved("yyyy-MM-dd"))
            .when(F.try_to_date(m, "dd/MM/yyyy").isNotNull(), moved("dd/MM/yyyy"))
            .otherwise(F.coalesce(moved("MM/dd/yyyy", late=True), m)))


def _email(m: Column, key: Column) -> Column:
    """An address at the same host, with keyed letters for its user."""
    user = F.substring_index(m, "@", 1)
    letters = F.translate(F.sha2(F.concat(_for(key, "email"), F.lower(user)), 256), "0123456789", "ghijklmnop")
    return F.concat(F.substr(letters, F.lit(1), F.greatest(F.length(user), F.lit(8))), F.lit("@"),
                    F.substring_index(m, "@", -1))


def _secret(m: Column, key: Column) -> Column:
    """A credential's name with keyed digits in place of its value."""
    value = F.regexp_extract(m, r"\w+$", 0)
    return F.concat(F.substr(m, F.lit(1), F.length(m) - F.length(value)),
                    F.substr(F.sha2(F.concat(_for(key, "secret"), value), 256), F.lit(1), F.length(value)))


_CHANGES = {"email": _email, "secret": _secret, "ip": _ip, "phone": _phone, "ssn": _ssn,
            "date": _date, "card": _card}


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (text, ...) with the personal data in ``text`` replaced by pseudonyms.

    Card numbers (by their check digit), IPv4 addresses, phone and social
    security numbers and dates are permuted within their format under ``key``:
    the result is again a valid value written the same way, equal values get
    equal pseudonyms in all documents, and different ones different pseudonyms.
    Users of e-mail addresses and credentials get keyed hashes.  Everything
    else, numbers that fail validation included, and NULL stay as they are.

    The key reaches the tasks as the result of a subquery, so it isn't part of the
    query plan and of logs that hold plans.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    name = f"key_{uuid.uuid4().hex}"
    held = docs.sparkSession.sql("SELECT * FROM VALUES (:key) AS held(key)", args={"key": key})
    keyed = docs.withColumn(name, held.scalar())

    def changed(m: Column) -> Column:
        out = m
        for kind, change in reversed(_CHANGES.items()):
            out = F.when(m.rlike(f"^(?:{PATTERNS[kind]})$"), change(m, F.col(name))).otherwise(out)
        return out

    found = F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))
    between = F.split("text", _ANY, -1)
    text = F.array_join(F.zip_with(between, F.transform(found, changed),
                                   lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    return keyed.withColumn("text", F.when(F.col("text").rlike(r"[0-9@]"), text).otherwise(F.col("text"))).drop(name)
