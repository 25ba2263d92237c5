"""Record-file lines: scanning, record filters, parsing and quarantine.

A record file is a sequence of ``;``-separated lines without quoting; field 0
is the record type (``A`` header, ``B`` sale, ``C`` legal description, ``Z``
trailer).  Everything here is expressed with built-in column functions so it
runs inside whole-stage code generation; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from parcelflow.functions.dates import guard_range, parse_compact_date, parse_compact_datetime
from parcelflow.functions.keys import row_fingerprint
from parcelflow.functions.numbers import (decimal_to_double, exact_decimal,
                                            round_half_even_long)
from parcelflow.functions.text import clean_text, digits_only, strip_ws, upper_strip
from parcelflow.operators.joins import lookup_join
from parcelflow.workspace import cut_lineage
from parcelflow.schemas import SALE_COLUMNS, RAW_SALE_COLUMNS

# Number of fields a sale record needs (field 18 is the description).
SALE_RECORD_MIN_FIELDS = 19
# Descriptions of the sales that are loaded.
RESIDENTIAL_DESCRIPTIONS = ["RESIDENCE", "VACANT LAND"]
# Reasons for setting a file or line aside.
INVALID_UTF8 = "invalid_utf8"
SHORT_RECORD = "short_record"


def split_fields(text: Column) -> Column:
    """Strip the decoded line and split it on every ';', keeping empty fields."""
    return F.split(strip_ws(text), ";", -1)


def scan_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Decode raw line bytes into fields, noting lines that are not valid UTF-8.

    Adds ``valid_utf8`` and ``fields`` (NULL for invalid lines) and drops the raw
    bytes; every other input column passes through.
    """
    text = F.col(line_col).cast("string")
    valid = F.is_valid_utf8(text)
    return (lines
            .withColumn("valid_utf8", valid)
            .withColumn("fields", F.when(valid, split_fields(text)))
            .drop(line_col))


def is_data_file(path: Column) -> Column:
    """Record files end in '.dat' in any case."""
    return F.lower(path).endswith(".dat")


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def is_sale_record(fields: Column) -> Column:
    return fields.isNotNull() & F.coalesce(F.get(fields, 0) == "B", F.lit(False))


def is_short_sale_record(fields: Column) -> Column:
    return is_sale_record(fields) & (F.size(fields) < SALE_RECORD_MIN_FIELDS)


def filter_sale_records(scanned: DataFrame) -> DataFrame:
    """Keep lines whose first field is exactly 'B' (case-sensitive), any length."""
    return scanned.where(is_sale_record(F.col("fields")))


def is_residential(fields: Column) -> Column:
    return ((F.size(fields) >= SALE_RECORD_MIN_FIELDS)
            & F.coalesce(upper_strip(F.get(fields, 18)).isin(RESIDENTIAL_DESCRIPTIONS),
                         F.lit(False)))


def filter_residential(sale_records: DataFrame) -> DataFrame:
    """Keep sale records describing a residence or vacant land."""
    return sale_records.where(is_residential(F.col("fields")))


def _f(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _number(i: int) -> Column:
    return decimal_to_double(strip_ws(_f(i)))


def parsed_sale_columns(range_guard: bool = True) -> list[Column]:
    """The seventeen typed sale columns computed from ``fields``."""
    g = guard_range if range_guard else (lambda c: c)
    return [
        clean_text(_f(1)).alias("lga_code"),
        strip_ws(_f(2)).alias("property_id"),
        g(parse_compact_datetime(_f(4))).alias("processed_datetime"),
        clean_text(_f(5)).alias("building_name"),
        clean_text(_f(6)).alias("section_no"),
        clean_text(_f(7)).alias("street_no"),
        clean_text(_f(8)).alias("street_name"),
        clean_text(_f(9)).alias("locality"),
        digits_only(_f(10)).alias("postcode"),
        round_half_even_long(exact_decimal(strip_ws(_f(11)))).alias("land_area_sqm"),
        clean_text(_f(12)).alias("area_type"),
        g(parse_compact_date(_f(13))).alias("contract_date"),
        g(parse_compact_date(_f(14))).alias("settlement_date"),
        round_half_even_long(exact_decimal(strip_ws(_f(15)))).alias("sale_price"),
        clean_text(_f(16)).alias("zoning"),
        clean_text(_f(17)).alias("property_category"),
        upper_strip(_f(18)).alias("property_description"),
    ]


def parse_sales(residential: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed seventeen-column sales; bad values become NULL, the row stays.

    ``keep`` names input columns carried in front (for example ``line_id``).
    """
    keep = keep or []
    return residential.select(*keep, *parsed_sale_columns(True))


def parse_sales_raw(residential: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Light second profile: raw text kept, numeric identifier, unrounded numbers."""
    keep = keep or []
    raw = [
        _f(1).alias("lga_code"),
        F.when(strip_ws(_f(2)).rlike(r"^[+-]?[0-9]+$"),
               strip_ws(_f(2)).try_cast("long")).alias("property_id"),
        parse_compact_datetime(_f(4)).alias("processed_datetime"),
        F.when(_f(5) != "", _f(5)).alias("building_name"),
        _f(6).alias("section_no"),
        _f(7).alias("street_no"),
        _f(8).alias("street_name"),
        _f(9).alias("locality"),
        _f(10).alias("postcode"),
        _number(11).alias("land_area_sqm"),
        _f(12).alias("area_type"),
        parse_compact_date(_f(13)).alias("contract_date"),
        parse_compact_date(_f(14)).alias("settlement_date"),
        _number(15).alias("sale_price"),
        _f(16).alias("zoning"),
        _f(17).alias("property_category"),
        upper_strip(_f(18)).alias("property_description"),
    ]
    out = residential.select(*keep, *raw)
    assert [c for c in out.columns if c not in keep] == RAW_SALE_COLUMNS
    return out


def guard_date_range(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Null out datetimes outside the accepted range; no row is dropped."""
    cols = cols or ["processed_datetime", "contract_date", "settlement_date"]
    return df.select(*[guard_range(F.col(c)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def with_fingerprint(sales: DataFrame) -> DataFrame:
    """Prepend ``unique_row_id`` to parsed sales."""
    fp = row_fingerprint(F.col("property_id"), F.col("contract_date"),
                         F.col("settlement_date"), F.col("sale_price"), F.col("postcode"))
    return sales.select(fp.alias("unique_row_id"), *sales.columns)


def line_offence(valid_utf8: Column, fields: Column) -> Column:
    """Why a line poisons its file: invalid UTF-8, or a sale record that is too short."""
    return (F.when(~valid_utf8, F.lit(INVALID_UTF8))
            .when(is_short_sale_record(fields), F.lit(SHORT_RECORD)))


def quarantine_rows(scanned: DataFrame) -> DataFrame:
    """One row per offending line of a data file, with its reason."""
    return (scanned
            .where(is_data_file(F.col("file_path")))
            .withColumn("reason", line_offence(F.col("valid_utf8"), F.col("fields")))
            .where(F.col("reason").isNotNull()))


def file_verdicts(scanned: DataFrame) -> DataFrame:
    """One row per data file: file_path, source_year, reason (NULL, or why it is rejected whole),
    bad_lines and first_bad_line.

    The per-line flags are reduced by a single partial aggregate, so the lines
    are read once and never shuffled for it.
    """
    reason = line_offence(F.col("valid_utf8"), F.col("fields"))
    return (scanned.where(is_data_file(F.col("file_path")))
            .withColumn("_reason", reason)
            .groupBy("file_path")
            .agg(F.max("source_year").alias("source_year"),
                 F.when(F.max(F.col("_reason") == INVALID_UTF8), INVALID_UTF8)
                 .when(F.count("_reason") > 0, SHORT_RECORD).alias("reason"),
                 F.count("_reason").alias("bad_lines"),
                 F.min(F.when(F.col("_reason").isNotNull(), F.col("line_no"))).alias("first_bad_line")))


def choose_files(files: DataFrame) -> DataFrame:
    """Add base_name, kept and collisions to a table of files.

    Within one ``source_year`` only the greatest path of a base name is kept;
    collisions counts the year's files of that name.  Winner and count come from a
    partial aggregate that is joined back, so many copies of one file name never
    meet in a single window.
    """
    named = files.withColumn("base_name", base_name(F.col("file_path")))
    per_name = named.groupBy(F.col("source_year").alias("_y"), F.col("base_name").alias("_b")).agg(
        F.max("file_path").alias("_winner"), F.count(F.lit(1)).alias("collisions"))
    return named.join(per_name, F.col("source_year").eqNullSafe(F.col("_y")) & (F.col("base_name") == F.col("_b"))) \
        .select(*named.columns, (F.col("file_path") == F.col("_winner")).alias("kept"), "collisions")


def file_table(scanned: DataFrame) -> DataFrame:
    """One row per data file with its quarantine and selection verdicts."""
    return choose_files(file_verdicts(scanned))


def quarantine_files(scanned: DataFrame) -> DataFrame:
    """Files to reject whole: any invalid UTF-8 line or any short sale record."""
    return (file_table(scanned).where(F.col("reason").isNotNull())
            .select("file_path", "source_year", "reason", "bad_lines", "first_bad_line"))


def select_record_files(scanned: DataFrame) -> DataFrame:
    """Data files with the base-name verdict (file_path, source_year, base_name, kept, collisions)."""
    return file_table(scanned).select("file_path", "source_year", "base_name", "kept",
                                      "collisions")


def excluded_files(files: DataFrame) -> DataFrame:
    """Paths of data files a load leaves out: lost to the base-name rule or rejected."""
    return files.where(~F.col("kept") | F.col("reason").isNotNull()).select("file_path")


def good_lines(scanned: DataFrame, excluded: DataFrame) -> DataFrame:
    """Lines of data files that are not excluded.

    The exclusion list (a small share of files) is computed once into the
    shared checkpoint folder, then anti-joined; it is broadcast only after its
    size is checked, so the lines themselves are read twice but never shuffled.
    """
    lines = scanned.where(is_data_file(F.col("file_path")))
    dropped = cut_lineage(excluded.select("file_path").distinct())
    return lookup_join(lines, dropped, "file_path", "left_anti")


def union_batches(scanned: DataFrame, excluded: DataFrame, counts: Observation | None = None) -> DataFrame:
    """Parse every residential sale line of the data files not in ``excluded``.

    Repeated records in different files or lines all stay.  ``counts`` takes the
    numbers of sale_records and residential_records as they pass by.
    """
    lines = good_lines(scanned, excluded)
    if counts is not None:
        sale = is_sale_record(F.col("fields"))
        lines = lines.observe(counts, F.count_if(sale).alias("sale_records"),
                              F.count_if(sale & is_residential(F.col("fields"))).alias("residential_records"))
    out = parse_sales(filter_residential(filter_sale_records(lines)), keep=["line_id", "file_path", "source_year"])
    assert out.columns[3:] == SALE_COLUMNS
    return out
